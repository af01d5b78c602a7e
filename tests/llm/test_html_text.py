"""Main text of made-up pages."""

import time

import pytest

from polarity.llm.html_text import extract, main_text

STORY = "".join(f"<p>Paragraph {i} tells a good part of the story, in words.</p>" for i in range(6))
LINES = "\n".join(f"Paragraph {i} tells a good part of the story, in words." for i in range(6))
MENU = "<ul>" + "".join(f"<li><a href='/{i}'>Section {i}</a></li>" for i in range(9)) + "</ul>"


def test_article_without_its_surroundings():
    page = f"""<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body><nav>{MENU}</nav>
    <div class="cookie-notice">We use cookies.</div><!-- <p>no</p> --><article><h1>A &amp;  B</h1>{STORY}
    <form><input name=q> Search</form><script>var t = "<p>no</p>";</script>
    <section id="comments"><p>First!</p></section></article><aside>More</aside><footer>&copy; me</footer></body></html>"""
    assert extract(page) == "A & B\n" + LINES


def test_density_finds_unnamed_articles():
    page = f"<body><div>{MENU}</div><div><div>{STORY}</div></div><div>{MENU}</div></body>"
    assert extract(page) == LINES


def test_wrapped_sections_belong_together():
    def wrapped(text):
        return f"<div><div class='wrap'><div class='section'>{text}</div></div></div>"

    more = "<p>Another section goes on with the story, in as many words.</p>" * 4
    page = f"<body><div>{MENU}</div>{wrapped(STORY)}{wrapped(more)}<div>{MENU}</div></body>"
    assert extract(page) == LINES + "\nAnother section goes on with the story, in as many words." * 4


@pytest.mark.parametrize("name", ["content has-sidebar", "with-menu", "widget", "main-content header-fixed"])
def test_wrappers_never_take_the_article_with_them(name):
    assert extract(f"<body><div class='{name}'><article>{STORY}</article></div><div class='menu'>{MENU}</div></body>") == LINES
    assert extract(f"<body><div class='{name}'><div>{STORY}</div></div><div class='site-menu'>{MENU}</div></body>") == LINES


def test_names_count_as_a_whole():
    page = f"""<article><h1 class="entry-header">Title</h1><p id="market-share">Shares rose.</p>{STORY}
    <div class="top-banner">Buy!</div><p class="related">See also</p>
    <ol class="comment-list"><li><article class="comment">{STORY}</article></ol></article>"""
    assert extract(page) == "Title\nShares rose.\n" + LINES


@pytest.mark.parametrize("page", ["<a " * 350_000, "<b>" * 170_000 + "<p>x" * 130_000, "<i>" * 150_000 + "</b>" * 150_000,
                                  "<ul><li>" + "<b>" * 100_000 + "<li>x" * 100_000, "<!-- " * 200_000, "<p class='" * 100_000 + ">"])
def test_time_grows_with_the_page(page):
    began = time.process_time()
    extract(page)
    assert time.process_time() - began < 10


def test_missing_end_tags_and_breaks():
    assert extract("<article><p><b>one<br>two<p>three &lt;b&gt; &#233;</article>") == "one two\nthree <b> é"
    assert extract("<article><p>a<table><tr><td>b<td>c</table><p>d") == "a\nb\nc\nd"


def test_odd_pages():
    assert [extract(page) for page in ("", " ", "</p></p>", "<script>x", "<nav>x</nav>", "<!-- x")] == [""] * 6
    assert extract("just text") == "just text"
    assert extract("1 < 2") == "1 < 2"
    assert extract("<div>" * 20_000 + "deep") == "deep"


def test_table_keeps_its_columns(spark):
    rows = [(1, "<article><p>x</p></article>", "old", 5), (2, None, None, None), (3, "", "old", 1)]
    found = main_text(spark.createDataFrame(rows, "page_id long, html string, text string, chars int"))
    assert sorted(tuple(r) for r in found.select("page_id", "chars", "text").collect()) == [
        (1, 5, "x"), (2, None, ""), (3, 1, "")]
    assert main_text(spark.createDataFrame([], "page_id long, html string")).count() == 0
