"""Site boilerplate against a plain count of pages per line."""

import random
from collections import Counter

from polarity.llm.line_dedup import remove_site_boilerplate

SCHEMA = "doc_id long, source string, text string, line string, site int, pages int"


def plain(rows, max_share, min_pages):
    pages, seen = Counter(r[1] for r in rows), Counter()
    for _, site, text, *_ in rows:
        seen.update({(site, line.strip(" \t\r")) for line in (text or "").split("\n") if text is not None})
    out = {}
    for doc_id, site, text, *_ in rows:
        lines = [] if text is None else text.split("\n")
        kept = [x for x in lines if not x.strip(" \t\r") or not (
            seen[site, x.strip(" \t\r")] >= min_pages and seen[site, x.strip(" \t\r")] > max_share * pages[site])]
        out[doc_id] = (None if text is None else "\n".join(kept), len(lines), len(lines) - len(kept))
    return out


def test_matches_a_plain_count(spark):
    rng = random.Random(11)
    lines = ["Menu", " Menu\r", "", "Cookie notice", *(f"Line {i}" for i in range(60))]
    rows = [(i, rng.choice(["a", "a", "a", "b", None]),
             rng.choice([None, "", "Menu", "\n".join(rng.choices(lines, k=rng.randrange(1, 12)))]), "x", 1, 2)
            for i in range(500)]
    found = remove_site_boilerplate(spark.createDataFrame(rows, SCHEMA), max_share=0.1, min_pages=5)
    assert found.columns == ["doc_id", "source", "text", "line", "site", "pages", "lines_before", "lines_removed"]
    assert {r.doc_id: (r.text, r.lines_before, r.lines_removed) for r in found.collect()} == plain(rows, 0.1, 5)


def test_small_sites_keep_their_lines(spark):
    rows = [(i, "tiny", "Same\nOther", None, None, None) for i in range(4)]
    found = remove_site_boilerplate(spark.createDataFrame(rows, SCHEMA))
    assert {r.text for r in found.collect()} == {"Same\nOther"}


def test_copies_keep_their_text_but_not_the_menu(spark):
    rng = random.Random(3)

    def article():
        return [" ".join(f"w{rng.randrange(5000)}" for _ in range(15)) for _ in range(8)]

    story, other = article(), article()
    texts = [["Menu", *article()] for _ in range(200)] + [["Menu", *story]] * 60
    for i in range(60):
        changed = list(other)
        changed[i % 8] = changed[i % 8].replace(" ", f" new{i} ", 1)
        texts.append(["Menu", *changed])
    rows = [(i, "a", "\n".join(text), None, None, None) for i, text in enumerate(texts)]
    found = remove_site_boilerplate(spark.createDataFrame(rows, SCHEMA))
    assert {r.doc_id: r.text for r in found.collect()} == {i: "\n".join(text[1:]) for i, text in enumerate(texts)}


def test_long_menus_go_from_every_site(spark):
    rng, rows = random.Random(5), []
    for site in range(300):
        menu = [" ".join(f"m{rng.randrange(10**6)}" for _ in range(8)) for _ in range((3, 8)[site % 2])]
        for _ in range(40):
            article = " ".join(f"w{rng.randrange(5000)}" for _ in range(96))
            rows.append((len(rows), f"site {site}", "\n".join([*menu, article]), None, None, None))
    found = remove_site_boilerplate(spark.createDataFrame(rows, SCHEMA))
    assert {r.doc_id: r.text for r in found.collect()} == {i: text.split("\n")[-1] for i, _, text, *_ in rows}


def test_reads_its_own_output(spark):
    rows = [(i, "a", f"Menu\nText {i} of {i * 7} and {i * 11}", None, None, None) for i in range(20)]
    once = remove_site_boilerplate(spark.createDataFrame(rows, SCHEMA))
    twice = remove_site_boilerplate(once)
    assert twice.columns == once.columns
    assert {(r.text.split()[0], r.lines_before, r.lines_removed) for r in twice.collect()} == {("Text", 1, 0)}


def test_main_path_runs_no_python(spark):
    plan = remove_site_boilerplate(spark.createDataFrame([(1, "a", "b", "c", 1, 1)], SCHEMA).filter("site = 1"))
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in text and "Pandas" not in text and "ArrowEval" not in text


def test_empty_table(spark):
    assert remove_site_boilerplate(spark.createDataFrame([], SCHEMA)).count() == 0
