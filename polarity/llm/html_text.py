"""Extract the main text of web pages by composite text density.

The density of an element is its number of characters per tag, lowered where
much of the text is links.  The subtree whose child elements have the largest
sum of densities holds the article.  The densities on the path from there up to
the body give a threshold, above which a neighbouring subtree belongs to the
article as well.
"""

from __future__ import annotations

import functools
import html
import itertools
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: Elements whose content is not markup.
RAW = frozenset("script style textarea title noscript iframe template".split())

#: Elements that never belong to an article.
NOT_TEXT = frozenset("""script style textarea title noscript iframe template head nav header footer aside form
button select option svg canvas object menu dialog""".split())

#: Names in class, id or role that mark menus, notices and adverts.
NOT_ARTICLE = re.compile(r"""ads?|advert\w*|banner|breadcrumbs?|complementary|contentinfo|cookies?|consent|footer|header|
login|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|pager|pagination|popup|promo\w*|recommend\w*|related|
search|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget""".replace("\n", ""))

#: Names that mark what readers wrote, whatever it holds.
COMMENTS = frozenset("comment comments disqus replies respond".split())

#: What such a name may be joined to: "site-header" is a header, but "entry-header" and "has-sidebar" aren't menus.
BESIDE_NAME = frozenset("""area bar block bottom box container global left list main primary right secondary section site slot
top unit wrap wrapper""".split())

#: A marked element with more than this share of the page's text is no menu.
MAX_MARKED_SHARE = 0.75

#: Elements that say themselves that they hold the article.
ARTICLE = frozenset(["article", "main"])

#: Elements that stand within a line; all others begin and end a block.
INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i ins kbd label mark q s samp small
span strike strong sub sup time tt u var wbr img""".split())

#: Elements that an opening tag of the same group closes, as their end tags are optional.
CLOSES = {"p": ("p",), "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"),
          "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}

#: Elements that optional end tags are not looked for beyond.
SCOPE = frozenset("html body article main section div ul ol dl table tbody thead blockquote nav aside".split())

#: Blocks that end an open paragraph.
ENDS_PARAGRAPH = frozenset("""address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr
main nav ol p pre section table ul""".split())

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*|[^>]*)>|<[!?][^>]*>", re.DOTALL)
LABEL = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
SPACE = re.compile(r"\s+")


class Element:
    """An element with its direct content and the counts of its whole subtree."""

    __slots__ = ("chars", "content", "density", "link_chars", "link_tags", "marked", "name", "opened", "parent", "scope",
                 "skipped", "sum", "tags")

    def __init__(self, name: str, parent: Element | None, skipped: bool, marked: bool = False):
        self.name, self.parent, self.skipped, self.marked = name, parent, skipped, marked
        # The nearest element that optional end tags stay within, which knows the open elements by name.
        self.scope = self if parent is None or name in SCOPE else parent.scope
        self.opened: dict[str, int] | None = {} if self.scope is self else None
        self.content: list[Element | str] = []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.sum = 0.0


@functools.lru_cache(maxsize=10_000)
def mark_of(names: str) -> str | None:
    """Whether the names of a class, id or role say ``"menu"`` (also notices and adverts), ``"comments"`` or neither."""
    found = None
    for name in names.lower().split():
        words = [word for word in re.split("[_-]+", name) if word and word not in BESIDE_NAME]
        if words and all(word in COMMENTS or NOT_ARTICLE.fullmatch(word) for word in words):
            if not COMMENTS.isdisjoint(words):
                return "comments"
            found = "menu"
    return found


class OpenElements:
    """The path from the root to where the parser is, with the number of open elements of each name."""

    def __init__(self):
        self.root = self.here = Element("#root", None, False)
        self.names: dict[str, int] = {}

    def enter(self, element: Element) -> None:
        for names in (self.names, element.scope.opened):
            names[element.name] = names.get(element.name, 0) + 1
        self.here = element

    def leave(self) -> None:
        for names in (self.names, self.here.scope.opened):
            names[self.here.name] -= 1
        self.here = self.here.parent

    def end(self, name: str) -> None:
        """Close the innermost element called ``name``; without one, the end tag means nothing."""
        if self.names.get(name):
            while self.here.name != name:
                self.leave()
            self.leave()

    def before(self, name: str) -> None:
        """Close the elements that an opening ``name`` ends without an end tag."""
        closed = CLOSES.get(name, ()) + (("p",) if name in ENDS_PARAGRAPH else ())
        while any(self.here.scope.opened.get(other) for other in closed):
            # Cells keep what is in them, unless a cell or row is what ends.
            last = self.here
            while last.name not in closed:
                if last.name in ("td", "th"):
                    return
                last = last.parent
            while self.here is not last:
                self.leave()
            self.leave()


def parse(page: str) -> Element:
    """The element tree of ``page``, however badly its tags are nested."""
    path, at = OpenElements(), 0
    # No tag begins behind the last ">", and looking for one there takes long.
    end_of_tags = page.rfind(">") + 1
    while (token := TOKEN.search(page, at, end_of_tags)) is not None:
        if token.start() > at:
            path.here.content.append(html.unescape(page[at:token.start()]))
        at = token.end()
        if token[2] is None:
            if token[0].startswith("<!--") and not token[0].endswith("-->"):
                at = len(page)
            continue
        name = token[2].lower()
        if token[1]:
            path.end(name)
            continue
        path.before(name)
        marks = {mark_of(label[1] or label[2] or label[3] or "") for label in LABEL.finditer(token[3])} if (
            name not in ("html", "body") and name not in ARTICLE) else ()
        element = Element(name, path.here, name in NOT_TEXT or "comments" in marks, "menu" in marks)
        path.here.content.append(element)
        if name in RAW:
            end = re.compile(rf"</{name}\b[^>]*>", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
        elif name not in VOID and not token[3].rstrip().endswith("/"):
            path.enter(element)
    rest = page[at:].partition("<!--")[0]
    if rest:
        path.here.content.append(html.unescape(rest))
    skip_marked(path.root)
    return path.root


def skip_marked(root: Element) -> None:
    """Skip the elements marked as menus, but for those that hold an article or most of the text."""
    order, stack = [], [root]
    while stack:
        element = stack.pop()
        order.append(element)
        stack += [x for x in element.content if not isinstance(x, str) and not x.skipped]
    if not any(element.marked for element in order):
        return
    size, articles = {}, set()
    for element in reversed(order):
        parts = [x for x in element.content if isinstance(x, str) or not x.skipped]
        size[element] = sum(len(x.strip()) if isinstance(x, str) else size[x] for x in parts)
        if element.name in ARTICLE or any(x in articles for x in parts if not isinstance(x, str)):
            articles.add(element)
    for element in order:
        if element.marked:
            element.skipped = element not in articles and size[element] <= MAX_MARKED_SHARE * size[root]


def measure(root: Element) -> list[Element]:
    """Set the counts, densities and density sums; returns the elements, parents first."""
    order, stack = [], [root]
    while stack:
        element = stack.pop()
        order.append(element)
        stack += [x for x in reversed(element.content) if not isinstance(x, str) and not x.skipped]
    for element in reversed(order):
        for part in element.content:
            if isinstance(part, str):
                element.chars += len(SPACE.sub(" ", part).strip())
            elif not part.skipped:
                element.chars += part.chars
                element.tags += part.tags + 1
                element.link_chars += part.link_chars
                element.link_tags += part.link_tags
        if element.name == "a":
            element.link_chars, element.link_tags = element.chars, element.link_tags + 1
    share = root.link_chars / max(root.chars, 1)
    for element in order:
        chars, links = element.chars, element.link_chars
        if not chars:
            continue
        # The more of the text is links, the larger the base and the lower the density.
        ratio = chars / max(links, 1) * max(element.tags, 1) / max(element.link_tags, 1)
        base = math.log(chars * links / max(chars - links, 1) + share * chars + math.e)
        element.density = chars / max(element.tags, 1) * max(math.log(ratio), 0.0) / max(math.log(base), 1.0)
    for element in order:
        element.sum = sum(x.density for x in element.content if not isinstance(x, str) and not x.skipped)
    return order


def main_element(order: list[Element]) -> Element | None:
    """The subtree that holds the article, menus in it marked as skipped; ``None`` for a page without text."""
    order = [element for element in order if element.chars]
    if not order:
        return None
    best = max(order, key=lambda element: element.sum)
    path = [best]
    while path[-1].parent is not None and path[-1].name != "body":
        path.append(path[-1].parent)
    named = next((element for element in path if element.name in ARTICLE), None)
    if named is not None:
        return named
    # Take in what is as dense as the path, however many wrappers stand between.
    threshold = min(element.density for element in path)
    beside = [[x for x in above.content if isinstance(x, Element) and not x.skipped and x.chars and x is not below]
              for below, above in itertools.pairwise(path)]
    top = max((i for i, near in enumerate(beside, 1) if any(x.density >= threshold for x in near)), default=0)
    for element in itertools.chain(*beside[:top]):
        # Lists of links that come along with a wider subtree are menus.
        if element.density < threshold and 2 * element.link_chars > element.chars:
            element.skipped = True
    return path[top]


def blocks(element: Element) -> list[str]:
    """The text of each block below ``element``, in page order."""
    found, line = [], []

    def end() -> None:
        text = SPACE.sub(" ", "".join(line)).strip()
        if text:
            found.append(text)
        line.clear()

    stack: list = [element]
    while stack:
        part = stack.pop()
        if part is None:
            end()
        elif isinstance(part, str):
            line.append(part)
        elif part.name == "br":
            line.append(" ")
        elif not part.skipped:
            block = part.name not in INLINE
            if block:
                end()
                stack.append(None)
            stack += reversed(part.content)
    end()
    return found


def extract(page: str) -> str:
    """The main text of one page, a line for each block; empty if there is none."""
    element = main_element(measure(parse(page)))
    return "" if element is None else "\n".join(blocks(element))


def main_text(pages: DataFrame, html_column: str = "html", text_column: str = "text") -> DataFrame:
    """Add the main text of every page; a null or empty page has an empty text.

    All other columns stay; a column already named ``text_column`` is replaced.
    """
    kept = [c for c in pages.columns if c not in (html_column, text_column)]
    rows = pages.select(*[F.col(f"`{c}`") for c in kept], F.coalesce(F.col(html_column), F.lit("")).alias(text_column))

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = pa.array([extract(page.as_py()) for page in part.column(len(kept))], pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], texts], names=part.schema.names)

    return rows.mapInArrow(extracted, rows.schema)
