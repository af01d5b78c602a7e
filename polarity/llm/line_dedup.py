"""Remove lines that a site repeats on many of its pages.

Menus, notices and slogans recur across a site while its articles do not.  A
line is boilerplate on a site when the share of the site's pages that contain
it exceeds a ratio and these pages differ otherwise.  The lines of an article
that a site holds in many copies stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from polarity.operators.joins import BROADCAST_ROWS, sized_lookup
from polarity.session import cut_lineage

#: A line on more than this share of its site's pages is boilerplate.
MAX_SHARE = 0.01

#: A line on fewer pages is kept, whatever their share of a small site.
MIN_PAGES = 5

#: Of the different texts with a boilerplate line, more than this share and
#: number are unlike one another.  Texts that have four fifths of their content
#: in common have up to a ninth each to themselves, which can make them differ.
UNLIKE_SHARE, UNLIKE_TEXTS = 0.2, 2

#: Independent samples by which texts are compared, and word triples they are drawn from.
SAMPLES, SAMPLED_TRIPLES = 8, 64


def likeness(lines: Column) -> Column:
    """Hashes of three words in a row, drawn from the text in ``SAMPLES`` independent ways.

    Two texts agree in about as many of them as the share of such triples they
    have in common.
    """
    def bound(value: Column, use) -> Column:
        # As an element of an array, a value is computed once and not again for each use.
        return F.get(F.transform(F.array(value), use), F.lit(0))

    def triples(words: Column) -> Column:
        return F.transform(words, lambda word, i: F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)))

    def some(hashes: Column) -> Column:
        # The smallest hashes, about the same number from texts of any length.
        highest = F.lit(-2.0**63) + F.lit(2.0**64 * SAMPLED_TRIPLES) / F.size(hashes)
        few = F.filter(hashes, lambda x: x < highest)
        return F.when(F.size(hashes) <= SAMPLED_TRIPLES, hashes).otherwise(few)

    def smallest(hashes: Column, seed: int) -> Column:
        return F.array_min(F.transform(hashes, lambda x: F.xxhash64(x, F.lit(seed))))

    words = F.flatten(F.transform(lines, lambda line: F.split(line, " ")))
    return bound(bound(bound(words, triples), some),
                 lambda hashes: F.array(*(smallest(hashes, seed) for seed in range(SAMPLES))))


def remove_site_boilerplate(pages: DataFrame, site_column: str = "source", text_column: str = "text",
                            max_share: float = MAX_SHARE, min_pages: int = MIN_PAGES,
                            count_columns: tuple[str, str] = ("lines_before", "lines_removed")) -> DataFrame:
    """Return every page with its columns, boilerplate lines removed from the text.

    Two columns follow, the page's lines before and how many were removed; they
    replace columns of these names.  Lines are compared without surrounding white space;
    blank lines always stay.  A page counts a line once however often it holds
    it.  Lines that only copies or near copies of one text share are not
    boilerplate.  A null text stays null with zero lines; pages without a site
    share one.  A page made of boilerplate only keeps its row with an empty text.
    """
    site, text = F.col(site_column), F.col(text_column)
    lines = F.split(text, "\n", -1)

    def key(line):
        return F.xxhash64(F.trim(line, F.lit(" \t\r")))

    # Equal texts are one row from here on, so that a large group of copies costs little.
    texts = cut_lineage(
        pages.filter(text.isNotNull())
        .select(site.alias("site"), F.xxhash64(text).alias("content"), likeness(lines).alias("likeness"),
                F.array_distinct(F.transform(lines, key)).alias("lines"))
        .groupBy("site", "content", "likeness", "lines").agg(F.count("*").alias("copies")))
    totals = pages.groupBy(site.alias("of_site")).agg(F.count("*").alias("total"))
    repeated = (texts.select("site", "copies", F.explode("lines").alias("line"))
                .groupBy("site", "line").agg(F.sum("copies").alias("pages"))
                .filter((F.col("pages") >= min_pages) & (F.col("line") != F.xxhash64(F.lit(""))))
                .join(totals, F.col("site").eqNullSafe(F.col("of_site")))
                .filter(F.col("pages") > max_share * F.col("total"))
                .select("of_site", F.col("line").alias("of_line")))
    boilerplate = cut_lineage(_on_unlike_texts(texts, sized_lookup(cut_lineage(repeated))))
    # A site has at most (lines per page / max_share) such lines.
    frequent = boilerplate.groupBy("site").agg(F.collect_list("line").alias("boilerplate"))
    if boilerplate.count() <= BROADCAST_ROWS:
        frequent = F.broadcast(frequent)

    rows = pages.select(F.struct("*").alias("page"))
    joined = rows.join(frequent, F.col(f"page.`{site_column}`").eqNullSafe(F.col("site")), "left")
    page_lines = F.split(F.col(f"page.`{text_column}`"), "\n", -1)
    kept = F.when(F.col("boilerplate").isNull(), page_lines).otherwise(
        F.filter(page_lines, lambda line: ~F.array_contains("boilerplate", key(line))))
    cleaned = joined.select("page", F.coalesce(F.size(page_lines), F.lit(0)).alias("before"), kept.alias("kept"))
    return cleaned.select(
        *[F.array_join("kept", "\n").alias(c) if c == text_column else F.col(f"page.`{c}`").alias(c)
          for c in pages.columns if c not in count_columns],
        F.greatest("before", F.lit(0)).alias(count_columns[0]),
        F.greatest(F.col("before") - F.size("kept"), F.lit(0)).alias(count_columns[1]))


def _on_unlike_texts(texts: DataFrame, repeated: DataFrame) -> DataFrame:
    """Those of the ``repeated`` lines whose texts are not all copies of a few."""
    # Counted by sketches, so a line that most pages have is counted by many tasks.
    different = [F.approx_count_distinct(F.get("likeness", F.lit(i)), 0.1) for i in range(SAMPLES)]
    return (texts.select("site", "likeness", F.explode("lines").alias("line"))
            .join(repeated, F.col("site").eqNullSafe(F.col("of_site")) & (F.col("line") == F.col("of_line")))
            .groupBy("site", "line").agg(F.count("*").alias("texts"), (sum(different) / SAMPLES).alias("unlike"))
            .filter(F.col("unlike") > UNLIKE_TEXTS + UNLIKE_SHARE * F.col("texts"))
            .select("site", "line"))
