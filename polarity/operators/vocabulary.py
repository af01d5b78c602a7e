"""Vocabularies fitted on a corpus of stem lists.

A term is kept when its total number of occurrences (not documents) reaches
``min_freq``; the threshold is inclusive.  Indices follow first appearance:
smallest doc_id, then smallest position in the document.  For grams, all
grams of the first size in the tuple come before any of the next.

Counting is two aggregations: per (doc_id, term), which combines map-side
inside each task because a document's tokens never leave their task, then per
term.  The numbering uses ``ordering.consecutive_index`` so no single task
sorts the whole vocabulary.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polarity.operators import cleaning
from polarity.operators.ordering import consecutive_index

DEFAULT_MIN_FREQ = 3


def _term_stats(occurrences: DataFrame, key: str = "doc_id", extra: tuple[str, ...] = ()) -> DataFrame:
    """(term, term_count, doc_freq, first_doc, first_pos) from (key, pos, term).

    ``extra`` columns are functions of the term (such as the gram size) and
    are carried through both aggregations.
    """
    per_doc = occurrences.groupBy(key, "term", *extra).agg(
        F.count(F.lit(1)).alias("cnt"), F.min("pos").alias("first_pos"))
    # A document has a term once here, so both minima are of the same row.  Plain
    # numbers, unlike structs, are aggregated without sorting.
    return (per_doc.groupBy("term", *extra)
            .agg(F.sum("cnt").alias("term_count"),
                 F.count(F.lit(1)).alias("doc_freq"),
                 F.min(key).alias("first_doc"),
                 F.min_by("first_pos", key).alias("first_pos")))


def term_occurrences(clean: DataFrame, key: str = "doc_id") -> DataFrame:
    return clean.select(key, F.posexplode("tokens").alias("pos", "term"))


def term_statistics(clean: DataFrame, key: str = "doc_id") -> DataFrame:
    """(term, term_count, doc_freq, first_doc, first_pos) of every stem, frequent or not.

    With ``merge_statistics``, a growing corpus is counted once: statistics of new
    documents are added to the stored ones.
    """
    return _term_stats(term_occurrences(clean, key), key)


def merge_statistics(*parts: DataFrame) -> DataFrame:
    """Statistics of several sets of different documents as if they had been counted together."""
    return (functools.reduce(DataFrame.unionByName, parts).groupBy("term")
            .agg(F.sum("term_count").alias("term_count"), F.sum("doc_freq").alias("doc_freq"),
                 F.min(F.struct("first_doc", "first_pos")).alias("first"))
            .select("term", "term_count", "doc_freq", "first.*"))


def term_vocabulary(clean: DataFrame, min_freq: int = DEFAULT_MIN_FREQ, key: str = "doc_id") -> DataFrame:
    """(term, idx, term_count, doc_freq): stems seen at least ``min_freq`` times."""
    return vocabulary_of(term_statistics(clean, key), min_freq)


def vocabulary_of(statistics: DataFrame, min_freq: int = DEFAULT_MIN_FREQ) -> DataFrame:
    """``term_vocabulary`` from term statistics."""
    stats = statistics.where(F.col("term_count") >= min_freq)
    indexed = consecutive_index(stats, "first_doc", [F.col("first_doc"), F.col("first_pos")])
    return indexed.select("term", F.col("idx").cast("int"), "term_count", "doc_freq")


def document_count(docs: DataFrame):
    """The number of documents as a lazy scalar column."""
    return docs.agg(F.count(F.lit(1))).scalar()


def with_idf(vocab: DataFrame, n_docs) -> DataFrame:
    """Add ``idf = ln(N / (doc_freq + 1))``; zero at doc_freq = N - 1, negative at N."""
    return vocab.withColumn("idf", F.log(F.lit(n_docs).cast("double") / (F.col("doc_freq") + 1)))


def tfidf_vocabulary(clean: DataFrame, min_freq: int = DEFAULT_MIN_FREQ, key: str = "doc_id") -> DataFrame:
    """(term, idx, term_count, doc_freq, idf) fitted on every document of ``clean``."""
    return with_idf(term_vocabulary(clean, min_freq, key), document_count(clean))


def ngram_vocabulary(clean: DataFrame, sizes: Sequence[int] = (1, 2), min_freq: int = DEFAULT_MIN_FREQ,
                     key: str = "doc_id") -> DataFrame:
    """(term, n, idx, term_count): grams seen at least ``min_freq`` times.

    Numbered by size in tuple order, then by first appearance.
    """
    sizes = cleaning.validate_sizes(sizes)
    grams = cleaning.ngrams(clean, sizes, key).withColumnRenamed("gram", "term")
    size_order = F.array_position(F.array(*[F.lit(n) for n in sizes]), F.col("n"))
    stats = (_term_stats(grams, key, extra=("n",))
             .where(F.col("term_count") >= min_freq)
             .withColumn("size_order", size_order.cast("int")))
    indexed = consecutive_index(stats, "first_doc", [F.col("first_doc"), F.col("first_pos")],
                                leading="size_order")
    return indexed.select("term", F.col("n").cast("int").alias("n"), F.col("idx").cast("int"), "term_count")
