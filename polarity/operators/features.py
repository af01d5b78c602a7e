"""Sparse document features in long form: one row per (document, term).

A document-term matrix is never materialised densely.  Every transform takes
a frozen vocabulary, ignores terms outside it, and divides each document's
row by its Euclidean norm (a zero row stays zero).  Documents without a known
term have no rows here; scoring joins from the documents so they still get a
prediction from the bias.

Per-document counts come from one ``groupBy(doc, term)`` whose partial
aggregation runs inside the task that holds the document; the vocabulary side
is broadcast when its measured size allows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from polarity.operators import cleaning


def term_counts(clean: DataFrame, key: str = "doc_id") -> DataFrame:
    """(key, term, count, length): occurrences of each stem and the document length.

    ``length`` counts every clean token, known to a vocabulary or not.
    """
    return (clean.select(key, F.size("tokens").alias("length"), F.explode("tokens").alias("term"))
            .groupBy(key, "term")
            .agg(F.count(F.lit(1)).alias("count"), F.max("length").alias("length")))


def gram_counts(clean: DataFrame, sizes: Sequence[int] = (1, 2), key: str = "doc_id") -> DataFrame:
    """(key, term, count): occurrences of each gram of the given sizes."""
    grams = cleaning.ngram_lists(clean, sizes, key)
    return (grams.select(key, F.explode("grams").alias("term"))
            .groupBy(key, "term").agg(F.count(F.lit(1)).alias("count")))


def l2_rows(df: DataFrame, raw: str, out: str = "value", key: str = "doc_id",
            norm_col: str | None = None) -> DataFrame:
    """Divide ``raw`` by the Euclidean norm of its document's row.

    A zero norm divides by 1, so an all-zero row stays all zero.
    """
    # Summing in term order makes the norm independent of partitioning.
    rows = Window.partitionBy(key).orderBy("term").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    norm = F.sqrt(F.sum(F.col(raw) * F.col(raw)).over(rows))
    out_df = df.withColumn("_norm", norm)
    out_df = out_df.withColumn(out, F.col(raw) / F.when(F.col("_norm") == 0, F.lit(1.0))
                               .otherwise(F.col("_norm")))
    if norm_col:
        return out_df.withColumnRenamed("_norm", norm_col)
    return out_df.drop("_norm")


def tfidf_features(clean: DataFrame, vocab: DataFrame, key: str = "doc_id") -> DataFrame:
    """(key, term, tfidf, value): ``count / max(length, 1) · idf`` and its L2-normalised value.

    ``vocab`` holds (term, idf).
    """
    counts = term_counts(clean, key)
    joined = counts.join(vocab.select("term", "idf"), "term")
    raw = joined.select(key, "term",
                        (F.col("count") / F.greatest(F.col("length"), F.lit(1)) * F.col("idf")).alias("tfidf"))
    return l2_rows(raw, "tfidf", "value", key)


def ngram_count_features(clean: DataFrame, vocab: DataFrame, sizes: Sequence[int] = (1, 2),
                         key: str = "doc_id") -> DataFrame:
    """(key, term, count, value): raw gram counts and their L2-normalised value."""
    counts = gram_counts(clean, sizes, key).join(vocab.select("term"), "term")
    counts = counts.select(key, "term", F.col("count").cast("long").alias("count"))
    return l2_rows(counts.withColumn("_raw", F.col("count").cast("double")), "_raw", "value", key).drop("_raw")


def ngram_binary_features(clean: DataFrame, vocab: DataFrame, sizes: Sequence[int] = (1, 2),
                          key: str = "doc_id") -> DataFrame:
    """(key, term, value): presence 1 per known gram, L2-normalised (1 / sqrt(k))."""
    present = gram_counts(clean, sizes, key).join(vocab.select("term"), "term").select(key, "term")
    return l2_rows(present.withColumn("_one", F.lit(1.0)), "_one", "value", key).drop("_one")


def document_norms(docs: DataFrame, tfidf: DataFrame, key: str = "doc_id") -> DataFrame:
    """(key, norm, norm_after) for every document, including those without terms.

    ``norm`` is the Euclidean norm of the raw TF-IDF row; ``norm_after`` the
    norm once divided (by 1 when the norm is 0), so 1 or 0.
    """
    scaled = l2_rows(tfidf.select(key, "term", "tfidf"), "tfidf", "value", key, norm_col="norm")
    per_doc = scaled.groupBy(key).agg(
        F.max("norm").alias("norm"),
        F.sqrt(F.sum(F.col("value") * F.col("value"))).alias("norm_after"))
    return (docs.select(key).join(per_doc, key, "left")
            .select(key, F.coalesce("norm", F.lit(0.0)).alias("norm"),
                    F.coalesce("norm_after", F.lit(0.0)).alias("norm_after")))


def feature_stats(feature_set: str, n_rows, vocab: DataFrame, features: DataFrame) -> DataFrame:
    """One row: rows, columns, nonzero cells and density (percent, 2 decimals)."""
    columns = vocab.agg(F.count(F.lit(1))).scalar()
    nonzeros = features.agg(F.count_if(F.col("value") != 0)).scalar()
    rows = F.lit(n_rows).cast("long")
    cols = F.lit(columns).cast("long")
    density = F.when((rows == 0) | (cols == 0), F.lit(None).cast("double")).otherwise(
        F.round(F.lit(100.0) * F.lit(nonzeros) / (rows.cast("double") * cols), 2))
    return vocab.sparkSession.range(1).select(
        F.lit(feature_set).alias("feature_set"), rows.alias("rows"), cols.alias("columns"),
        F.lit(nonzeros).cast("long").alias("nonzeros"), density.alias("density"))
