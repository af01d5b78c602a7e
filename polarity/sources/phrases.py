"""The labelled phrase corpus: loading, de-duplication and selection.

The stored ``phrases`` table may hold a row more than once (a copy of the same
phrase_id, identical in every column).  Every job starts from one row per
phrase_id; its ``doc_id`` is the phrase_id, which also gives file order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polarity.functions import labels
from polarity.operators.ordering import first_n_by
from polarity.sources.tables import read_table

DEFAULT_N_SAMPLES = 30_000


def raw_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "phrases")


def distinct_phrases(raw: DataFrame) -> DataFrame:
    """One row per phrase_id.

    Rows sharing a phrase_id are identical copies, so a hash ``distinct`` over
    the projected columns removes them; its partial aggregation drops copies
    inside each task before the shuffle.  Project first: only the columns a
    job needs travel through the shuffle.
    """
    return raw.distinct()


def documents(raw: DataFrame) -> DataFrame:
    """(doc_id, text): every distinct phrase, a null phrase read as empty text."""
    return raw.select(F.col("phrase_id").alias("doc_id"),
                      F.coalesce(F.col("phrase"), F.lit("")).alias("text")).distinct()


def content_tokens(raw: DataFrame) -> DataFrame:
    """(doc_id, tokens) of every distinct phrase, before stemming.

    Cleaning is narrow, so it runs before de-duplication: the shuffle that
    drops repeated rows then moves short token arrays instead of raw text.
    """
    from polarity.functions import text

    return raw.select(F.col("phrase_id").alias("doc_id"),
                      text.content_words(F.col("phrase")).alias("tokens")).distinct()


def corpus(raw: DataFrame) -> DataFrame:
    """The clean corpus table: one row per phrase with rating and label.

    Columns: doc_id, sentence_id, text (null becomes empty, otherwise
    unchanged), rating, label (null for a null rating) and label_name.
    """
    rating = F.col("sentiment")
    label = labels.collapse(rating)
    return distinct_phrases(raw).select(
        F.col("phrase_id").alias("doc_id"),
        "sentence_id",
        F.coalesce(F.col("phrase"), F.lit("")).alias("text"),
        rating.alias("rating"),
        label.alias("label"),
        labels.label_name(label).alias("label_name"))


def labelled(raw: DataFrame) -> DataFrame:
    """(doc_id, rating, label, label_name) for phrases with a rating."""
    rows = distinct_phrases(raw.select("phrase_id", "sentiment")).where(F.col("sentiment").isNotNull())
    label = labels.collapse(F.col("sentiment"))
    return rows.select(F.col("phrase_id").alias("doc_id"), F.col("sentiment").alias("rating"),
                       label.alias("label"), labels.label_name(label).alias("label_name"))


def labelled_documents(raw: DataFrame) -> DataFrame:
    """(doc_id, text, label) for phrases with a rating."""
    rows = distinct_phrases(raw).where(F.col("sentiment").isNotNull())
    return rows.select(F.col("phrase_id").alias("doc_id"),
                       F.coalesce(F.col("phrase"), F.lit("")).alias("text"),
                       labels.collapse(F.col("sentiment")).alias("label"))


def head_rows(raw: DataFrame, n_samples: int | None = DEFAULT_N_SAMPLES) -> DataFrame:
    """The first ``n_samples`` distinct phrases in file order (phrase_id order); all of them for ``None``.

    Not a random sample: training takes the leading rows of the file.  Nulls
    are kept as they are.
    """
    rows = distinct_phrases(raw.select("phrase_id", "phrase", "sentiment"))
    rows = rows.select(F.col("phrase_id").alias("doc_id"), F.col("phrase").alias("text"),
                       F.col("sentiment").alias("rating"))
    if n_samples is None:
        return rows
    return first_n_by(rows, "doc_id", n_samples, keys=raw.select(F.col("phrase_id").alias("doc_id")).distinct())


def ingest_report(raw: DataFrame) -> DataFrame:
    """Counts of what ingestion fixed: repeated rows, null texts and ratings.

    One row per metric: repeated_rows, null_text, null_rating and
    rating_out_of_range (over distinct phrases).
    """
    per_id = raw.groupBy("phrase_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max(F.col("phrase").isNull().cast("int")).cast("boolean").alias("null_text"),
        F.max("sentiment").alias("rating"))
    totals = per_id.agg(
        F.sum(F.col("copies") - 1).alias("repeated_rows"),
        F.count_if(F.col("null_text")).alias("null_text"),
        F.count_if(F.col("rating").isNull()).alias("null_rating"),
        F.count_if(~F.col("rating").between(0, 4)).alias("rating_out_of_range"))
    return totals.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.coalesce(F.col(m), F.lit(0)).cast("long").alias("value"))
        for m in ["repeated_rows", "null_text", "null_rating", "rating_out_of_range"]])).alias("r")
    ).select("r.*")
