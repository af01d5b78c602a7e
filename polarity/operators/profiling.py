"""Corpus profiles used before training: label noise, lengths, stems, grams.

Exact reports are two-level aggregations whose first level combines inside
each task.  Approximate reports use mergeable sketches (HyperLogLog++ for
distinct counts, Greenwald-Khanna summaries for quantiles, a frequent-items
pass for heavy hitters), so no task ever holds a whole group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from polarity.functions import text
from polarity.functions.text import WHITESPACE_CLASS
from polarity.operators import cleaning

# Relative standard deviation of distinct-count sketches: 2% is four sigma.
DISTINCT_RSD = 0.005
QUANTILE_ACCURACY = 10_000
PLACEHOLDERS = ["na", "n/a", "none", "null", "nan"]


def _per_label(ids=(0, 1, 2)):
    return [F.count_if(F.col("label") == c).alias(f"n{c}") for c in ids]


def conflicting_labels(clean: DataFrame, rows: DataFrame) -> DataFrame:
    """(tokens, docs, n0, n1, n2, first_doc_id) for token lists with 2+ labels."""
    labelled = clean.join(rows.select("doc_id", "label"), "doc_id").where(F.size("tokens") > 0)
    groups = labelled.groupBy("tokens").agg(
        F.count(F.lit(1)).alias("docs"), *_per_label(), F.min("doc_id").alias("first_doc_id"),
        F.count_distinct("label").alias("_labels"))
    return groups.where(F.col("_labels") >= 2).select(
        F.array_join("tokens", " ").alias("tokens"), "docs", "n0", "n1", "n2", "first_doc_id")


def sentence_label_spread(corpus: DataFrame) -> DataFrame:
    """(sentence_id, phrases, labelled, n0, n1, n2, first_label) from the clean corpus table."""
    return corpus.groupBy("sentence_id").agg(
        F.count(F.lit(1)).alias("phrases"), F.count("label").alias("labelled"), *_per_label(),
        F.min_by("label", "doc_id").alias("first_label"))


def phrase_quality_report(raw: DataFrame, distinct: DataFrame) -> DataFrame:
    """One row per defect metric.  ``distinct`` has one row per phrase_id."""
    ws = f"[{WHITESPACE_CLASS}]"
    phrase = F.col("phrase")
    trimmed = F.regexp_replace(phrase, f"^{ws}+|{ws}+$", "")
    n_tokens = F.size(text.content_words(F.coalesce(phrase, F.lit(""))))
    rows = raw.agg(F.count(F.lit(1))).scalar()
    agg = distinct.agg(
        F.count(F.lit(1)).alias("phrases"),
        F.count_if(phrase.isNull()).alias("null_phrase"),
        F.count_if(F.lower(trimmed).isin(PLACEHOLDERS)).alias("placeholder_phrase"),
        F.count_if(phrase.rlike(f"^{ws}*$")).alias("blank_phrase"),
        F.count_if(phrase.isNotNull() & (n_tokens == 0)).alias("token_free"),
        F.count_if(phrase.rlike("[\\n\\r]")).alias("multi_line"),
        F.count_if(F.col("sentiment").isNull()).alias("null_sentiment"),
        F.count_if(~F.col("sentiment").between(0, 4)).alias("out_of_range_sentiment"))
    agg = agg.withColumn("rows", F.lit(rows)).withColumn("repeated_rows", F.col("rows") - F.col("phrases"))
    metrics = ["rows", "phrases", "repeated_rows", "null_phrase", "placeholder_phrase", "blank_phrase",
               "token_free", "multi_line", "null_sentiment", "out_of_range_sentiment"]
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("long").alias("value")) for m in metrics])).alias("r")
    ).select("r.*")


def approx_vocabulary_size(clean: DataFrame, sizes=(1, 2)) -> DataFrame:
    """(n, distinct, total): sketched distinct grams and exact occurrences per size."""
    counts = cleaning.ngrams(clean, sizes).groupBy("n").agg(
        F.approx_count_distinct("gram", DISTINCT_RSD).alias("distinct"), F.count(F.lit(1)).alias("total"))
    every_size = clean.sparkSession.createDataFrame([(n,) for n in sizes], "n int")
    return every_size.join(counts, "n", "left").fillna(0, ["distinct", "total"])


def approx_frequent_terms(clean: DataFrame, support: float = 0.001) -> DataFrame:
    """(stem, count) for every stem making up at least ``support`` of all tokens.

    A frequent-items pass (Karp, Schenker and Papadimitriou) finds at most
    1/support candidates with no false negatives; only those candidates are
    then counted, through a broadcast filter, and kept when they reach the
    threshold.
    """
    stems = clean.select(F.explode("tokens").alias("stem"))
    total = stems.count()
    if total == 0:
        return stems.sparkSession.createDataFrame([], "stem string, count long")
    candidates = stems.stat.freqItems(["stem"], support).first()[0]
    spark = stems.sparkSession
    cand = F.broadcast(spark.createDataFrame([(c,) for c in candidates], "stem string"))
    counts = stems.join(cand, "stem").groupBy("stem").agg(F.count(F.lit(1)).alias("count"))
    return counts.where(F.col("count") >= F.lit(support * total))


def phrase_length_quantiles(clean: DataFrame, rows: DataFrame) -> DataFrame:
    """(label, docs, max_len, p50, p90, p99) of cleaned lengths per class."""
    lengths = clean.join(rows.select("doc_id", "label"), "doc_id").select("label", F.size("tokens").alias("len"))
    q = F.percentile_approx("len", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (lengths.groupBy("label")
            .agg(F.count(F.lit(1)).alias("docs"), F.max("len").alias("max_len"), q.alias("q"))
            .select("label", "docs", F.col("max_len").cast("int"), F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p90"), F.col("q")[2].cast("int").alias("p99")))


def stem_groups(content: DataFrame, dictionary: DataFrame) -> DataFrame:
    """(stem, words, occurrences, top_word) from pre-stemming tokens and their stems."""
    per_word = content.select(F.explode("tokens").alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("n"))
    joined = per_word.join(dictionary, "word")
    return joined.groupBy("stem").agg(
        F.count(F.lit(1)).alias("words"), F.sum("n").cast("long").alias("occurrences"),
        F.min_by("word", F.struct((-F.col("n")).alias("neg"), F.col("word"))).alias("top_word"))


def top_bigrams_by_class(clean: DataFrame, rows: DataFrame, k: int = 20) -> DataFrame:
    """(label, rank, gram, occurrences, docs): the k most frequent bigrams per class."""
    labelled = clean.join(rows.select("doc_id", "label"), "doc_id")
    grams = labelled.select("doc_id", "label", F.explode(cleaning.gram_array("tokens", 2)).alias("gram"))
    per_doc = grams.groupBy("label", "doc_id", "gram").agg(F.count(F.lit(1)).alias("n"))
    per_gram = per_doc.groupBy("label", "gram").agg(F.sum("n").cast("long").alias("occurrences"),
                                                    F.count(F.lit(1)).alias("docs"))
    w = Window.partitionBy("label").orderBy(F.col("occurrences").desc(), F.col("gram"))
    return (per_gram.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("label", F.col("rank").cast("int"), "gram", "occurrences", "docs"))


def token_stats_by_label(clean: DataFrame, labels_df: DataFrame) -> DataFrame:
    """(label, docs, tokens, avg_tokens, distinct_stems, token_free); null label is a group."""
    docs = clean.join(labels_df.select("doc_id", "label"), "doc_id")
    per_label = docs.groupBy("label").agg(
        F.count(F.lit(1)).alias("docs"), F.sum(F.size("tokens")).cast("long").alias("tokens"),
        F.count_if(F.size("tokens") == 0).alias("token_free"))
    stems = (docs.select("label", F.explode("tokens").alias("stem")).distinct()
             .groupBy("label").agg(F.count(F.lit(1)).alias("distinct_stems")))
    out = per_label.join(stems, per_label["label"].eqNullSafe(stems["label"]), "left").select(
        per_label["label"], "docs", "tokens", (F.col("tokens") / F.col("docs")).alias("avg_tokens"),
        F.coalesce("distinct_stems", F.lit(0)).cast("long").alias("distinct_stems"), "token_free")
    return out
