"""Word-level explanations of TF-IDF model scores.

A stem's contribution to class c is ``weights[c] · count / max(length, 1) ·
idf``: the un-normalised TF-IDF value times its weight, without the bias, so
contributions do not add up to the logits.  The top words of a document are
the 15 with the largest absolute contribution to any class (ties by word),
found with a per-document ranking window that Spark limits per group before
sorting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from polarity.functions import arrays

TOP_WORDS = 15
MIN_SCALE = 0.001


def word_contributions(feats: DataFrame, key: str = "doc_id") -> DataFrame:
    """(key, model_id, word, scores) from TF-IDF rows of ``model_features``."""
    tf = F.col("count") / F.greatest(F.col("length"), F.lit(1)) * F.col("idf")
    return (feats.where(F.col("kind") == "tfidf")
            .select(key, "model_id", F.col("term").alias("word"),
                    F.transform("weights", lambda w: w * tf).alias("scores")))


def top_words(contrib: DataFrame, key: str = "doc_id", k: int = TOP_WORDS) -> DataFrame:
    """(key, model_id, rank, word, scores): the k words with the largest |score|."""
    w = Window.partitionBy(key, "model_id").orderBy(F.col("_mag").desc(), F.col("word"))
    return (contrib.withColumn("_mag", arrays.abs_max(F.col("scores")))
            .withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select(key, "model_id", F.col("rank").cast("int"), "word", "scores"))


def relative_influence(top: DataFrame, key: str = "doc_id") -> DataFrame:
    """(key, model_id, rank, word, class, score, sign, pct), one row per class.

    pct = 100 · |score| / max(0.001, largest |score| among the document's top
    words), as the result view sizes its bars.
    """
    largest = F.max(arrays.abs_max(F.col("scores"))).over(Window.partitionBy(key, "model_id"))
    return _per_class(top.withColumn("_m", F.greatest(largest, F.lit(MIN_SCALE))), key)


def relative_influence_of_lists(words: DataFrame, key: str = "doc_id") -> DataFrame:
    """``relative_influence`` from (key, model_id, word_scores), without moving any row."""
    largest = F.array_max(F.transform("word_scores", lambda word: arrays.abs_max(word["scores"])))
    ranked = words.select(key, "model_id", F.greatest(largest, F.lit(MIN_SCALE)).alias("_m"),
                          F.posexplode("word_scores").alias("_at", "_word"))
    return _per_class(ranked.select(key, "model_id", "_m", (F.col("_at") + 1).alias("rank"), "_word.*"), key)


def _per_class(top: DataFrame, key: str) -> DataFrame:
    per_class = (top.select(key, "model_id", "rank", "word", "_m", F.posexplode("scores").alias("class", "score")))
    return per_class.select(
        key, "model_id", "rank", "word", F.col("class").cast("int"), "score",
        F.when(F.col("score") >= 0, F.lit("+")).otherwise(F.lit("-")).alias("sign"),
        (F.lit(100.0) * F.abs(F.col("score")) / F.col("_m")).alias("pct"))


def word_scores_array(top: DataFrame, key: str = "doc_id") -> DataFrame:
    """(key, model_id, word_scores): the ranked top words as one array per document."""
    return (top.groupBy(key, "model_id")
            .agg(F.array_sort(F.collect_list(F.struct("rank", "word", "scores"))).alias("_t"))
            .select(key, "model_id",
                    F.transform("_t", lambda x: F.struct(x["word"].alias("word"), x["scores"].alias("scores")))
                    .alias("word_scores")))
