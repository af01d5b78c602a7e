"""Scoring any table of texts, and the registry that promoted models are served from."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from conftest import write_phrases
from pyspark.sql import functions as F

from polarity.plans import corpus, serving
from polarity.sources import models as model_source


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    """Made-up phrases whose words tell their class, reviews, and a published pair that always answers 1."""
    words = ["dreadful boring", "chair table", "wonderful moving"]
    folder = write_phrases(spark, str(tmp_path_factory.mktemp("serving")),
                           [(i, i, f"{words[i % 3]} film {i % 7}", i % 3 * 2) for i in range(1, 121)])
    reviews = [(1, "web", "Wonderful, moving"), (1, "web", "Wonderful, moving"), (2, None, None), (3, "app", "dreadful")]
    spark.createDataFrame(reviews, "review_id long, source string, text string").write.parquet(
        os.path.join(folder, "reviews.parquet"))
    at = dt.datetime(2026, 3, 1)
    spark.createDataFrame(
        [(i, kind, 3, at, 3, [0.0, 1.0, 0.0], 1, sizes, binary, 1, 0.1, 0.1, 1, 1)
         for i, kind, sizes, binary in ((7, "tfidf", None, None), (8, "ngram", [1], False))],
        "model_id long, kind string, version int, published_at timestamp, n_classes int, bias array<double>, min_freq int, "
        "ngram_sizes array<int>, binary boolean, epochs int, lr double, l2 double, batch_size int, n_train long").write.parquet(
        os.path.join(folder, "models.parquet"))
    spark.createDataFrame([(7, "wonder", 0, 1.0, [0.0, 0.0, 0.5]), (8, "wonder", 0, None, [0.0, 0.0, 0.5])],
                          "model_id long, term string, idx int, idf double, weights array<double>").write.parquet(
        os.path.join(folder, "model_terms.parquet"))
    return folder


def test_every_row_of_a_table_is_scored(spark, data, scratch):
    rows = serving.score_reviews(spark, data).orderBy("review_id").collect()
    assert [(r.review_id, r.source, r.text, r.tfidf_pred, len(r.word_scores)) for r in rows] == [
        (1, "web", "Wonderful, moving", 1, 1), (1, "web", "Wonderful, moving", 1, 1), (2, None, None, 1, 0), (3, "app", "dreadful", 1, 0)]
    assert rows[0].tfidf_proba == rows[1].tfidf_proba != rows[2].tfidf_proba
    with pytest.raises(FileNotFoundError):
        serving.score_reviews(spark, data, os.path.join(scratch, "nothing"))
    pair = [spark.read.parquet(os.path.join(data, f"{name}.parquet")) for name in ("models", "model_terms")]
    table = spark.createDataFrame([("x",)], "note string")
    with pytest.raises(ValueError, match="no text column 'text'"):
        serving.score_table(table, "text", *pair)
    with pytest.raises(ValueError, match="tfidf_pred"):
        serving.score_table(table.withColumn("tfidf_pred", F.lit(1)), "note", *pair)
    with pytest.raises(ValueError, match="ngram"):
        serving.score_table(table, "note", pair[0].where("kind = 'tfidf'"), pair[1])


def test_one_of_two_writers_wins(spark, data, scratch):
    model = spark.read.parquet(os.path.join(data, "models.parquet")).where("kind = 'tfidf'")
    terms = spark.read.parquet(os.path.join(data, "model_terms.parquet"))
    assert model_source.publish_version(spark, model, terms, scratch, 4)
    assert not model_source.publish_version(spark, model.withColumn("n_train", F.lit(9)), terms, scratch, 4)
    served, _ = model_source.load_model_pair(spark, os.path.join(scratch, "tfidf"))
    assert [(r.version, r.n_train) for r in served.collect()] == [(4, 1)]


def test_idf_of_a_growing_corpus(spark, scratch):
    # Made-up phrases that arrive in three parts, one of them empty.
    rows = [(i, i, f"film word{i % 5} part{i % 7} film", 2) for i in range(60)]
    table = os.path.join(scratch, "statistics")
    for number, end in enumerate((25, 25, 60)):
        data = write_phrases(spark, os.path.join(scratch, str(number)), rows[:end] + rows[:2])
        grown = sorted(corpus.grow_idf(spark, data, table).collect())
        assert grown == sorted(corpus.idf(spark, data).collect()) and grown
