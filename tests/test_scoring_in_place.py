"""Scoring and explaining documents where they are, compared with joins to the model terms."""

from pyspark.sql import functions as F

from polarity.functions import text
from polarity.operators import explain, scoring
from polarity.plans import client_reports, published, requests


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_normalised_like_the_long_pattern(spark):
    codes = spark.range(1, 0x3100).where("id > 0").select(
        F.concat(F.lit("a"), F.expr("decode(unhex(lpad(hex(id), 4, '0')), 'UTF-16BE')"), F.lit("b\U0001F600 c")).alias("x"))
    expected = F.regexp_replace(F.lower("x"), text.DELETE_PATTERN, "")
    assert codes.where(text.normalize(F.col("x")) != expected).count() == 0
    assert "\\x{2028}" not in text.DELETE_ASCII


def test_influence_same_from_lists(spark):
    top = spark.createDataFrame([(1, 1, 1, "a", [0.5, -1.0]), (1, 1, 2, "b", [0.25, 0.0]), (2, 1, 1, "c", [0.0, 0.0])],
                                "doc_id long, model_id long, rank int, word string, scores array<double>")
    lists = explain.relative_influence_of_lists(explain.word_scores_array(top))
    assert sorted(lists.collect()) == sorted(explain.relative_influence(top).collect())


def test_requests_are_explained_without_moving_them(spark, sf001):
    plan = plan_of(requests.explain_requests(spark, sf001))
    assert "Exchange" not in plan and "Window" not in plan


def test_scores_of_a_model_without_terms_are_its_bias(spark):
    docs = spark.createDataFrame([(1, 1, ["a"])], "doc_id long, model_id long, tokens array<string>")
    models = spark.createDataFrame([(1, "tfidf", None, None, [0.25, 0.5])],
                                   "model_id long, kind string, ngram_sizes array<int>, binary boolean, bias array<double>")
    terms = spark.createDataFrame([], "model_id long, term string, idx int, idf double, weights array<double>")
    assert scoring.with_scores(docs, models, terms, {"z": "model_id"}).first().z == [0.25, 0.5]


def test_client_mix_moves_only_counts(spark, sf001):
    plan = plan_of(requests.client_prediction_mix(spark, sf001))
    assert "Join" not in plan and "SortAggregate" not in plan


def test_client_drivers_join_no_words(spark, sf001):
    assert "Join" not in plan_of(client_reports.client_sentiment_drivers(spark, sf001))


def test_corpus_is_scored_without_moving_it(spark, sf001):
    assert "Exchange" not in plan_of(published.score_documents(spark, sf001))
