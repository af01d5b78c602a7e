"""Batch jobs over the scoring-request log.

Every function takes ``(spark, data_dir)`` where ``data_dir`` holds the
``requests`` table (and ``models``/``model_terms`` where scoring is
involved).  All work on one row per request_id, its earliest delivery.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from polarity.functions import request_body
from polarity.functions.times import utc_day
from polarity.operators import explain
from polarity.operators.joins import sized_lookup
from polarity.operators.request_scoring import (KEY, RESULT_COLUMNS, score_requests, unknown_share,
                                                vocabulary_coverage)
from polarity.session import cut_lineage, own_table
from polarity.sources import models as model_source
from polarity.sources import requests as request_source
from polarity.sources import versioned

LATE_AFTER = "INTERVAL 30 MINUTES"
UNKNOWN_WORDS = 100
# Relative standard deviation of the distinct-count sketch: a 2% error
# bound is four standard deviations.
DISTINCT_RSD = 0.005
# Rank accuracy of the quantile sketch (relative rank error 1/accuracy).
QUANTILE_ACCURACY = 10_000


def first_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return request_source.first_deliveries(request_source.requests(spark, data_dir))


def parsed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return cut_lineage(request_source.with_parsed_body(first_requests(spark, data_dir)))


def dedupe_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    first = first_requests(spark, data_dir)
    return first.select("request_id", "client_id", "sent_at", "body",
                        F.col("received_at").alias("first_received_at"), "last_received_at",
                        "deliveries")


def quarantine_bad_requests(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Requests whose body cannot be scored, with the reason and the raw body.

    The quarantine is its own table at ``table_path``; each run appends only
    request_ids not quarantined before.  By default each data folder has one such
    table for as long as the session lasts.
    """
    parsed = parsed_requests(spark, data_dir)
    bad = (parsed.where(F.col("reason").isNotNull())
           .select("request_id", "client_id", "received_at", "reason", "body"))
    return versioned.append_new(bad, table_path or own_table(spark, data_dir, "quarantine"), "request_id")


def request_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per defect metric with its count."""
    raw = request_source.requests(spark, data_dir)
    parsed = parsed_requests(spark, data_dir)
    rows = raw.agg(F.count(F.lit(1))).scalar()
    delay_late = F.col("received_at") > F.col("sent_at") + F.expr(LATE_AFTER)
    per_req = parsed.agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("reason").isNotNull()).alias("invalid_body"),
        F.count_if(F.col("reason").isNull() & request_body.is_blank(F.col("text"))).alias("blank_text"),
        F.count_if(F.col("sent_at").isNull()).alias("null_sent_at"),
        F.count_if(delay_late).alias("late"),
        F.count_if(F.col("sent_at") > F.col("received_at")).alias("clock_ahead"))
    per_req = per_req.withColumn("rows", F.lit(rows)).withColumn("repeat_rows", F.col("rows") - F.col("requests"))
    metrics = ["rows", "requests", "repeat_rows", "invalid_body", "blank_text", "null_sent_at", "late",
               "clock_ahead"]
    return per_req.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("long").alias("value")) for m in metrics])).alias("r")
    ).select("r.*")


def request_model_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    first = first_requests(spark, data_dir).select(KEY, "received_at")
    return model_source.with_serving_models(first, model_source.models(spark, data_dir)).select(
        KEY, "received_at", *[column for kind in model_source.KINDS for column in (
            F.col(f"_{kind}.model_id").alias(f"{kind}_model_id"),
            F.col(f"_{kind}.version").cast("int").alias(f"{kind}_version"))])


def request_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    first = first_requests(spark, data_dir).where(F.col("sent_at").isNotNull())
    delay = (F.unix_micros("received_at") - F.unix_micros("sent_at")) / F.lit(1000.0)
    q = F.percentile_approx(delay, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (first.groupBy("client_id")
            .agg(F.count(F.lit(1)).alias("requests"), q.alias("q"))
            .select("client_id", "requests", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def daily_active_clients_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = request_source.requests(spark, data_dir)
    return (raw.groupBy(utc_day(F.col("received_at")).alias("day"))
            .agg(F.approx_count_distinct("client_id", DISTINCT_RSD).alias("clients")))


def scored_request_log(spark: SparkSession, data_dir: str, top_words: int = 0) -> DataFrame:
    models_df = cut_lineage(model_source.models(spark, data_dir))
    terms_df = cut_lineage(model_source.model_terms(spark, data_dir))
    n_classes = model_source.n_classes(models_df)
    return score_requests(parsed_requests(spark, data_dir), models_df, terms_df, n_classes, top_words=top_words)


def score_request_log(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Every stored request scored with the pair serving at its receipt.

    The results are upserted into the table at ``table_path``: rows of the same
    request_ids from earlier runs are replaced, others kept.  By default each
    data folder has one such table for as long as the session lasts.
    """
    results = scored_request_log(spark, data_dir).select(*RESULT_COLUMNS)
    table_path = table_path or own_table(spark, data_dir, "request-results")
    return versioned.upsert(results, table_path, "request_id").select(*RESULT_COLUMNS)


def explain_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    top = scored_request_log(spark, data_dir, explain.TOP_WORDS).withColumnRenamed("tfidf_model_id", "model_id")
    rel = explain.relative_influence_of_lists(top, key=KEY)
    return rel.select(KEY, "model_id", "rank", "word", "class", "score", "pct")


def client_prediction_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    results = scored_request_log(spark, data_dir).where(F.col("status") == "ok")
    counts = results.groupBy("client_id", "tfidf_pred").agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy("client_id"))
    return counts.select("client_id", "tfidf_pred", "count", (F.col("count") / total).alias("share"))


def oov_rate_by_client_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client and UTC day of receipt, the share of tokens the serving TF-IDF model does not know."""
    coverage = vocabulary_coverage(parsed_requests(spark, data_dir), cut_lineage(model_source.models(spark, data_dir)),
                                   model_source.model_terms(spark, data_dir))
    return unknown_share(coverage.withColumn("day", utc_day(F.col("received_at"))), "client_id", "day")


def unknown_word_report(spark: SparkSession, data_dir: str, k: int = UNKNOWN_WORDS) -> DataFrame:
    """The k most frequent request stems the latest TF-IDF model does not know."""
    from polarity.operators import cleaning

    parsed = parsed_requests(spark, data_dir).where(F.col("reason").isNull()).select(KEY, "text")
    clean = cleaning.clean_text(parsed, key=KEY)
    latest = model_source.latest_models(model_source.models(spark, data_dir)).where(F.col("kind") == "tfidf")
    known = sized_lookup(cut_lineage(
        model_source.model_terms(spark, data_dir).join(F.broadcast(latest.select("model_id")), "model_id")
        .select(F.col("term").alias("stem"))))
    per_req = (clean.select(KEY, F.explode("tokens").alias("stem"))
               .groupBy(KEY, "stem").agg(F.count(F.lit(1)).alias("n")))
    unknown = per_req.join(known, "stem", "left_anti")
    totals = unknown.groupBy("stem").agg(F.sum("n").alias("occurrences"), F.count(F.lit(1)).alias("requests"))
    # A per-task top-k heap keeps the result bounded; only k rows are numbered.
    top = totals.orderBy(F.col("occurrences").desc(), F.col("stem")).limit(k)
    w = Window.partitionBy(F.lit(0)).orderBy(F.col("occurrences").desc(), F.col("stem"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "stem",
                      F.col("occurrences").cast("long"), F.col("requests").cast("long"))


# --- the same results in SQL (DuckDB) --------------------------------------------------
# Views: requests, models.  Used by the tests to check the DataFrame jobs above.

FIRST_DELIVERIES_SQL = """
SELECT request_id, arg_min_null(client_id, received_at) AS client_id,
       arg_min_null(sent_at, received_at) AS sent_at, arg_min_null(body, received_at) AS body,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at, count(*) AS deliveries
FROM requests GROUP BY request_id
"""

SERVING_MODELS_SQL = """
WITH r AS (SELECT request_id, min(received_at) AS received_at FROM requests GROUP BY request_id),
     c AS (SELECT r.request_id, m.kind, m.model_id, m.version,
                  row_number() OVER (PARTITION BY r.request_id, m.kind
                                     ORDER BY m.published_at DESC, m.version DESC) AS rk
           FROM r JOIN models m ON m.published_at <= r.received_at)
SELECT r.request_id, r.received_at, t.model_id AS tfidf_model_id, t.version AS tfidf_version,
       n.model_id AS ngram_model_id, n.version AS ngram_version
FROM r
LEFT JOIN c t ON t.request_id = r.request_id AND t.kind = 'tfidf' AND t.rk = 1
LEFT JOIN c n ON n.request_id = r.request_id AND n.kind = 'ngram' AND n.rk = 1
"""
