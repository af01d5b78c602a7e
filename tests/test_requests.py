"""Request bodies, de-duplication, model assignment and streamed scoring."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest
from polarity.plans import requests as request_plans
from polarity.sources import models as model_source
from polarity.sources import requests as request_source

# Made-up request bodies covering each validation outcome.
BODIES = [
    ('{"text": "great film"}', None, "great film"),
    ('  {"text": " x ", "lang": "en"} ', None, " x "),
    ('{"text": "caf\\u00e9"}', None, "café"),
    ('{"text": ""}', None, ""),
    ("", "not_json", None),
    ("not json", "not_json", None),
    ('{"text": "cut', "not_json", None),
    ('{"text": "a",}', "not_json", None),
    ("{'text': 'a'}", "not_json", None),
    ('{"text": NaN}', "not_json", None),
    ('{"text": "a"} trailing', "not_json", None),
    ("null", "not_object", None),
    ("[1, 2]", "not_object", None),
    ('"text"', "not_object", None),
    ("{}", "no_text", None),
    ('{"txt": "hello"}', "no_text", None),
    ('{"text": null}', "text_not_string", None),
    ('{"text": 42}', "text_not_string", None),
    ('{"text": ["a", "b"]}', "text_not_string", None),
    ('{"text": {"a": 1}}', "text_not_string", None),
]


def ts(s):
    return dt.datetime.fromisoformat(s)


def test_first_delivery_wins(spark):
    rows = [(1, 7, ts("2026-03-01 10:00:00"), ts("2026-03-01 10:00:05"), '{"text": "a"}'),
            (1, 7, ts("2026-03-01 10:00:00"), ts("2026-03-01 10:00:01"), '{"text": "a"}'),
            (1, 7, ts("2026-03-01 10:00:00"), ts("2026-03-01 10:00:01"), '{"text": "a"}'),
            (2, 8, None, ts("2026-03-01 11:00:00"), "null")]
    df = spark.createDataFrame(rows, request_source.REQUEST_SCHEMA)
    got = {r.request_id: r for r in request_source.first_deliveries(df).collect()}
    assert got[1].received_at == ts("2026-03-01 10:00:01")
    assert got[1].last_received_at == ts("2026-03-01 10:00:05")
    assert got[1].deliveries == 3 and got[2].deliveries == 1


def test_serving_models_as_of(spark):
    models = spark.createDataFrame(
        [(11, "tfidf", 1, ts("2026-03-02 00:00:00")), (12, "tfidf", 2, ts("2026-03-05 00:00:00")),
         (21, "ngram", 1, ts("2026-03-05 00:00:00"))],
        "model_id long, kind string, version int, published_at timestamp")
    reqs = spark.createDataFrame(
        [(1, ts("2026-03-01 00:00:00")), (2, ts("2026-03-05 00:00:00")), (3, ts("2026-03-04 23:59:59"))],
        "request_id long, received_at timestamp")
    got = {(r.request_id, r.kind): r.model_id for r in model_source.serving_models(reqs, models).collect()}
    assert got == {(2, "tfidf"): 12, (2, "ngram"): 21, (3, "tfidf"): 11}


def test_quality_report_counts(spark, sf001):
    rows = {r.metric: r.value for r in request_plans.request_quality_report(spark, sf001).collect()}
    assert rows["rows"] - rows["requests"] == rows["repeat_rows"]
    assert rows["invalid_body"] == request_plans.quarantine_bad_requests(spark, sf001).count()


def _split_requests(spark, data_dir, dest, parts):
    """Copy the request log into ``parts`` files, in receipt order, plus the model tables."""
    os.makedirs(dest, exist_ok=True)
    for name in ("models", "model_terms"):
        shutil.copy(os.path.join(data_dir, f"{name}.parquet"), os.path.join(dest, f"{name}.parquet"))
    reqs = spark.read.parquet(os.path.join(data_dir, "requests.parquet")).orderBy("received_at", "request_id")
    rows = reqs.collect()
    size = len(rows) // parts + 1
    paths = []
    for i in range(parts):
        chunk = rows[i * size:(i + 1) * size]
        path = os.path.join(dest, f"part{i}")
        spark.createDataFrame(chunk, reqs.schema).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def test_quarantine_appends_without_duplicates(spark, sf001, scratch):
    path = os.path.join(scratch, "quarantine")
    first = request_plans.quarantine_bad_requests(spark, sf001, path).count()
    again = request_plans.quarantine_bad_requests(spark, sf001, path)
    assert again.count() == first
    assert again.select("request_id").distinct().count() == first


def test_request_log_upsert_replaces_rows(spark, data_root, scratch):
    data = os.path.join(data_root, "sf0.001")
    path = os.path.join(scratch, "results")
    a = request_plans.score_request_log(spark, data, path)
    b = request_plans.score_request_log(spark, data, path)
    assert b.count() == a.count() == b.select("request_id").distinct().count()
