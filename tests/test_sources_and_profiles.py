"""TSV reading, corpus ingestion and the error bounds of approximate reports."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from polarity.plans import corpus, profiles, requests
from polarity.sources.tsv import read_phrases_tsv


def test_tsv_cells(spark, scratch):
    # Made-up cells covering placeholders, quoting, embedded line breaks and empties.
    lines = [
        "PhraseId\tSentenceId\tPhrase\tSentiment\tExtra",
        "1\t1\tNA\t2\tx",
        "2\t1\tNone\t7\tx",
        '3\t1\t"a ""b"" c"\t0\tx',
        '4\t2\t"first line\nsecond\tline"\t4\tx',
        "5\t2\t\t\tx",
        "6\t3\t  spaced  \t-1\tx",
        "7\t3\tnull\t3\tx",
    ]
    path = os.path.join(scratch, "phrases.tsv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    got = {r.doc_id: (r.text, r.rating) for r in read_phrases_tsv(spark, path).collect()}
    assert got == {1: ("NA", 2), 2: ("None", 7), 3: ('a "b" c', 0), 4: ("first line\nsecond\tline", 4),
                   5: (None, None), 6: ("  spaced  ", -1), 7: ("null", 3)}


@pytest.mark.parametrize("split_bytes", [40, 300, 10**6])
def test_tsv_in_several_splits(spark, scratch, split_bytes):
    """Records with quoted line breaks are whole wherever a file is split."""
    rng = random.Random(split_bytes)
    # Made-up cells; some are longer than a split.
    pieces = ["word", " ", '"', "\n", "\r\n", "\t", "\n\n", "é", '""', "x" * 70]
    expected = []
    for name in ("a.tsv", "b.tsv"):
        rows = [(i, "".join(rng.choices(pieces, k=rng.randrange(1, 9))), i % 5) for i in range(120)]
        expected += rows
        with open(os.path.join(scratch, name), "w", encoding="utf-8", newline="") as file:
            file.write("PhraseId\tSentenceId\tPhrase\tSentiment\n")
            for i, text, rating in rows:
                quoted = '"' + text.replace('"', '""') + '"' if set(text) & set('"\n\r\t') else text
                file.write(f"{i}\t1\t{quoted}\t{rating}\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    spark.conf.set("spark.sql.files.openCostInBytes", 0)
    try:
        got = [tuple(row) for row in read_phrases_tsv(spark, scratch).collect()]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert sorted(got) == sorted(expected)


def test_frequent_terms_guarantee(spark, sf001):
    clean = corpus.cleaned_corpus(spark, sf001)
    exact = Counter(t for r in clean.collect() for t in r.tokens)
    total = sum(exact.values())
    got = {r.stem: r["count"] for r in profiles.approx_frequent_terms(spark, sf001).collect()}
    for stem, n in exact.items():
        if n >= 0.001 * total:
            assert stem in got
    for stem, n in got.items():
        assert exact[stem] >= 0.0005 * total
        assert abs(n - exact[stem]) <= 0.0001 * total


def test_vocabulary_size_within_bound(spark, sf001):
    clean = corpus.cleaned_corpus(spark, sf001).collect()
    uni = {t for r in clean for t in r.tokens}
    bi = {"_".join(r.tokens[i:i + 2]) for r in clean for i in range(len(r.tokens) - 1)}
    got = {r.n: r for r in profiles.approx_vocabulary_size(spark, sf001).collect()}
    for n, exact in ((1, len(uni)), (2, len(bi))):
        assert abs(got[n].distinct - exact) <= max(0.02 * exact, 1 if exact < 50 else 0)
    assert got[1].total == sum(len(r.tokens) for r in clean)


def _rank_ok(values, reported, q):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    slack = max(1, math.ceil(0.01 * n))
    ranks = [i + 1 for i, v in enumerate(values) if v == reported]
    return any(abs(r - target) <= slack for r in ranks)


def test_length_quantiles_within_rank_bound(spark, sf001):
    clean = {r.doc_id: len(r.tokens) for r in corpus.cleaned_corpus(spark, sf001).collect()}
    labels = {r.doc_id: r.label for r in corpus.collapse_labels(spark, sf001).collect()}
    by_label = {}
    for d, lab in labels.items():
        by_label.setdefault(lab, []).append(clean[d])
    for r in profiles.phrase_length_quantiles(spark, sf001).collect():
        vals = by_label[r.label]
        assert r.docs == len(vals) and r.max_len == max(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(vals, v, q)


def test_latency_quantiles_within_rank_bound(spark, sf001):
    first = requests.dedupe_requests(spark, sf001).where(F.col("sent_at").isNotNull())
    delays = {}
    for r in first.select("client_id", ((F.unix_micros("first_received_at") - F.unix_micros("sent_at")) / 1000.0)
                          .alias("d")).collect():
        delays.setdefault(r.client_id, []).append(r.d)
    for r in requests.request_latency_quantiles(spark, sf001).collect():
        vals = delays[r.client_id]
        assert r.requests == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(vals, v, q)


def test_daily_clients_within_bound(spark, sf001):
    raw = spark.read.parquet(os.path.join(sf001, "requests.parquet"))
    exact = {r.day: r.n for r in raw.groupBy(F.to_date("received_at").alias("day"))
             .agg(F.count_distinct("client_id").alias("n")).collect()}
    for r in requests.daily_active_clients_approx(spark, sf001).collect():
        e = exact[r.day]
        assert abs(r.clients - e) <= (1 if e < 50 else 0.02 * e)


@pytest.mark.parametrize("name", ["conflicting_labels", "stem_groups", "token_stats_by_label"])
def test_profiles_are_consistent(spark, sf001, name):
    df = getattr(profiles, name)(spark, sf001)
    rows = df.collect()
    assert rows
    if name == "conflicting_labels":
        assert all(sum(1 for c in (r.n0, r.n1, r.n2) if c > 0) >= 2 and r.n0 + r.n1 + r.n2 == r.docs for r in rows)
    if name == "stem_groups":
        assert all(r.words >= 1 and r.occurrences >= r.words for r in rows)
    if name == "token_stats_by_label":
        assert sum(r.docs for r in rows) == corpus.cleaned_corpus(spark, sf001).count()
