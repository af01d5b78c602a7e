"""Client reports, cross-validation and promotion, recomputed in plain Python from the stored tables."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

import pytest
from polarity.operators.training import SoftmaxSettings
from polarity.plans import client_reports
from polarity.plans import requests as request_plans
from polarity.sources import models as model_source

from test_scoring import tokens_of


@pytest.fixture(scope="module")
def data(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def stored(spark, data):
    """The published models by id, and the terms of each."""
    terms = defaultdict(dict)
    for t in model_source.model_terms(spark, data).collect():
        terms[t.model_id][t.term] = (t.idf or 0.0, t.weights)
    return {m.model_id: m for m in model_source.models(spark, data).collect()}, terms


def predicted(tokens, model, terms):
    if model.kind == "tfidf":
        raw = {t: n / len(tokens) * terms[t][0] for t, n in Counter(tokens).items() if t in terms}
    else:
        grams = Counter("_".join(tokens[i:i + n]) for n in model.ngram_sizes for i in range(len(tokens) - n + 1))
        raw = {t: 1.0 if model.binary else float(n) for t, n in grams.items() if t in terms}
    norm = math.sqrt(sum(x * x for x in raw.values())) or 1.0
    z = [b + sum(x / norm * terms[t][1][c] for t, x in raw.items()) for c, b in enumerate(model.bias)]
    return z.index(max(z))


def test_drivers_add_up_the_contributions_of_all_requests(spark, data, stored):
    _, terms = stored
    texts = {r.request_id: r.text for r in request_plans.parsed_requests(spark, data).collect()}
    score, requests = defaultdict(float), Counter()
    for r in request_plans.score_request_log(spark, data).where("status = 'ok'").collect():
        tokens = tokens_of(texts[r.request_id])
        for stem, n in Counter(tokens).items():
            if stem in terms[r.tfidf_model_id]:
                idf, weights = terms[r.tfidf_model_id][stem]
                requests[r.client_id, stem] += 1
                for c, w in enumerate(weights):
                    score[r.client_id, c, stem] += w * n / len(tokens) * idf
    best = defaultdict(list)
    for (client, c, stem), total in score.items():
        if total > 0:
            best[client, c].append((-total, stem))
    got = defaultdict(list)
    for r in client_reports.client_sentiment_drivers(spark, data).orderBy("rank").collect():
        got[r.client_id, r.label].append((-r.score, r.word))
        assert r.requests == requests[r.client_id, r.word] and r.rank == len(got[r.client_id, r.label])
    assert set(got) == set(best) and got
    for key, found in got.items():
        assert [s for s, _ in found] == pytest.approx([s for s, _ in sorted(best[key])[:10]])


def test_release_impact_compares_each_version_with_the_one_before(spark, data, stored):
    models, terms = stored
    newest = {(m.kind, m.version): m for m in sorted(models.values(), key=lambda m: m.model_id)}
    expected = defaultdict(lambda: [0, 0, 0])
    for r in request_plans.parsed_requests(spark, data).where("reason is null").collect():
        tokens = tokens_of(r.text)
        answers = {key: predicted(tokens, m, terms[m.model_id]) for key, m in newest.items()}
        for kind, version in newest:
            before = max((v for k, v in newest if k == kind and v < version), default=None)
            if before is not None:
                old, new = answers[kind, before], answers[kind, version]
                row = expected[kind, before, version, r.client_id]
                row[0], row[1], row[2] = row[0] + 1, row[1] + (old != new), row[2] + ({old, new} == {0, 2})
    got = {(r.kind, r.from_version, r.to_version, r.client_id): [r.requests, r.changed, r.reversed]
           for r in client_reports.release_impact_by_client(spark, data).collect()}
    assert got == dict(expected) and got
