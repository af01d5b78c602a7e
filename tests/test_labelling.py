"""Calibration, doubtful labels and the labelling queue, recomputed in plain Python."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import random
from collections import Counter, defaultdict

import pytest
from conftest import write_phrases
from test_scoring import tokens_of

from polarity.operators import calibration
from polarity.plans import corpus, labelling, published, training
from polarity.sources import models as model_source
from polarity.sources import requests as request_source


def softmax(z):
    e = [math.exp(x - max(z)) for x in z]
    return [x / sum(e) for x in e]


def loss(rows, scale):
    return sum(-math.log(softmax([scale * x for x in z])[label]) for label, z in rows) / len(rows)


def test_scales_have_the_least_loss(spark):
    rng = random.Random(3)
    noisy = [(rng.randrange(3), [rng.gauss(0, 1) for _ in range(3)]) for _ in range(200)]
    for label, z in noisy:
        z[label] += 0.7
    cases = {
        "noisy": noisy,
        "wrong": [(0, [0.0, 1.0, 0.5]), (1, [0.3, 0.0, 0.2])],        # the surer, the worse
        "flat": [(0, [0.1, 0.1, 0.1]), (2, [0.7, 0.7, 0.7])],         # every scale is as good
        "right": [(0, [2.0, 1.0, 2.0]), (1, [0.0, 1.0, 0.0])],        # the surer, the better
        "nearly": [(0, [500.0, 0.0, 0.0])] * 50 + [(0, [0.0, 0.001, 0.0])],
    }
    rows = [(kind, label, z) for kind, case in cases.items() for label, z in case]
    got = {r.kind: r for r in calibration.best_scales(
        spark.createDataFrame(rows, "kind string, label int, z array<double>")).collect()}
    for kind, case in cases.items():
        assert got[kind].rows == len(case) and got[kind].loss_before == pytest.approx(loss(case, 1))
        if kind == "right":
            assert got[kind].scale is None and got[kind].loss_after is None
            continue
        best = got[kind].scale
        assert got[kind].loss_after == pytest.approx(loss(case, best), abs=1e-12)
        assert all(loss(case, best) <= loss(case, other) + 1e-13 for other in (0.0, 1.0, best * 0.999, best * 1.001, best + 0.01))
    assert got["wrong"].scale == got["flat"].scale == 0 and got["noisy"].scale > 0
    assert calibration.best_scales(spark.createDataFrame([], "kind string, label int, z array<double>")).count() == 0


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    """Made-up phrases, of which numbers 7 and 8 have wrong labels, made-up requests and a made-up model pair."""
    words = ["dreadful boring", "chair table", "wonderful moving"]
    rows = [(i, i // 3, f"{words[i % 3]} film {'abcdefg'[i % 7] * 2}", i % 3 * 2) for i in range(1, 121)]
    rows[6], rows[7] = (7, 2, rows[6][2], 4), (8, 2, rows[7][2], 1)
    folder = write_phrases(spark, str(tmp_path_factory.mktemp("labelling")),
                           rows + rows[:9] + [(200, 9, "moving chair", None), (201, 9, None, 3)])
    texts = {1: "Moving chair", 2: "moving, CHAIR!", 3: "chair moving", 4: "unheard", 5: "wonderful moving film AA",
             6: "boring", 7: "", 8: "boring moving", 9: "moving boring"}
    at = dt.datetime(2026, 3, 9)
    log = [(i, 1, at, at, json.dumps({"text": t})) for i, t in texts.items()] + [(10, 1, at, at, "{"), (11, 1, at, at, '{"text": 1}')]
    log.append((2, 1, at, at + dt.timedelta(hours=1), log[1][4]))
    spark.createDataFrame(log, request_source.REQUEST_SCHEMA).write.parquet(os.path.join(folder, "requests.parquet"))
    spark.createDataFrame(
        [(i, kind, version, at, 3, bias, 1, sizes, False, 1, 0.1, 0.1, 1, 1)
         for i, kind, version, bias, sizes in ((6, "tfidf", 1, [9.0, 0.0, 0.0], None), (7, "tfidf", 2, [0.0, 0.1, 0.0], None),
                                               (8, "ngram", 3, [0.0, 0.0, 0.2], [1]))],
        "model_id long, kind string, version int, published_at timestamp, n_classes int, bias array<double>, min_freq int, "
        "ngram_sizes array<int>, binary boolean, epochs int, lr double, l2 double, batch_size int, n_train long").write.parquet(
        os.path.join(folder, "models.parquet"))
    terms = [("move", 1.0, [0.0, 0.0, 0.9]), ("bore", 1.5, [0.8, 0.0, 0.0]), ("chair", None, [0.0, 0.3, 0.0])]
    spark.createDataFrame([(i, term, n, idf, weights) for i in (6, 7, 8) for n, (term, idf, weights) in enumerate(terms)],
                          "model_id long, term string, idx int, idf double, weights array<double>").write.parquet(
        os.path.join(folder, "model_terms.parquet"))
    return folder


def test_saved_scales_are_used(spark, data, scratch):
    scores = defaultdict(list)
    labels = {r.doc_id: r.label for r in corpus.collapse_labels(spark, data).collect() if r.label is not None}
    for r in published.linear_scores(spark, data).collect():
        if r.doc_id in labels:
            scores[r.kind].append((labels[r.doc_id], r.z))
    report = {r.kind: r for r in published.calibrate_models(spark, data, scratch).collect()}
    assert set(report) == {"tfidf", "ngram"}
    for kind, r in report.items():
        assert r.rows == 121 and r.loss_before == pytest.approx(loss(scores[kind], 1))
        assert r.loss_after == pytest.approx(loss(scores[kind], r.scale)) and r.loss_after < r.loss_before
    z = {(r.doc_id, r.kind): r.z for r in published.linear_scores(spark, data).collect()}
    for r in published.predict_proba(spark, data, scratch).collect():
        assert r.proba == pytest.approx(softmax([report[r.kind].scale * x for x in z[r.doc_id, r.kind]]))
    with pytest.raises(FileNotFoundError, match="no saved scales"):
        published.predict_proba(spark, data, os.path.join(scratch, "nothing"))


def test_wrong_labels_are_found(spark, data, scratch):
    rows = {r.doc_id: r for r in labelling.find_label_errors(spark, data).collect()}
    assert set(rows) == {*range(1, 121), 201}
    assert (rows[7].suggested_label, rows[8].suggested_label) == (1, 2)
    usual = [[r.proba[c] for r in rows.values() if r.label == c] for c in range(3)]
    usual = [sum(p) / len(p) for p in usual]
    for r in rows.values():
        likely = [(-p, c) for c, p in enumerate(r.proba) if p >= usual[c]]
        assert r.suggested_label == (min(likely)[1] if likely and min(likely)[1] != r.label else None)

    # Fold 2 is scored by what the trainer makes of the other folds alone.
    stored = spark.read.parquet(os.path.join(data, "phrases.parquet")).collect()
    others = write_phrases(spark, os.path.join(scratch, "others"),
                           [tuple(r) for r in stored if r.sentence_id % 5 != 2 and r.sentiment is not None])
    weights = {r.term: r.weights for r in training.fit_softmax_lbfgs(spark, others).collect()}
    idf = {r.term: r.idf for r in corpus.idf(spark, others).collect()}
    tested = {r.phrase_id: r.phrase for r in stored if r.sentence_id % 5 == 2}
    assert tested.keys() == {i for i, r in rows.items() if r.fold == 2}
    for doc_id, text in tested.items():
        tokens = tokens_of(text)
        raw = {t: n / len(tokens) * idf[t] for t, n in Counter(tokens).items() if t in idf}
        norm = math.sqrt(sum(x * x for x in raw.values())) or 1.0
        z = [weights[""][c] + sum(x / norm * weights[t][c] for t, x in raw.items()) for c in range(3)]
        assert rows[doc_id].proba == pytest.approx(softmax(z), abs=1e-5)


def test_label_errors_need_every_class(spark, scratch):
    # Made-up phrases: class 2 has rows in the first fold only.
    rows = [(i, i, "good film", 4 if i % 5 == 0 else i % 2 * 2) for i in range(40)]
    with pytest.raises(ValueError, match="fold 0: every class"):
        labelling.find_label_errors(spark, write_phrases(spark, os.path.join(scratch, "a"), rows))
    with pytest.raises(ValueError, match="no labelled phrase"):
        labelling.find_label_errors(spark, write_phrases(spark, os.path.join(scratch, "b"), [(1, 1, "a", None)]))


def test_queue_starts_with_the_least_sure(spark, data):
    model = {t.term: (t.idf or 0.0, t.weights) for t in model_source.model_terms(spark, data).where("model_id = 7").collect()}

    def answer(text):
        tokens = tokens_of(text)
        raw = {t: n / len(tokens) * model[t][0] for t, n in Counter(tokens).items() if t in model}
        norm = math.sqrt(sum(x * x for x in raw.values())) or 1.0
        p = softmax([b + sum(x / norm * model[t][1][c] for t, x in raw.items()) for c, b in enumerate([0.0, 0.1, 0.0])])
        return p.index(max(p)), round(max(p), 6)

    # Left out: 4 (no known word), 5 (a labelled phrase has these words), 7 (no word), 10 and 11 (no text).
    entries = [(1, "Moving chair", "move chair", 2), (3, "chair moving", "chair move", 1), (6, "boring", "bore", 1),
               (8, "boring moving", "bore move", 1), (9, "moving boring", "move bore", 1)]
    ranked = sorted(((*entry, *answer(entry[1])) for entry in entries), key=lambda e: (e[5], -e[3], e[2]))
    got = [tuple(r) for r in labelling.labelling_queue(spark, data).orderBy("rank").collect()]
    assert got == [(rank, *entry) for rank, entry in enumerate(ranked, 1)]
    assert [tuple(r) for r in labelling.labelling_queue(spark, data, length=2).orderBy("rank").collect()] == got[:2]


def test_queue_neither_sorts_nor_regroups_words(spark, sf001):
    plan = labelling.labelling_queue(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan and "ObjectHashAggregate" not in plan
