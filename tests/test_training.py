"""Training laws on the labelled corpus and a brute-force check of one step."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from polarity.operators import splitting, training
from polarity.plans import training as training_plans


@pytest.fixture(scope="module")
def labelled(spark, data_root):
    import os

    return training_plans.labelled_tfidf(spark, os.path.join(data_root, "sf0.01"))


def weighted_loss(lf, weights, l2=0.0005):
    """Σ cw·-ln p[y] / N + l2/2 Σ w², computed on the driver from collected rows."""
    w = {r.term: np.array(r.weights) for r in weights.collect()}
    rows = {r.doc_id: r.label for r in lf.rows.collect()}
    counts = np.bincount(list(rows.values()), minlength=3)
    cw = len(rows) / (3 * counts)
    z = {d: w[""].copy() for d in rows}
    for r in lf.features.select("doc_id", "term", "value").collect():
        if r.doc_id in z:
            z[r.doc_id] += r.value * w[r.term]
    total = 0.0
    for d, y in rows.items():
        p = np.exp(z[d] - z[d].max())
        p /= p.sum()
        total += cw[y] * -math.log(p[y] + 1e-15)
    pen = sum(float(np.sum(v ** 2)) for t, v in w.items() if t != "")
    return total / len(rows) + l2 / 2 * pen, w, z, cw, rows


def test_minibatch_beats_zero_model(labelled):
    fit = training.minibatch_fit(labelled.features, labelled.rows, labelled.vocab, training.SoftmaxSettings())
    loss, *_ = weighted_loss(labelled, fit.weights)
    assert loss < math.log(3)
    assert len(fit.history) == 20 and fit.history[-1][1] < fit.history[0][1]


def test_minibatch_history_ends_with_the_loss_of_its_last_epoch(spark):
    rng = np.random.default_rng(1)
    docs = [(i, t, float(v)) for i in range(40) for t, v in zip("abc", rng.random(3), strict=True) if v > 0.3]
    feats = spark.createDataFrame(docs, "doc_id long, term string, value double")
    rows = spark.createDataFrame([(i, i % 3) for i in range(40)], "doc_id long, label int")
    terms = spark.createDataFrame([("a",), ("b",), ("c",), ("unseen",)], "term string")
    one_batch = training.SoftmaxSettings(epochs=7, batch_size=40, init="zeros")
    # With one batch an epoch, both solvers take the same steps.
    mini = training.minibatch_fit(feats, rows, terms, one_batch)
    full = training.full_batch_fit(feats, rows, terms, one_batch)
    assert [x for h in mini.history for x in h] == pytest.approx([x for h in full.history for x in h], abs=1e-9)
    expected = {r.term: r.weights for r in full.weights.collect()}
    for r in mini.weights.collect():
        assert r.weights == pytest.approx(expected[r.term], abs=1e-9)


def small_corpus(spark, n=40):
    rng = np.random.default_rng(1)
    docs = [(i, t, float(v)) for i in range(n) for t, v in zip("abc", rng.random(3), strict=True) if v > 0.3]
    return (spark.createDataFrame(docs, "doc_id long, term string, value double"),
            spark.createDataFrame([(i, i % 3) for i in range(n)], "doc_id long, label int"),
            spark.createDataFrame([("a",), ("b",), ("c",), ("unseen",)], "term string"))


def test_batches_are_those_of_each_epoch(spark):
    """One group must equal plain steps over the batches that ``epoch_batches`` deals."""
    feats, rows, terms = small_corpus(spark)
    settings = training.SoftmaxSettings(epochs=3, batch_size=16, init="zeros", l2=0.01)
    fit = training.minibatch_fit(feats, rows, terms, settings)
    x = {i: {} for i in range(40)}
    for r in feats.collect():
        x[r.doc_id][r.term] = r.value
    counts = np.bincount([i % 3 for i in range(40)])
    dealt = {}
    for r in splitting.epoch_batches(rows, 3, 16, settings.seed).collect():
        dealt.setdefault((r.epoch, r.batch), []).append(r.doc_id)
    w = {t: np.zeros(3) for t in ("", "a", "b", "c", "unseen")}
    for epoch, batch in sorted(dealt):
        rate, g = 0.3 * 0.98 ** (epoch - 1), {t: np.zeros(3) for t in w}
        for i in dealt[epoch, batch]:
            z = w[""] + sum(v * w[t] for t, v in x[i].items())
            p = np.exp(z - z.max()) / np.exp(z - z.max()).sum()
            error = 40 / (3 * counts[i % 3]) * (np.eye(3)[i % 3] - p) / len(dealt[epoch, batch])
            for t, v in (x[i] | {"": 1.0}).items():
                g[t] += v * error
        w = {t: (v + rate * g[t]) * (1 - rate * 0.01 if t else 1) for t, v in w.items()}
    for r in fit.weights.collect():
        assert r.weights == pytest.approx(list(w[r.term]), abs=1e-9)


@pytest.mark.parametrize("batches_per_group", [1, 100])
def test_minibatch_same_with_a_model_too_large_for_an_array(spark, batches_per_group):
    settings = training.SoftmaxSettings(epochs=3, batch_size=16)
    packed, joined = (training.minibatch_fit(*small_corpus(spark), settings, batches_per_group, array_terms=n) for n in (4, 3))
    expected = {r.term: r.weights for r in joined.weights.collect()}
    for r in packed.weights.collect():
        assert r.weights == pytest.approx(expected[r.term], abs=1e-9)
    assert [h[1] for h in packed.history] == pytest.approx([h[1] for h in joined.history], abs=1e-6)


@pytest.mark.parametrize("lr", [2000.0, 1e-300, 1e308])
@pytest.mark.parametrize("batches_per_group", [1, 100])
def test_every_accepted_rate_ends(spark, lr, batches_per_group):
    """At a rate of 2000, one step shrinks all weights to nothing; beyond, they may overflow."""
    settings = training.SoftmaxSettings(epochs=3, batch_size=16, lr=lr)
    fit = training.minibatch_fit(*small_corpus(spark), settings, batches_per_group=batches_per_group)
    assert fit.weights.count() == 5 and len(fit.history) == 3
    if lr == 2000:
        assert all(math.isfinite(loss) for _, loss, _ in fit.history)


def test_averaged_groups_beat_zero_model(labelled):
    fit = training.minibatch_fit(labelled.features, labelled.rows, labelled.vocab,
                                 training.SoftmaxSettings(epochs=5), batches_per_group=4)
    loss, *_ = weighted_loss(labelled, fit.weights)
    assert loss < math.log(3)


def test_full_batch_same_with_a_model_too_large_for_an_array(spark):
    settings = training.SoftmaxSettings(epochs=2, init="zeros")
    packed, joined = (training.full_batch_fit(*small_corpus(spark), settings, array_terms=n) for n in (4, 3))
    expected = {r.term: r.weights for r in joined.weights.collect()}
    for r in packed.weights.collect():
        assert r.weights == pytest.approx(expected[r.term], abs=1e-12)
    assert packed.history == [pytest.approx(h) for h in joined.history]


def test_lbfgs_says_when_it_does_not_converge(spark):
    feats, rows, terms = small_corpus(spark)
    with pytest.raises(RuntimeError, match="did not converge in 2 iterations"):
        training.array_lbfgs(feats, rows, terms, training.SoftmaxSettings(), max_iter=2)


def test_vector_free_lbfgs_finds_the_same_minimum(spark):
    feats, rows, terms = small_corpus(spark)
    vocab = terms.selectExpr("term", "cast(ascii(term) - 97 as int) as idx").where("term != 'unseen'")
    settings = training.SoftmaxSettings(l2=0.01)
    expected = {r.term: r.weights for r in training.lbfgs_fit(feats, rows, vocab, settings).weights.collect()}
    fit = training.lbfgs_fit(feats, rows, vocab, settings, driver_terms=2)
    for r in fit.weights.collect():
        assert r.weights == pytest.approx(expected[r.term], abs=1e-5)
    losses = [loss for _, loss, _ in fit.history]
    assert losses[-1] < losses[0] and len(losses) < 40


def test_lbfgs_gradient_vanishes(labelled):
    fit = training.lbfgs_fit(labelled.features, labelled.rows, labelled.vocab)
    loss, w, z, cw, rows = weighted_loss(labelled, fit.weights)
    n = len(rows)
    grad = {t: (0.0005 * v if t != "" else np.zeros(3)) for t, v in w.items()}
    resid = {}
    for d, y in rows.items():
        p = np.exp(z[d] - z[d].max())
        p /= p.sum()
        onehot = np.eye(3)[y]
        resid[d] = cw[y] * (onehot - p) / n
        grad[""] = grad[""] - resid[d]
    for r in labelled.features.select("doc_id", "term", "value").collect():
        grad[r.term] = grad[r.term] - r.value * resid[r.doc_id]
    assert max(float(np.max(np.abs(g))) for g in grad.values()) < 1e-6
    assert sum(w[""]) == pytest.approx(0.0, abs=1e-9)


def test_gradient_step_brute_force(spark):
    feats = spark.createDataFrame([(1, "a", 0.6), (1, "b", 0.8), (2, "a", 1.0), (3, "b", 1.0)],
                                  "doc_id long, term string, value double")
    rows = spark.createDataFrame([(1, 0), (2, 2), (3, 2), (4, 1)], "doc_id long, label int")
    w0 = {"a": [0.1, -0.2, 0.05], "b": [0.0, 0.3, -0.1], "c": [0.2, 0.2, 0.2], "": [0.01, 0.0, -0.02]}
    weights = spark.createDataFrame(list(w0.items()), "term string, weights array<double>")
    s = training.SoftmaxSettings(lr=0.3, l2=0.0005)
    d = training.design(feats, rows, s)
    got = {r.term: r.weights for r in training.gradient_step(d, weights, 4, s).collect()}
    x = {1: {"a": 0.6, "b": 0.8}, 2: {"a": 1.0}, 3: {"b": 1.0}, 4: {}}
    y = {1: 0, 2: 2, 3: 2, 4: 1}
    cw = np.array([4 / 3, 4 / 3, 4 / 6])
    g = {t: np.zeros(3) for t in w0}
    for doc, feats_d in x.items():
        z = np.array(w0[""]) + sum(v * np.array(w0[t]) for t, v in feats_d.items())
        p = np.exp(z - z.max())
        p /= p.sum()
        r = cw[y[doc]] * (np.eye(3)[y[doc]] - p) / 4
        g[""] += r
        for t, v in feats_d.items():
            g[t] += v * r
    for t in w0:
        new = np.array(w0[t]) + 0.3 * g[t]
        if t != "":
            new *= 1 - 0.3 * 0.0005
        assert got[t] == pytest.approx(list(new), abs=1e-12)


def test_train_and_compare_report(spark, data_root, scratch):
    import os

    report = training_plans.train_and_compare(spark, os.path.join(data_root, "sf0.001"), out_dir=scratch)
    rows = {(r.model, r.split): r for r in report.collect()}
    assert set(rows) == {(m, s) for m in ("tfidf", "ngram") for s in ("train", "test")}
    assert rows[("tfidf", "train")].rows + rows[("tfidf", "test")].rows == \
        rows[("ngram", "train")].rows + rows[("ngram", "test")].rows
    models = spark.read.parquet(os.path.join(scratch, "models"))
    assert sorted(r.kind for r in models.collect()) == ["ngram", "tfidf"]
    loss = spark.read.parquet(os.path.join(scratch, "loss_history"))
    assert loss.count() == 40 and loss.where(F.col("epoch") == 1).select("lr").first()[0] == pytest.approx(0.294)


def test_train_and_compare_fit_on_train(spark, data_root, scratch):
    import os

    report = training_plans.train_and_compare(spark, os.path.join(data_root, "sf0.001"), out_dir=scratch,
                                              epochs=2, fit_on="train")
    assert report.count() == 4
    with pytest.raises(ValueError):
        training_plans.train_and_compare(spark, os.path.join(data_root, "sf0.001"), fit_on="test")


def test_retrain_and_rescore(spark, data_root, scratch):
    import os

    data = os.path.join(data_root, "sf0.001")
    out = training_plans.retrain_and_rescore(spark, data, os.path.join(scratch, "run"))
    reqs = spark.read.parquet(os.path.join(data, "requests.parquet"))
    assert out.count() == reqs.select("request_id").distinct().count()
    statuses = {r.status for r in out.select("status").distinct().collect()}
    assert statuses <= {"ok", "invalid"}
    ok = out.where(F.col("status") == "ok")
    assert ok.where(F.col("tfidf_pred").isNull() | F.col("ngram_pred").isNull()).count() == 0
