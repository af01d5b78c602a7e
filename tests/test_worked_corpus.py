"""The six-phrase worked corpus: every number here was derived by hand or in SQL
from the formulas, independently of this library."""

from __future__ import annotations

import math

import pytest

from polarity.operators import cleaning, features, training, vocabulary
from polarity.plans import corpus

from conftest import write_phrases

# Made-up review phrases; ratings chosen to cover every class.
WORKED = [
    (1, 1, "Good, good... GOOD film!", 4),
    (2, 1, "It is not a good film", 1),
    (3, 2, "bad film, bad plot", 0),
    (4, 2, "not bad - not dull", 2),
    (5, 3, "The 100%", 2),
    (6, 3, "plot", 2),
]

TOL = 1e-6


@pytest.fixture(scope="module")
def worked_dir(spark, tmp_path_factory):
    return write_phrases(spark, str(tmp_path_factory.mktemp("worked")), WORKED)


@pytest.fixture(scope="module")
def clean(spark, worked_dir):
    return corpus.cleaned_corpus(spark, worked_dir)


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_clean_tokens(clean):
    got = as_dict(clean, "doc_id", "tokens")
    assert got == {1: ["good", "good", "good", "film"], 2: ["not", "good", "film"],
                   3: ["bad", "film", "bad", "plot"], 4: ["not", "bad", "not", "dull"], 5: [], 6: ["plot"]}


def test_vocabulary_and_idf(clean):
    vocab = vocabulary.tfidf_vocabulary(clean, 3).collect()
    rows = {r.term: r for r in vocab}
    assert {t: r.idx for t, r in rows.items()} == {"good": 0, "film": 1, "not": 2, "bad": 3}
    assert {t: r.term_count for t, r in rows.items()} == {"good": 4, "film": 3, "not": 3, "bad": 3}
    assert {t: r.doc_freq for t, r in rows.items()} == {"good": 2, "film": 3, "not": 2, "bad": 2}
    assert rows["good"].idf == pytest.approx(0.693147, abs=TOL)
    assert rows["film"].idf == pytest.approx(0.405465, abs=TOL)


def test_min_freq_is_an_occurrence_threshold(clean):
    vocab = vocabulary.term_vocabulary(clean, 4).collect()
    assert [r.term for r in vocab] == ["good"]


def test_tfidf_values(clean):
    vocab = vocabulary.tfidf_vocabulary(clean, 3)
    feats = {(r.doc_id, r.term): (r.tfidf, r.value) for r in features.tfidf_features(clean, vocab).collect()}
    expected = {
        (1, "good"): (0.519860, 0.981515), (1, "film"): (0.101366, 0.191383),
        (2, "good"): (0.231049, 0.653416), (2, "film"): (0.135155, 0.382224), (2, "not"): (0.231049, 0.653416),
        (3, "film"): (0.101366, 0.280720), (3, "bad"): (0.346574, 0.959790),
        (4, "not"): (0.346574, 0.894427), (4, "bad"): (0.173287, 0.447214),
    }
    assert set(feats) == set(expected)
    for k, (raw, val) in expected.items():
        assert feats[k][0] == pytest.approx(raw, abs=TOL)
        assert feats[k][1] == pytest.approx(val, abs=TOL)


def test_density(spark, clean):
    vocab = vocabulary.tfidf_vocabulary(clean, 3)
    feats = features.tfidf_features(clean, vocab)
    row = features.feature_stats("tfidf", vocabulary.document_count(clean), vocab, feats).first()
    assert (row.rows, row.columns, row.nonzeros) == (6, 4, 9)
    assert row.density == pytest.approx(37.5)


def test_ngram_vocabulary_and_counts(clean):
    vocab = vocabulary.ngram_vocabulary(clean, (1, 2), 2)
    order = [r.term for r in vocab.orderBy("idx").collect()]
    assert order == ["good", "film", "not", "bad", "plot", "good_good", "good_film"]
    counts = {r.term: r.term_count for r in vocab.collect()}
    assert counts == {"good": 4, "film": 3, "not": 3, "bad": 3, "plot": 2, "good_good": 2, "good_film": 2}
    feats = {(r.doc_id, r.term): (r["count"], r.value)
             for r in features.ngram_count_features(clean, vocab, (1, 2)).collect()}
    assert feats[(1, "good")] == (3, pytest.approx(0.774597, abs=TOL))
    assert feats[(1, "good_good")] == (2, pytest.approx(0.516398, abs=TOL))
    assert feats[(6, "plot")] == (1, pytest.approx(1.0))
    assert all(v == pytest.approx(0.5) for (d, _), (_, v) in feats.items() if d == 2)
    binary = {(r.doc_id, r.term): r.value for r in features.ngram_binary_features(clean, vocab, (1, 2)).collect()}
    assert binary[(1, "good")] == pytest.approx(0.5)
    assert binary[(3, "bad")] == pytest.approx(1 / math.sqrt(3))


def test_ngrams_bridge_removed_words(spark):
    docs = spark.createDataFrame([(1, "It is not a good film"), (2, "I love coding"), (3, "one")],
                                 "doc_id long, text string")
    grams = cleaning.ngrams(cleaning.clean_text(docs), (1, 2)).where("n = 2").collect()
    got = sorted((r.doc_id, r.gram) for r in grams)
    assert got == [(1, "good_film"), (1, "not_good"), (2, "love_code")]


def test_norms(clean):
    vocab = vocabulary.tfidf_vocabulary(clean, 3)
    norms = as_dict(features.document_norms(clean, features.tfidf_features(clean, vocab)), "doc_id", "norm_after")
    assert norms[5] == 0 and norms[6] == 0
    assert all(norms[d] == pytest.approx(1.0) for d in (1, 2, 3, 4))


def test_top_terms_per_document(spark, worked_dir):
    got = corpus.top_terms_per_document(spark, worked_dir).collect()
    top = {(r.doc_id, r["rank"]): r.term for r in got}
    assert top[(1, 1)] == "good" and top[(1, 2)] == "film"
    assert top[(2, 1)] == "good" and top[(2, 2)] == "not" and top[(2, 3)] == "film"
    assert not any(d in (5, 6) for d, _ in top)


def test_full_batch_training_two_epochs(spark, clean):
    vocab = vocabulary.tfidf_vocabulary(clean, 3)
    feats = features.tfidf_features(clean, vocab)
    rows = spark.createDataFrame([(1, 2), (2, 0), (3, 0), (4, 1), (5, 1), (6, 1)], "doc_id long, label int")
    settings = training.SoftmaxSettings(epochs=2, init="zeros")
    fit = training.full_batch_fit(feats, rows, vocab, settings)
    w = {r.term: r.weights for r in fit.weights.collect()}
    assert w[""] == pytest.approx([-0.000572, 0.002096, -0.001524], abs=TOL)
    assert w["good"] == pytest.approx([-0.021444, -0.084542, 0.105986], abs=TOL)
    assert w["bad"] == pytest.approx([0.052906, -0.011847, -0.041059], abs=TOL)
    assert [h[1] for h in fit.history] == pytest.approx([1.098614, 1.074305], abs=TOL)
    assert [h[2] for h in fit.history] == pytest.approx([0.294, 0.28812])
    pred = {r.doc_id: (r.pred, r.proba) for r in training.predict_rows(feats, rows, fit.weights, 3).collect()}
    assert pred[1][0] == 2 and pred[3][0] == 0 and pred[5][0] == 1
    assert pred[1][1] == pytest.approx([0.327127, 0.304494, 0.368379], abs=TOL)
    assert pred[5][1] == pytest.approx([0.333142, 0.334032, 0.332825], abs=TOL)
    assert sum(p == lab for (p, _), lab in zip([pred[d] for d in range(1, 7)], [2, 0, 0, 1, 1, 1])) == 4
