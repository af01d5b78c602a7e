"""Scoring with stored models, checked against a plain-Python brute force."""

from __future__ import annotations

import datetime as dt
import itertools
import json
import math
import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from polarity.functions import arrays, text
from polarity.plans import profiles, published, requests
from polarity.sources import requests as request_source

import porter_plain
from conftest import write_phrases

# Made-up phrases and a made-up model pair; weights are arbitrary numbers.
PHRASES = [
    (1, 1, "Good, good... GOOD film!", 4), (2, 1, "It is not a good film", 1),
    (3, 2, "bad film, bad plot", 0), (4, 2, "not bad - not dull", 2), (5, 3, "The 100%", 2),
    (6, 3, "plot", None), (7, 4, None, 3), (8, 4, "dull dull plot twist film good bad not", 7),
    (8, 4, "dull dull plot twist film good bad not", 7),
]
TFIDF_TERMS = {"good": (0.69, [0.1, -0.2, 0.3]), "film": (0.4, [0.05, 0.0, -0.05]),
               "not": (0.7, [0.3, 0.1, -0.4]), "bad": (0.7, [0.5, -0.1, -0.4]), "dull": (1.1, [0.2, 0.2, -0.1])}
NGRAM_TERMS = {"good": [0.2, -0.1, 0.4], "not_good": [0.6, 0.0, -0.6], "bad": [0.3, 0.0, -0.3],
               "good_good": [-0.1, 0.0, 0.5], "plot": [0.0, 0.1, 0.0], "dull_plot": [0.2, 0.2, -0.3]}
BIAS = {"tfidf": [0.01, 0.02, -0.03], "ngram": [-0.05, 0.1, -0.05]}


@pytest.fixture(scope="module")
def model_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("scoring"))
    write_phrases(spark, folder, PHRASES)
    t0 = dt.datetime(2026, 3, 2)
    models = [
        (100, "tfidf", 1, t0, 3, [0.0, 0.0, 0.0], 3, None, None, 20, 0.3, 0.0005, 256, 10),
        (101, "tfidf", 2, t0 + dt.timedelta(days=5), 3, BIAS["tfidf"], 3, None, None, 20, 0.3, 0.0005, 256, 10),
        (102, "ngram", 1, t0, 3, BIAS["ngram"], 5, [1, 2], False, 20, 0.3, 0.0005, 256, 10),
    ]
    schema = ("model_id long, kind string, version int, published_at timestamp, n_classes int, "
              "bias array<double>, min_freq int, ngram_sizes array<int>, binary boolean, epochs int, lr double, "
              "l2 double, batch_size int, n_train long")
    spark.createDataFrame(models, schema).coalesce(1).write.parquet(os.path.join(folder, "models.parquet"))
    terms = [(100, "good", 0, 1.0, [9.0, 9.0, 9.0])]
    terms += [(101, t, i, idf, w) for i, (t, (idf, w)) in enumerate(TFIDF_TERMS.items())]
    terms += [(102, t, i, None, w) for i, (t, w) in enumerate(NGRAM_TERMS.items())]
    terms.append(terms[-1])  # a repeated row, as the stored table may have
    spark.createDataFrame(terms, "model_id long, term string, idx int, idf double, weights array<double>") \
        .coalesce(1).write.parquet(os.path.join(folder, "model_terms.parquet"))
    return folder


def tokens_of(s):
    stops = set(text.STOP_WORDS)
    return [porter_plain.stem(w) for w in re.sub(r"[^a-z\s]", "", (s or "").lower()).split() if w not in stops]


def softmax(z):
    m = max(z)
    e = [math.exp(x - m) for x in z]
    return [x / sum(e) for x in e]


def brute_force(phrase):
    toks = tokens_of(phrase)
    n = max(len(toks), 1)
    tf = {t: toks.count(t) / n * TFIDF_TERMS[t][0] for t in set(toks) if t in TFIDF_TERMS}
    grams = toks + ["_".join(toks[i:i + 2]) for i in range(len(toks) - 1)]
    ng = {g: grams.count(g) for g in set(grams) if g in NGRAM_TERMS}
    out = {}
    for kind, feats, weights in (("tfidf", tf, {t: v[1] for t, v in TFIDF_TERMS.items()}), ("ngram", ng, NGRAM_TERMS)):
        norm = math.sqrt(sum(v * v for v in feats.values())) or 1.0
        z = [BIAS[kind][c] + sum(v / norm * weights[t][c] for t, v in feats.items()) for c in range(3)]
        p = softmax(z)
        out[kind] = (p.index(max(p)), p)
    words = [(t, [TFIDF_TERMS[t][1][c] * tf[t] for c in range(3)]) for t in tf]
    words.sort(key=lambda x: (-max(abs(s) for s in x[1]), x[0]))
    out["words"] = words[:15]
    return out


def test_score_documents_matches_brute_force(spark, model_dir):
    got = {r.doc_id: r for r in published.score_documents(spark, model_dir).collect()}
    texts = {pid: phrase for pid, _, phrase, _ in PHRASES}
    assert set(got) == set(texts)
    for doc_id, phrase in texts.items():
        exp = brute_force(phrase)
        r = got[doc_id]
        assert r.tfidf_pred == exp["tfidf"][0] and r.ngram_pred == exp["ngram"][0]
        assert r.tfidf_proba == pytest.approx(exp["tfidf"][1], abs=1e-12)
        assert r.ngram_proba == pytest.approx(exp["ngram"][1], abs=1e-12)
        assert [w.word for w in r.word_scores] == [w for w, _ in exp["words"]]
        for ws, (_, scores) in zip(r.word_scores, exp["words"]):
            assert ws.scores == pytest.approx(scores, abs=1e-12)


def labelled_rows():
    label = {0: 0, 1: 0, 2: 1, 3: 2, 4: 2, 7: 0}
    return {i: (phrase or "", label[rating]) for i, _, phrase, rating in PHRASES if rating is not None}


def test_weighted_loss_value(spark, model_dir):
    rows = labelled_rows()
    size = [sum(y == c for _, y in rows.values()) for c in range(3)]
    weights = {"tfidf": [w for _, w in TFIDF_TERMS.values()], "ngram": list(NGRAM_TERMS.values())}
    got = {r.kind: r for r in published.weighted_loss(spark, model_dir).collect()}
    for kind in ("tfidf", "ngram"):
        loss = sum(len(rows) / (3 * size[y]) * -math.log(brute_force(phrase)[kind][1][y] + 1e-15) for phrase, y in rows.values())
        penalty = 0.0005 / 2 * sum(x * x for w in weights[kind] for x in w)
        assert got[kind].rows == len(rows) and got[kind].loss == pytest.approx(loss / len(rows) + penalty, abs=1e-12)


def test_misclassified_examples_value(spark, model_dir):
    got = [tuple(r)[:6] for r in published.misclassified_examples(spark, model_dir).orderBy("kind", "rank").collect()]
    expected = []
    for kind in ("ngram", "tfidf"):
        wrong = [(-brute_force(phrase)[kind][1][brute_force(phrase)[kind][0]], i) for i, (phrase, y) in labelled_rows().items()
                 if brute_force(phrase)[kind][0] != y]
        expected += [(kind, rank, i, *labelled_rows()[i], brute_force(labelled_rows()[i][0])[kind][0])
                     for rank, (_, i) in enumerate(sorted(wrong), 1)]
    assert got == expected and got


def test_top_bigrams_by_class_value(spark, model_dir):
    expected = []
    for label in range(3):
        grams = {i: ["_".join(pair) for pair in itertools.pairwise(tokens_of(phrase))]
                 for i, (phrase, y) in labelled_rows().items() if y == label}
        seen = Counter(g for found in grams.values() for g in found)
        ranked = sorted(seen.items(), key=lambda x: (-x[1], x[0]))[:20]
        expected += [(label, rank, g, n, sum(g in found for found in grams.values())) for rank, (g, n) in enumerate(ranked, 1)]
    assert sorted(tuple(r) for r in profiles.top_bigrams_by_class(spark, model_dir).collect()) == expected


def test_requests_explained_and_unknown_words(spark, model_dir, scratch):
    for name in ("models", "model_terms"):
        os.symlink(os.path.join(model_dir, f"{name}.parquet"), os.path.join(scratch, f"{name}.parquet"))
    # Made-up requests: one is sent twice, one is broken, and one comes before any model.
    texts = {1: "Good film, not dull", 2: "a strange strange plot", 3: None, 4: "bad strange film"}
    at = {1: 20, 2: 20, 3: 20, 4: 1}
    rows = [(i, 7, dt.datetime(2026, 3, at[i]), dt.datetime(2026, 3, at[i]), "{" if text is None else json.dumps({"text": text}))
            for i, text in texts.items()]
    rows.append((1, 7, rows[0][2], dt.datetime(2026, 3, 21), rows[0][4]))
    spark.createDataFrame(rows, request_source.REQUEST_SCHEMA).write.parquet(os.path.join(scratch, "requests.parquet"))

    expected = {}
    for rank, (word, scores) in enumerate(brute_force(texts[1])["words"], 1):
        largest = max(abs(x) for _, s in brute_force(texts[1])["words"] for x in s)
        expected |= {(1, 101, rank, word, c): (x, 100 * abs(x) / max(largest, 0.001)) for c, x in enumerate(scores)}
    got = {tuple(r)[:5]: tuple(r)[5:] for r in requests.explain_requests(spark, scratch).collect()}
    assert got.keys() == expected.keys()
    for key, values in expected.items():
        assert got[key] == pytest.approx(values, abs=1e-9)

    unknown = Counter(t for text in texts.values() for t in tokens_of(text) if t not in TFIDF_TERMS)
    ranked = sorted(unknown.items(), key=lambda x: (-x[1], x[0]))
    assert [tuple(r) for r in requests.unknown_word_report(spark, scratch).orderBy("rank").collect()] == [
        (rank, t, n, sum(t in tokens_of(text) for text in texts.values())) for rank, (t, n) in enumerate(ranked, 1)]


def test_reports_are_consistent(spark, model_dir):
    conf = published.confusion_matrix(spark, model_dir).collect()
    assert len(conf) == 18
    acc = {r.kind: r for r in published.accuracy(spark, model_dir).collect()}
    for kind in ("tfidf", "ngram"):
        cells = [r for r in conf if r.kind == kind]
        assert sum(r["count"] for r in cells) == acc[kind].rows == 7
        assert sum(r["count"] for r in cells if r.label == r.pred) == acc[kind].correct
    agree = published.model_agreement(spark, model_dir).collect()
    assert len(agree) == 9 and sum(r["count"] for r in agree) == 8


def test_roundtrip_scores_identically(spark, model_dir, scratch):
    direct = published.predict_proba(spark, model_dir).withColumnRenamed("proba", "direct")
    reloaded = published.model_roundtrip(spark, model_dir, os.path.join(scratch, "saved"))
    joined = direct.join(reloaded, ["doc_id", "kind"])
    assert joined.count() == direct.count() == 16
    assert joined.where(~(F.col("proba") == F.col("direct"))).count() == 0


def test_refuses_without_saved_model(spark, scratch):
    from polarity.sources import models as model_source

    with pytest.raises(FileNotFoundError):
        model_source.load_model_pair(spark, os.path.join(scratch, "empty"))


def test_relative_influence_floor(spark):
    from polarity.operators import explain

    top = spark.createDataFrame([(1, 1, 1, "a", [0.0, 0.0, 0.0]), (2, 1, 1, "b", [0.0005, -0.0002, 0.0])],
                                "doc_id long, model_id long, rank int, word string, scores array<double>")
    got = {(r.doc_id, r["class"]): (r.sign, r.pct) for r in explain.relative_influence(top).collect()}
    assert got[(1, 0)] == ("+", 0.0)
    assert got[(2, 0)][1] == pytest.approx(50.0) and got[(2, 1)] == ("-", pytest.approx(20.0))


def test_softmax_and_ties(spark):
    df = spark.createDataFrame([([1000.0, 1001.0, 1002.0], [0.4, 0.4, 0.2])], "z array<double>, p array<double>")
    r = df.select(arrays.softmax(F.col("z")).alias("s"), arrays.argmax(F.col("p")).alias("a")).first()
    assert r.s == pytest.approx([0.090031, 0.244728, 0.665241], abs=1e-6)
    assert r.a == 0


def test_top_words_caps_at_fifteen(spark):
    from polarity.operators import explain

    rows = [(1, 1, f"w{i:02d}", [float(i), 0.0, -0.5]) for i in range(20)]
    contrib = spark.createDataFrame(rows, "doc_id long, model_id long, word string, scores array<double>")
    top = explain.top_words(contrib).orderBy("rank").collect()
    assert [r.word for r in top] == [f"w{i:02d}" for i in range(19, 4, -1)]


def test_skip_blank_texts(spark, model_dir):
    all_docs = {r.doc_id for r in published.score_documents(spark, model_dir).collect()}
    kept = {r.doc_id for r in published.score_documents(spark, model_dir, skip_blank=True).collect()}
    assert all_docs - kept == {7}


def test_reports_without_labelled_rows(spark, scratch, model_dir):
    import shutil

    # Made-up phrases without any rating.
    folder = write_phrases(spark, os.path.join(scratch, "unlabelled"), [(1, 1, "good film", None)])
    for name in ("models.parquet", "model_terms.parquet"):
        shutil.copytree(os.path.join(model_dir, name), os.path.join(folder, name))
    acc = {r.kind: (r.rows, r.correct, r.accuracy) for r in published.accuracy(spark, folder).collect()}
    assert acc == {"tfidf": (0, 0, None), "ngram": (0, 0, None)}
    loss = {r.kind: (r.rows, r.loss) for r in published.weighted_loss(spark, folder).collect()}
    assert loss == {"tfidf": (0, None), "ngram": (0, None)}
