"""Vocabularies and features of a whole table, against a plain-Python pipeline."""

from __future__ import annotations

import math
import os
import re
from collections import Counter

import pytest

from polarity.functions import text
from polarity.plans import corpus

import porter_plain


@pytest.fixture(scope="module")
def python_tokens(spark, sf001):
    rows = spark.read.parquet(os.path.join(sf001, "phrases.parquet")).select("phrase_id", "phrase").distinct().collect()
    stops = set(text.STOP_WORDS)
    out = {}
    for r in rows:
        words = re.sub(r"[^a-z\s]", "", (r.phrase or "").lower()).split()
        out[r.phrase_id] = [porter_plain.stem(w) for w in words if w not in stops]
    return out


def test_clean_text_matches(spark, sf001, python_tokens):
    got = {r.doc_id: r.tokens for r in corpus.clean_text(spark, sf001).collect()}
    assert got == python_tokens


def test_vocabulary_idf_and_tfidf_match(spark, sf001, python_tokens):
    counts, first, df = Counter(), {}, Counter()
    for doc in sorted(python_tokens):
        toks = python_tokens[doc]
        for pos, t in enumerate(toks):
            counts[t] += 1
            first.setdefault(t, (doc, pos))
        df.update(set(toks))
    vocab = sorted((t for t, c in counts.items() if c >= 3), key=lambda t: first[t])
    n = len(python_tokens)
    got_vocab = {r.term: (r.idx, r.term_count) for r in corpus.term_vocabulary(spark, sf001).collect()}
    assert got_vocab == {t: (i, counts[t]) for i, t in enumerate(vocab)}
    got_idf = {r.term: (r.doc_freq, r.idf) for r in corpus.idf(spark, sf001).collect()}
    for t in vocab:
        assert got_idf[t][0] == df[t]
        assert got_idf[t][1] == pytest.approx(math.log(n / (df[t] + 1)), abs=1e-12)
    known = set(vocab)
    expected = {}
    for doc, toks in python_tokens.items():
        c = Counter(t for t in toks if t in known)
        raw = {t: k / max(len(toks), 1) * math.log(n / (df[t] + 1)) for t, k in c.items()}
        norm = math.sqrt(sum(v * v for v in raw.values())) or 1.0
        for t, v in raw.items():
            expected[(doc, t)] = (v, v / norm)
    got = {(r.doc_id, r.term): (r.tfidf, r.value) for r in corpus.tfidf_features(spark, sf001).collect()}
    assert set(got) == set(expected)
    for k, (raw, val) in expected.items():
        assert got[k][0] == pytest.approx(raw, abs=1e-12) and got[k][1] == pytest.approx(val, abs=1e-12)


def test_ngram_vocabulary_matches(spark, sf001, python_tokens):
    counts, first = Counter(), {}
    for size_rank, size in enumerate((1, 2)):
        for doc in sorted(python_tokens):
            toks = python_tokens[doc]
            for pos in range(len(toks) - size + 1):
                g = "_".join(toks[pos:pos + size])
                counts[g] += 1
                first.setdefault(g, (size_rank, doc, pos))
    vocab = sorted((g for g, c in counts.items() if c >= 5), key=lambda g: first[g])
    got = {r.term: (r.idx, r.n, r.term_count) for r in corpus.ngram_vocabulary(spark, sf001).collect()}
    assert got == {g: (i, g.count("_") + 1, counts[g]) for i, g in enumerate(vocab)}


def test_ngram_counts_match(spark, sf001, python_tokens):
    counts = Counter()
    for toks in python_tokens.values():
        for size in (1, 2):
            counts.update("_".join(toks[p:p + size]) for p in range(len(toks) - size + 1))
    known = {g for g, c in counts.items() if c >= 5}
    expected = {}
    for doc, toks in python_tokens.items():
        grams = Counter(g for size in (1, 2) for g in ("_".join(toks[p:p + size])
                                                       for p in range(len(toks) - size + 1)) if g in known)
        norm = math.sqrt(sum(v * v for v in grams.values())) or 1.0
        for g, v in grams.items():
            expected[(doc, g)] = (v, v / norm)
    got = {(r.doc_id, r.term): (r["count"], r.value) for r in corpus.ngram_counts(spark, sf001).collect()}
    assert set(got) == set(expected)
    for k, (c, v) in expected.items():
        assert got[k][0] == c and got[k][1] == pytest.approx(v, abs=1e-12)


def test_top_terms_match(spark, sf001, python_tokens):
    counts, df = Counter(), Counter()
    for toks in python_tokens.values():
        counts.update(toks)
        df.update(set(toks))
    n = len(python_tokens)
    known = {t for t, c in counts.items() if c >= 3}
    expected = {}
    for doc, toks in python_tokens.items():
        c = Counter(t for t in toks if t in known)
        raw = {t: k / max(len(toks), 1) * math.log(n / (df[t] + 1)) for t, k in c.items()}
        norm = math.sqrt(sum(v * v for v in raw.values())) or 1.0
        ranked = sorted(((-(v / norm), t) for t, v in raw.items()))[:5]
        for rank, (neg, t) in enumerate(ranked, start=1):
            expected[(doc, rank)] = (t, -neg)
    got = {(r.doc_id, r["rank"]): (r.term, r.value) for r in corpus.top_terms_per_document(spark, sf001).collect()}
    assert set(got) == set(expected)
    for k, (t, v) in expected.items():
        assert got[k][1] == pytest.approx(v, abs=1e-12)
        if got[k][0] != t:
            # Only a tie within floating-point noise may reorder two terms.
            assert abs(got[k][1] - v) < 1e-12
