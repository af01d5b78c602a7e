"""Cleaning: normalisation, tokenisation, stop words and stemming."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from polarity.functions import porter, text
from polarity.operators import cleaning

import porter_plain


def one(spark, expr, value):
    return spark.createDataFrame([(value,)], "t string").select(expr(F.col("t")).alias("x")).first().x


def test_stop_list_recipe(spark):
    jvm_words = spark.sparkContext._jvm.org.apache.spark.ml.feature.StopWordsRemover.loadDefaultStopWords("english")
    alpha = {w for w in jvm_words if w.isalpha()}
    added = ("ain aren couldn d didn doesn hadn hasn haven isn ll m ma mightn mustn needn o re shan "
             "shouldn ve wasn weren won wouldn y").split()
    rebuilt = (alpha - {"cannot", "could", "ought", "would"}) | set(added)
    rebuilt -= set(text.SENTIMENT_KEEP_WORDS)
    assert len(text.STOP_WORDS) == 143
    assert set(text.STOP_WORDS) == rebuilt
    assert len(text.ENGLISH_STOP_WORDS) == 179 and len(text.SENTIMENT_KEEP_WORDS) == 21


def test_normalize_deletes_rather_than_spaces(spark):
    assert one(spark, text.normalize, "Well-made, don't! café 42") == "wellmade dont caf "
    assert one(spark, text.normalize, None) == ""


@pytest.mark.parametrize("sep", [" ", "　", " ", "\x1c", "\x85", "\t", "\r\n", " "])
def test_every_white_space_separates(spark, sep):
    assert one(spark, text.words, f"a{sep}b") == ["a", "b"]


def test_stop_words_after_normalisation(spark):
    assert one(spark, text.content_words, "it's not very good") == ["not", "very", "good"]
    assert one(spark, text.content_words, "") == []


def test_clean_text_keeps_empty_documents(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "?!. 42"), (4, "I love coding"), (5, "The 100%")],
                                 "doc_id long, text string")
    got = {r.doc_id: r.tokens for r in cleaning.clean_text(docs).collect()}
    assert got == {1: [], 2: [], 3: [], 4: ["love", "code"], 5: []}


def test_cleaning_matches_python_on_odd_rows(spark, data_root):
    """Brute force: Python's own lower-case, regex and split on every odd phrase."""
    rows = spark.read.parquet(os.path.join(data_root, "odd", "phrases.parquet")).select("phrase_id", "phrase")
    got = rows.select("phrase_id", "phrase", text.content_words(F.col("phrase")).alias("w")).collect()
    stops = set(text.STOP_WORDS)
    for r in got:
        src = r.phrase or ""
        expected = [w for w in re.sub(r"[^a-z\s]", "", src.lower()).split() if w not in stops]
        assert r.w == expected, r.phrase_id


EXAMPLES = {
    "running": "run", "better": "better", "loves": "love", "loving": "love", "loved": "love",
    "caresses": "caress", "ponies": "poni", "feed": "feed", "agreed": "agre", "motoring": "motor",
    "sing": "sing", "hopping": "hop", "falling": "fall", "filing": "file", "happy": "happi",
    "relational": "relat", "generalizations": "gener", "oscillators": "oscil", "dying": "die",
    "skies": "sky", "ties": "tie", "died": "die", "enjoy": "enjoy", "news": "news", "as": "as",
    "very": "veri", "really": "realli", "only": "onli", "nothing": "noth",
}


def test_porter_published_examples(spark):
    df = spark.createDataFrame([(w,) for w in EXAMPLES], "word string")
    got = {r.word: r.stem for r in porter.with_stem(df).collect()}
    assert got == EXAMPLES


def test_porter_matches_plain_implementation_on_corpus(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "phrases.parquet")).select(
        F.col("phrase_id").alias("doc_id"), F.coalesce("phrase", F.lit("")).alias("text"))
    dictionary = cleaning.stem_dictionary(cleaning.content_tokens(docs)).collect()
    assert len(dictionary) > 1000
    bad = [(r.word, r.stem) for r in dictionary if r.stem != porter_plain.stem(r.word)]
    assert bad == []
