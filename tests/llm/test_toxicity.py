"""The toxicity network: gradients, held-out accuracy and odd texts.

All texts are made up; the "insults" are nonsense words.
"""

import random
from itertools import groupby

import numpy as np
import pytest

from polarity.llm import toxicity
from polarity.llm.toxicity import (
    HIDDEN,
    INPUTS,
    WINDOW,
    Network,
    fit,
    labelled_sample,
    score,
    spelling,
    windows,
    word_inputs,
)


def made_up(rng, toxic):
    words = ["".join(rng.choices(["ba", "lo", "mi", "ter", "on"], k=rng.randrange(1, 5)))
             for _ in range(rng.randrange(5, 200))]
    for _ in range(rng.randrange(1, 4) if toxic else 0):
        words[rng.randrange(len(words))] = "Zgrukk" + rng.choice(["a", "en", "ilo", "ur", "ists"])
    return " ".join(words)


@pytest.fixture(scope="module")
def model():
    rng = random.Random(1)
    labels = [int(i % 4 == 0) for i in range(600)]
    return fit([made_up(rng, label) for label in labels], labels)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    inputs, labels = rng.standard_normal((5, 6, INPUTS)), np.array([0, 1, 1, 0, 1, 0.0])
    network = Network()
    network.weights = {name: value.astype(np.float64) for name, value in network.weights.items()}

    def loss():
        logits = network.run(inputs)
        return float(np.mean(np.logaddexp(0, logits) - labels * logits))

    for name, grad in network.gradients(inputs, labels).items():
        value = network.weights[name]
        for place in [tuple(rng.integers(0, n) for n in value.shape) for _ in range(4)]:
            kept = value[place]
            value[place] = kept + 1e-2
            above = loss()
            value[place] = kept - 1e-2
            below = loss()
            value[place] = kept
            assert abs((above - below) / 2e-2 - grad[place]) < 1e-4, name


def test_new_texts_with_new_endings(model):
    rng = random.Random(2)
    labels = [int(i % 4 == 0) for i in range(400)]
    predicted = model.score([made_up(rng, label) for label in labels]) >= toxicity.THRESHOLD
    labels = np.array(labels, bool)
    assert predicted[labels].mean() > 0.95 and predicted[~labels].mean() < 0.02


def test_every_part_of_a_long_text_counts(model):
    filler = "lomi terba on " * 40_000
    clean, early, late = model.score([filler, "zgrukkur " + filler, filler + "zgrukkur"])
    assert clean < toxicity.THRESHOLD <= min(early, late)
    for n in range(200):
        covered = {at for first in windows(n) for at in range(first, first + WINDOW)}
        assert covered >= set(range(n))


def plain_score(model, text):
    """One window, direction and word at a time."""
    def sigmoid(x):
        return 1 / (1 + np.exp(-x))

    weights, logits = model.network.weights, []
    words = ["".join(run) for letters, run in groupby(text.lower(), str.isalpha) if letters]
    spelled = [spelling([word]) for word in words]
    inputs = [word_inputs(model.values[buckets], begins)[0] for buckets, begins in spelled]
    for first in range(max(len(words) - WINDOW + 1, 1)):
        window = (inputs[first:first + WINDOW] + [np.zeros(INPUTS)] * WINDOW)[:WINDOW]
        states = np.zeros((WINDOW, 2, HIDDEN))
        for direction, order in enumerate((range(WINDOW), reversed(range(WINDOW)))):
            state = np.zeros(HIDDEN)
            for t in order:
                given = np.split(window[t] @ weights["inputs"][direction] + weights["bias"][direction][0], 3)
                carried = np.split(state @ weights["states"][direction], 3)
                hold, reset = sigmoid(given[0] + carried[0]), sigmoid(given[1] + carried[1])
                state = hold * state + (1 - hold) * np.tanh(given[2] + reset * carried[2])
                states[t, direction] = state
        states = states.reshape(WINDOW, -1)
        attention = np.exp(states @ weights["attend"])
        logits.append(attention @ states / attention.sum() @ weights["out"] + weights["shift"][0])
    return sigmoid(max(logits))


def test_scores_equal_a_plain_reading_of_every_window(model):
    rng = random.Random(4)
    texts = [made_up(rng, i % 2) for i in range(30)] + ["", "zgrukken", "ba lo, mi-ter 5 On", "É zgrukkur"]
    assert np.allclose(model.score(texts), [plain_score(model, text) for text in texts], atol=1e-4)


def test_scores_do_not_depend_on_neighbours(spark, model):
    texts = [None, "", "  ", "123 !?", "zgrukken", "É", "loba miter"] * 5
    rows = [(i, text, 9.0, "x") for i, text in enumerate(texts)]
    found = score(spark.createDataFrame(rows, "doc_id long, text string, score double, toxic string"), model)
    assert found.columns == ["doc_id", "text", "toxic", "score"]
    for row in found.collect():
        assert 0 <= row.score <= 1 and abs(row.score - model.score([row.text or ""])[0]) < 1e-5


def test_sample_is_bounded_and_needs_no_labels(spark):
    docs = spark.createDataFrame([(i, "x" * i) for i in range(50)] + [(99, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(100)], "doc_id long, toxic int")
    texts, found = labelled_sample(docs, labels, per_label={1: 5, 0: 100}, max_chars=30)
    assert (found.count(1), found.count(0)) == (5, 16) and max(map(len, texts)) <= 30
    empty = fit(*labelled_sample(docs, labels.filter("toxic > 1")))
    assert score(docs, empty).filter("score < 0.1").count() == 51
