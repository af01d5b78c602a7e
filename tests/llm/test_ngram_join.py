"""Near-duplicate groups against a comparison of all pairs."""

import random
import re

import pytest

from polarity.llm import ngram_join
from polarity.llm.components import connected_components
from polarity.llm.ngram_join import near_duplicates

SCHEMA = "doc_id long, text string, n int, component string"


def plain(rows, size=4, percent=85):
    sets = {}
    for doc_id, text, *_ in rows:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
        grams = {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}
        sets[doc_id] = grams or ({tuple(words)} if words else set())
    label = {i: i for i in sets}

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    keys = sorted(i for i in sets if sets[i])
    for n, a in enumerate(keys):
        for b in keys[:n]:
            same = len(sets[a] & sets[b])
            if 100 * same >= percent * (len(sets[a]) + len(sets[b]) - same) and root(a) != root(b):
                label[max(root(a), root(b))] = min(root(a), root(b))
    return {i: (len(sets[i]), root(i)) for i in sets}


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        at = rng.randrange(len(words))
        words[at:at + rng.randrange(2)] = [rng.choice("xyz") * rng.randrange(1, 4)]
    return rng.choice([" ", "  ", "\n"]).join(words)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    vocabulary = [f"w{i}" for i in range(400)] + ["É", "Word"]
    texts = [None, "", " \n", "one", "ONE", "one two", "a b c", "a b c d", "a b c d e", "same same same same same same"]
    passage = rng.choices(vocabulary, k=60)
    for _ in range(25):
        base = rng.choices(vocabulary, k=rng.randrange(5, 250)) + passage * rng.randrange(2)
        texts += [edited(rng, base, rng.randrange(0, 5)) for _ in range(rng.choice([1, 3, 20]))]
    rng.shuffle(texts)
    return [(i * 3 - 50, text, 0, "clash") for i, text in enumerate(texts * 2)]


@pytest.mark.parametrize("blocks", [(4000, 1_000_000), (7, 2000)])
def test_components_equal_those_of_all_pairs(spark, rows, monkeypatch, blocks):
    monkeypatch.setattr(ngram_join, "BLOCK_SETS", blocks[0])
    monkeypatch.setattr(ngram_join, "BLOCK_GRAMS", blocks[1])
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == plain(rows)


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 130)] + [(7, 7), (300, 200), (200, 300)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(61)} | {i: 100 for i in range(100, 130)} | {200: 200, 300: 200}
