"""Benchmark phrases in documents against a plain search of every window."""

import random
import re

import pytest

from polarity.llm.phrase_index import find_items

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def split(text):
    return WORD.findall((text or "").translate(LOWER))


def plain_search(text, items, size):
    words, hit, found = split(text), set(), set()
    for item_id, item in items:
        item = split(item)
        length = min(size, len(item))
        for at in range(len(item) - length + 1) if item else ():
            for begin in range(len(words) - length + 1):
                if words[begin:begin + length] == item[at:at + length]:
                    hit.update(range(begin, begin + length))
                    found.add(item_id)
    return len(words), len(hit), sorted(found - {None})


def check(spark, rows, items, size=10):
    documents = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, item string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = find_items(documents, benchmark, size=size).collect()
    assert sorted(((r.doc_id, r.n_words, r.n_hit, r.item_ids) for r in found), key=str) == sorted(
        ((key, *plain_search(text, items, size)) for key, text in rows), key=str)
    assert all(set(r.item_ids) <= set(r.near_item_ids) for r in found)


@pytest.mark.parametrize("size", [4, 10])
def test_like_the_plain_search(spark, size):
    rng = random.Random(size)
    vocabulary = ["the", "of", "and", "a", "Éa", "éa", "x1", "汉字", *(f"w{i}" for i in range(60))]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([1, 3, 9, 10, 11, 30])))) for i in range(12)]
    items += [(20, "the the the the the the the the the the the"), (21, ""), (22, None), (23, "...!"), (3, items[4][1]),
              items[0], (None, items[5][1]), (24, "of\x00AND, the")]
    rows = []
    for i in range(60):
        parts = [" ".join(rng.choices(vocabulary, k=rng.randrange(20))) for _ in range(3)]
        passage = (rng.choice(items)[1] or "").split()
        cut = rng.randrange(len(passage) + 1)
        parts.insert(1, rng.choice([", ", "\n"]).join(passage[cut // 3:]).upper().replace("É", "é"))
        rows.append((i, rng.choice(["", "(", " "]) + " - ".join(parts) + rng.choice(["", ".", "\n"])))
    rows += [(70, None), (71, ""), (72, "?"), (73, "the " * 40), (None, items[4][1]), (None, items[9][1]), rows[0], rows[0],
             (1, items[3][1]), (1, rows[2][1])]
    check(spark, rows, items, size)


def test_edited_copies_are_near(spark):
    item = "sing goddess the anger of peleus son achilleus and its devastation which put pains thousandfold upon the achaians"
    edited = item.replace("the anger", "the terrible anger").replace("and its", "and all its")
    scattered = " and so on and on it goes ".join(item.split())
    documents = spark.createDataFrame([(1, edited), (2, scattered), (3, item)], "doc_id long, text string")
    found = {r.doc_id: r for r in find_items(documents, spark.createDataFrame([(7, item)], "item_id long, text string")).collect()}
    assert [found[i].n_hit for i in (1, 2, 3)] == [0, 0, 18]
    assert [found[i].near_item_ids for i in (1, 2, 3)] == [[7], [], [7]]


def test_passage_in_most_documents(spark):
    passage = " ".join(f"p{i}" for i in range(25))
    check(spark, [(i, f"start {i} {passage} end") for i in range(150)], [(1, passage), (2, "start 3")])


def test_empty_tables(spark):
    check(spark, [], [(1, "a b")])
    check(spark, [(1, "a b")], [])
