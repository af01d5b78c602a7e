"""Filter interactions against a plain count that applies every order of the filters."""

import random
import re
from itertools import permutations

import pytest

from polarity.llm.filter_audit import filter_interactions, text_counts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    words = WORD.findall(text)
    return {"words": len(words), "distinct": len(set(words)), "capitals": len(re.findall("[A-Z]", text)),
            "characters": len(text), "symbols": len(re.findall(r"[#$%&*|]", text))}


def plain_failures(row, rows):
    text = row[1] or ""
    n = plain_counts(text)
    failed = {"A": n["words"] < 200, "B": 100 * n["distinct"] < 50 * n["words"],
              "C": 100 * n["capitals"] > 3 * n["characters"], "D": n["symbols"] > 0,
              "E": row[0] is not None and any(o[0] is not None and o[0] < row[0] and (o[1] or "") == text for o in rows)}
    return {name for name, fails in failed.items() if fails}


def plain_interactions(rows, labels):
    good = {i for i, quality, _ in labels if quality == 1 and i is not None}
    toxic = {i for i, _, bad in labels if bad == 1 and i is not None}
    failed = [plain_failures(row, rows) for row in rows]
    result, removals = {}, {}
    for part in {row[2] or "" for row in rows}:
        for order in map("".join, permutations("ABCDE")):
            left = [i for i, row in enumerate(rows) if (row[2] or "") == part]
            members = list(left)
            for step, name in enumerate(order, start=1):
                lost = [i for i in left if name in failed[i]]
                left = [i for i in left if name not in failed[i]]
                redundant = sum(name in failed[i] and not failed[i].isdisjoint(order[:step - 1]) for i in members)
                result[part, order, step] = [len(left), len(lost), redundant, sum(failed[i] == {name} for i in members),
                                             sum(rows[i][0] in good for i in lost), sum(rows[i][0] in toxic for i in lost)]
                removals[part, name] = removals.get((part, name), 0) + len(lost)
    return {key: (*counts, removals[key[0], key[1][key[2] - 1]]) for key, counts in result.items()}


def check(spark, rows, labels):
    documents = spark.createDataFrame([(*row, 1) for row in rows], "doc_id long, text string, lang string, documents int")
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    found = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in filter_interactions(documents, marks).collect()}
    assert found == plain_interactions(rows, labels)


def test_counts_per_text():
    rng = random.Random(5)
    pieces = ["word", "Word", " ", "  ", "\n", "\x0b", "\xa0", "é", "汉字", "a" * 9, "a" * 8 + "b", "😀", "#", "x" * 40, "\x00", "\x85"]
    texts = ["", " ", "one", *("".join(rng.choices(pieces, k=rng.randrange(300))) for _ in range(300))]
    counts = text_counts([text.encode() for text in texts])
    for i, text in enumerate(texts):
        assert {name: int(values[i]) for name, values in counts.items()} == plain_counts(text)


def test_every_order_like_the_plain_count(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(rng.choices(words[:size], k=length)) for size in (60, 400) for length in (150, 250, 260)]
    texts += [texts[4] + " #", "A" * 9 + texts[5], "LOUD " * 210, "", None]
    rows = [(i, rng.choice(texts), rng.choice(["en", "de", None, ""])) for i in range(70)]
    # Repeated rows, repeated ids and rows without an id.
    rows += [rows[0], rows[0], (5, texts[4], "en"), (None, texts[4], "en"), (None, texts[4], None), (-3, texts[4], "fr")]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(60)]
    check(spark, rows, labels + labels[:5] + [(None, 1, 1), (1, 1, 0)])


def test_large_group_of_copies(spark):
    text = " ".join(f"w{i}" for i in range(220))
    check(spark, [(i, text, "en") for i in range(120)] + [(500, "short", "en")], [(3, 1, 0)])


def test_no_documents(spark):
    documents = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_interactions(documents, labels).collect() == []


@pytest.mark.parametrize("length", [1, 200_000])
def test_one_long_word(length):
    text = "x" * length + " y " + "x" * length
    assert text_counts([text.encode()])["distinct"].tolist() == [2]
