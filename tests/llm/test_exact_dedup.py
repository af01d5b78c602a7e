"""Exact duplicates against a plain grouping of the same rows."""

import hashlib
import random
import re

from polarity.llm.exact_dedup import exact_duplicates, grace_groups

SCHEMA = "doc_id long, text string, keep_id string"


def expected(rows):
    groups = {}
    for doc_id, text, _ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(doc_id)
    return {doc_id: (min(ids), len(ids), doc_id == min(ids), hashlib.sha256(text.encode()).hexdigest())
            for text, ids in groups.items() for doc_id in ids}


def test_copies_null_empty_and_long_texts(spark):
    rng = random.Random(3)
    texts = ["a b", "a  b", "a\t\r\nb", " a b", "a b", None, "", " ", "A b", "ab" * 40_000, "é\x0b\x0cé", "é é"]
    rows = [(i, rng.choice(texts), "clash") for i in range(400)]
    # Tables of a few characters fill at once, so texts pass through spill files.
    for table_chars in (1, 32 << 20):
        found = exact_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(5), table_chars=table_chars)
        assert {r[0]: tuple(r)[1:] for r in found.collect()} == expected(rows)


def test_empty_table(spark):
    assert exact_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_spill_files_group_like_one_table():
    rng = random.Random(5)
    texts = [str(rng.randrange(200)) * 10 for _ in range(3000)]
    rows = [(i, hashlib.sha256(t.encode()).hexdigest(), t) for i, t in enumerate(texts)]
    plain = {}
    for i, text in enumerate(texts):
        plain.setdefault(text, []).append(i)
    assert sorted(grace_groups(iter(rows), table_chars=300)) == sorted(plain.values())
