"""Encoding in chunks against encoding whole texts, and the way back to bytes."""

import hashlib
import os
import random

import pytest

from polarity.llm.byte_bpe import decode, encode, load_encoding, token_digests

ODD = ["", None, " ", "it's  we'll\n\n  x", "a" * 900, " " * 700 + "b", "héé ½ 汉字 😀 <|endoftext|> \x00", "1234567 " * 90]


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    parts = ["word", " ", "  ", "\n", "'s", "!?", "12", "é", " \t", "longerword", "汉"]
    return ODD + ["".join(rng.choices(parts, k=rng.randrange(1, 900))) for _ in range(60)]


@pytest.mark.parametrize("chunk", [(64, 16), (200, 50), (1 << 16, 1 << 10)])
def test_chunks_encode_like_the_whole_text(spark, ranks, texts, chunk):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    encoding, whole = load_encoding(ranks), {}
    for row in encode(rows, ranks, chunk_chars=chunk[0], overlap_chars=chunk[1]).orderBy("doc_id", "part").collect():
        whole.setdefault(row.doc_id, []).extend(row.ids)
    assert whole == {i: encoding.encode_ordinary(text or "") for i, text in enumerate(texts)}
    assert all(decode(ids, ranks).decode() == (texts[i] or "") for i, ids in whole.items())
    for row in token_digests(rows, ranks, chunk_chars=chunk[0], overlap_chars=chunk[1]).collect():
        ids = whole[row.doc_id]
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256((texts[row.doc_id] or "").encode()).hexdigest()


def test_empty_table(spark, ranks):
    assert token_digests(spark.createDataFrame([], "doc_id long, text string, id int"), ranks).count() == 0
