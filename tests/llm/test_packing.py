"""Packed pieces against the tokenizers library, and the promises of a packing."""

import os
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from polarity.llm.packing import WordTokenizer, cut_lengths, pack

TEXTS = ["", None, "  ", "it's we'll 'sabc d''s 'S 're're x'", "12a3 ²x ½ ΑΣ Σας İstanbul é ﬁ <|endoftext|> !!'s a b\x1cc",
         "a" * 5000, "'", "汉字 😀😀 ñ", "some words again " * 3000, "some words again " * 700]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def plain(vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_tokenizer_equals_the_library(vocabulary, plain):
    texts = [text or "" for text in TEXTS]
    assert [ids.tolist() for ids in WordTokenizer(vocabulary).encode(texts)] == [plain(text) for text in texts]


def test_characters_newer_than_python(vocabulary, plain):
    letters = [chr(c) for c in (0x1C89, 0xA7CB, 0xA7DC, 0x105C0, 0x1E5F8, 0x378)]
    texts = ["plain", *(f"a{c}b 1{c}2 {c} <|endoftext|>" for c in letters), "", "plain again"]
    assert [ids.tolist() for ids in WordTokenizer(vocabulary).encode(texts)] == [plain(text) for text in texts]


def test_every_id_lies_in_one_piece_and_sequences_have_no_gaps(spark, vocabulary, plain):
    rows = [(i, TEXTS[i % len(TEXTS)] if i % 3 else f"word {i} " * (i % 97), 0) for i in range(300)]
    pieces = pack(spark.createDataFrame(rows, "doc_id long, text string, length int"), vocabulary).toPandas()
    for (doc_id, text, _), (_, own) in zip(rows, pieces.sort_values("start").groupby("doc_id"), strict=True):
        ids = np.frombuffer(b"".join(own["ids"]), "<u4").tolist()
        assert ids == [*plain(text), 2] and set(own.doc_tokens) == {len(ids)}
        assert own.start.tolist() == [0, *accumulate(own.length)][:-1]
    padding = 0
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        used = int(own.length.sum())
        assert own.offset.tolist() == [0, *accumulate(own.length)][:-1] and used <= 4096
        padding += 0 if used & (used - 1) == 0 else 4096 - used
    assert padding < 0.02 * pieces.length.sum()


def test_cut_lengths_add_up():
    for length in range(1, 9000, 7):
        assert sum(cut_lengths(length)) == length and min(cut_lengths(length)) > 0


def test_empty_table(spark, vocabulary):
    assert pack(spark.createDataFrame([], "doc_id long, text string"), vocabulary).count() == 0
