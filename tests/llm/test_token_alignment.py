"""Aligned tokens against both libraries and a plain comparison of byte ranges."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from polarity.llm.token_alignment import align, common_ends, correspondence, piece_tokenizer, pieces


@pytest.fixture(scope="module")
def files():
    return tuple(os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(7)
    parts = ["word", " ", "the ", "  ", "\n", "'s", "!?", "2024", "é", "Übermut", " \t", "unbelievably", "汉字", "😀", "ab" * 9]
    odd = ["", None, " ", "x", "a▁b", "<0x41> <unk> <|endoftext|> </s>", "ﬁne   ½", "é", "\x00", "a" * 500,
           "of the people, by the people"]
    return odd + odd[-1:] + ["".join(rng.choices(parts, k=rng.randrange(1, 120))) for _ in range(60)]


def spans(ids, token_bytes):
    end = 0
    for i in ids:
        begin, end = end, end + len(token_bytes(i))
        yield i, begin, end


def plain_alignment(texts, files):
    """Per text: ids of both sides, groups and links, by comparing all pairs of byte ranges."""
    import sentencepiece

    first, second = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    first.encode_special_tokens = True
    byte_of = {v: k for k, v in token_bytes_table().items()}

    def first_bytes(i):
        return bytes(byte_of[c] for c in first.id_to_token(i))

    def second_bytes(i):
        piece = second.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()

    for text in texts:
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids
        b = second.encode(text or "")
        whole = (" " + (text or "")).encode()
        if not text or b"".join(map(first_bytes, a)) != whole or b"".join(map(second_bytes, b)) != whole:
            yield [], [], [], []
            continue
        a, b = list(spans(a, first_bytes)), list(spans(b, second_bytes))
        cuts = sorted({end for *_, end in a} & {end for *_, end in b})
        groups = [tuple([i for i, begin, end in side if low <= begin and end <= high] for side in (a, b))
                  for low, high in zip([0, *cuts], cuts, strict=False)]
        links = [(i, j) for i, begin, end in a for j, start, stop in b if begin < stop and start < end]
        yield a, b, groups, links


def token_bytes_table():
    """The characters that stand for each byte in a byte-level vocabulary."""
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + n) for n, b in enumerate(hidden)}


@pytest.mark.parametrize("broadcast_rows", [10**6, 40])
def test_like_the_plain_comparison(spark, files, texts, broadcast_rows):
    rows = [*enumerate(texts), (None, "no id"), (3, "a repeated id"), (3, "a repeated id")]
    expected = list(plain_alignment([text for _, text in rows], files))
    times = Counter(link for *_, links in expected for link in links)
    most = Counter()
    for (_, j), n in times.items():
        most[j] = max(most[j], n)
    wanted = []
    for (key, _), (a, b, groups, links) in zip(rows, expected, strict=True):
        written = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        wanted.append((key, len(a), len(b), len(groups), len(links), sum(times[x] == most[x[1]] for x in links),
                       sum(times[x] for x in links), hashlib.sha256(written.encode()).hexdigest() if written else ""))
    documents = spark.createDataFrame([(*row, 1) for row in rows], "doc_id long, text string, links int")
    found = [tuple(row) for row in correspondence(documents, *files, broadcast_rows=broadcast_rows).collect()]
    assert sorted(found, key=str) == sorted(wanted, key=str)


def test_long_texts_in_pieces(spark, files):
    rng = random.Random(2)
    text = " ".join(rng.choices(["a", "word,", "12", "\n", "Straße", "don't", " ", "end."], k=4000))
    documents = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert " ".join(pieces(text, 50)) == text and len(pieces(text, 50)) > 50
    assert align(documents, *files, piece_chars=50).collect() == align(documents, *files).collect()


def test_common_ends_in_any_distribution():
    rng = np.random.default_rng(1)
    for share in (0, 0.001, 0.1, 0.9, 1):
        first = np.cumsum(rng.integers(1, 5, 3000))
        second = np.union1d(first[rng.random(3000) < share], rng.integers(0, 9000, 500))
        found = common_ends(first, second, np.array([0, 1000, 1000]), np.array([1000, 1000, 3000]))
        assert (found == np.isin(first, second)).all()


def test_no_documents(spark, files):
    assert correspondence(spark.createDataFrame([], "doc_id long, text string"), *files).collect() == []
    assert len(piece_tokenizer(files[1])[1]) == 32000
