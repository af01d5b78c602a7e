"""Align the tokens that two tokenizers make of the same texts.

Both tokenizers cut the same bytes, so their tokens can be matched by byte
offsets.  Where a token of each ends, both sides can be cut.  Such a common end
is looked up near the middle of an interval by bisection, and the two halves are
divided in the same way, until an interval has no common end left: its tokens are
a group, the smallest piece in which both sides hold the same bytes.

Tokens whose byte ranges overlap are linked.  How often a pair of ids is linked in
the whole corpus shows which token of one vocabulary stands for which of the
other.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polarity.llm.byte_bpe import SPLIT_PATTERN
from polarity.operators.joins import BROADCAST_ROWS, lookup_join
from polarity.session import cut_lineage, work_dir

#: Texts aligned together, and the characters after which a long one is cut.
TEXTS_AT_ONCE = 64
PIECE_CHARS = 1 << 16


@functools.lru_cache(maxsize=2)
def byte_level_tokenizer(path: str):
    """A function from texts to arrays of ids, and the bytes of each id.

    ``path`` is a byte-level BPE tokenizer in JSON.  Its ids are the ranks of its
    merges, which the faster encoder used here takes.  Special tokens are left
    out, so their strings are ordinary text.
    """
    import tiktoken

    with open(path, encoding="utf-8") as file:
        tokenizer = json.load(file)
    # Printable bytes stand for themselves, the others for the characters from U+0100 on.
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (byte for byte in range(256) if byte not in plain)
    byte_of = {chr(byte): byte for byte in plain} | {chr(256 + n): byte for n, byte in enumerate(others)}
    special = {token["content"] for token in tokenizer["added_tokens"]}
    ranks = {bytes(map(byte_of.__getitem__, token)): i for token, i in tokenizer["model"]["vocab"].items()
             if token not in special}
    encoding = tiktoken.Encoding("byte_level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    token_bytes = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        token_bytes[i] = token
    return lambda texts: [np.array(encoding.encode_ordinary(text), np.int64) for text in texts], token_bytes


@functools.lru_cache(maxsize=2)
def piece_tokenizer(path: str):
    """The same for a SentencePiece model, which puts a space before each text."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    token_bytes = [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i)
                   else model.id_to_piece(i).replace("▁", " ").encode() for i in range(model.get_piece_size())]
    return lambda texts: [np.array(ids, np.int64) for ids in model.encode(texts, num_threads=1)], token_bytes


def pieces(text: str, size: int = PIECE_CHARS) -> list[str]:
    """Cut a long text at single spaces between letters or digits.

    No token of either kind reaches across such a space from the left, so the
    tokens of the pieces, each with a space before it, are those of the text.
    """
    found, begin = [], 0
    while len(text) - begin > size:
        at = text.find(" ", begin + size)
        while at >= 0 and not (text[at - 1].isalnum() and text[at + 1:at + 2].isalnum()):
            at = text.find(" ", at + 1)
        if at < 0:
            break
        found.append(text[begin:at])
        begin = at + 1
    return [*found, text[begin:]]


def common_ends(first: np.ndarray, second: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Mark the ends in ``first`` that ``second`` has too, by divide and conquer.

    ``low[i]:high[i]`` are the intervals of ``first`` to search; both arrays
    ascend.  All intervals are divided at once.  In each, the ends around the
    middle are looked up by bisection, further and further out until one is
    common.  An interval without any is left whole.
    """
    common = np.zeros(len(first), bool)
    some = high > low
    low, high, reach = low[some], high[some], np.full(int(some.sum()), 2)
    while len(low):
        middle = (low + high) // 2
        begin, stop = np.maximum(low, middle - reach), np.minimum(high, middle + reach)
        length = stop - begin
        offset = np.cumsum(length) - length
        at = np.arange(length.sum()) + np.repeat(begin - offset, length)
        place = np.minimum(np.searchsorted(second, first[at]), len(second) - 1)
        away = at - np.repeat(middle, length)
        # The nearest common end: even numbers lie right of the middle, odd ones left.
        rank = np.where(second[place] == first[at], 2 * np.abs(away) + (away < 0), 2 * len(first) + 2)
        nearest = np.minimum.reduceat(rank, offset)
        found = nearest < 2 * len(first) + 2
        distance = nearest // 2
        cut = middle + np.where(nearest % 2 == 1, -distance, distance)
        common[cut[found]] = True
        # Nothing nearer to the middle than the cut is common, so the halves leave that out.
        wider = ~found & (length < high - low)
        left, right = np.minimum(cut, middle - distance + 1), np.maximum(cut + 1, middle + distance)
        low, high, reach = (np.concatenate(parts) for parts in (
            (low[found], right[found], low[wider]), (left[found], high[found], high[wider]),
            (np.full(2 * int(found.sum()), 2), 4 * reach[wider])))
        some = high > low
        low, high, reach = low[some], high[some], reach[some]
    return common


class Alignment:
    """The aligned tokens of several texts, end to end.

    ``first`` and ``second`` hold the ids, ``first_text`` and ``second_text`` the
    text of each; groups are numbered from 0 over all texts.
    """

    def __init__(self, first: list[np.ndarray], second: list[np.ndarray], sizes: tuple[np.ndarray, np.ndarray]):
        self.first, self.second = np.concatenate(first), np.concatenate(second)
        self.first_text, self.second_text = (np.repeat(np.arange(len(ids)), [len(i) for i in ids]) for ids in (first, second))
        first_ends, second_ends = np.cumsum(sizes[0][self.first]), np.cumsum(sizes[1][self.second])
        stops = np.cumsum([len(ids) for ids in first])
        cuts = common_ends(first_ends, second_ends, np.concatenate([[0], stops[:-1]]), stops - 1)
        cuts[stops - 1] = True
        self.groups = int(cuts.sum())
        self.group_text = self.first_text[cuts]
        self.first_group = np.cumsum(cuts) - cuts
        self.second_group = np.searchsorted(first_ends[cuts], second_ends)
        # The tokens of ``second`` that overlap one of ``first`` are neighbours.
        begin = np.searchsorted(second_ends, first_ends - sizes[0][self.first], "right")
        length = np.searchsorted(second_ends, first_ends) - begin + 1
        self.link_first = np.repeat(np.arange(len(self.first)), length)
        self.link_second = np.arange(length.sum()) + np.repeat(begin - np.cumsum(length) + length, length)

    def in_order(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids in order of groups, those of ``first`` before those of ``second``; whether each
        belongs to ``second``; and whether it is the last of its group's side."""
        of_second = np.concatenate([np.zeros(len(self.first), bool), np.ones(len(self.second), bool)])
        side = 2 * np.concatenate([self.first_group, self.second_group]) + of_second
        order = np.argsort(side, kind="stable")
        side = side[order]
        return np.concatenate([self.first, self.second])[order], of_second[order], np.append(side[1:] != side[:-1], True)


def align(texts: DataFrame, first_file: str, second_file: str, id_column: str = "doc_id",
          text_column: str = "text", piece_chars: int = PIECE_CHARS) -> DataFrame:
    """Tokenise and align every text: ``(id, n_a, n_b, n_groups, groups_sha256, links)``.

    Token A is one of the byte-level tokenizer in ``first_file``, token B of the
    SentencePiece model in ``second_file``.  The groups are digested as decimal
    ids, ``a1,a2|b1;a3|b2,b3``.  ``links`` has ``a * size of B's vocabulary + b``
    for each pair of overlapping tokens.  A text that is null or empty, or that
    either tokenizer can't give back byte by byte, has no tokens.
    """
    second_size = len(piece_tokenizer(second_file)[1])
    link = "int" if len(byte_level_tokenizer(first_file)[1]) * second_size < 2**31 else "long"
    rows = texts.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    names = ["id", "n_a", "n_b", "n_groups", "groups_sha256", "links"]

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (first_ids, first_bytes), (second_ids, second_bytes) = byte_level_tokenizer(first_file), piece_tokenizer(second_file)
        sizes = tuple(np.array([len(token) for token in tokens]) for tokens in (first_bytes, second_bytes))
        # An id with what follows it: another one of its side, the other side or the next group.
        written = [f"{i}{end}" for ends in (",|", ",;") for end in ends for i in range(max(map(len, sizes)))]
        n_written = len(written) // 4
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                some = batch.slice(at, TEXTS_AT_ONCE)
                first, second, kept = [], [], []
                for number, text in enumerate(some.column("text").to_pylist()):
                    parts = pieces(text, piece_chars) if text else []
                    a = first_ids([" " + part for part in parts])
                    b = second_ids(parts)
                    whole = (" " + text).encode()
                    if parts and all(b"".join(map(tokens.__getitem__, np.concatenate(ids).tolist())) == whole
                                     for tokens, ids in ((first_bytes, a), (second_bytes, b))):
                        first.append(np.concatenate(a))
                        second.append(np.concatenate(b))
                        kept.append(number)
                counts = np.zeros((4, some.num_rows), np.int64)
                digests, links = [""] * some.num_rows, np.zeros(0, np.int64)
                if kept:
                    found = Alignment(first, second, sizes)
                    counts[:, kept] = [np.bincount(of, minlength=len(kept)) for of in (
                        found.first_text, found.second_text, found.group_text, found.first_text[found.link_first])]
                    ids, of_second, last = found.in_order()
                    words = list(map(written.__getitem__, (ids + n_written * (2 * of_second + last)).tolist()))
                    stops = np.cumsum(counts[0, kept] + counts[1, kept]).tolist()
                    for number, begin, stop in zip(kept, [0, *stops], stops, strict=False):
                        digests[number] = hashlib.sha256("".join(words[begin:stop])[:-1].encode()).hexdigest()
                    links = found.first[found.link_first] * second_size + found.second[found.link_second]
                offsets = pa.array(np.concatenate([[0], np.cumsum(counts[3])]).astype(np.int32))
                values = pa.array(links.astype(np.int32 if link == "int" else np.int64))
                yield pa.record_batch([some.column("id"), *map(pa.array, counts[:3]), pa.array(digests),
                                       pa.ListArray.from_arrays(offsets, values)], names)

    return (rows.mapInArrow(aligned, f"id long, n_a long, n_b long, n_groups long, groups_sha256 string, links array<{link}>")
            .withColumnRenamed("id", id_column))


def link_counts(links: DataFrame, second_size: int) -> DataFrame:
    """``(link, times, best)``: how often each pair of ids is linked, and whether no other pair of its B id is more often."""
    counts = cut_lineage(links.groupBy("link").agg(F.count("*").alias("times")))
    second = F.col("link") % second_size
    # One row per id of B's vocabulary, however large the corpus is.
    most = counts.groupBy(second.alias("second")).agg(F.max("times").alias("most"))
    return (counts.withColumn("second", second).join(F.broadcast(most), "second")
            .select("link", "times", (F.col("times") == F.col("most")).cast("long").alias("best")))


def correspondence(texts: DataFrame, first_file: str, second_file: str, id_column: str = "doc_id",
                   text_column: str = "text", broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """How well the tokens of every text correspond, judged by the whole corpus.

    To the columns of ``align`` but its links come ``n_links``, ``n_best`` (links
    that are the most frequent one of their B id, ties included) and
    ``count_sum`` (the corpus-wide counts of the text's links, added up).

    Texts are tokenised once; what they become is stored in the checkpoint
    folder and read twice, to count the links and to look the counts up.  Up to
    ``broadcast_rows`` counts are broadcast, those of the most frequent pairs.
    """
    spark = texts.sparkSession
    folder = os.path.join(work_dir(spark, "aligned-tokens"), "texts")
    # Ids may repeat or be missing, so each stored row gets a number of its own.
    (align(texts, first_file, second_file, id_column, text_column)
     .withColumn("row", F.monotonically_increasing_id()).write.parquet(folder))
    rows = spark.read.parquet(folder)
    links = rows.select("row", F.explode("links").alias("link"))
    counts = cut_lineage(link_counts(links, len(piece_tokenizer(second_file)[1])))
    sums = (lookup_join(links, counts, "link", "times", broadcast_rows).groupBy("row")
            .agg(F.sum("best").alias("n_best"), F.sum("times").alias("count_sum")))
    texts = rows.withColumn("n_links", F.size("links").cast("long")).drop("links")
    return texts.join(sums, "row", "left").select(
        id_column, "n_a", "n_b", "n_groups", "n_links", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")], "groups_sha256")
