"""Pack tokenised documents into training sequences of a fixed length.

Harmonic packing: a piece of more than 1/(j+1) and at most 1/j of the capacity
belongs to class j, and each sequence of class j takes exactly j such pieces.
No sequence is ever searched for a best fit, so each task packs its own
documents in one pass.  Documents are cut so that pieces nearly fill their
class's share, which keeps padding near one per cent.
"""

from __future__ import annotations

import functools
import unicodedata
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polarity.llm.word_index import NUMBER, SPACE, UNASSIGNED, WordIndex, character_classes, code_points

CAPACITY = 4096

#: The share of its slot that a piece may leave empty before it is cut instead.
SLACK = 1 / 32

#: Pieces of at most CAPACITY / SMALL tokens share one class, filled end to end.
SMALL = 64

#: Characters tokenised at a time.
BATCH_CHARS = 1 << 19

PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
          "sequence_id long, offset long")


WORD_END = b"\xff"


def byte_of_symbol() -> dict[str, int]:
    """The byte each character of a byte-level vocabulary file stands for.

    Visible Latin-1 characters stand for themselves; the other bytes, in
    order, are written with the characters from U+0100 on.
    """
    visible = [b for b in range(256) if chr(b).isprintable() and chr(b) != " "]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class WordTokenizer:
    """A word-level BPE vocabulary, applied once to each distinct word.

    The vocabulary lower-cases, drops white space and merges within words
    only (runs of letters, single digits, runs of symbols, and the endings
    's 't 're 've 'm 'll 'd), so a text's ids are its words' ids end to end.
    """

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        self.library.encode_special_tokens = True
        vocabulary = self.library.get_vocab(with_added_tokens=False)
        raw = byte_of_symbol()
        # The same merges in another library's much faster core.  A token that
        # ends a word ends in WORD_END there, a byte that UTF-8 never contains.
        ranks = {bytes(raw[c] for c in token.removesuffix("</w>")) + WORD_END * token.endswith("</w>"): i
                 for token, i in vocabulary.items()}
        core = tiktoken.Encoding("word_bpe", pat_str=r"\S+", mergeable_ranks=ranks, special_tokens={})
        self.encode_word = core._core_bpe.encode_single_piece
        self._reset()
        self.words = WordIndex(self._add, self._reset)

    def _reset(self) -> None:
        self.ids, self.used = np.zeros(1 << 16, np.uint32), 0
        self.begins, self.counts, self.n_words = np.zeros(1 << 16, np.int64), np.zeros(1 << 16, np.int64), 0

    def _add(self, words: list[str]) -> None:
        ids = [self.encode_word(word.encode() + WORD_END) for word in words]
        counts = np.array([len(x) for x in ids], np.int64)
        flat = np.fromiter((i for x in ids for i in x), np.uint32, int(counts.sum()))
        while self.used + len(flat) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        while self.n_words + len(counts) > len(self.counts):
            self.begins = np.concatenate([self.begins, np.zeros_like(self.begins)])
            self.counts = np.concatenate([self.counts, np.zeros_like(self.counts)])
        self.ids[self.used:self.used + len(flat)] = flat
        self.begins[self.n_words:self.n_words + len(counts)] = self.used + np.cumsum(counts) - counts
        self.counts[self.n_words:self.n_words + len(counts)] = counts
        self.used += len(flat)
        self.n_words += len(counts)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids (uint32) of each text, without special tokens."""
        # One sigma for all positions: the vocabulary lower-cases letter by letter.
        codes, bounds = code_points([unicodedata.normalize("NFC", x).replace("Σ", "σ").lower()
                                     for x in texts])
        starts, lengths = word_spans(codes)
        rows = self.words.look_up(codes, starts, lengths)
        counts = self.counts[rows]
        ends = np.cumsum(counts)
        total = int(ends[-1]) if len(ends) else 0
        ids = self.ids[np.arange(total) + np.repeat(self.begins[rows] - (ends - counts), counts)]
        cuts = np.concatenate([[0], ends])[np.searchsorted(starts, bounds)]
        encoded = [ids[a:b] for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)]
        # Characters that Python doesn't know yet may be letters to the library.
        unknown = np.flatnonzero(character_classes()[codes] == UNASSIGNED)
        for i in np.unique(np.searchsorted(bounds, unknown, side="right") - 1).tolist():
            encoded[i] = np.array(self.library.encode(texts[i], add_special_tokens=False).ids, np.uint32)
        return encoded


def word_spans(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of each word: letters, one digit, symbols, or an ending like 's."""
    classes = character_classes()[codes]
    before = np.concatenate([[SPACE], classes[:-1]])
    first = (classes != SPACE) & ((classes != before) | (classes == NUMBER))
    quotes = np.flatnonzero(first & (codes == ord("'")))
    padded = np.concatenate([codes, np.zeros(3, np.uint32)])
    one, two = padded[quotes + 1], padded[quotes + 2]
    short = np.isin(one, [ord(c) for c in "stmd"])
    long = np.zeros(len(quotes), bool)
    for ending in ("re", "ve", "ll"):
        long |= (one == ord(ending[0])) & (two == ord(ending[1]))
    # Such an ending is one word; whatever follows it directly starts another.
    for found, size in ((quotes[short], 2), (quotes[long], 3)):
        first[found + 1] = False
        after = found + size
        after = after[after < len(codes)]
        first[after] = classes[after] != SPACE
    starts = np.flatnonzero(first)
    # A word ends at the next word or at white space.
    spaces = np.flatnonzero(classes == SPACE)
    stops = np.concatenate([spaces, [len(codes)]])[np.searchsorted(spaces, starts)]
    return starts, np.minimum(np.append(starts[1:], len(codes)), stops) - starts


@functools.lru_cache(maxsize=1)
def load_tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def cut_lengths(length: int, capacity: int = CAPACITY, slack: float = SLACK, small: int = SMALL) -> list[int]:
    """Cut a document of ``length`` tokens into pieces that fill their class's share."""
    pieces = [capacity] * (length // capacity)
    length %= capacity
    while length:
        share = capacity // length
        if share >= small or length >= (capacity // share) * (1 - slack):
            pieces.append(length)
            break
        pieces.append(capacity // (share + 1))
        length -= pieces[-1]
    return pieces


class HarmonicPacker:
    """Assign pieces to sequences; full sequences are handed out as they fill."""

    def __init__(self, capacity: int = CAPACITY, slack: float = SLACK, small: int = SMALL):
        self.capacity, self.slack, self.small = capacity, slack, small
        self.open: dict[int, list[tuple]] = defaultdict(list)
        self.end_to_end: list[tuple] = []
        self.filled = self.sequences = 0

    def add(self, doc_id, ids: np.ndarray) -> Iterator[tuple]:
        start = 0
        for length in cut_lengths(len(ids), self.capacity, self.slack, self.small):
            piece = (doc_id, start, ids[start:start + length], len(ids))
            start += length
            share = self.capacity // length
            if share >= self.small:
                yield from self._append(piece)
                continue
            self.open[share].append(piece)
            if len(self.open[share]) == share:
                yield from self._sequence(self.open.pop(share))

    def finish(self) -> Iterator[tuple]:
        """Lay what is left end to end; the last sequences have power-of-two lengths."""
        for pieces in self.open.values():
            for piece in pieces:
                yield from self._append(piece)
        self.open.clear()
        rest, self.end_to_end = self.end_to_end, []
        while rest:
            room = 1 << (sum(len(piece[2]) for piece in rest).bit_length() - 1)
            taken = []
            while room:
                doc_id, start, ids, total = rest.pop(0)
                taken.append((doc_id, start, ids[:room], total))
                if len(ids) > room:
                    rest.insert(0, (doc_id, start + room, ids[room:], total))
                room -= len(taken[-1][2])
            yield from self._sequence(taken)

    def _append(self, piece: tuple) -> Iterator[tuple]:
        doc_id, start, ids, total = piece
        while len(ids):
            part = ids[:self.capacity - self.filled]
            self.end_to_end.append((doc_id, start, part, total))
            self.filled += len(part)
            start, ids = start + len(part), ids[len(part):]
            if self.filled == self.capacity:
                full, self.end_to_end, self.filled = self.end_to_end, [], 0
                yield from self._sequence(full)

    def _sequence(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for doc_id, start, ids, total in pieces:
            yield doc_id, start, len(ids), ids.astype("<u4").tobytes(), total, self.sequences, offset
            offset += len(ids)
        self.sequences += 1


def pack(documents: DataFrame, tokenizer_file: str, end_id: int = 2, id_column: str = "doc_id",
         text_column: str = "text", capacity: int = CAPACITY) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    Each document's ids are followed by ``end_id``; a null or empty text is
    that id alone.  Returns one row per piece: the document's id, where the
    piece starts in it, its length and ids (little-endian unsigned 32-bit), the
    document's token count, and the sequence and offset it lies at.  Sequences
    are meant to be padded to ``capacity``, except those of a power-of-two
    length, which end a task's share.  Nothing is shuffled.
    """
    rows = documents.select(F.col(id_column).cast("long").alias("doc_id"),
                            F.coalesce(text_column, F.lit("")).alias("text"))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, packer = load_tokenizer(tokenizer_file), HarmonicPacker(capacity)
        first_sequence = TaskContext.get().partitionId() << 40
        out: list[tuple] = []
        size = 0

        def flush() -> pa.RecordBatch:
            columns = [list(x) for x in zip(*out, strict=True)]
            columns[5] = [first_sequence + n for n in columns[5]]
            types = [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 3
            out.clear()
            return pa.record_batch([pa.array(x, t) for x, t in zip(columns, types, strict=True)],
                                   ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        for ids, texts in _groups(batches):
            for doc_id, tokens in zip(ids, tokenizer.encode(texts), strict=True):
                out.extend(packer.add(doc_id, np.append(tokens, np.uint32(end_id))))
                size += len(tokens)
            if size > 1 << 20 and out:
                yield flush()
                size = 0
        out.extend(packer.finish())
        if out:
            yield flush()

    return rows.mapInArrow(packed, PIECES).withColumnRenamed("doc_id", id_column)


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[str]]]:
    """Ids and texts of consecutive rows, about ``BATCH_CHARS`` characters at a time."""
    for batch in batches:
        ids, texts, size = [], [], 0
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            ids.append(doc_id)
            texts.append(text.as_py())
            size += len(texts[-1])
            if size >= BATCH_CHARS:
                yield ids, texts
                ids, texts, size = [], [], 0
        if ids:
            yield ids, texts
