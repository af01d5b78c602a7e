"""Show how quality filters interact when they are applied in any order.

One pass over the bytes of each text finds which filters it fails.  The pass is a
finite-state transducer driven by two tables: the next state for every state and
byte, and what to put out on the way (a capital, a character, a symbol, the begin
or end of a word).  A byte alone decides the next state, so all bytes of a batch
are looked up at once.  The words it finds go into a hash table that compares
their bytes, which counts the distinct ones exactly.

From there on only counts per combination of failed filters matter: at most 32
for each part of the corpus, whatever its size.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Filters in the order of their bits: few words, few distinct words, many
#: capitals, symbols, and a text that a smaller id has too.
FILTERS = "ABCDE"
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITAL_PERCENT = 3
SYMBOLS = b"#$%&*|"

#: States of the transducer: between words or within one.
BETWEEN, WITHIN = 0, 1
#: What it puts out for a byte, as bits.
CAPITAL, CHARACTER, SYMBOL, BEGIN, END = 1, 2, 4, 8, 16

#: Texts whose bytes are looked up together.
TEXTS_AT_ONCE = 256


def transducer_tables() -> tuple[np.ndarray, np.ndarray]:
    """The next state, and the output, for each state and byte."""
    byte = np.arange(256)
    space = np.isin(byte, [0x20, *range(0x09, 0x0E)])
    next_state = np.tile(np.where(space, BETWEEN, WITHIN).astype(np.uint8), (2, 1))
    output = np.zeros((2, 256), np.uint8)
    output[:, ord("A"):ord("Z") + 1] |= CAPITAL
    # The second and later bytes of a character are 10xxxxxx.
    output[:, (byte & 0xC0) != 0x80] |= CHARACTER
    output[:, list(SYMBOLS)] |= SYMBOL
    output[BETWEEN, ~space] |= BEGIN
    output[WITHIN, space] |= END
    return next_state, output


NEXT_STATE, OUTPUT = transducer_tables()


def first_of_their_kind(data: bytes, begins: np.ndarray, ends: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Mark one of all equal words ``data[begins[i]:ends[i]]`` of each owner.

    All words are inserted into an open-addressing table at once.  Equal words
    look at the same slots in the same order, so one of them gets a slot and the
    others find it there.  A word counts as found only if its bytes are equal.
    """
    lengths = ends - begins
    # A word of up to eight bytes is a number; a longer one is hashed.
    padded = np.frombuffer(data + bytes(16 - len(data) % 8), np.uint64)
    shift = ((begins & 7) * 8).astype(np.uint64)
    content = padded[begins >> 3] >> shift
    content |= np.where(shift > 0, padded[(begins >> 3) + 1] << ((np.uint64(64) - shift) & np.uint64(63)), np.uint64(0))
    content &= np.uint64(2**64 - 1) >> ((8 - np.minimum(lengths, 8)) * 8).astype(np.uint64)
    for i in np.flatnonzero(lengths > 8).tolist():
        content[i] = hash(data[begins[i]:ends[i]]) & (2**64 - 1)

    size = 1 << max(3, (2 * len(begins)).bit_length())
    mixed = (content + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xBF58476D1CE4E5B9)
    slot = ((mixed ^ (mixed >> np.uint64(32))) & np.uint64(size - 1)).astype(np.int64)
    table = np.full(size, -1, np.int64)
    first = np.zeros(len(begins), bool)
    waiting = np.arange(len(begins))
    while len(waiting):
        free = waiting[table[slot[waiting]] < 0]
        table[slot[free]] = free
        holder = table[slot[waiting]]
        first[waiting[holder == waiting]] = True
        waiting, holder = waiting[holder != waiting], holder[holder != waiting]
        equal = ((content[waiting] == content[holder]) & (lengths[waiting] == lengths[holder])
                 & (owner[waiting] == owner[holder]))
        for i in np.flatnonzero(equal & (lengths[waiting] > 8)).tolist():
            a, b = waiting[i], holder[i]
            equal[i] = data[begins[a]:ends[a]] == data[begins[b]:ends[b]]
        waiting = waiting[~equal]
        slot[waiting] = (slot[waiting] + 1) & (size - 1)
    return first


def text_counts(texts: list[bytes]) -> dict[str, np.ndarray]:
    """Words, distinct words, capitals, characters and symbols of each text."""
    # A space after each text ends its last word.
    data = b" ".join([*texts, b""])
    codes = np.frombuffer(data, np.uint8)
    lengths = np.array([len(text) + 1 for text in texts])
    begin_of_text = np.cumsum(lengths) - lengths
    reached = NEXT_STATE[BETWEEN][codes]
    left = np.concatenate([np.array([BETWEEN], np.uint8), reached[:-1]])
    output = OUTPUT.ravel()[left.astype(np.uint16) * 256 + codes]

    def total(bit: int) -> np.ndarray:
        return np.add.reduceat((output & bit) != 0, begin_of_text, dtype=np.int64)

    begins, ends = np.flatnonzero(output & BEGIN), np.flatnonzero(output & END)
    words = total(BEGIN)
    owner = np.repeat(np.arange(len(texts)), words)
    distinct = np.bincount(owner[first_of_their_kind(data, begins, ends, owner)], minlength=len(texts))
    return {"words": words, "distinct": distinct, "capitals": total(CAPITAL),
            "characters": total(CHARACTER) - 1, "symbols": total(SYMBOL)}


def failed_alone(counts: dict[str, np.ndarray]) -> np.ndarray:
    """The bits of the filters A to D that each text fails, which depend on the text alone."""
    failed = [counts["words"] < MIN_WORDS,
              100 * counts["distinct"] < MIN_DISTINCT_PERCENT * counts["words"],
              100 * counts["capitals"] > MAX_CAPITAL_PERCENT * counts["characters"],
              counts["symbols"] > 0]
    return sum(flag.astype(np.int32) << bit for bit, flag in enumerate(failed))


def failures(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
             part_column: str = "lang") -> DataFrame:
    """``(id, part, failed, content)`` for every document.

    ``failed`` has the bits of the filters A to D; equal texts have the same
    ``content``, a SHA-256 digest.  A null text counts as empty, a null part as ''.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.coalesce(F.col(part_column).cast("string"), F.lit("")).alias("part"),
                            F.coalesce(text_column, F.lit("")).cast("binary").alias("text"))

    def examine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                some = batch.slice(at, TEXTS_AT_ONCE)
                texts = some.column("text").to_pylist()
                content = [hashlib.sha256(text).digest() for text in texts]
                yield pa.record_batch([some.column("id"), some.column("part"), pa.array(failed_alone(text_counts(texts))),
                                       pa.array(content, pa.binary())], ["id", "part", "failed", "content"])

    return rows.mapInArrow(examine, "id long, part string, failed int, content binary")


def combinations(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``(part, failed, documents, good, toxic)``: counts per combination of failed filters.

    Copies of a text fail the same filters but for E, so they are counted
    together, and only the rows with the smallest id of a text pass E.  Rows
    without an id are neither copies nor originals.
    """
    repeated = F.lit(1 << FILTERS.index("E"))
    rows = (failures(documents)
            .withColumn("content", F.when(F.col("id").isNotNull(), F.col("content")))
            .groupBy("id", "part", "failed", "content").agg(F.count("*").alias("documents")))
    marks = (labels.groupBy(F.col("doc_id").alias("id"))
             .agg(F.max((F.col("quality") == 1).cast("long")).alias("good"),
                  F.max((F.col("toxic") == 1).cast("long")).alias("toxic")))
    counts = ["documents", "good", "toxic"]
    marked = rows.join(marks, "id", "left").select("id", "part", "failed", "content", "documents", *[
        (F.col("documents") * F.coalesce(mark, F.lit(0))).alias(mark) for mark in counts[1:]])
    texts = (marked.groupBy("content", "part", "failed")
             .agg(*[F.sum(c).alias(c) for c in counts], F.min(F.struct("id", *counts)).alias("first"))
             .withColumn("smallest", F.min("first.id").over(Window.partitionBy("content"))))
    # Rows without an id have no content to compare: all of them are originals.
    originals = [F.when(F.col("content").isNull(), F.col(c)).when(F.col("first.id") == F.col("smallest"), F.col(f"first.{c}"))
                 .otherwise(0) for c in counts]
    either = F.explode(F.array(
        F.struct("failed", *[n.alias(c) for c, n in zip(counts, originals, strict=True)]),
        F.struct((F.col("failed") + repeated).alias("failed"),
                 *[(F.col(c) - n).alias(c) for c, n in zip(counts, originals, strict=True)]))).alias("of")
    return (texts.select("part", either).select("part", "of.*")
            .groupBy("part", "failed").agg(*[F.sum(c).alias(c) for c in counts]))


def filter_interactions(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter removes at each step of every order in which they can be applied.

    One row per part (language), order and step: documents ``kept`` after the
    step, ``removed`` by it, ``redundant`` (they fail its filter but went
    before), ``unique_fails`` (they fail no other filter), labelled good and
    toxic documents lost at the step, and ``shapley``, the filter's removals
    summed over all orders.  Labels of one document count as one; documents
    without labels are neither good nor toxic.
    """
    seen = (combinations(documents, labels).groupBy("part")
            .agg(F.collect_list(F.struct("failed", "documents", "good", "toxic")).alias("seen")))
    orders = F.split(F.lit(" ".join(map("".join, permutations(FILTERS)))), " ")
    bits = [F.expr(f"shiftleft(1, instr('{FILTERS}', substring(filter_order, {step}, 1)) - 1)")
            for step in range(1, len(FILTERS) + 1)]
    steps = F.array(*[F.struct(F.lit(step).alias("step"), bit.alias("own"), sum(bits[:step - 1], F.lit(0)).alias("before"))
                      for step, bit in enumerate(bits, start=1)])
    rows = (seen.select("part", "seen", F.explode(orders).alias("filter_order"))
            .select("part", "seen", "filter_order", F.explode(steps).alias("at")).select("*", "at.*"))

    def total(condition, count: str = "documents", times=lambda of: F.lit(1)) -> Column:
        return F.aggregate(F.filter("seen", condition), F.lit(0).cast("long"),
                           lambda sum_, of: sum_ + (of[count] * times(of)).cast("long"))

    def fails(of):
        return of.failed.bitwiseAND(F.col("own")) != 0

    def gone(of):
        return of.failed.bitwiseAND(F.col("before")) != 0

    # Of the filters that a document fails, each comes first in equally many orders.
    first_in = math.factorial(len(FILTERS))
    return rows.select(
        "part", "filter_order", "step",
        total(lambda of: ~fails(of) & ~gone(of)).alias("kept"),
        total(lambda of: fails(of) & ~gone(of)).alias("removed"),
        total(lambda of: fails(of) & gone(of)).alias("redundant"),
        total(lambda of: of.failed == F.col("own")).alias("unique_fails"),
        total(lambda of: fails(of) & ~gone(of), "good").alias("good_lost"),
        total(lambda of: fails(of) & ~gone(of), "toxic").alias("toxic_lost"),
        total(fails, times=lambda of: F.lit(first_in) / F.bit_count(of.failed)).alias("shapley"))
