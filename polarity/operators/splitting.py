"""Reproducible train/test splits and per-epoch mini-batches.

The outcome depends only on the seed and the set of rows, never on partitioning
or file order.  The split ranks rows by a seeded 64-bit hash of their id; batches
number them once and permute the numbers in each epoch.  Both counts come from
``ordering.consecutive_index``, so a class with most of the rows is still ranked by
many tasks.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from polarity.functions import labels
from polarity.operators.classes import class_counts
from polarity.operators.ordering import consecutive_index
from polarity.session import cut_lineage

DEFAULT_TEST_SHARE = 0.2
DEFAULT_SEED = 42


def test_quotas(rows: DataFrame, test_share: float = DEFAULT_TEST_SHARE,
                n_classes: int = labels.N_CLASSES) -> DataFrame:
    """(label, count, test): test rows per class by largest remainder.

    The test set has T = ceil(share · N) rows; class c gets floor(T·n_c/N),
    and the classes with the largest remainders (ties by lower label) get one
    more until T is reached.  Computed on the K-row count table.
    """
    return quotas(class_counts(rows, n_classes), test_share)


def quotas(counts: DataFrame, test_share: float = DEFAULT_TEST_SHARE) -> DataFrame:
    """``test_quotas`` from a table of (label, count)."""
    everyone = Window.partitionBy(F.lit(0))
    n = F.sum("count").over(everyone)
    t = F.ceil(F.lit(test_share) * n).cast("long")
    with_t = counts.withColumn("_n", n).withColumn("_t", t)
    safe_n = F.when(F.col("_n") == 0, F.lit(1)).otherwise(F.col("_n"))
    # The product of two row counts can exceed a long.
    with_t = (with_t.withColumn("_n", safe_n)
              .withColumn("_tc", F.col("_t").cast("decimal(19,0)") * F.col("count").cast("decimal(19,0)"))
              .withColumn("_base", F.expr("_tc div _n"))
              .withColumn("_rem", F.expr("_tc % _n")))
    with_t = with_t.withColumn("_left", F.col("_t") - F.sum("_base").over(everyone))
    order = Window.partitionBy(F.lit(0)).orderBy(F.col("_rem").desc(), F.col("label"))
    with_t = with_t.withColumn("_rank", F.row_number().over(order))
    extra = F.when(F.col("_rank") <= F.col("_left"), F.lit(1)).otherwise(F.lit(0))
    return with_t.select("label", "count", (F.col("_base") + extra).cast("long").alias("test"))


def stratified_split(rows: DataFrame, test_share: float = DEFAULT_TEST_SHARE, seed: int = DEFAULT_SEED,
                     n_classes: int = labels.N_CLASSES) -> DataFrame:
    """(doc_id, label, split): 'test' for each class's quota of hash-ranked rows."""
    quotas = test_quotas(rows, test_share, n_classes).select("label", "test")
    keyed = rows.select("doc_id", "label", F.xxhash64(F.lit(seed), F.col("doc_id")).alias("_h"))
    ranked = consecutive_index(keyed, "_h", [F.col("_h"), F.col("doc_id")], out="_r",
                               leading="label", per_leading=True)
    return (ranked.join(F.broadcast(quotas), "label")
            .select("doc_id", "label",
                    F.when(F.col("_r") < F.col("test"), F.lit("test")).otherwise(F.lit("train")).alias("split")))


def split_class_balance(rows: DataFrame, test_share: float = DEFAULT_TEST_SHARE,
                        n_classes: int = labels.N_CLASSES) -> DataFrame:
    """(split, label, count): the class sizes of both parts, from the quotas alone."""
    quotas = test_quotas(rows, test_share, n_classes)
    return quotas.select(F.explode(F.array(
        F.struct(F.lit("train").alias("split"), "label", (F.col("count") - F.col("test")).alias("count")),
        F.struct(F.lit("test").alias("split"), "label", F.col("test").alias("count")))).alias("r")
    ).select("r.split", "r.label", F.col("r.count").cast("long").alias("count"))


def shuffled_position(number: Column, n_rows: int, seed: int, epoch: Column) -> Column:
    """Where row ``number`` (0 to n_rows - 1) stands in the order of an epoch.

    A keyed permutation, so no row has to know about the others: a Feistel
    network over (number div width, number mod width), whose halves take turns in
    being moved by a hash of the other.  The rectangle of both halves has a few
    places more than there are rows.  A row that lands on one of these moves on
    until it is back among the rows, which keeps the positions distinct.
    """
    height = max(1, math.isqrt(n_rows))
    width = max(1, -(-n_rows // height))

    def permuted(x: Column) -> Column:
        high, low = F.floor(x / width), x % width
        for turn in range(0, 4, 2):
            high = (high + F.pmod(F.xxhash64(F.lit(seed), epoch, F.lit(turn), low), F.lit(height))) % height
            low = (low + F.pmod(F.xxhash64(F.lit(seed), epoch, F.lit(turn + 1), high), F.lit(width))) % width
        return high * width + low

    position = permuted(number.cast("long"))
    # There are fewer surplus places than the height, which is small beside the
    # number of rows: beyond 1,600 rows, 40 moves in a row end outside with a chance below 1e-60.
    surplus = height * width - n_rows
    if not surplus:
        return position
    moves = F.sequence(F.lit(1), F.lit(min(surplus, 40)))
    return F.when(position < n_rows, position).otherwise(
        F.aggregate(moves, position, lambda at, _: F.when(at < n_rows, at).otherwise(permuted(at))))


def epoch_orders(spark: SparkSession, n_rows: int, seed: int, epochs: int) -> Callable[[np.ndarray, int], np.ndarray]:
    """``shuffled_position`` as a function of (row numbers, epoch from 0) for arrays.

    The hashes of a half depend on that half alone, so a few tables of about
    √n_rows values hold them all.  A closure, so that workers need not have this package.
    """
    height = max(1, math.isqrt(n_rows))
    width = max(1, -(-n_rows // height))
    halves = spark.range(max(height, width)).select("id", F.explode(F.sequence(F.lit(1), F.lit(epochs))).alias("epoch"))
    hashes = halves.select("epoch", "id", *[
        F.pmod(F.xxhash64(F.lit(seed), "epoch", F.lit(turn), "id"), F.lit((height, width)[turn % 2])).alias(f"t{turn}")
        for turn in range(4)]).toArrow().sort_by([("epoch", "ascending"), ("id", "ascending")])
    moves = [hashes[f"t{turn}"].to_numpy().astype(np.int64).reshape(epochs, -1) for turn in range(4)]

    def permuted(x: np.ndarray, epoch: int) -> np.ndarray:
        high, low = x // width, x % width
        for turn in range(0, 4, 2):
            high = (high + moves[turn][epoch][low]) % height
            low = (low + moves[turn + 1][epoch][high]) % width
        return high * width + low

    def positions(number: np.ndarray, epoch: int) -> np.ndarray:
        position = permuted(number, epoch)
        while len(outside := np.flatnonzero(position >= n_rows)):
            position[outside] = permuted(position[outside], epoch)
        return position

    return positions


def numbered_rows(rows: DataFrame) -> DataFrame:
    """``(doc_id, number)``: the rows counted from 0, once for all epochs."""
    return consecutive_index(rows.select("doc_id"), "doc_id", [F.col("doc_id")], out="number")


def epoch_batches(rows: DataFrame, epochs: int = 20, batch_size: int = 256, seed: int = DEFAULT_SEED) -> DataFrame:
    """(epoch, batch, doc_id): a fresh order per epoch, cut into batches.

    Batches 0..ceil(N/batch_size)-2 hold exactly ``batch_size`` rows; the last
    holds the rest.  Rows are numbered once; each epoch then works out their
    positions in place.
    """
    if epochs < 1 or batch_size < 1:
        raise ValueError("epochs and batch_size must be positive")
    numbered = cut_lineage(numbered_rows(rows))
    position = shuffled_position(F.col("number"), numbered.count(), seed, F.col("epoch"))
    return (numbered.select("doc_id", "number", F.explode(F.sequence(F.lit(1), F.lit(epochs))).alias("epoch"))
            .select("epoch", F.floor(position / batch_size).cast("int").alias("batch"), "doc_id"))
