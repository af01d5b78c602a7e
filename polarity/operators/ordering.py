"""Order-dependent operators that stay distributed.

A global ``row_number()`` without ``partitionBy`` moves every row into one
task.  The helpers here give the same answers with bounded tasks: rows are
bucketed by ranges of a numeric leading key, ranked inside their bucket, and
shifted by the sizes of the buckets before them (a table with one row per
bucket).
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from polarity.session import cut_lineage

# Rows per ranking bucket; one bucket is sorted by one task.
ROWS_PER_BUCKET = 2_000_000

# A search for the n-th key counts keys in this many ranges at a time, and
# sorts the keys of one range once it holds no more than SORTED_KEYS.
KEY_RANGES = 4096
SORTED_KEYS = 100_000


def consecutive_index(df: DataFrame, range_key: str, order: list[Column], out: str = "idx",
                      leading: str | None = None, per_leading: bool = False,
                      rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Number the rows 0, 1, 2, ... in ``order`` without a single-task sort.

    ``range_key`` is a numeric column that ``order`` sorts by first (ascending);
    rows are split into ranges of it, so the result does not depend on where
    the range boundaries fall.  ``leading``, when given, is a low-cardinality
    integer column sorted before everything else (for example a gram size).
    With ``per_leading`` the numbering restarts at 0 for each ``leading``
    value.  ``order`` must give every row a distinct position for the
    numbering to be reproducible.
    """
    full_order = ([F.col(leading)] if leading else []) + list(order)
    # Counting and ranking both read the input: materialise it once.
    df = cut_lineage(df)
    n = df.count()
    if n <= rows_per_bucket:
        part = [F.col(leading)] if (leading and per_leading) else [F.lit(0)]
        w = Window.partitionBy(*part).orderBy(*full_order)
        return df.withColumn(out, (F.row_number().over(w) - 1).cast("long"))
    buckets = math.ceil(n / rows_per_bucket)
    probs = [i / buckets for i in range(1, buckets)]
    keyed = df.withColumn("_range_key", F.col(range_key).cast("double"))
    cuts = sorted(set(keyed.approxQuantile("_range_key", probs, min(0.001, 0.1 / buckets))))
    splits = [-math.inf] + [c for c in cuts if math.isfinite(c)] + [math.inf]
    bucketed = Bucketizer(splits=splits, inputCol="_range_key", outputCol="_bucket",
                          handleInvalid="keep").transform(keyed)
    lead = F.col(leading).cast("long") if leading else F.lit(0).cast("long")
    bucketed = (bucketed.withColumn("_lead", lead)
                .withColumn("_bucket", F.col("_bucket").cast("int")))
    sizes = bucketed.groupBy("_lead", "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_lead", "_bucket",
        (F.sum("_size").over(
            Window.partitionBy("_lead" if per_leading else F.lit(0)).orderBy("_lead", "_bucket"))
         - F.col("_size")).alias("_offset"))
    w = Window.partitionBy("_lead", "_bucket").orderBy(*order)
    ranked = bucketed.withColumn("_rn", F.row_number().over(w))
    return (ranked.join(F.broadcast(offsets), ["_lead", "_bucket"])
            .withColumn(out, (F.col("_offset") + F.col("_rn") - 1).cast("long"))
            .drop("_lead", "_bucket", "_rn", "_offset", "_size", "_range_key"))


def first_n_by(df: DataFrame, key: str, n: int, keys: DataFrame | None = None) -> DataFrame:
    """The rows with the ``n`` smallest values of the unique integer column ``key``.

    The cut-off is found from counts per range of the key: the range that
    holds the n-th value is divided again until few keys are left in it.  The
    full rows are then filtered in place, without moving them.  ``keys`` gives
    the keys alone where that is cheaper than to read them from ``df``.
    """
    if n <= 0:
        return df.limit(0)
    return df.where(F.col(key) <= F.lit(nth_smallest(df.select(key) if keys is None else keys, key, n)))


def nth_smallest(keys: DataFrame, key: str, n: int) -> int | None:
    """The n-th smallest value of a unique integer column; its largest when it has fewer."""
    low, high, count = keys.agg(F.min(key), F.max(key), F.count(key)).first()
    if count <= n:
        return high
    while count > SORTED_KEYS:
        width = (high - low) // KEY_RANGES + 1
        # Decimals hold the distance between any two long values.
        place = F.expr(f"(cast(`{key}` as decimal(20, 0)) - {low}) div {width}")
        counts = keys.where(F.col(key).between(low, high)).groupBy(place.alias("place")).count()
        for place, count in sorted(tuple(row) for row in counts.collect()):
            if n <= count:
                break
            n -= count
        low, high = low + place * width, min(high, low + (place + 1) * width - 1)
    return keys.where(F.col(key).between(low, high)).orderBy(key).limit(n).agg(F.max(key)).first()[0]
