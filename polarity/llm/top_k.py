"""Exact top-k inner-product search by the three-phase uniform threshold.

A score is a sum over slices of the vector's dimensions.  First, each block of
candidates lists, slice by slice, its best partial scores for each query; the
k-th best of their sums is a score that k candidates are known to reach.  That
cutoff goes back to all blocks.  A candidate that reaches it must reach an equal
share of it in at least one slice, so only such candidates are collected, and
their scores are then computed in full.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from polarity.session import cut_lineage

#: Vectors that travel together; each block of queries meets each block of candidates.
QUERY_BLOCK = CANDIDATE_BLOCK = 8192

#: Queries of a block that are scored at a time, which bounds a task's memory.
SCORED_TOGETHER = 512

SLICES = 4


def integer_vector(vector: Column, factor: int = 64) -> Column:
    """Each component as ``floor(factor * x)``; null if any is null or not finite."""
    usable = ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * factor)))


def top_k(vectors: DataFrame, is_query: Column, k: int = 20, id_column: str = "vec_id",
          vector_column: str = "vector", query_block: int = QUERY_BLOCK,
          candidate_block: int = CANDIDATE_BLOCK, slices: int = SLICES) -> DataFrame:
    """The ``k`` best candidates of every query by inner product, itself excluded.

    ``vector_column`` holds arrays of integers; rows where it is null take no
    part, and a shorter array counts as padded with zeros.  Rows for which
    ``is_query`` holds are the queries, all rows are candidates.  Returns
    ``(query_id, rank, id, score)``; ties go to the smaller id.  Each query meets
    every block of candidates, so the work is queries times candidates.
    """
    rows = vectors.filter(F.col(vector_column).isNotNull()).select(
        F.col(id_column).alias("id"), F.col(vector_column).alias("vector"), is_query.alias("asks"))
    n, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    n_blocks, n_query_blocks = math.ceil(n / candidate_block) or 1, math.ceil(asking / query_block) or 1

    def blocks(part: DataFrame, name: str, count: int) -> DataFrame:
        # Ids are dealt out by hash, so the blocks are of about equal size.
        return (part.groupBy(F.pmod(F.xxhash64("id"), F.lit(count)).alias(name))
                .agg(F.sort_array(F.collect_list(F.struct("id", "vector"))).alias(f"{name}_rows")))

    queries = blocks(rows.filter("asks"), "query_block", n_query_blocks)
    pairs = (blocks(rows, "block", n_blocks)
             .withColumn("query_block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_query_blocks - 1).cast("long"))))
             .repartition("query_block", "block"))

    # A query finds itself too, so one more known score makes the cutoff safe.
    listed = k + 1

    def lower_bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for asked, offered in _pairs(batches):
            partial = _partial_scores(asked, offered, slices)
            best = _listed_sums(partial, listed)
            yield pa.record_batch([pa.array(asked[0]), _lists(best, pa.float64())], ["query_id", "best"])

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for asked, offered, cutoffs in _pairs(batches):
            partial = _partial_scores(asked, offered, slices)
            found = _above(partial, np.array([cutoffs.get(q, -np.inf) for q in asked[0].tolist()]))
            query, other, score = [], [], []
            for i, (at, scores) in enumerate(found):
                own = offered[0][at] != asked[0][i]
                at, scores = at[own], scores[own]
                order = np.lexsort((offered[0][at], -scores))[:k]
                query.append(np.full(len(order), asked[0][i]))
                other.append(offered[0][at[order]])
                score.append(scores[order])
            yield pa.record_batch([pa.array(np.concatenate(x).astype(np.int64)) for x in (query, other, score)],
                                  ["query_id", "id", "score"])

    met = pairs.join(queries, "query_block").select("query_block_rows", "block_rows")
    known = met.mapInArrow(lower_bounds, "query_id long, best array<double>")
    cutoff = (known.select("query_id", F.explode("best").alias("score")).groupBy("query_id")
              .agg(F.slice(F.sort_array(F.collect_list("score"), asc=False), 1, listed).alias("scores"))
              .filter(F.size("scores") == listed).select("query_id", F.element_at("scores", listed).alias("cutoff")))
    cutoffs = (cut_lineage(cutoff).groupBy(F.pmod(F.xxhash64("query_id"), F.lit(n_query_blocks)).alias("query_block"))
               .agg(F.map_from_entries(F.collect_list(F.struct("query_id", "cutoff"))).alias("cutoffs")))
    met = (pairs.join(queries.join(cutoffs, "query_block", "left"), "query_block")
           .select("query_block_rows", "block_rows", "cutoffs"))
    found = met.mapInArrow(candidates, "query_id long, id long, score long")
    best = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("order"), "id", "score"))), 1, k)
    return (found.groupBy("query_id").agg(best.alias("best"))
            .select("query_id", F.posexplode("best").alias("rank", "hit"))
            .select("query_id", (F.col("rank") + 1).alias("rank"), F.col("hit.id").alias(id_column), "hit.score"))


def _pairs(batches: Iterator[pa.RecordBatch], size: int = SCORED_TOGETHER) -> Iterator[tuple]:
    """Some queries of a block, its candidates and, in the second phase, its cutoffs."""
    for batch in batches:
        for i in range(batch.num_rows):
            (ids, vectors), offered = (_matrix(batch.column(c)[i].values) for c in (0, 1))
            cutoffs = [dict(column[i].as_py() or ()) for column in batch.columns[2:]]
            for at in range(0, len(ids), size):
                yield (ids[at:at + size], vectors[at:at + size]), offered, *cutoffs


def _matrix(rows: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
    """Ids, and vectors as the rows of a matrix, padded with zeros."""
    ids, vectors = rows.field("id").to_numpy(zero_copy_only=False), rows.field("vector")
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    values = np.zeros((len(ids), int(lengths.max(initial=0))), np.int64)
    values[np.arange(values.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return ids, values


def _partial_scores(asked: tuple, offered: tuple, slices: int) -> list[np.ndarray]:
    """Scores by slice of dimensions, in a type that holds every sum exactly."""
    left, right = asked[1], offered[1]
    width = min(left.shape[1], right.shape[1])
    bound = width * float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0))
    kind = np.float32 if bound < 2**24 else np.float64 if bound < 2**53 else np.int64
    cuts = [width * i // slices for i in range(slices + 1)]
    return [left[:, a:b].astype(kind) @ right[:, a:b].astype(kind).T for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


def _listed_sums(partial: list[np.ndarray], k: int) -> list[np.ndarray]:
    """For each query the k best full scores among the heads of its slice lists."""
    k = min(k, partial[0].shape[1])
    heads = np.concatenate([np.argpartition(x, x.shape[1] - k, axis=1)[:, x.shape[1] - k:] for x in partial], axis=1)
    scores = sum(np.take_along_axis(x, heads, axis=1) for x in partial)
    best = []
    for listed, values in zip(heads, scores, strict=True):
        distinct = np.unique(listed, return_index=True)[1]
        best.append(np.sort(values[distinct])[::-1][:k])
    return best


def _above(partial: list[np.ndarray], cutoffs: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query, places and scores of candidates that reach its cutoff."""
    share = (cutoffs / len(partial))[:, None]
    reaches = partial[0] >= share
    for scores in partial[1:]:
        reaches |= scores >= share
    for i, cutoff in enumerate(cutoffs):
        at = np.flatnonzero(reaches[i])
        scores = sum(x[i, at] for x in partial)
        enough = scores >= cutoff
        yield at[enough], scores[enough]


def _lists(rows: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    offsets = np.cumsum([0, *map(len, rows)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([*rows, np.zeros(0)]), kind))
