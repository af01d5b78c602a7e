"""Top-k search against the full score matrix."""

import math
import random

from pyspark.sql import functions as F

from polarity.llm.top_k import integer_vector, top_k

SCHEMA = "vec_id long, embedding array<float>, score string"


def search(spark, rows, k, **settings):
    vectors = spark.createDataFrame(rows, SCHEMA).withColumn("vector", integer_vector(F.col("embedding")))
    found = top_k(vectors, F.col("vec_id") % 5 == 0, k, **settings).collect()
    return sorted((r.query_id, r.rank, r.vec_id, r.score) for r in found)


def plain(rows, k):
    usable = {i: [math.floor(64 * x) for x in v] for i, v, _ in rows
              if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for q in (i for i in usable if i % 5 == 0):
        scores = sorted((-sum(a * b for a, b in zip(usable[q], v, strict=False)), i) for i, v in usable.items() if i != q)
        out += [(q, n, i, -s) for n, (s, i) in enumerate(scores[:k], 1)]
    return sorted(out)


def test_ties_negative_scores_and_unusable_vectors(spark):
    rng = random.Random(2)
    rows = [(i, [rng.randrange(-8, 9) / 8 for _ in range(10)], "x") for i in range(300)]
    rows += [(300 + i, [0.5] * 10, None) for i in range(60)]
    rows += [(400, None, ""), (405, [None] * 10, ""), (410, [math.nan] * 10, ""), (415, [math.inf] * 10, ""),
             (420, [], ""), (425, [0.25] * 4, ""), (430, [3e7] * 10, "")]
    # Blocks far smaller than the table, so the cutoff has to travel between them.
    assert search(spark, rows, 7, query_block=16, candidate_block=50) == plain(rows, 7)


def test_fewer_candidates_than_asked_for(spark):
    rows = [(i, [float(i), 1.0], "") for i in range(6)]
    assert search(spark, rows, 20) == plain(rows, 20)
    assert search(spark, [], 3) == []
    assert search(spark, [(5, [1.0], "")], 3) == []
