"""Bringing class probabilities in line with how often they are right.

Dividing the scores of a model by a temperature (here: multiplying them by a
scale) changes how sure it is, not what it predicts.  The best scale minimises
the mean of -ln(p[label]), which is convex, so one number per model is refined
until its slope vanishes.  Each pass over the rows returns three sums per kind.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from polarity.functions import arrays
from polarity.session import cut_lineage

# Passes after which a scale counts as not found; about ten are usual.
MAX_PASSES = 200
TOLERANCE = 1e-12


def _at(rows: DataFrame, scales: dict[str, float]) -> dict:
    """Mean loss, slope and curvature of each kind at its scale."""
    scale = F.element_at(F.create_map(*[F.lit(x) for pair in scales.items() for x in pair]), F.col("kind"))
    # Relative to the label's score d[label] is 0, and equal scores cancel exactly.
    scaled = rows.where(F.col("kind").isin(*scales)).select("kind", "d", arrays.scale(F.col("d"), scale).alias("z"))
    known = scaled.select("kind", "d", "z", arrays.softmax(F.col("z")).alias("p"))

    def mean(values: Column) -> Column:
        return F.aggregate(F.zip_with("p", values, lambda p, x: p * x), F.lit(0.0), lambda total, x: total + x)

    top = F.array_max("z")
    loss = top + F.log(F.aggregate("z", F.lit(0.0), lambda total, x: total + F.exp(x - top)))
    slopes = known.select("kind", loss.alias("loss"), mean(F.col("d")).alias("slope"),
                          mean(F.transform("d", lambda x: x * x)).alias("square"))
    return {r.kind: r for r in slopes.groupBy("kind").agg(
        F.avg("loss").alias("loss"), F.avg("slope").alias("slope"),
        F.avg(F.col("square") - F.col("slope") * F.col("slope")).alias("curvature")).collect()}


def best_scales(scores: DataFrame) -> DataFrame:
    """(kind, rows, scale, loss_before, loss_after) from (kind, label, z).

    The scale is the smallest one of at least 0 with the least loss.  It is null,
    like the loss after it, where larger scales are always better: when no row has a
    class that scores higher than its label.
    """
    label = F.get("z", F.col("label"))
    rows = cut_lineage(scores.withColumn("_label", label)
                       .select("kind", F.transform("z", lambda x: x - F.col("_label")).alias("d")))
    sizes = {r.kind: r for r in rows.groupBy("kind").agg(
        F.count(F.lit(1)).alias("rows"), F.max(F.array_max("d")).alias("highest")).collect()}
    before = _at(rows, dict.fromkeys(sizes, 1.0)) if sizes else {}
    flat = _at(rows, dict.fromkeys(sizes, 0.0)) if sizes else {}
    found = {kind: (0.0, at.loss) for kind, at in flat.items() if at.slope >= 0}
    found |= {kind: (None, None) for kind, size in sizes.items() if kind not in found and size.highest <= 0}

    bounds = {kind: (0.0, math.inf) for kind in sizes if kind not in found}
    current = dict.fromkeys(bounds, 1.0)
    for _ in range(MAX_PASSES):
        if not current:
            break
        for kind, at in _at(rows, current).items():
            scale, (low, high) = current[kind], bounds[kind]
            low, high = (scale, high) if at.slope < 0 else (low, scale)
            bounds[kind] = low, high
            step = scale - at.slope / at.curvature if at.curvature > 0 else math.inf
            if abs(step - scale) <= TOLERANCE * scale or high - low <= TOLERANCE * high < math.inf:
                found[kind] = scale, at.loss
                del current[kind]
            elif low < step < min(high, 8 * scale):
                current[kind] = step
            else:
                current[kind] = (low + high) / 2 if high < math.inf else 8 * scale
    if current:
        raise RuntimeError(f"no scale found in {MAX_PASSES} passes for {', '.join(sorted(current))}")
    return scores.sparkSession.createDataFrame(
        [(kind, size.rows, found[kind][0], before[kind].loss, found[kind][1]) for kind, size in sizes.items()],
        "kind string, rows long, scale double, loss_before double, loss_after double")


def calibrated(predictions: DataFrame, scales: DataFrame) -> DataFrame:
    """``predictions`` (model_id, z, proba, ...) with the probabilities that the saved scales give.

    ``scales`` has (model_id, scale), a row per model at most.  Models without a
    scale keep their probabilities, and all keep their predicted classes.
    """
    scaled = arrays.softmax(arrays.scale(F.col("z"), F.col("scale")))
    return (predictions.join(F.broadcast(scales.select("model_id", "scale")), "model_id", "left")
            .withColumn("proba", F.when(F.col("scale").isNull(), F.col("proba")).otherwise(scaled)).drop("scale"))
