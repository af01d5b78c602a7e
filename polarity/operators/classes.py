"""Per-class counts, shares and balanced weights.

All outputs have one row per class id 0..K-1, including classes without rows,
so they are built from a K-row class list left-joined to the counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polarity.functions import labels


def class_list(spark: SparkSession, n_classes: int = labels.N_CLASSES) -> DataFrame:
    return spark.range(n_classes).select(F.col("id").cast("int").alias("label"))


def class_counts(rows: DataFrame, n_classes: int = labels.N_CLASSES, group: tuple[str, ...] = ()) -> DataFrame:
    """(group..., label, count) with a zero row for each empty class.

    ``group`` columns (for example a request or split id) each get all K
    classes, by exploding the literal class list per group key.
    """
    spark = rows.sparkSession
    counts = rows.groupBy(*group, "label").agg(F.count(F.lit(1)).alias("count"))
    if group:
        ids = F.array(*[F.lit(c) for c in range(n_classes)])
        grid = rows.select(*group).distinct().select(*group, F.explode(ids).alias("label"))
    else:
        grid = class_list(spark, n_classes)
    return (grid.join(counts, [*group, "label"], "left")
            .select(*group, "label", F.coalesce("count", F.lit(0)).cast("long").alias("count")))


def class_distribution(rows: DataFrame, n_classes: int = labels.N_CLASSES,
                       group: tuple[str, ...] = ()) -> DataFrame:
    """(group..., label, label_name, count, pct): pct = 100·count/total, 1 decimal.

    pct is null when the group has no rows.
    """
    from pyspark.sql import Window

    counts = class_counts(rows, n_classes, group)
    total = F.sum("count").over(Window.partitionBy(*group) if group else Window.partitionBy(F.lit(0)))
    counts = counts.withColumn("_total", total)
    pct = F.when(F.col("_total") == 0, F.lit(None).cast("double")).otherwise(
        F.round(F.lit(100.0) * F.col("count") / F.col("_total"), 1))
    return counts.select(*group, "label", labels.label_name(F.col("label")).alias("label_name"),
                         "count", pct.alias("pct"))


def class_weights(rows: DataFrame, n_classes: int = labels.N_CLASSES) -> DataFrame:
    """(label, count, weight): weight = total / (K · count), 0 for an empty class."""
    counts = class_counts(rows, n_classes)
    total = counts.agg(F.sum("count")).scalar()
    weight = F.when(F.col("count") == 0, F.lit(0.0)).otherwise(
        F.lit(total).cast("double") / (F.lit(n_classes) * F.col("count")))
    return counts.select("label", "count", weight.alias("weight"))
