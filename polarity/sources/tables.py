"""Reading the stored tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet in ``data_dir``.

    Only the columns a job selects are read, and its filters reach the scan,
    because Catalyst prunes and pushes them into the Parquet reader.
    """
    return spread(spark.read.parquet(os.path.join(data_dir, f"{name}.parquet")))


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over all cores when its files give fewer splits than that.

    A small table stored as one Parquet row group is read by one task, and
    every narrow step after it (cleaning, tokenising, exploding) would run
    single-threaded.  A large table already has more splits than cores and
    is returned unchanged.  Column pruning and filters still reach the scan
    through the round-robin repartition.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= parallelism:
        return df
    return df.repartition(parallelism)
