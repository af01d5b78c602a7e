"""Session-level helpers: work folders for checkpoints and written tables."""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage or write intermediate tables put them below this
    folder, which on a cluster must be shared storage visible to every
    executor.  The setting is read from the session; when it is unset, a local
    run gets a fresh folder under the system temp dir, and a cluster an error.
    """
    jsc = spark.sparkContext._jsc
    current = jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    conf_dir = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if conf_dir:
        spark.sparkContext.setCheckpointDir(conf_dir)
        return jsc.sc().getCheckpointDir().get()
    if not jsc.sc().isLocal():
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    import tempfile

    local = tempfile.mkdtemp(prefix="polarity-ckpt-")
    spark.sparkContext.setCheckpointDir(local)
    return jsc.sc().getCheckpointDir().get()


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the checkpoint root for one job run."""
    root = checkpoint_root(spark)
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")


def own_table(spark: SparkSession, data_dir: str, name: str) -> str:
    """Where the session keeps the table ``name`` that belongs to a data folder."""
    return os.path.join(checkpoint_root(spark), f"{name}-{hashlib.sha256(data_dir.encode()).hexdigest()[:16]}")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder and return a short plan.

    Reliable checkpoints survive the loss of executors, unlike cached or
    locally checkpointed blocks.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Like ``cut_lineage``, but as compressed columns, which take a fraction of the room of a checkpoint."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bucketed_table(df: DataFrame, key: str, name: str, buckets: int | None = None) -> DataFrame:
    """Write ``df`` as a table bucketed by ``key`` in the checkpoint folder.

    Unlike a checkpoint, a bucketed table tells later plans how its rows are
    partitioned, so joins and aggregations on ``key`` run without a shuffle.
    ``release_tables`` removes it.
    """
    spark = df.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = f"{name}_{uuid.uuid4().hex[:12]}"
    path = work_dir(spark, table)
    df.write.bucketBy(buckets, key).sortBy(key).option("path", path).saveAsTable(table)
    _written[table] = path
    return spark.table(table)


#: Tables that this process wrote with ``bucketed_table`` and their folders.
_written: dict[str, str] = {}


def release_tables(spark: SparkSession) -> None:
    """Drop the intermediate tables that this process wrote, and their files.

    Call it once the results that were computed from them are stored.
    """
    while _written:
        table, path = _written.popitem()
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
