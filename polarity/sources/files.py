"""Small files on the cluster file system (markers, settings), via Hadoop FS.

Going through Hadoop's ``FileSystem`` keeps these writes on the same shared
store as the tables they describe (HDFS, object stores, local paths in
tests).
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def create_new(spark: SparkSession, path: str, content: str) -> bool:
    """Create ``path`` with ``content``; False when it already has content.

    Of several writers one wins.  Object stores check for an existing file only
    when the write is conditional, so that is asked for; other file systems check
    anyway.  An empty file is what a writer leaves that died before it wrote, so it
    is replaced.  A failed write raises an error.
    """
    fs, p = _fs(spark, path)
    left_empty = fs.exists(p)
    if left_empty and fs.getFileStatus(p).getLen() > 0:
        return False
    try:
        out = (fs.createFile(p).recursive().overwrite(left_empty)
               .opt("fs.option.create.conditional.overwrite", not left_empty).build())
        out.write(bytearray(content.encode("utf-8")))
        out.close()
    except Py4JJavaError:
        if read_text(spark, path):
            return False
        raise
    return True


def written_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files in ``path`` that have content; none when there is no such folder."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p) if st.getLen() > 0]


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(p), "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)
