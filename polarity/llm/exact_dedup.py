"""Exact de-duplication of texts by recursive hash partitioning.

Copies are first merged inside each input partition, so however many copies a
text has, few of them travel.  The rest is hash-partitioned by a shuffle; a
bucket whose distinct texts exceed memory is partitioned again into spill
files by the next hash digit, until each part fits an in-memory hash table.
The tables are Python dicts: open addressing, with complete keys compared.
"""

from __future__ import annotations

import pickle
import tempfile
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polarity.session import work_dir

#: Characters of distinct text that one table holds.
TABLE_CHARS = 32 << 20

#: Spill files of each further partitioning.
FAN_OUT = 16


def exact_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     table_chars: int = TABLE_CHARS) -> DataFrame:
    """Name the surviving copy of every text: one row per input row.

    Two texts are copies when they are identical after each run of ASCII white
    space is replaced by one space; a null text counts as empty.  Returns
    ``(id, keep_id, group_size, kept, text_sha256)``, where ``keep_id`` is the
    smallest id of the group.  Ids must be unique and not null.
    """
    spark = documents.sparkSession
    text = F.regexp_replace(F.coalesce(text_column, F.lit("")), r"[\x20\x09-\x0D]+", " ")
    rows = documents.select(F.col(id_column).alias("id"), text.alias("text"))
    rows = rows.select("id", "text", F.sha2("text", 256).alias("sha256"))

    def merge_local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, size = {}, 0
        for batch in batches:
            out = []
            for key, content, sha in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                first = table.get(content)
                out.append((key, key if first is None else first, sha, content if first is None else None))
                if first is None:
                    # A full table starts anew; texts met again then travel once more.
                    if size + len(content) > table_chars:
                        table, size = {}, 0
                    table[content] = key
                    size += len(content)
            yield _batch(out, ("id", "local_id", "sha256", "text"), (pa.int64(), pa.int64(), pa.string(), pa.string()))

    # Which copy comes first depends on the order of rows, so this is computed once and stored.
    stored = work_dir(spark, "local-copies")
    rows.mapInArrow(merge_local, "id long, local_id long, sha256 string, text string").write.parquet(stored)
    merged = spark.read.parquet(stored)

    # One row per text and partition, with what that partition holds of it.
    local = merged.groupBy("local_id").agg(F.min("id").alias("smallest"), F.count("*").alias("copies"))
    first = merged.filter(F.col("text").isNotNull()).select("local_id", "sha256", "text")

    def resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def texts():
            for batch in batches:
                yield from zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True)

        out = []
        for group in grace_groups(texts(), table_chars):
            out += [(key, group[0]) for key in group]
            if len(out) >= 10_000:
                yield _batch(out, ("local_id", "group_id"), (pa.int64(), pa.int64()))
                out = []
        if out:
            yield _batch(out, ("local_id", "group_id"), (pa.int64(), pa.int64()))

    groups = first.repartition("sha256").mapInArrow(resolve, "local_id long, group_id long").join(local, "local_id")
    sizes = groups.groupBy("group_id").agg(F.min("smallest").alias("keep_id"), F.sum("copies").alias("group_size"))
    named = groups.select("local_id", "group_id").join(sizes, "group_id")
    return (merged.select("id", "local_id", "sha256").join(named, "local_id")
            .select(F.col("id").alias(id_column), "keep_id", "group_size",
                    (F.col("id") == F.col("keep_id")).alias("kept"), F.col("sha256").alias("text_sha256")))


def grace_groups(rows: Iterable[tuple], table_chars: int = TABLE_CHARS, digit: int = 0) -> Iterator[list]:
    """Group ``(id, sha256, text)`` rows by text; yields the ids of each group.

    Texts that find the table full go to spill files by the hash digit at
    ``digit`` and are grouped after it.  The files have no name, so they vanish
    with the task however it ends.
    """
    table: dict[str, list] = {}
    size, files = 0, {}
    for key, sha, text in rows:
        group = table.get(text)
        if group is not None:
            group.append(key)
        elif not files and (not table or size + len(text) <= table_chars):
            table[text] = [key]
            size += len(text)
        else:
            part = int(sha[digit % len(sha)], FAN_OUT)
            if part not in files:
                files[part] = tempfile.TemporaryFile()
            pickle.dump((key, sha, text), files[part])
    yield from table.values()
    table.clear()
    for file in files.values():
        file.seek(0)
        with file:
            yield from grace_groups(_spilled(file), table_chars, digit + 1)


def _spilled(file) -> Iterator[tuple]:
    while True:
        try:
            yield pickle.load(file)
        except EOFError:
            return


def _batch(rows: list[tuple], names: tuple, types: tuple) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[] for _ in names]
    return pa.record_batch([pa.array(list(x), t) for x, t in zip(columns, types, strict=True)], list(names))
