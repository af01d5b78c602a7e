"""Reading the labelled corpus from headed, tab-separated text files.

The files have a header line (``PhraseId``, ``SentenceId``, ``Phrase``,
``Sentiment``, possibly more columns after these).  A cell holding a tab,
quote, carriage return or newline is quoted, with inner quotes doubled, so a
phrase may span several physical lines.

Whether a line break ends a record depends on all quotes before it: it does when
their number is even.  So a large file is read in two passes, both by many tasks.
The first counts the quotes in every split of a file.  The running sum of these
counts, one row per split, tells each task of the second pass whether its split
begins within a quoted cell.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

TSV_SCHEMA = "PhraseId long, SentenceId long, Phrase string, Sentiment int"

#: How a record's cells are written.  With ``multiLine``, line breaks within cells stay as they are.
CELLS = {"sep": "\t", "quote": '"', "escape": '"', "multiLine": "true", "mode": "PERMISSIVE", "nullValue": "",
         "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

#: A whole record, or its part at the end (``OPEN``), within (``MIDDLE``) or at the begin (``CLOSE``) of a split.
WHOLE, OPEN, MIDDLE, CLOSE = range(4)


def _join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join lines that a quoted line break divides; what crosses a split comes out in parts.

    The first line of a file is its header and is left out.
    """
    held: list[str] = []
    split, opened, quoted = None, True, False

    def output(rows: list[tuple], names=("file", "begin", "part", "record")) -> pa.RecordBatch:
        types = (pa.string(), pa.int64(), pa.int32(), pa.string())
        return pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), types, strict=True)], names)

    for batch in batches:
        files, begins = batch.column("file"), batch.column("begin").to_numpy(zero_copy_only=False)
        changed = (begins[1:] != begins[:-1]) | pc.not_equal(files[1:], files[:-1]).to_numpy(zero_copy_only=False)
        starts = [0, *(np.flatnonzero(changed) + 1).tolist(), batch.num_rows]
        for start, stop in zip(starts, starts[1:], strict=False):
            if start == stop:
                continue
            lines = batch.slice(start, stop - start)
            if (files[start].as_py(), int(begins[start])) != split:
                if held:
                    yield output([(*split, OPEN if opened else MIDDLE, "\n".join(held))])
                held, split, quoted = [], (files[start].as_py(), int(begins[start])), lines.column("quoted")[0].as_py()
                opened = not quoted
                if split[1] == 0:
                    lines = lines.slice(1)
                    if not lines.num_rows:
                        continue
            quotes = pc.count_substring(lines.column("line"), '"').to_numpy(zero_copy_only=False)
            after = (np.cumsum(quotes) + quoted) % 2 == 1
            before = np.concatenate([[quoted], after[:-1]])
            whole = lines.filter(pa.array(~before & ~after))
            yield pa.record_batch([whole.column("file"), whole.column("begin"),
                                   pa.array(np.full(whole.num_rows, WHOLE, np.int32)), whole.column("line")],
                                  ["file", "begin", "part", "record"])
            divided = np.flatnonzero(before | after)
            joined = []
            for line, goes_on in zip(lines.column("line").take(pa.array(divided)).to_pylist(), after[divided], strict=True):
                held.append(line)
                if not goes_on:
                    joined.append((*split, WHOLE if opened else CLOSE, "\n".join(held)))
                    held, opened = [], True
            if joined:
                yield output(joined)
            quoted = bool(after[-1])
    if held:
        yield output([(*split, OPEN if opened else MIDDLE, "\n".join(held))])


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """``(record)``: the records of headed text files, without the header lines.

    Records that cross from one split into another are put together from their
    parts, for which the files are read once more.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("value").alias("line"), F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("begin"))
    quotes = F.length("line") - F.length(F.replace("line", F.lit('"')))
    before = Window.partitionBy("file").orderBy("begin").rowsBetween(Window.unboundedPreceding, -1)
    splits = lines.groupBy("file", "begin").agg(F.sum(quotes).alias("quotes")).select(
        "file", "begin", (F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2 == 1).alias("quoted"))
    # One short row for each split, which is 128 MB of text unless set otherwise.
    found = lines.join(F.broadcast(splits), ["file", "begin"]).select("file", "begin", "quoted", "line").mapInArrow(
        _join_lines, "file string, begin long, part int, record string")
    # At most two parts of records for each split: one that goes on from before and one that goes on behind it.
    in_file = Window.partitionBy("file").orderBy("begin", F.col("part") == OPEN)
    crossing = (found.filter(F.col("part") != WHOLE)
                .withColumn("number", F.count_if(F.col("part") == OPEN).over(in_file))
                .groupBy("file", "number").agg(F.array_sort(F.collect_list(F.struct("begin", "record"))).alias("parts"))
                .select(F.array_join("parts.record", "\n").alias("record")))
    return found.filter(F.col("part") == WHOLE).select("record").unionByName(crossing)


def read_phrases_tsv(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, text, rating) from TSV files, one row per data row, repeats kept.

    Reads with a declared schema.  An empty cell is null; placeholders such
    as ``NA``, ``None``, ``null`` or ``nan`` stay text, and white space inside
    cells is kept.  Ratings are taken as written, including values outside
    0-4.  Lines may end with a carriage return, and blank lines are skipped.
    """
    record = F.when(F.col("record").endswith("\r"), F.expr("left(record, length(record) - 1)")).otherwise(F.col("record"))
    cells = (read_records(spark, path).select(record.alias("record")).filter(F.trim("record") != "")
             .select(F.from_csv("record", TSV_SCHEMA, CELLS).alias("cells")))
    return cells.select(F.col("cells.PhraseId").alias("doc_id"), F.col("cells.Phrase").alias("text"),
                        F.col("cells.Sentiment").alias("rating"))
