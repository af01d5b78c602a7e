"""Archives read back against the pages that were written."""

import base64
import hashlib
import struct

import pyarrow.fs
import zstandard
from pyspark.sql import functions as F

from polarity.llm.warc import DICTIONARY_FRAME, file_system, read_archives, write_archives

SCHEMA = "page_id long, url string, html string, sha1 string"


def test_round_trip(spark, scratch):
    htmls = ["<p>one</p>", None, "", "WARC/1.1\r\n\r\nx", "é" * 300_000, *(f"<p>page {i}</p>" for i in range(60))]
    rows = [(i * 7 - 30, None if i % 9 == 0 else f"http://x/{i}\r\nA: b", htmls[i * i % len(htmls)], "clash")
            for i in range(200)]
    archives = write_archives(spark.createDataFrame(rows, SCHEMA).repartition(3), scratch, file_bytes=10_000)
    assert archives.selectExpr("sum(records)").first()[0] == len(rows)
    found = {r.page_id: r for r in read_archives(archives).collect()}
    first = {}
    for page_id, _, html, _ in sorted(rows, key=lambda row: row[0]):
        first.setdefault(html or "", page_id)
    for page_id, url, html, _ in rows:
        row, payload = found.pop(page_id), (html or "").encode()
        keeps = first[html or ""]
        assert row.payload_bytes == len(payload)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (row.record_type, row.refers_to) == (("response", None) if keeps == page_id else ("revisit", keeps))
        assert row.payload is None if keeps != page_id else bytes(row.payload) == payload
        assert row.url == (url and url.replace("\r\n", "%0D%0A"))
    assert not found


def test_records_are_frames_after_a_dictionary_frame(spark, scratch):
    rows = [(i, "http://x/", f"<html><body><p>Some page number {i}</p></body></html>" * 5, "") for i in range(900)]
    path = write_archives(spark.createDataFrame(rows, SCHEMA).coalesce(1), scratch).first().path
    with open(path, "rb") as file:
        magic, size = struct.unpack("<II", file.read(8))
        dictionary, rest = zstandard.ZstdCompressionDict(file.read(size)), file.read()
    assert magic == DICTIONARY_FRAME
    record = zstandard.ZstdDecompressor(dict_data=dictionary).decompress(rest)
    assert record.startswith(b"WARC/1.1\r\n") and record.count(b"WARC-Type") == 1


def test_empty_table(spark, scratch):
    assert read_archives(write_archives(spark.createDataFrame([], SCHEMA), scratch)).count() == 0


def test_many_archives_are_read_by_many_tasks(spark, scratch):
    pages = spark.range(200).selectExpr("id as page_id", "'u' as url", "repeat(cast(id as string), 50) as html")
    archives = write_archives(pages.repartition(8), scratch, file_bytes=300)
    assert archives.count() > 100
    tasks = read_archives(archives).select(F.spark_partition_id().alias("task")).distinct().count()
    assert tasks > archives.count() / 2


def test_names_of_object_stores():
    assert isinstance(file_system("file:///tmp/x")[0], pyarrow.fs.LocalFileSystem)
    files, path = file_system("s3a://bucket/folder?region=eu-central-1")
    assert (files.type_name, path) == ("s3", "bucket/folder")
