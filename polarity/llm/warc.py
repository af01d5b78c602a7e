"""Write web pages to dictionary-compressed WARC archives and read them back.

Each ``.warc.zst`` file begins with a skippable frame that holds a Zstandard
dictionary built from the file's own first records.  Every record is a frame
of its own, so a reader can jump to any record's offset, and the dictionary
makes up for what short frames lose.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polarity.session import cut_lineage

#: Payload bytes after which a task begins its next file.
FILE_BYTES = 256 << 20

#: Bytes of records that a dictionary is built from, and its own size.
SAMPLE_BYTES = 2 << 20
DICTIONARY_BYTES = 64 << 10

#: The kind of skippable frame that carries a dictionary.
DICTIONARY_FRAME = 0x184D2A5D

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORDS = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
           "payload_digest string, payload binary")


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z",
                   file_bytes: int = FILE_BYTES) -> DataFrame:
    """Archive ``pages`` (page_id, url, html) below ``folder``; returns ``(path, records)``.

    ``folder`` is a URI or path that every executor can write to.  Of pages
    with equal payloads the one with the smallest page_id becomes a response
    record, the others become revisit records that refer to it.  A null html
    is an empty payload.  A task that is run again writes new files; only the
    files of the run that succeeded are returned.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("sha1", F.sha1("payload"))
    repeated = (rows.groupBy("sha1").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
                .filter("n > 1").drop("n"))
    rows = (rows.join(repeated, "sha1", "left")
            .select("page_id", "url", "payload", "sha1",
                    F.when(F.col("first_id") != F.col("page_id"), F.col("first_id")).alias("refers_to")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = file_system(folder)
        files.create_dir(base, recursive=True)
        records = (record(*row, date) for batch in batches for row in
                   zip(*(column.to_pylist() for column in batch.columns), strict=True))
        for first in records:
            name = f"{uuid.uuid4().hex}.warc.zst"
            with files.open_output_stream(f"{base}/{name}", compression=None) as out:
                n = write_file(out, _until(first, records, file_bytes))
            yield pa.record_batch([pa.array([f"{folder}/{name}"]), pa.array([n], pa.int64())], ["path", "records"])

    return cut_lineage(rows.mapInArrow(write, "path string, records long"))


def file_system(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    # Hadoop has several names for S3, of which PyArrow knows one.
    uri = re.sub("^s3[an]://", "s3://", uri)
    if uri.startswith("file:"):
        uri = "/" + uri.removeprefix("file:").lstrip("/")
    if "://" not in uri:
        return pyarrow.fs.LocalFileSystem(), uri
    return pyarrow.fs.FileSystem.from_uri(uri)


def _until(first: bytes, records: Iterator[bytes], limit: int) -> Iterator[bytes]:
    size = len(first)
    yield first
    while size < limit and (following := next(records, None)) is not None:
        size += len(following)
        yield following


def record(page_id: int, url: str | None, payload: bytes, sha1: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record.  A revisit keeps the HTTP header, which states the payload's length."""
    revisit = refers_to is not None
    http = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            b"Content-Length: %d\r\n\r\n" % len(payload))
    block = http if revisit else http + payload
    header = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
              f"WARC-Record-ID: {record_id(page_id)}", f"WARC-Date: {date}",
              f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(sha1)).decode()}",
              "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:
        header.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    if revisit:
        header += [f"WARC-Refers-To: {record_id(refers_to)}", f"WARC-Profile: {REVISIT_PROFILE}"]
    return "\r\n".join(header).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def record_id(page_id: int) -> str:
    """A record's name: the page's id as the low 64 bits of a UUID."""
    return f"<urn:uuid:{uuid.UUID(int=page_id % (1 << 64))}>"


def page_of(name: str) -> int:
    """The page id that :func:`record_id` put into a record's name."""
    number = uuid.UUID(name.strip("<>").rpartition(":")[2]).int
    return number - (1 << 64) if number >> 63 else number


def write_file(out, records: Iterator[bytes]) -> int:
    """Write one archive: its dictionary, then a frame per record; returns their number."""
    sample, size = [], 0
    for item in records:
        sample.append(item)
        size += len(item)
        if size >= SAMPLE_BYTES:
            break
    dictionary = build_dictionary(sample)
    content = dictionary.as_bytes()
    out.write(struct.pack("<II", DICTIONARY_FRAME, len(content)) + content)
    compressor, n = zstandard.ZstdCompressor(level=3, dict_data=dictionary, write_content_size=True), 0
    for part in (sample, records):
        for item in part:
            out.write(compressor.compress(item))
            n += 1
    return n


def build_dictionary(sample: list[bytes]) -> zstandard.ZstdCompressionDict:
    """A dictionary trained on ``sample``; too small a sample serves as one itself."""
    pieces = [item[at:at + (16 << 10)] for item in sample for at in range(0, len(item), 16 << 10)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(b"".join(pieces)[-DICTIONARY_BYTES:],
                                             dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def read_archives(paths: DataFrame) -> DataFrame:
    """Every record of the archives in column ``path``, with its payload.

    A revisit has the length and digest of the full payload, but no payload.
    The digest of a response is computed from what was read.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                files, local = file_system(path)
                with files.open_input_file(local) as file:
                    yield from _batches(read_file(file))

    # With a count of its own, Spark doesn't merge the tiny partitions of paths into one task.
    return paths.select("path").repartitionByRange(max(1, paths.count()), "path").mapInArrow(read, RECORDS)


def _batches(rows: Iterator[tuple], limit: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    names = [column.split()[0] for column in RECORDS.split(", ")]
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
    out, size = [], 0
    for row in rows:
        out.append(row)
        size += 200 + len(row[-1] or b"")
        if size >= limit:
            yield pa.record_batch([pa.array(x, t) for x, t in zip(zip(*out, strict=True), types, strict=True)], names)
            out, size = [], 0
    if out:
        yield pa.record_batch([pa.array(x, t) for x, t in zip(zip(*out, strict=True), types, strict=True)], names)


def read_file(file) -> Iterator[tuple]:
    """The records of one archive, in order."""
    _, size = struct.unpack("<II", file.read(8))
    content = file.read(size)
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_AUTO)
    stream = io.BufferedReader(zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(
        file, read_across_frames=True), 1 << 16)
    while stream.readline():
        header = _fields(stream)
        block = stream.read(int(header["content-length"]))
        stream.read(4)
        http, payload = block.split(b"\r\n\r\n", 1)
        revisit = header["warc-type"] == "revisit"
        length = int(http.lower().rpartition(b"content-length:")[2].split(b"\r\n")[0]) if revisit else len(payload)
        digest = header["warc-payload-digest"].removeprefix("sha1:") if revisit else \
            base64.b32encode(hashlib.sha1(payload).digest()).decode()
        yield (page_of(header["warc-record-id"]), header.get("warc-target-uri"), header["warc-type"],
               page_of(header["warc-refers-to"]) if revisit else None, length, digest, None if revisit else payload)


def _fields(stream) -> dict[str, str]:
    fields = {}
    while (line := stream.readline().rstrip(b"\r\n")):
        name, _, value = line.decode().partition(": ")
        fields[name.lower()] = value
    return fields
