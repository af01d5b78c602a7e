"""Byte-level BPE encoding and decoding of texts of any length.

Short texts are encoded where they lie.  A long text is cut into overlapping
chunks that different tasks pre-tokenise.  A chunk may begin inside a
pre-token, so its first boundaries can be wrong, but the boundaries of two
neighbouring chunks agree again within a few characters of their overlap.  The
text is stitched there and the pieces between the stitches are encoded in
parallel.  Decoding joins the raw bytes of the tokens.
"""

from __future__ import annotations

import base64
import functools
import hashlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: How a text is split before merging: contractions, letters, digits, other
#: symbols (each with one leading space) and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

CHUNK_CHARS = 1 << 16
OVERLAP_CHARS = 1 << 10


@functools.lru_cache(maxsize=2)
def load_encoding(ranks_file: str):
    """The vocabulary in ``ranks_file`` (base64 token and rank per line)."""
    import tiktoken

    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def decode(ids, ranks_file: str) -> bytes:
    """The raw bytes of ``ids`` end to end; they need not be valid UTF-8."""
    return load_encoding(ranks_file).decode_bytes(ids)


def encode(texts: DataFrame, ranks_file: str, id_column: str = "doc_id", text_column: str = "text",
           chunk_chars: int = CHUNK_CHARS, overlap_chars: int = OVERLAP_CHARS) -> DataFrame:
    """Token ids of every text: ``(id, part, ids)``, parts from 0, ids as an array.

    The parts of a text are encoded independently and their ids, in order of
    ``part``, are those of the whole text.  A null or empty text has one part
    without ids.  Ids in ``id_column`` must be unique.
    """
    texts = texts.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    whole = texts.filter(F.length("text") <= chunk_chars).withColumn("part", F.lit(0))
    pieces = _stitched(texts.filter(F.length("text") > chunk_chars), chunk_chars, overlap_chars)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks_file)
        for batch in batches:
            for rows in _slices(batch, 256):
                ids = [encoding.encode_ordinary(text) for text in rows.column("text").to_pylist()]
                yield pa.record_batch([rows.column("id"), rows.column("part"), pa.array(ids, pa.list_(pa.int32()))],
                                      ["id", "part", "ids"])

    return (whole.unionByName(pieces).mapInArrow(encoded, "id long, part int, ids array<int>")
            .withColumnRenamed("id", id_column))


def token_digests(texts: DataFrame, ranks_file: str, id_column: str = "doc_id", text_column: str = "text",
                  chunk_chars: int = CHUNK_CHARS, overlap_chars: int = OVERLAP_CHARS) -> DataFrame:
    """Encode and decode every text and keep digests instead of ids.

    Returns ``(id, n_tokens, ids_sha256, decoded_sha256)``: the number of
    tokens, and SHA-256 of the decimal ids joined by spaces and of the decoded
    bytes.  Only texts longer than a chunk are regrouped by id.
    """
    texts = texts.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    schema = "id long, n_tokens long, ids_sha256 string, decoded_sha256 string"

    def encode_whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks_file)
        decimal = [str(i) for i in range(encoding.n_vocab)]
        for batch in batches:
            rows = []
            for key, text in zip(batch.column("id").to_pylist(), batch.column("text"), strict=True):
                ids = encoding.encode_ordinary(text.as_py())
                rows.append((key, len(ids), hashlib.sha256(" ".join([decimal[i] for i in ids]).encode()).hexdigest(),
                             hashlib.sha256(encoding.decode_bytes(ids)).hexdigest()))
            yield pa.record_batch([pa.array(values) for values in zip(*rows, strict=True)],
                                  ["id", "n_tokens", "ids_sha256", "decoded_sha256"])

    def encode_pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = load_encoding(ranks_file)
        for batch in batches:
            ids = [encoding.encode_ordinary(text) for text in batch["text"]]
            yield pd.DataFrame({"id": batch["id"], "part": batch["part"], "n": [len(x) for x in ids],
                                "decimal": [" ".join(map(str, x)) for x in ids],
                                "decoded": [encoding.decode_bytes(x) for x in ids]})

    whole = texts.filter(F.length("text") <= chunk_chars).mapInArrow(encode_whole, schema)
    pieces = _stitched(texts.filter(F.length("text") > chunk_chars), chunk_chars, overlap_chars)
    joined = (pieces.mapInPandas(encode_pieces, "id long, part int, n long, decimal string, decoded binary")
              .groupBy("id").agg(F.sum("n").alias("n_tokens"),
                                 F.array_sort(F.collect_list(F.struct("part", "decimal", "decoded"))).alias("parts"))
              .select("id", "n_tokens",
                      F.sha2(F.array_join("parts.decimal", " "), 256).alias("ids_sha256"),
                      F.sha2(F.aggregate("parts.decoded", F.lit(b""), lambda a, b: F.concat(a, b)), 256)
                      .alias("decoded_sha256")))
    return whole.unionByName(joined).withColumnRenamed("id", id_column)


def _slices(batch: pa.RecordBatch, rows: int) -> Iterator[pa.RecordBatch]:
    for at in range(0, batch.num_rows, rows):
        yield batch.slice(at, rows)


def safe_boundaries(text: str, last: bool) -> list[int]:
    """Ends of pre-tokens in ``text`` where it can be cut and encoded in parts.

    The end of a white-space pre-token depends on what follows it, so only
    ends after visible characters count.  Unless the text is the ``last`` chunk,
    its final pre-token may go on beyond it and doesn't count either.
    """
    import regex

    ends = [m.end() for m in regex.finditer(SPLIT_PATTERN, text)]
    return [end for end in (ends if last else ends[:-1]) if not text[end - 1].isspace()]


def _stitched(texts: DataFrame, chunk_chars: int, overlap_chars: int) -> DataFrame:
    """Cut long texts into parts ``(id, text, part)`` that can be encoded alone."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, text in zip(batch["id"], batch["text"], strict=True):
                starts = range(0, len(text), chunk_chars)
                yield pd.DataFrame({"id": key, "chunk": range(len(starts)), "last": [s == starts[-1] for s in starts],
                                    "text": [text[s:s + chunk_chars + overlap_chars] for s in starts]})

    def pre_tokenise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ends = [safe_boundaries(text, last) for text, last in zip(batch["text"], batch["last"], strict=True)]
            yield batch.assign(head=[[e for e in x if e <= overlap_chars] for x in ends],
                               tail=[[e - chunk_chars for e in x if e > chunk_chars] for x in ends])

    chunk = "id long, chunk int, last boolean, text string"
    of_text = Window.partitionBy("id").orderBy("chunk")
    # The stitch is an offset into the next chunk; without one the two chunks stay together.
    stitch = F.array_min(F.array_intersect("tail", F.lead("head").over(of_text)))
    parts = (texts.mapInPandas(cut, chunk).repartition("id", "chunk")
             .mapInPandas(pre_tokenise, f"{chunk}, head array<int>, tail array<int>")
             .withColumn("stitch", stitch)
             .withColumn("begin", F.lag("stitch").over(of_text))
             .withColumn("part", F.count("begin").over(of_text).cast("int"))
             .withColumn("begin", F.coalesce("begin", F.lit(0)))
             .withColumn("text", F.expr(f"substring(text, begin + 1, {chunk_chars} + coalesce(stitch, 0) - begin)")))
    return (parts.groupBy("id", "part").agg(F.array_sort(F.collect_list(F.struct("chunk", "text"))).alias("chunks"))
            .select("id", F.array_join("chunks.text", "").alias("text"), "part"))
