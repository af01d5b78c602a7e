"""Near-duplicate texts by an exact Jaccard join of their word n-gram sets.

Sets are ordered by one global order of n-grams, their hash.  Two sets that are
similar enough share an n-gram among the first of each, which yields the sets
to compare.  A bitmap of each set's parities bounds from below in how many
n-grams two sets differ and removes almost all pairs that are not similar.
What remains is joined with a prefix tree: sets that begin alike share a path, so
their common part is compared once, and a subtree is left as soon as its
remaining length cannot make up the overlap needed.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from polarity.llm.components import connected_components
from polarity.llm.words import WHITE_SPACE, gram_hashes, mix, word_hashes
from polarity.operators.joins import sized_lookup
from polarity.session import cut_lineage, work_dir

#: Sets that share one n-gram and are compared in one task; more are compared block by block.
BLOCK_SETS = 4000

#: n-grams of the sets in one block of a prefix-tree join.
BLOCK_GRAMS = 1_000_000


def least_overlap(total: int, percent: int) -> int:
    """The overlap that two sets of together ``total`` n-grams need."""
    return -(-percent * total // (100 + percent))


def text_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Each text's distinct n-gram hashes in ascending order.

    A text with fewer words than ``size`` has its whole word sequence as one
    n-gram; one without words has none.
    """
    words, bounds = word_hashes(texts, WHITE_SPACE)
    grams = gram_hashes(words, size)
    for begin, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if end - begin >= size:
            yield np.unique(grams[begin:end - size + 1])
        elif end > begin:
            yield mix(gram_hashes(words[begin:end], end - begin) + np.uint64(end - begin))
        else:
            yield grams[:0]


def parity_bitmap(grams: np.ndarray) -> bytes:
    """For each of 64 or more hash classes, whether the set holds an odd number of it.

    An n-gram that only one of two sets holds changes one bit, so two sets
    differ in at least as many n-grams as their bitmaps do in bits.
    """
    bits = bitmap_bits(len(grams))
    odd = np.bincount((grams & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def bitmap_bits(n: int) -> int:
    """One to two bits per n-gram: unrelated sets then differ in four tenths of their size or more."""
    return 1 << max(6, (n - 1).bit_length())


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    size: int = 4, percent: int = 85) -> DataFrame:
    """Group texts whose n-gram sets have a Jaccard similarity of ``percent`` or more.

    Returns one row per document: ``(id, n_shingles, component_id)``, the size
    of its set and the smallest id that a chain of links leads to.  Words are
    separated by ASCII white space, and ASCII case is ignored.  Texts that are
    null or have no words are linked with nothing.  No similar pair is missed:
    every step before the last only removes pairs that cannot be similar.  Ids
    must be unique and not null.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches):
            sets = list(text_sets(part.column(1), size))
            firsts = [x[:len(x) - -(-percent * len(x) // 100) + 1] if len(x) else x for x in sets]
            yield pa.record_batch([
                part.column(0), pa.array([len(x) for x in sets], pa.int64()),
                pa.array([int(mix(x * np.uint64(3)).sum(dtype=np.uint64).astype(np.int64)) for x in sets], pa.int64()),
                _lists(firsts), pa.array([parity_bitmap(x) for x in sets], pa.binary()),
            ], ["id", "n", "signature", "firsts", "bitmap"])

    stored = work_dir(spark, "ngram-sets")
    (texts.mapInArrow(summarise, "id long, n long, signature long, firsts array<long>, bitmap binary")
     .write.parquet(stored))
    summaries = spark.read.parquet(stored)

    # Texts with equal sets are one from here on, named by their smallest id.
    equal = (summaries.filter("n > 0").groupBy("signature", "n")
             .agg(F.min("id").alias("set_id"), F.count("*").alias("copies")))
    equal = cut_lineage(equal)
    repeated = equal.filter("copies > 1").select("signature", "n", "set_id")
    later_copies = (summaries.select("id", "signature", "n").join(repeated, ["signature", "n"])
                    .filter("id != set_id").select("id", "set_id"))
    later_copies = cut_lineage(later_copies)
    sets = summaries.filter("n > 0").join(later_copies, "id", "left_anti")

    candidates = connected_components(_candidate_links(sets, percent))
    links = _verified_links(texts, sets.select("id", "n"), candidates, size, percent)
    components = connected_components(links)

    named = (later_copies.join(components, F.col("set_id") == F.col("node"), "left")
             .select("id", F.coalesce("component", "set_id").alias("component_id"))
             .unionByName(components.select(F.col("node").alias("id"), F.col("component").alias("component_id"))))
    return (summaries.select("id", "n").join(named, "id", "left")
            .select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"),
                    F.coalesce("component_id", "id").alias("component_id")))


def _candidate_links(sets: DataFrame, percent: int) -> DataFrame:
    """Links ``(a, b)`` that connect all sets which may be similar, through one another."""
    entries = sets.select("id", "n", F.posexplode("firsts").alias("place", "gram"))
    # The smaller of two similar sets shares an n-gram among still fewer of its first.
    early = F.col("place") < F.col("n") - F.ceil(2 * percent * F.col("n") / (100 + percent)) + 1
    by_size = Window.partitionBy("gram").orderBy("n", "id")
    smaller = F.last(F.when(early, F.col("n")), ignorenulls=True).over(by_size.rowsBetween(Window.unboundedPreceding, -1))
    alike = F.coalesce(smaller * 100 >= percent * F.col("n"), F.lit(False)) | early & F.coalesce(
        F.col("n") * 100 >= percent * F.lead("n").over(by_size), F.lit(False))
    # Most n-grams occur in one text only; their entries end here.
    shared = (entries.withColumn("alike", alike).withColumn("sharing", F.count("*").over(Window.partitionBy("gram")))
              .filter("alike").select("gram", "id", "n", "place", "sharing"))
    blocks = F.ceil(F.col("sharing") / BLOCK_SETS)
    # Two groups that by chance have the same key are compared as one, which loses nothing.
    grouped = _in_block_pairs(shared.join(sets.select("id", "bitmap"), "id"), blocks, "gram").select(
        F.xxhash64("gram", "low", "high").alias("key"), F.col("n").cast("int"), "id", "place", "bitmap")

    def connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple[int, int]] = []
        for _, rows in groupby(_rows(batches), itemgetter(0)):
            found += similar_bitmaps([row[1:] for row in rows], percent)
            if len(found) > 50_000:
                yield _link_batch(set(found))
                found = []
        if found:
            yield _link_batch(set(found))

    return (grouped.repartition("key").sortWithinPartitions("key", "n", "id")
            .mapInArrow(connect, "a long, b long"))


def similar_bitmaps(rows: list[tuple], percent: int) -> list[tuple[int, int]]:
    """Links between ``(n, id, place, bitmap)`` rows, by size and id, that may be similar.

    Rows that a chain of links connects already are not compared again.
    """
    if len(rows) < 2:
        return []
    maps = [int.from_bytes(row[3], "little") for row in rows]
    groups, links, first = UnionFind(), [], 0
    for i, (n, key, place, _) in enumerate(rows):
        while rows[first][0] * 100 < percent * n:
            first += 1
        for j in range(i - 1, first - 1, -1):
            m, other, other_place, _ = rows[j]
            differ = n + m - 2 * least_overlap(n + m, percent)
            # At the first n-gram that two sets share, all before it differ.
            if place + other_place > differ or other_place > m - least_overlap(2 * m, percent) or groups.find(key) == groups.find(other):
                continue
            bits, larger = bitmap_bits(m), maps[i]
            if bitmap_bits(n) > bits:
                larger = (larger ^ (larger >> bits)) & ((1 << bits) - 1)
            if (larger ^ maps[j]).bit_count() <= differ:
                groups.union(key, other)
                links.append((key, other))
    return links


def _verified_links(texts: DataFrame, sizes: DataFrame, candidates: DataFrame, size: int, percent: int) -> DataFrame:
    """Links ``(a, b)`` between similar sets that connect all similar sets."""
    members = cut_lineage(candidates.join(sizes, F.col("id") == F.col("node")).select("id", "component", "n"))
    totals = members.groupBy("component").agg(F.ceil(F.sum("n") / BLOCK_GRAMS).alias("blocks"))
    members = sized_lookup(cut_lineage(members.join(totals, "component").select("id", "component", "blocks")))

    def complete(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches):
            yield pa.record_batch([part.column(0), part.column(2), part.column(3),
                                   _lists(list(text_sets(part.column(1), size)))], ["id", "component", "blocks", "grams"])

    sets = texts.join(members, "id").mapInArrow(complete, "id long, component long, blocks long, grams array<long>")
    grouped = _in_block_pairs(sets, F.col("blocks"), "component").select(
        "component", "low", "high", F.size("grams").alias("n"), "id", "grams")

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in groupby(_rows(batches), itemgetter(0, 1, 2)):
            links = join_sets(((row[4], row[5]) for row in rows), percent)
            if links:
                yield _link_batch(links)

    return (grouped.repartition("component", "low", "high").sortWithinPartitions("component", "low", "high", "n")
            .mapInArrow(join, "a long, b long"))


def join_sets(sets: Iterator[tuple[int, list[int]]], percent: int) -> list[tuple[int, int]]:
    """Connect similar sets, given by ascending size, with a prefix tree."""
    tree, groups, links = PrefixTree(percent), UnionFind(), []
    for key, grams in sets:
        grams = sorted(grams)
        for other in tree.similar(key, grams, groups):
            groups.union(key, other)
            links.append((key, other))
        tree.insert(key, grams)
    return links


class UnionFind:
    def __init__(self):
        self.parent: dict[int, int] = {}

    def find(self, key: int) -> int:
        parent = self.parent
        while (above := parent.get(key, key)) != key:
            parent[key] = parent.get(above, above)
            key = above
        return key

    def union(self, a: int, b: int) -> None:
        a, b = self.find(a), self.find(b)
        if a != b:
            self.parent[max(a, b)] = min(a, b)


class Node:
    """A run of n-grams that all sets below share, and the sizes of those sets."""

    __slots__ = ("below", "ends", "grams", "largest", "smallest")

    def __init__(self, grams: list[int], size: int):
        self.grams, self.below, self.ends = grams, {}, []
        self.smallest = self.largest = size


class PrefixTree:
    """Sets as ordered lists of n-grams; lists that begin alike share their path."""

    def __init__(self, percent: int):
        self.percent, self.root = percent, Node([], 0)

    def insert(self, key: int, grams: list[int]) -> None:
        node, at, size = self.root, 0, len(grams)
        while at < size:
            child = node.below.get(grams[at])
            if child is None:
                child = node.below[grams[at]] = Node(grams[at:], size)
                at = size
            else:
                shared = 1
                while shared < len(child.grams) and at + shared < size and child.grams[shared] == grams[at + shared]:
                    shared += 1
                if shared < len(child.grams):
                    upper = Node(child.grams[:shared], child.smallest)
                    upper.largest = child.largest
                    child.grams = child.grams[shared:]
                    upper.below[child.grams[0]] = child
                    child = node.below[upper.grams[0]] = upper
                child.smallest, child.largest = min(child.smallest, size), max(child.largest, size)
                at += shared
            node = child
        node.ends.append(key)

    def similar(self, key: int, grams: list[int], groups: UnionFind) -> Iterator[int]:
        """Similar sets in the tree that ``groups`` doesn't connect with ``key`` yet."""
        held, size = set(grams), len(grams)
        stack = [(child, 0, 0) for child in self.root.below.values()]
        while stack:
            node, overlap, depth = stack.pop()
            if not node.below and all(groups.find(other) == groups.find(key) for other in node.ends):
                continue
            overlap += len(held.intersection(node.grams))
            depth += len(node.grams)
            left = min(size - bisect_right(grams, node.grams[-1]), node.largest - depth)
            if overlap + left < least_overlap(size + node.smallest, self.percent):
                continue
            if overlap >= least_overlap(size + depth, self.percent):
                yield from (other for other in node.ends if groups.find(other) != groups.find(key))
            stack += [(child, overlap, depth) for child in node.below.values()]


def _in_block_pairs(rows: DataFrame, blocks: Column, group: str) -> DataFrame:
    """Give each row a place in every pair of blocks ``(low, high)`` that its block is in.

    Rows of one group meet in some pair.  A group of one block has one pair.
    """
    own = F.pmod(F.xxhash64("id", group), F.col("of_blocks"))
    return (rows.withColumn("of_blocks", blocks.cast("long")).withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("of_blocks") - 1)))
            .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other")))


def _slices(batches: Iterator[pa.RecordBatch], rows: int = 200) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for part in _slices(batches, 1000):
        yield from zip(*(column.to_pylist() for column in part.columns), strict=True)


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([*arrays, np.zeros(0, np.uint64)]).view(np.int64)))


def _link_batch(links) -> pa.RecordBatch:
    a, b = zip(*links, strict=True)
    return pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])
