"""Find test items of a benchmark in a training corpus, with a positional inverted index.

The index stores where each word of the benchmark stands in each document.  A
phrase is looked up from its rarest words: the positions of each, less the word's
place in the item, must agree for the phrase to stand there.  Such lists are short
even where a phrase consists of common words otherwise.  Where they agree, the
postings of the remaining words are compared in the same way, which leaves exact
matches only.  Where they nearly agree, the words stand close together: an edited
copy of the item.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from polarity.operators.joins import sized_lookup
from polarity.session import cut_lineage, work_dir

#: Words in a phrase; an item with fewer is one phrase.
PHRASE_WORDS = 10
#: The rarest words of a phrase, from which it is looked up.
RARE_WORDS = 2
#: How far words of a near match may have moved against each other.
SLOP = 5

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Everything in ASCII but digits and lower-case letters separates words.
SEPARATORS = "".join(map(chr, [*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]))
SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: A document is known by its id and the hash of its text, as ids may repeat.
DOCUMENT = ["id", "content"]


def words(text: Column) -> Column:
    """The words of a text, ASCII case ignored, followed by an empty string."""
    text = F.ltrim(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), F.lit(SEPARATORS))
    return F.when(text == "", F.array(F.lit(""))).otherwise(F.split(F.concat(text, F.lit(" ")), SEPARATOR_PATTERN))


def item_words(items: DataFrame, id_column: str = "item_id", text_column: str = "text") -> DataFrame:
    """``(item, item_id, length, place, word)`` for every word of every different item."""
    numbered = cut_lineage(items.select(F.col(id_column).alias("item_id"), words(F.col(text_column)).alias("words"))
                           .distinct().withColumn("item", F.monotonically_increasing_id()))
    return numbered.select("item", "item_id", (F.size("words") - 1).alias("length"),
                           F.posexplode("words").alias("place", "word")).filter("word != ''")


def build_index(documents: DataFrame, vocabulary: DataFrame, path: str, id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """Store the postings ``(id, content, position, term)`` of the words in ``vocabulary`` (word, term).

    Every document also has a posting of term -1 behind its last word, so its
    position is the number of words.
    """
    known = vocabulary.unionByName(vocabulary.sparkSession.range(1).select(F.lit("").alias("word"), F.lit(-1).alias("term")))
    text = F.col(text_column)
    (documents.select(F.col(id_column).alias("id"), F.xxhash64(text).alias("content"),
                      F.posexplode(words(text)).alias("position", "word"))
     .join(sized_lookup(cut_lineage(known)), "word").drop("word").write.parquet(path))
    return documents.sparkSession.read.parquet(path)


def seeds(of_items: DataFrame, frequency: DataFrame, size: int = PHRASE_WORDS, rare: int = RARE_WORDS) -> DataFrame:
    """``(seed, item, begin, stop, bit, place, term)``: the rarest words of every phrase.

    Neighbouring phrases mostly have the same rarest words.  They share one seed,
    for the places from ``begin`` up to ``stop``.  ``bit`` numbers the words of a
    seed.  A phrase with a word that no document has can't occur and has none.
    """
    starts = F.sequence(F.lit(0), F.greatest(F.col("length") - size, F.lit(0)))
    phrases = (of_items.join(frequency, "term", "left")
               .groupBy("item", "length").agg(F.array_sort(F.collect_list(F.struct("place", "term", "frequency"))).alias("words"))
               .select("item", F.explode(F.transform(starts, lambda at: F.struct(
                   at.alias("begin"), F.slice("words", at + 1, size).alias("words")))).alias("phrase"))
               .filter(~F.exists("phrase.words", lambda word: word.frequency.isNull())))
    rarest = F.slice(F.array_sort(F.transform("phrase.words", lambda word: F.struct(
        word.frequency.alias("frequency"), word.place.alias("place"), word.term.alias("term")))), 1, rare)
    grouped = (phrases.select("item", "phrase.begin", (F.col("phrase.begin") + F.size("phrase.words")).alias("stop"),
                              F.array_sort(F.transform(rarest, lambda word: F.struct(word.place.alias("place"), word.term.alias("term"))))
                              .alias("rarest"))
               .groupBy("item", "rarest").agg(F.min("begin").alias("begin"), F.max("stop").alias("stop")))
    return (cut_lineage(grouped.withColumn("seed", F.monotonically_increasing_id()))
            .select("seed", "item", "begin", "stop", F.size("rarest").alias("words"), F.posexplode("rarest").alias("bit", "word"))
            .select("seed", "item", "begin", "stop", "words", "bit", "word.*"))


def find_items(documents: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text",
               size: int = PHRASE_WORDS, rare: int = RARE_WORDS, slop: int = SLOP) -> DataFrame:
    """Which words of every document belong to a phrase of an item: one row per document.

    Returns ``(id, n_words, n_hit, item_ids, near_item_ids)``.  A phrase is
    ``size`` words in a row of an item (all of a shorter one); a word is hit when
    it lies in any occurrence of any phrase.  ``item_ids`` are the items with such
    a phrase.  ``near_item_ids`` are those of which the ``rare`` rarest words of a
    phrase stand at most ``slop`` words from where an exact copy would have them,
    exact copies included.  Both lists are sorted.

    A null text has no words, an item without words occurs nowhere, and an item
    without an id counts for hits but is in no list.
    """
    spark = documents.sparkSession
    of_items = item_words(items)
    vocabulary = cut_lineage(of_items.select("word").distinct().withColumn("term", F.monotonically_increasing_id()))
    of_items = cut_lineage(of_items.join(vocabulary, "word").drop("word"))
    index = build_index(documents, vocabulary, os.path.join(work_dir(spark, "phrase-index"), "postings"), id_column, text_column)
    frequency = index.groupBy("term").agg(F.count("*").alias("frequency"))
    seed_words = seeds(of_items, frequency, size, rare)

    # Where the words of a seed point to the same start, a phrase may begin.
    diagonal = (F.col("position") - F.col("place")).alias("diagonal")
    starts = (index.join(sized_lookup(seed_words), "term")
              .select(*DOCUMENT, "seed", "item", "begin", "stop", "words", diagonal, F.expr("shiftleft(1, bit)").alias("found"))
              .groupBy(*DOCUMENT, "seed", "item", "begin", "stop", "words", "diagonal").agg(F.bit_or("found").alias("found")))
    nearby = Window.partitionBy(*DOCUMENT, "seed").orderBy("diagonal").rangeBetween(-slop, 0)
    complete = F.expr("shiftleft(1, words) - 1")
    starts = cut_lineage(starts.withColumn("near", F.bit_or("found").over(nearby)).filter(F.col("near") == complete))

    # All words of these phrases must stand in their places.
    places = (starts.filter(F.col("found") == complete)
              .select(*DOCUMENT, "item", "diagonal", F.explode(F.expr("sequence(begin, stop - 1)")).alias("place")).distinct()
              .join(sized_lookup(of_items), ["item", "place"])
              .withColumn("position", F.col("diagonal") + F.col("place")))
    postings = index.select(*[F.col(c).alias(f"of_{c}") for c in [*DOCUMENT, "position", "term"]]).filter("of_term >= 0")
    same = F.col("id").eqNullSafe(F.col("of_id"))
    for column in ("content", "position", "term"):
        same &= F.col(column) == F.col(f"of_{column}")
    # Repeated rows of the documents have the same postings more than once.
    standing = sized_lookup(cut_lineage(places)).join(postings, same).select(places.columns).distinct()
    copy = Window.partitionBy(*DOCUMENT, "item", "diagonal")
    runs = standing.withColumn("run", F.col("place") - F.row_number().over(copy.orderBy("place")))
    run = Window.partitionBy(*DOCUMENT, "item", "diagonal", "run")
    hits = (runs.withColumn("in_a_row", F.count("*").over(run))
            .filter(F.col("in_a_row") >= F.least("length", F.lit(size)))
            .groupBy(*DOCUMENT).agg(F.count_distinct("position").alias("n_hit"), F.collect_set("item_id").alias("item_ids")))
    near = (starts.select(*DOCUMENT, "item").distinct().join(sized_lookup(of_items.select("item", "item_id").distinct()), "item")
            .groupBy(*DOCUMENT).agg(F.collect_set("item_id").alias("near_item_ids")))

    found = index.filter("term = -1").select(*DOCUMENT, F.col("position").cast("long").alias("n_words"))
    for matches in (hits, near):
        matches = matches.withColumnsRenamed({c: f"of_{c}" for c in DOCUMENT})
        found = found.join(matches, F.col("id").eqNullSafe(F.col("of_id")) & (F.col("content") == F.col("of_content")), "left")
        found = found.drop("of_id", "of_content")
    return found.select(F.col("id").alias(id_column), "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), *[
        F.array_sort(F.coalesce(c, F.array())).alias(c) for c in ("item_ids", "near_item_ids")])
