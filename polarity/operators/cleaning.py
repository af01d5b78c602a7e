"""From raw text to ordered stem lists, and from stem lists to word grams.

``clean_text`` is the table every feature is built from.  Its plan:

1. normalise, tokenise and drop stop words per document (narrow, codegen);
2. stem each *distinct* word once (``stem_dictionary``), after a map-side
   partial ``distinct`` that shrinks the shuffle to one row per word and task;
3. look each token's stem up in place, in a dictionary that every task gets.

A dictionary too large for that is joined to one row per token, and each
document's stems are put back in order with one ``collect_list``.  Documents
without a single content word keep their row with an empty array.  Step 1's
output is checkpointed, so the regular expressions run once.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polarity.functions import porter, text
from polarity.operators.joins import BROADCAST_ROWS
from polarity.session import bucketed_table, cut_lineage


def content_tokens(docs: DataFrame, key: str | Sequence[str] = "doc_id", text_col: str = "text") -> DataFrame:
    """(key, tokens): normalised, tokenised words without stop words."""
    return docs.select(*_columns(key), text.content_words(F.col(text_col)).alias("tokens"))


def _columns(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def stem_dictionary(tokens: DataFrame, tokens_col: str = "tokens") -> DataFrame:
    """(word, stem) for every distinct word of a token-array column."""
    distinct_words = (tokens.select(F.explode(tokens_col).alias("word"))
                      .distinct())
    return porter.with_stem(distinct_words, "word", "stem")


def stem_tokens(tokens: DataFrame, key: str | Sequence[str] = "doc_id", broadcast_words: int = BROADCAST_ROWS) -> DataFrame:
    """Replace every word of (key, tokens) by its stem, keeping order and repeats.

    ``key`` may be several columns: the id and others that go along with it.

    Up to ``broadcast_words`` distinct words, every task gets the dictionary and
    looks words up in place, so no token is shuffled.
    """
    key = _columns(key)
    has_words = tokens.where(F.size("tokens") > 0)
    dictionary = cut_lineage(stem_dictionary(has_words))
    if dictionary.count() <= broadcast_words:
        return _stemmed_in_place(tokens.select(*key, "tokens"), dictionary)
    no_words = tokens.where(F.size("tokens") == 0).select(
        *key, F.array().cast("array<string>").alias("tokens"))
    long = has_words.select(*key, F.posexplode("tokens").alias("pos", "word"))
    # A stored dictionary leaves a plain join, which AQE can split at hot words.
    stemmed = (long.join(dictionary, "word")
               .groupBy(*key)
               .agg(F.array_sort(F.collect_list(F.struct("pos", "stem"))).alias("pairs"))
               .select(*key, F.col("pairs.stem").alias("tokens")))
    return stemmed.unionByName(no_words)


def _stemmed_in_place(tokens: DataFrame, dictionary: DataFrame) -> DataFrame:
    shared = tokens.sparkSession.sparkContext.broadcast(dictionary.select("word", "stem").toArrow().combine_chunks())

    def stemmed(batches):
        words, stems = (shared.value[name].combine_chunks() for name in ("word", "stem"))
        for batch in batches:
            lists = batch.column(batch.num_columns - 1)
            found = stems.take(pc.index_in(lists.flatten(), value_set=words))
            ends = pc.subtract(lists.offsets, lists.offsets[0])
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.ListArray.from_arrays(ends, found)], names=batch.schema.names)

    return tokens.mapInArrow(stemmed, tokens.schema)


def clean_text(docs: DataFrame, key: str | Sequence[str] = "doc_id", text_col: str = "text") -> DataFrame:
    """(key, tokens): each document's ordered list of stems.

    Lower-case, delete all but a-z and white space, split, drop stop words,
    stem.  Null, blank and punctuation-only texts give an empty array.  The
    pre-stemming tokens are checkpointed once, because the stem dictionary,
    the token join and the empty documents all read them.
    """
    return stem_tokens(cut_lineage(content_tokens(docs, key, text_col)), key)


def clean_text_table(docs: DataFrame, key: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``clean_text`` stored as a table bucketed by ``key``.

    For corpora that several later steps read per document: their
    aggregations and windows on ``key`` then need no shuffle.
    """
    return bucketed_table(stem_tokens(cut_lineage(content_tokens(docs, key, text_col)), key), key, "clean")


def gram_array(tokens: str, n: int) -> F.Column:
    """All contiguous grams of size ``n`` joined by '_' (empty when too short)."""
    return F.expr(
        f"if(size({tokens}) >= {n}, transform(sequence(0, size({tokens}) - {n}), "
        f"i -> array_join(slice({tokens}, i + 1, {n}), '_')), array())")


def validate_sizes(sizes: Sequence[int]) -> tuple[int, ...]:
    sizes = tuple(int(n) for n in sizes)
    if not sizes or any(n <= 0 for n in sizes) or len(set(sizes)) != len(sizes):
        raise ValueError(f"gram sizes must be distinct positive integers, got {sizes}")
    return sizes


def ngrams(clean: DataFrame, sizes: Sequence[int] = (1, 2), key: str = "doc_id") -> DataFrame:
    """(key, n, pos, gram): one row per gram occurrence, for each size in order.

    Grams bridge removed stop words because they are cut from the clean
    token list.  A document shorter than ``n`` has no gram of size ``n``.
    """
    sizes = validate_sizes(sizes)
    per_size = F.array(*[F.struct(F.lit(n).alias("n"), gram_array("tokens", n).alias("grams"))
                         for n in sizes])
    return (clean.select(key, F.explode(per_size).alias("s"))
            .select(key, F.col("s.n").alias("n"), F.posexplode("s.grams").alias("pos", "gram")))


def ngram_lists(clean: DataFrame, sizes: Sequence[int] = (1, 2), key: str = "doc_id") -> DataFrame:
    """(key, grams): each document's grams of all sizes, in size then position order."""
    sizes = validate_sizes(sizes)
    return clean.select(key, F.concat(*[gram_array("tokens", n) for n in sizes]).alias("grams"))
