"""Turn a table of documents into training sequences.

Toxic documents go, lines that a source repeats are removed, one document of
each group of near-duplicates stays, and the rest is tokenised and packed.
Each stage works on all that the one before it kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polarity.llm import line_dedup, ngram_join, packing, queries, toxicity
from polarity.operators.joins import sized_lookup
from polarity.session import cut_lineage, work_dir
from polarity.sources.tables import spread

#: Near-duplicates share four fifths of their distinct runs of five words.
SHINGLE_WORDS, SIMILAR_PERCENT = 5, 80


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, longer if ``docs`` has such a column."""
    while name.lower() in (column.lower() for column in docs.columns):
        name += "_"
    return name


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the toxicity model doesn't reject."""
    docs = spread(docs)
    score = free_name(docs, "toxicity")
    scored = toxicity.score(docs, queries.toxicity_model(docs, sf_dir), score_column=score)
    return scored.filter(F.col(score) < toxicity.THRESHOLD).select(docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove from every document the lines that its source repeats; all documents stay."""
    counts = free_name(docs, "lines_before"), free_name(docs, "lines_removed")
    cleaned = line_dedup.remove_site_boilerplate(docs, count_columns=counts)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group of similar texts."""
    groups = ngram_join.near_duplicates(docs, size=SHINGLE_WORDS, percent=SIMILAR_PERCENT)
    dropped = cut_lineage(groups.filter("component_id != doc_id").select("doc_id"))
    return docs.join(sized_lookup(dropped), "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences, one row for each piece."""
    return packing.pack(docs, queries.tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_boilerplate),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each result is stored before the next."""
    folder = work_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, str(number))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
