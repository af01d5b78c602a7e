"""Corpus preparation jobs over a data folder, each with production settings.

Every job takes ``(spark, data_dir)`` and applies one operator of this package to
its whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from polarity.llm import (
    byte_bpe,
    exact_dedup,
    filter_audit,
    html_text,
    license_scan,
    line_dedup,
    ngram_join,
    packing,
    phrase_index,
    token_alignment,
    top_k,
    toxicity,
    warc,
)
from polarity.session import work_dir
from polarity.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def site_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that its source repeats on many documents."""
    return line_dedup.remove_site_boilerplate(read_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, by integer inner product."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", top_k.integer_vector(F.col("embedding")).alias("vector"))
    return top_k.top_k(vectors, F.col("vec_id") % 20 == 0).select(
        "query_id", "rank", "vec_id", "score")


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The surviving copy of every document, white space aside."""
    return exact_dedup.exact_duplicates(read_table(spark, data_dir, "documents"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document under the byte-level vocabulary."""
    return byte_bpe.token_digests(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def held_out(doc_id: Column) -> Column:
    """Whether a document's labels are kept from training, to measure accuracy on."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a model fitted on the labels that are not held out."""
    documents = read_table(spark, data_dir, "documents")
    scores = toxicity.score(documents.select("doc_id", "text"), toxicity_model(documents, data_dir))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def toxicity_model(documents: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """Fit on the labelled ``documents`` that are not held out."""
    labels = documents.sparkSession.read.parquet(os.path.join(data_dir, "labels.parquet"))
    return toxicity.fit(*toxicity.labelled_sample(documents, labels.filter(~held_out(F.col("doc_id")))))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document: four-word shingles, 85 per cent alike."""
    return ngram_join.near_duplicates(read_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return (html_text.main_text(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
            .withColumn("n_chars", F.length("text").cast("long")))


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices of every document, with labels and places."""
    spans = license_scan.license_spans(read_table(spark, data_dir, "documents"))
    phrases = F.filter("spans", lambda span: span.phrase)

    def labels(of):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(of, lambda span: span.label))), ",")

    starts = F.transform(phrases, lambda span: span.start)
    return spans.select("doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"),
                        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
                        labels(phrases).alias("base_labels"), labels(F.col("spans")).alias("labels"),
                        F.coalesce(F.array_max("spans.share"), F.lit(0.0)).alias("score"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 4,096 tokens, a row for each piece."""
    pieces = packing.pack(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every web page as read back from the compressed archives it was written to."""
    pages = read_table(spark, data_dir, "pages")
    archives = warc.write_archives(pages, work_dir(spark, "archives"))
    return warc.read_archives(archives).drop("payload", "url")


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five quality filters remove per language, in each order and step."""
    return filter_audit.filter_interactions(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words of every document that belong to ten-word phrases of benchmark items."""
    found = phrase_index.find_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    as_text = F.array_join(F.array_sort(F.col("item_ids").cast("array<string>")), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(as_text, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
                        F.size("near_item_ids").cast("long").alias("n_near_items"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the byte-level tokens of every document correspond to its SentencePiece tokens."""
    return token_alignment.correspondence(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"),
                                          tokenizer_file("piece_bpe_32k.model"))
