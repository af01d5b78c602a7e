"""Jobs over the labelled phrase corpus: cleaning, vocabularies, features.

Every function takes ``(spark, data_dir)`` where ``data_dir`` holds the
``phrases`` table, and returns a DataFrame.  Jobs that reuse the cleaned
corpus several times checkpoint it once in the session's checkpoint folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from polarity.functions import text
from polarity.operators import cleaning, classes, features, splitting, vocabulary
from polarity.operators.joins import sized_lookup
from polarity.session import bucketed_table, cut_lineage, own_table, work_dir
from polarity.sources import phrases, versioned

TFIDF_MIN_FREQ = 3
NGRAM_SIZES = (1, 2)
NGRAM_MIN_FREQ = 5
TOP_TERMS = 5


def _docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return phrases.documents(phrases.raw_phrases(spark, data_dir))


def cleaned_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, tokens) for every distinct phrase, stored for reuse.

    The table is bucketed by doc_id, so the per-document steps after it (term
    counts, row norms, per-document rankings and logits) run without a
    shuffle.
    """
    tokens = cut_lineage(phrases.content_tokens(phrases.raw_phrases(spark, data_dir)))
    return bucketed_table(cleaning.stem_tokens(tokens), "doc_id", "clean")


# --- ingestion and cleaning -------------------------------------------------

def ingest_phrases(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean corpus table and its ingestion report; return the table.

    The table has one row per phrase_id with null-safe text, rating, label and
    label name; the report (next to it, in ``report``) counts repeated rows
    dropped, null texts, null ratings and ratings outside 0-4.  Both are
    written as new committed versions (``sources.versioned``), so a rerun
    replaces them whole and readers never see a half-written table.
    """
    raw = phrases.raw_phrases(spark, data_dir)
    out_dir = out_dir or work_dir(spark, "corpus")
    versioned.replace(phrases.ingest_report(raw).coalesce(1), os.path.join(out_dir, "report"))
    return versioned.replace(phrases.corpus(raw), os.path.join(out_dir, "corpus"))


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = _docs(spark, data_dir)
    return docs.select("doc_id", text.normalize(F.col("text")).alias("norm"))


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = _docs(spark, data_dir)
    return docs.select("doc_id", text.words(F.col("text")).alias("tokens"))


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    return phrases.content_tokens(phrases.raw_phrases(spark, data_dir))


def stem_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.stem_dictionary(phrases.content_tokens(phrases.raw_phrases(spark, data_dir)))


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    tokens = cut_lineage(phrases.content_tokens(phrases.raw_phrases(spark, data_dir)))
    return cleaning.stem_tokens(tokens)


def ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.ngrams(clean_text(spark, data_dir), NGRAM_SIZES)


# --- labels and classes -----------------------------------------------------

def head_rows(spark: SparkSession, data_dir: str, n_samples: int = phrases.DEFAULT_N_SAMPLES) -> DataFrame:
    return phrases.head_rows(phrases.raw_phrases(spark, data_dir), n_samples)


def collapse_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return phrases.labelled(phrases.raw_phrases(spark, data_dir))


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = phrases.labelled(phrases.raw_phrases(spark, data_dir))
    return classes.class_distribution(rows)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = phrases.labelled(phrases.raw_phrases(spark, data_dir))
    return classes.class_weights(rows)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = phrases.labelled(phrases.raw_phrases(spark, data_dir))
    return splitting.stratified_split(rows)


def split_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = phrases.labelled(phrases.raw_phrases(spark, data_dir))
    return splitting.split_class_balance(rows)


def epoch_batches(spark: SparkSession, data_dir: str, epochs: int = 20, batch_size: int = 256,
                  seed: int = splitting.DEFAULT_SEED) -> DataFrame:
    rows = phrases.labelled(phrases.raw_phrases(spark, data_dir))
    return splitting.epoch_batches(rows, epochs, batch_size, seed)


# --- vocabularies and features ----------------------------------------------

def term_vocabulary(spark: SparkSession, data_dir: str, min_freq: int = TFIDF_MIN_FREQ) -> DataFrame:
    clean = cleaned_corpus(spark, data_dir)
    return vocabulary.term_vocabulary(clean, min_freq).select("term", "idx", "term_count")


def document_frequency(spark: SparkSession, data_dir: str, min_freq: int = TFIDF_MIN_FREQ) -> DataFrame:
    clean = cleaned_corpus(spark, data_dir)
    return vocabulary.term_vocabulary(clean, min_freq).select("term", "doc_freq")


def idf(spark: SparkSession, data_dir: str, min_freq: int = TFIDF_MIN_FREQ) -> DataFrame:
    clean = cleaned_corpus(spark, data_dir)
    return vocabulary.tfidf_vocabulary(clean, min_freq).select("term", "doc_freq", "idf")


def grow_idf(spark: SparkSession, data_dir: str, table_path: str | None = None, min_freq: int = TFIDF_MIN_FREQ) -> DataFrame:
    """``idf`` of a growing corpus, which counts only the phrases added since the last run.

    The table at ``table_path`` keeps the statistics of all terms so far, with the
    number of documents and the highest phrase_id that they cover.  By default each
    data folder has one such table for as long as the session lasts.
    """
    table_path = table_path or own_table(spark, data_dir, "term-statistics")
    stored = versioned.current(spark, table_path)
    covered = stored.select("documents", "last_doc").first() if stored is not None else None
    raw = phrases.raw_phrases(spark, data_dir)
    if covered:
        raw = raw.where(F.col("phrase_id") > covered.last_doc)
    clean = cut_lineage(cleaning.stem_tokens(cut_lineage(phrases.content_tokens(raw))))
    added = clean.agg(F.count("*").alias("documents"), F.max("doc_id").alias("last_doc")).first()
    if added.documents or stored is None:
        parts = [vocabulary.term_statistics(clean), *([stored.drop("documents", "last_doc")] if covered else [])]
        documents = added.documents + (covered.documents if covered else 0)
        stored = versioned.replace(vocabulary.merge_statistics(*parts).withColumns(
            {"documents": F.lit(documents).cast("long"), "last_doc": F.lit(added.last_doc).cast("long")}), table_path)
    return (vocabulary.with_idf(vocabulary.vocabulary_of(stored, min_freq), stored.agg(F.max("documents")).first()[0])
            .select("term", "doc_freq", "idf"))


def ngram_vocabulary(spark: SparkSession, data_dir: str, min_freq: int = NGRAM_MIN_FREQ) -> DataFrame:
    clean = cleaned_corpus(spark, data_dir)
    return vocabulary.ngram_vocabulary(clean, NGRAM_SIZES, min_freq)


def _tfidf(clean: DataFrame, min_freq: int = TFIDF_MIN_FREQ):
    vocab = cut_lineage(vocabulary.tfidf_vocabulary(clean, min_freq))
    return vocab, features.tfidf_features(clean, sized_lookup(vocab))


def tfidf_features(spark: SparkSession, data_dir: str, min_freq: int = TFIDF_MIN_FREQ) -> DataFrame:
    clean = cleaned_corpus(spark, data_dir)
    _, feats = _tfidf(clean, min_freq)
    return feats.select("doc_id", "term", "tfidf", "value")


def ngram_counts(spark: SparkSession, data_dir: str, min_freq: int = NGRAM_MIN_FREQ) -> DataFrame:
    clean = cleaned_corpus(spark, data_dir)
    vocab = cut_lineage(vocabulary.ngram_vocabulary(clean, NGRAM_SIZES, min_freq))
    return features.ngram_count_features(clean, sized_lookup(vocab), NGRAM_SIZES).select("doc_id", "term", "count", "value")


def ngram_binary(spark: SparkSession, data_dir: str, min_freq: int = NGRAM_MIN_FREQ) -> DataFrame:
    clean = cleaned_corpus(spark, data_dir)
    vocab = cut_lineage(vocabulary.ngram_vocabulary(clean, NGRAM_SIZES, min_freq))
    return features.ngram_binary_features(clean, sized_lookup(vocab), NGRAM_SIZES).select("doc_id", "term", "value")


def l2_normalize(spark: SparkSession, data_dir: str, min_freq: int = TFIDF_MIN_FREQ) -> DataFrame:
    clean = cleaned_corpus(spark, data_dir)
    _, feats = _tfidf(clean, min_freq)
    return features.document_norms(clean, feats)


def feature_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = cleaned_corpus(spark, data_dir)
    n_rows = vocabulary.document_count(clean)
    tf_vocab, tf_feats = _tfidf(clean, TFIDF_MIN_FREQ)
    ng_vocab = cut_lineage(vocabulary.ngram_vocabulary(clean, NGRAM_SIZES, NGRAM_MIN_FREQ))
    ng_feats = features.ngram_count_features(clean, sized_lookup(ng_vocab), NGRAM_SIZES)
    return (features.feature_stats("tfidf", n_rows, tf_vocab, tf_feats)
            .unionByName(features.feature_stats("ngram", n_rows, ng_vocab, ng_feats)))


def top_terms_per_document(spark: SparkSession, data_dir: str, k: int = TOP_TERMS,
                           min_freq: int = TFIDF_MIN_FREQ) -> DataFrame:
    """The ``k`` stems with the largest normalised TF-IDF value in each document.

    The vocabulary and IDF are fitted on the whole corpus; ties go to the
    smaller term.  Documents with fewer known stems get fewer rows.
    """
    clean = cleaned_corpus(spark, data_dir)
    _, feats = _tfidf(clean, min_freq)
    w = Window.partitionBy("doc_id").orderBy(F.col("value").desc(), F.col("term"))
    ranked = feats.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("doc_id", F.col("rank").cast("int"), "term", "value")



# --- the same results in SQL (DuckDB), for the queries that need no stemmer ----------
# Views: phrases.  Used by the tests to check the DataFrame jobs above.

_LABEL_SQL = ("CASE WHEN sentiment IS NULL THEN NULL WHEN sentiment = 2 THEN 1 "
              "WHEN sentiment IN (3, 4) THEN 2 ELSE 0 END")
_NAME_SQL = "CASE label WHEN 0 THEN 'Negative' WHEN 1 THEN 'Neutral' WHEN 2 THEN 'Positive' END"
_NORM_SQL = f"regexp_replace(lower(coalesce(phrase, '')), '{text.DELETE_PATTERN}', '', 'g')"
_STOPS_SQL = "[" + ", ".join(f"'{w}'" for w in text.STOP_WORDS) + "]"

NORMALIZED_TEXT_SQL = f"""
SELECT phrase_id AS doc_id, {_NORM_SQL} AS norm
FROM (SELECT DISTINCT phrase_id, phrase FROM phrases)
"""

TOKENS_SQL = f"""
SELECT phrase_id AS doc_id, regexp_extract_all({_NORM_SQL}, '[a-z]+') AS tokens
FROM (SELECT DISTINCT phrase_id, phrase FROM phrases)
"""

CONTENT_TOKENS_SQL = f"""
SELECT phrase_id AS doc_id,
       list_filter(regexp_extract_all({_NORM_SQL}, '[a-z]+'), lambda x: NOT list_contains({_STOPS_SQL}, x)) AS tokens
FROM (SELECT DISTINCT phrase_id, phrase FROM phrases)
"""

HEAD_ROWS_SQL = """
SELECT phrase_id AS doc_id, phrase AS text, sentiment AS rating
FROM (SELECT DISTINCT phrase_id, phrase, sentiment FROM phrases)
ORDER BY phrase_id LIMIT 30000
"""

COLLAPSED_LABELS_SQL = f"""
WITH l AS (SELECT phrase_id AS doc_id, sentiment AS rating, {_LABEL_SQL} AS label
           FROM (SELECT DISTINCT phrase_id, sentiment FROM phrases) WHERE sentiment IS NOT NULL)
SELECT doc_id, rating, label, {_NAME_SQL} AS label_name FROM l
"""

CLASS_DISTRIBUTION_SQL = f"""
WITH l AS (SELECT {_LABEL_SQL} AS label FROM (SELECT DISTINCT phrase_id, sentiment FROM phrases)
           WHERE sentiment IS NOT NULL),
     n AS (SELECT label, count(*) AS cnt FROM l GROUP BY label),
     tot AS (SELECT count(*) AS total FROM l),
     c AS (SELECT * FROM (VALUES (0), (1), (2)) t(label))
SELECT c.label, {_NAME_SQL.replace('label', 'c.label')} AS label_name, coalesce(n.cnt, 0) AS count,
       CASE WHEN tot.total = 0 THEN NULL ELSE round(100.0 * coalesce(n.cnt, 0) / tot.total, 1) END AS pct
FROM c LEFT JOIN n ON n.label = c.label, tot
"""

CLASS_WEIGHTS_SQL = f"""
WITH l AS (SELECT {_LABEL_SQL} AS label FROM (SELECT DISTINCT phrase_id, sentiment FROM phrases)
           WHERE sentiment IS NOT NULL),
     n AS (SELECT label, count(*) AS cnt FROM l GROUP BY label),
     tot AS (SELECT count(*) AS total FROM l),
     c AS (SELECT * FROM (VALUES (0), (1), (2)) t(label))
SELECT c.label, coalesce(n.cnt, 0) AS count,
       CASE WHEN coalesce(n.cnt, 0) = 0 THEN 0.0 ELSE tot.total / (3.0 * n.cnt) END AS weight
FROM c LEFT JOIN n ON n.label = c.label, tot
"""

SPLIT_CLASS_BALANCE_SQL = f"""
WITH l AS (SELECT {_LABEL_SQL} AS label FROM (SELECT DISTINCT phrase_id, sentiment FROM phrases)
           WHERE sentiment IS NOT NULL),
     n AS (SELECT label, count(*) AS cnt FROM l GROUP BY label),
     c AS (SELECT c.label, coalesce(n.cnt, 0) AS cnt FROM (VALUES (0), (1), (2)) c(label)
           LEFT JOIN n ON n.label = c.label),
     t AS (SELECT sum(cnt) AS total, CAST(ceil(0.2 * sum(cnt)) AS BIGINT) AS t FROM c),
     b AS (SELECT c.label, c.cnt, (t.t * c.cnt) // greatest(t.total, 1) AS base,
                  (t.t * c.cnt) % greatest(t.total, 1) AS rem, t.t FROM c, t),
     r AS (SELECT *, row_number() OVER (ORDER BY rem DESC, label) AS rk, t - sum(base) OVER () AS spare FROM b),
     q AS (SELECT label, cnt, base + CASE WHEN rk <= spare THEN 1 ELSE 0 END AS test FROM r)
SELECT 'test' AS split, label, test AS count FROM q
UNION ALL
SELECT 'train' AS split, label, cnt - test AS count FROM q
"""
