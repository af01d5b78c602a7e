"""Corpus profiling jobs run before training.

Every function takes ``(spark, data_dir)`` where ``data_dir`` holds the
``phrases`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polarity.functions import labels, text
from polarity.operators import cleaning, profiling
from polarity.plans.corpus import cleaned_corpus
from polarity.session import cut_lineage
from polarity.sources import phrases


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return phrases.labelled(phrases.raw_phrases(spark, data_dir)).select("doc_id", "label")


def conflicting_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.conflicting_labels(cleaned_corpus(spark, data_dir), _labelled(spark, data_dir))


def sentence_label_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    table = phrases.corpus(phrases.raw_phrases(spark, data_dir))
    return profiling.sentence_label_spread(table)


def phrase_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = phrases.raw_phrases(spark, data_dir)
    return profiling.phrase_quality_report(raw, phrases.distinct_phrases(raw))


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.approx_vocabulary_size(cleaned_corpus(spark, data_dir))


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.approx_frequent_terms(cleaned_corpus(spark, data_dir))


def phrase_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.phrase_length_quantiles(cleaned_corpus(spark, data_dir), _labelled(spark, data_dir))


def stem_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = phrases.documents(phrases.raw_phrases(spark, data_dir))
    content = cut_lineage(cleaning.content_tokens(docs))
    return profiling.stem_groups(content, cleaning.stem_dictionary(content))


def top_bigrams_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.top_bigrams_by_class(cleaned_corpus(spark, data_dir), _labelled(spark, data_dir))


def token_stats_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = phrases.raw_phrases(spark, data_dir)
    all_labels = phrases.distinct_phrases(raw.select("phrase_id", "sentiment")).select(
        F.col("phrase_id").alias("doc_id"), labels.collapse(F.col("sentiment")).alias("label"))
    return profiling.token_stats_by_label(cleaned_corpus(spark, data_dir), all_labels)


# --- the same results in SQL (DuckDB) --------------------------------------------------
# Views: phrases.  Used by the tests to check the DataFrame job above.

SENTENCE_LABEL_SPREAD_SQL = """
WITH l AS (SELECT phrase_id, sentence_id,
                  CASE WHEN sentiment IS NULL THEN NULL WHEN sentiment = 2 THEN 1
                       WHEN sentiment IN (3, 4) THEN 2 ELSE 0 END AS label
           FROM (SELECT DISTINCT phrase_id, sentence_id, sentiment FROM phrases))
SELECT sentence_id, count(*) AS phrases, count(label) AS labelled,
       count(*) FILTER (WHERE label = 0) AS n0, count(*) FILTER (WHERE label = 1) AS n1,
       count(*) FILTER (WHERE label = 2) AS n2, arg_min_null(label, phrase_id) AS first_label
FROM l GROUP BY sentence_id
"""


_WS = f"[{text.WHITESPACE_CLASS}]"
_STOPS = "[" + ", ".join(f"'{w}'" for w in text.STOP_WORDS) + "]"

PHRASE_QUALITY_SQL = f"""
WITH d AS (SELECT DISTINCT phrase_id, sentence_id, phrase, sentiment FROM phrases),
     f AS (SELECT *,
                  len(list_filter(regexp_extract_all(
                      regexp_replace(lower(coalesce(phrase, '')), '{text.DELETE_PATTERN}', '', 'g'), '[a-z]+'),
                      lambda x: NOT list_contains({_STOPS}, x))) AS n_tokens
           FROM d),
     m AS (SELECT (SELECT count(*) FROM phrases) AS rows, count(*) AS phrases,
                  count(*) FILTER (WHERE phrase IS NULL) AS null_phrase,
                  count(*) FILTER (WHERE lower(regexp_replace(phrase, '^{_WS}+|{_WS}+$', '', 'g'))
                                         IN ('na', 'n/a', 'none', 'null', 'nan')) AS placeholder_phrase,
                  count(*) FILTER (WHERE regexp_full_match(phrase, '{_WS}*')) AS blank_phrase,
                  count(*) FILTER (WHERE phrase IS NOT NULL AND n_tokens = 0) AS token_free,
                  count(*) FILTER (WHERE contains(phrase, chr(10)) OR contains(phrase, chr(13))) AS multi_line,
                  count(*) FILTER (WHERE sentiment IS NULL) AS null_sentiment,
                  count(*) FILTER (WHERE sentiment NOT BETWEEN 0 AND 4) AS out_of_range_sentiment
           FROM f)
SELECT metric, value FROM (
  SELECT 'rows' AS metric, rows AS value FROM m UNION ALL SELECT 'phrases', phrases FROM m
  UNION ALL SELECT 'repeated_rows', rows - phrases FROM m UNION ALL SELECT 'null_phrase', null_phrase FROM m
  UNION ALL SELECT 'placeholder_phrase', placeholder_phrase FROM m UNION ALL SELECT 'blank_phrase', blank_phrase FROM m
  UNION ALL SELECT 'token_free', token_free FROM m UNION ALL SELECT 'multi_line', multi_line FROM m
  UNION ALL SELECT 'null_sentiment', null_sentiment FROM m
  UNION ALL SELECT 'out_of_range_sentiment', out_of_range_sentiment FROM m)
"""
