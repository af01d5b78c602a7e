"""Scoring tables of texts with models loaded from a folder.

The models may be a pair saved at any path, or what a registry serves at the
moment.  Nothing else is read but the table to score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polarity.operators import cleaning
from polarity.plans.model_choice import promote_better_model, register_serving_models
from polarity.plans.published import latest_pair, score_clean, score_pairs
from polarity.session import cut_lineage, work_dir
from polarity.sources import models as model_source
from polarity.sources.tables import read_table

RESULT_COLUMNS = ["tfidf_pred", "tfidf_proba", "ngram_pred", "ngram_proba", "word_scores"]


def score_table(table: DataFrame, text_column: str, models_df: DataFrame, terms_df: DataFrame) -> DataFrame:
    """Every row and column of ``table``, followed by both models' predictions for its text.

    Rows need no key, and equal ones all stay.  A null text counts as empty.  The
    table must have the text column, and none of the names in ``RESULT_COLUMNS``.
    """
    if text_column not in table.columns:
        raise ValueError(f"no text column {text_column!r}; the table has {', '.join(table.columns)}")
    taken = sorted({c.lower() for c in table.columns} & set(RESULT_COLUMNS))
    if taken:
        raise ValueError(f"the table already has columns named like the results: {', '.join(taken)}")
    missing = set(model_source.KINDS) - {row.kind for row in models_df.select("kind").collect()}
    if missing:
        raise ValueError(f"the saved models lack the kind {', '.join(sorted(missing))}")
    # Stored, so that the row numbers stay the same.
    rows = cut_lineage(table.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("doc_id")))
    texts = rows.select("doc_id", F.coalesce(F.col(f"row.`{text_column}`"), F.lit("")).alias("text"))
    scored = score_pairs(score_clean(cleaning.clean_text_table(texts), models_df, terms_df))
    return rows.join(scored, "doc_id").select("row.*", *RESULT_COLUMNS)


def score_reviews(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Score the customer reviews with the model pair saved in ``folder``.

    Without a folder, the latest published pair is saved to a new one first.
    """
    if folder is None:
        folder = work_dir(spark, "saved-models")
        model_source.save_model_pair(spark, *latest_pair(spark, data_dir), folder)
    return score_table(read_table(spark, data_dir, "reviews"), "text", *model_source.load_model_pair(spark, folder))


def serve_promoted_models(spark: SparkSession, data_dir: str, registry: str | None = None) -> DataFrame:
    """Let retrained models take over where they are better, then score the reviews with what serves now.

    One row per review.  Scoring reads the registry alone, where each kind's
    highest version serves.
    """
    registry = registry or work_dir(spark, "published-models")
    register_serving_models(spark, data_dir, registry)
    promote_better_model(spark, data_dir, registry)
    models_df, terms_df = (cut_lineage(table) for table in model_source.load_published(spark, registry))
    version = {row.kind: row.version for row in models_df.collect()}
    reviews = read_table(spark, data_dir, "reviews").select("review_id", "text").distinct()
    scored = score_table(reviews, "text", models_df, terms_df)
    return scored.select("review_id", *[column for kind in model_source.KINDS for column in (
        F.lit(version[kind]).alias(f"{kind}_version"), f"{kind}_pred", f"{kind}_proba")])
