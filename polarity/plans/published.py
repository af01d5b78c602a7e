"""Jobs that score the corpus with the latest published model of each kind.

Every function takes ``(spark, data_dir)`` where ``data_dir`` holds the
``phrases``, ``models`` and ``model_terms`` tables.  The cleaned corpus is
checkpointed once per job and the per-document features are computed once
and shared by logits, probabilities and explanations.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polarity.operators import calibration, evaluation, explain, pair_scoring, scoring
from polarity.plans.corpus import cleaned_corpus
from polarity.session import cut_lineage, own_table, work_dir
from polarity.sources import models as model_source
from polarity.sources import phrases, versioned


@dataclass
class Scored:
    clean: DataFrame
    models: DataFrame
    terms: DataFrame
    n_classes: int
    features: DataFrame
    predictions: DataFrame


def latest_pair(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(models, model_terms) of the highest version of each kind."""
    latest = model_source.latest_models(model_source.models(spark, data_dir))
    latest = cut_lineage(latest)
    terms = model_source.model_terms(spark, data_dir).join(F.broadcast(latest.select("model_id")), "model_id")
    return latest, terms


def score_corpus(spark: SparkSession, data_dir: str, models_df: DataFrame | None = None,
                 terms_df: DataFrame | None = None) -> Scored:
    """Features and predictions of every distinct phrase under each given model."""
    if models_df is None:
        models_df, terms_df = latest_pair(spark, data_dir)
    return score_clean(cleaned_corpus(spark, data_dir), models_df, terms_df)


def score_clean(clean: DataFrame, models_df: DataFrame, terms_df: DataFrame) -> Scored:
    """Features and predictions of every document of ``clean`` (doc_id, tokens) under each model."""
    n_classes = model_source.n_classes(models_df)
    ids = [r.model_id for r in models_df.select("model_id").collect()]
    terms_df = cut_lineage(terms_df)
    feats = scoring.model_features(clean, None, models_df, terms_df, model_ids=ids)
    scores = scoring.linear_scores(clean, None, models_df, terms_df, n_classes, model_ids=ids)
    return Scored(clean, models_df, terms_df, n_classes, feats, scoring.predictions(scores))


def _labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return phrases.labelled(phrases.raw_phrases(spark, data_dir)).select("doc_id", "label")


def _labelled_predictions(spark: SparkSession, data_dir: str, s: Scored) -> DataFrame:
    return s.predictions.join(_labels(spark, data_dir), "doc_id")


def linear_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_corpus(spark, data_dir).predictions.select("doc_id", "kind", "z")


def predict_proba(spark: SparkSession, data_dir: str, scales_path: str | None = None) -> DataFrame:
    """Class probabilities, scaled if the table of ``calibrate_models`` is given."""
    predicted = score_corpus(spark, data_dir).predictions
    if scales_path:
        scales = versioned.current(spark, scales_path)
        if scales is None:
            raise FileNotFoundError(f"no saved scales in {scales_path}")
        predicted = calibration.calibrated(predicted, scales)
    return predicted.select("doc_id", "kind", "proba")


def predict_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_corpus(spark, data_dir).predictions.select("doc_id", "kind", "pred")


def _every_kind(s: Scored, report: DataFrame) -> DataFrame:
    """One row per scored kind, also when no labelled row exists."""
    return F.broadcast(s.models.select("kind")).join(report, "kind", "left")


def weighted_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    s = score_corpus(spark, data_dir)
    labelled = cut_lineage(_labels(spark, data_dir))
    pred = s.predictions.join(labelled, "doc_id")
    loss = _every_kind(s, evaluation.weighted_loss(pred, labelled, s.models, s.terms, s.n_classes))
    return loss.select("kind", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"), "loss")


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    s = score_corpus(spark, data_dir)
    acc = _every_kind(s, evaluation.accuracy(_labelled_predictions(spark, data_dir, s)))
    return acc.select("kind", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
                      F.coalesce("correct", F.lit(0)).cast("long").alias("correct"), "accuracy")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    s = score_corpus(spark, data_dir)
    pred = _labelled_predictions(spark, data_dir, s)
    return evaluation.confusion_matrix(pred, s.models, s.n_classes)


def class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.class_metrics(confusion_matrix(spark, data_dir))


def calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    s = score_corpus(spark, data_dir)
    return evaluation.calibration_bins(_labelled_predictions(spark, data_dir, s))


def calibrate_models(spark: SparkSession, data_dir: str, scales_path: str | None = None) -> DataFrame:
    """The scale of each latest model's scores that brings its probabilities in line with the labels.

    The scales are saved by model_id in the table at ``scales_path``, from which
    ``predict_proba`` takes them; those of other models stay.  By default each data
    folder has one such table for as long as the session lasts.
    """
    s = score_corpus(spark, data_dir)
    scales = calibration.best_scales(_labelled_predictions(spark, data_dir, s).select("kind", "label", "z"))
    report = cut_lineage(s.models.select("model_id", "kind").join(F.broadcast(scales), "kind", "left"))
    versioned.upsert(report.select("model_id", "scale"), scales_path or own_table(spark, data_dir, "model-scales"), "model_id")
    return report.select("kind", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"), "scale", "loss_before", "loss_after")


def misclassified_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    s = score_corpus(spark, data_dir)
    # A few dozen errors; only their texts are looked up.
    errors = evaluation.misclassified(_labelled_predictions(spark, data_dir, s))
    docs = phrases.documents(phrases.raw_phrases(spark, data_dir))
    return docs.join(F.broadcast(errors), "doc_id").select(
        "kind", "rank", "doc_id", "text", "label", "pred", "confidence")


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    s = score_corpus(spark, data_dir)
    return evaluation.agreement(s.predictions, s.n_classes)


def _tfidf_explanations(s: Scored) -> DataFrame:
    return explain.word_contributions(s.features)


def explained_corpus(spark: SparkSession, data_dir: str) -> Scored:
    """The corpus under the latest TF-IDF model, the only kind with explanations."""
    models_df, terms_df = latest_pair(spark, data_dir)
    return score_corpus(spark, data_dir, models_df.where(F.col("kind") == "tfidf"), terms_df)


def word_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    s = explained_corpus(spark, data_dir)
    return _tfidf_explanations(s).select("doc_id", "word", "scores")


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    s = explained_corpus(spark, data_dir)
    return explain.top_words(_tfidf_explanations(s)).select("doc_id", "rank", "word", "scores")


def relative_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    s = explained_corpus(spark, data_dir)
    top = explain.top_words(_tfidf_explanations(s))
    return explain.relative_influence(top).select("doc_id", "rank", "word", "class", "sign", "pct")


def score_pairs(s: Scored) -> DataFrame:
    """One row per document: both kinds' class and probabilities, and top words."""
    ids = {m.kind: m.model_id for m in s.models.select("kind", "model_id").collect()}
    docs = s.clean.select("doc_id", *[F.lit(ids.get(kind)).cast("long").alias(f"{kind}_model_id") for kind in model_source.KINDS],
                          "tokens")
    empty = F.array().cast("array<struct<word:string,scores:array<double>>>")
    return (pair_scoring.score_pairs(docs, s.models, s.terms, s.n_classes, top_words=explain.TOP_WORDS)
            .select("doc_id", "tfidf_pred", "tfidf_proba", "ngram_pred", "ngram_proba",
                    F.coalesce("word_scores", empty).alias("word_scores")))


def score_documents(spark: SparkSession, data_dir: str, skip_blank: bool = False) -> DataFrame:
    """Both latest models' predictions and the 15 most influential stems per phrase.

    With ``skip_blank``, phrases that are empty or only white space are left
    out, as the interactive result view does.
    """
    scored = score_pairs(score_corpus(spark, data_dir))
    if not skip_blank:
        return scored
    from polarity.functions.request_body import is_blank

    blank = phrases.documents(phrases.raw_phrases(spark, data_dir)).where(is_blank(F.col("text")))
    return scored.join(blank.select("doc_id"), "doc_id", "left_anti")


def score_with_saved_models(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """``score_documents`` with the model pair saved in ``folder``."""
    return score_pairs(score_corpus(spark, data_dir, *model_source.load_model_pair(spark, folder)))


def top_model_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.top_model_terms(model_source.models(spark, data_dir),
                                      model_source.model_terms(spark, data_dir))


def model_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.model_version_diff(model_source.models(spark, data_dir),
                                         model_source.model_terms(spark, data_dir))


def model_roundtrip(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Save the latest model pair with its settings, reload it and score the corpus.

    The save is versioned (see ``sources.models.save_model_pair``); scoring
    refuses to run when the folder holds no complete save.
    """
    folder = folder or work_dir(spark, "saved-models")
    latest, terms = latest_pair(spark, data_dir)
    model_source.save_model_pair(spark, latest, terms, folder)
    saved_models, saved_terms = model_source.load_model_pair(spark, folder)
    s = score_corpus(spark, data_dir, saved_models, saved_terms)
    return s.predictions.select("doc_id", "kind", "pred", "proba")


# --- the same results in SQL (DuckDB) --------------------------------------------------
# Views: models, model_terms.  Used by the tests to check the DataFrame jobs above.

TOP_MODEL_TERMS_SQL = """
WITH t AS (SELECT DISTINCT model_id, term, weights FROM model_terms),
     e AS (SELECT m.model_id, m.kind, m.version, CAST(c.class AS INTEGER) AS class, t.term,
                  t.weights[c.class + 1] AS weight
           FROM models m JOIN t ON t.model_id = m.model_id
           JOIN range(0, 64) c(class) ON c.class < m.n_classes)
SELECT model_id, kind, version, class, rank, term, weight
FROM (SELECT *, row_number() OVER (PARTITION BY model_id, class ORDER BY weight DESC, term) AS rank FROM e)
WHERE rank <= 20
"""

MODEL_VERSION_DIFF_SQL = """
WITH t AS (SELECT DISTINCT model_id, term, weights FROM model_terms),
     pairs AS (SELECT a.kind, a.version AS from_version, b.version AS to_version, a.model_id AS old_id,
                      b.model_id AS new_id
               FROM models a JOIN models b ON a.kind = b.kind AND b.version = a.version + 1),
     o AS (SELECT p.kind, p.from_version, p.to_version, t.term, t.weights AS w_old
           FROM pairs p JOIN t ON t.model_id = p.old_id),
     n AS (SELECT p.kind, p.from_version, p.to_version, t.term, t.weights AS w_new
           FROM pairs p JOIN t ON t.model_id = p.new_id),
     j AS (SELECT coalesce(o.kind, n.kind) AS kind, coalesce(o.from_version, n.from_version) AS from_version,
                  coalesce(o.to_version, n.to_version) AS to_version, coalesce(o.term, n.term) AS term, w_old, w_new
           FROM o FULL JOIN n ON o.kind = n.kind AND o.from_version = n.from_version AND o.term = n.term)
SELECT kind, from_version, to_version, term,
       CASE WHEN w_old IS NULL THEN 'added' WHEN w_new IS NULL THEN 'removed' ELSE 'changed' END AS status,
       CASE WHEN w_old IS NOT NULL AND w_new IS NOT NULL
            THEN list_max(list_transform(range(1, len(w_new) + 1), lambda i: abs(w_new[i] - w_old[i]))) END
            AS max_abs_delta
FROM j WHERE w_old IS NULL OR w_new IS NULL OR w_old <> w_new
"""
