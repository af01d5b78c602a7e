"""Published model versions, their terms, and saved model folders.

``models`` has one row per published model (kind ``tfidf`` or ``ngram``, a
version, a publication instant, the bias per class and the settings it was
trained with); ``model_terms`` has the vocabulary with feature index, IDF
(TF-IDF models only) and the weight per class.  A higher version of a kind
replaces the lower one from its ``published_at`` on.

The models table is the publication log: a handful of rows, broadcast freely.
Term tables are vocabulary-sized and broadcast only after a size check.
"""

from __future__ import annotations

import functools
import json
import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from polarity.functions import text
from polarity.sources import files
from polarity.sources.tables import read_table

KINDS = ("tfidf", "ngram")

MODEL_COLUMNS = ["model_id", "kind", "version", "published_at", "n_classes", "bias", "min_freq",
                 "ngram_sizes", "binary", "epochs", "lr", "l2", "batch_size", "n_train"]


def models(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "models")


def model_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """(model_id, term, idx, idf, weights), one row per model and term.

    Rows equal in (model_id, term) are copies, so a hash ``distinct`` drops them.
    """
    return read_table(spark, data_dir, "model_terms").select("model_id", "term", "idx", "idf", "weights").distinct()


def latest_models(models_df: DataFrame) -> DataFrame:
    """The highest version of each kind."""
    w = Window.partitionBy("kind").orderBy(F.col("version").desc(), F.col("published_at").desc())
    return models_df.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")


def n_classes(models_df: DataFrame) -> int:
    """The widest class count among the given models (a tiny aggregate)."""
    value = models_df.agg(F.max("n_classes")).first()[0]
    return int(value) if value is not None else 0


def with_serving_models(requests: DataFrame, models_df: DataFrame, at: str = "received_at") -> DataFrame:
    """``requests`` with the version of each kind serving at ``at``: structs ``_tfidf`` and ``_ngram``.

    Their fields are model_id and version.  Serving means the latest
    ``published_at`` not after ``at`` (publication at exactly ``at`` counts), ties
    by higher version.  A kind with nothing published yet is null.  Each request
    picks from one array of publications per kind, so no row is shuffled.
    """
    published = F.struct("published_at", "version", "model_id")
    log = models_df.agg(F.struct(*[
        F.collect_list(F.when(F.col("kind") == kind, published)).alias(kind) for kind in KINDS])).scalar()
    return requests.withColumn("_log", log).withColumns({
        f"_{kind}": F.array_max(F.filter(f"_log.{kind}", lambda m: m["published_at"] <= F.col(at)))
        for kind in KINDS}).drop("_log")


def serving_models(requests: DataFrame, models_df: DataFrame, key: str = "request_id",
                   at: str = "received_at") -> DataFrame:
    """(key, kind, model_id, version): ``with_serving_models`` with a row per kind that serves."""
    each = F.explode(F.array(*[
        F.struct(F.lit(kind).alias("kind"), F.col(f"_{kind}.model_id").alias("model_id"),
                 F.col(f"_{kind}.version").alias("version")) for kind in KINDS])).alias("m")
    return (with_serving_models(requests.select(key, at), models_df, at).select(key, each)
            .where(F.col("m.model_id").isNotNull()).select(key, "m.*"))


# --- saved model folders ------------------------------------------------------

SETTINGS_FILE = "settings.json"
COMMITS = "_commits"


def cleaning_settings() -> dict:
    """How texts are cleaned before they are scored; a saved pair works with these settings only."""
    return {
        "stop_words": list(text.STOP_WORDS),
        "keep_words": list(text.SENTIMENT_KEEP_WORDS),
        "delete_pattern": text.DELETE_PATTERN,
        "token_pattern": text.TOKEN_PATTERN,
        "stemmer": "porter-1980 with the common extensions",
    }


def _write_models(spark: SparkSession, models_df: DataFrame, terms_df: DataFrame, folder: str) -> str:
    """Write models, their terms and the cleaning settings to a new sub-folder; returns its name."""
    save_id = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    target = os.path.join(folder, save_id)
    ids = models_df.select("model_id")
    models_df.select(*MODEL_COLUMNS).coalesce(1).write.parquet(os.path.join(target, "models"))
    terms_df.join(F.broadcast(ids), "model_id").write.parquet(os.path.join(target, "model_terms"))
    files.create_new(spark, os.path.join(target, SETTINGS_FILE), json.dumps(cleaning_settings(), sort_keys=True))
    return save_id


def save_model_pair(spark: SparkSession, models_df: DataFrame, terms_df: DataFrame, folder: str) -> str:
    """Write models, their terms and the cleaning settings as a new save.

    Each save goes to its own sub-folder, and a commit marker is written only
    after everything else.  Readers take the newest committed save, so they
    never see a half-written one, and a new save replaces the earlier one
    whole without anything being deleted.
    """
    save_id = _write_models(spark, models_df, terms_df, folder)
    files.create_new(spark, os.path.join(folder, COMMITS, save_id), save_id)
    return os.path.join(folder, save_id)


def publish_version(spark: SparkSession, model: DataFrame, terms_df: DataFrame, registry: str, version: int) -> bool:
    """Publish a model as ``version`` of its kind in the folder ``registry``; False if that version exists.

    Whoever compares a new model with version n publishes it as n + 1.  Of two
    such writers the second one gets False, and its model is never served.
    """
    [kind] = [row.kind for row in model.select("kind").collect()]
    folder = os.path.join(registry, kind)
    marker = os.path.join(folder, COMMITS, f"{version:020d}")
    if files.read_text(spark, marker):
        return False
    save_id = _write_models(spark, model.withColumn("version", F.lit(version)), terms_df, folder)
    return files.create_new(spark, marker, save_id)


def load_published(spark: SparkSession, registry: str) -> tuple[DataFrame, DataFrame]:
    """The highest version of each kind in a registry: (models, model_terms)."""
    pairs = [load_model_pair(spark, os.path.join(registry, kind)) for kind in KINDS]
    return tuple(functools.reduce(DataFrame.unionByName, tables) for tables in zip(*pairs, strict=True))


def load_model_pair(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Read the newest committed save: (models, model_terms).

    Raises ``FileNotFoundError`` when the folder holds no complete save, and
    ``ValueError`` when its texts were cleaned in another way than here.
    """
    saves = files.written_names(spark, os.path.join(folder, COMMITS))
    if not saves:
        raise FileNotFoundError(f"no saved model in {folder}")
    target = os.path.join(folder, files.read_text(spark, os.path.join(folder, COMMITS, max(saves))).strip())
    settings = files.read_text(spark, os.path.join(target, SETTINGS_FILE))
    if not settings:
        raise FileNotFoundError(f"incomplete saved model in {target}")
    if json.loads(settings) != cleaning_settings():
        raise ValueError(f"the models in {target} were trained on texts cleaned with other settings")
    return (spark.read.parquet(os.path.join(target, "models")),
            spark.read.parquet(os.path.join(target, "model_terms")))
