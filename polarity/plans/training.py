"""Training jobs: fitting softmax models on the corpus and comparing them.

``train_and_compare`` is the training pipeline: take the leading rows of the
corpus, build TF-IDF and (1, 2)-gram features fitted on all of them, split
80/20 by class, train one class-weighted softmax model per feature set with
the mini-batch schedule, and report train and test accuracy.  It writes the
two models in the same layout as the published ``models``/``model_terms``
tables, so they can be scored by the same code, together with the loss per
epoch, the class distribution and the feature statistics.
"""

from __future__ import annotations

import datetime
import functools
import logging
import os
import threading
from collections.abc import Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from polarity.functions import labels
from polarity.operators import classes, cleaning, features, splitting, training, vocabulary
from polarity.operators.document_features import DocumentFeatures, document_features
from polarity.operators.joins import sized_lookup
from polarity.operators.training import BIAS, SoftmaxSettings
from polarity.plans.published import score_with_saved_models
from polarity.session import cut_lineage, work_dir
from polarity.sources import models as model_source
from polarity.sources import phrases, versioned
from polarity.sources.tables import read_table

LOG = logging.getLogger(__name__)

TFIDF_MIN_FREQ = 3
NGRAM_SIZES = (1, 2)
NGRAM_MIN_FREQ = 5
DEFAULT_EPOCHS = 20
DEFAULT_LR = 0.3
REPORT_SCHEMA = "model string, split string, rows long, accuracy double"
LOSS_SCHEMA = "model string, epoch int, loss double, lr double"
MODEL_SCHEMA = ("model_id long, kind string, version int, published_at timestamp, n_classes int, bias array<double>, "
                "min_freq int, ngram_sizes array<int>, binary boolean, epochs int, lr double, l2 double, batch_size int, "
                "n_train long")
#: Numbers of leading rows that are prepared and trained on at the same time.
PREPARED_TOGETHER = 8


# --- training rows and TF-IDF features of the labelled corpus ------------------------

@dataclass
class LabelledFeatures:
    rows: DataFrame       # (doc_id, label)
    clean: DataFrame      # (doc_id, tokens)
    vocab: DataFrame      # (term, idx, term_count, doc_freq, idf)
    features: DataFrame   # (doc_id, term, tfidf, value)


def labelled_tfidf(spark: SparkSession, data_dir: str, min_freq: int = TFIDF_MIN_FREQ) -> LabelledFeatures:
    """Normalised TF-IDF of the labelled phrases, vocabulary fitted on them."""
    docs = cut_lineage(phrases.labelled_documents(phrases.raw_phrases(spark, data_dir)))
    clean = cleaning.clean_text_table(docs.select("doc_id", "text"))
    vocab = cut_lineage(vocabulary.tfidf_vocabulary(clean, min_freq))
    feats = cut_lineage(features.tfidf_features(clean, sized_lookup(vocab)))
    return LabelledFeatures(docs.select("doc_id", "label"), clean, vocab, feats)


def _weights_out(weights: DataFrame) -> DataFrame:
    return weights.select("term", "weights")


def fit_softmax_full_batch(spark: SparkSession, data_dir: str, epochs: int = DEFAULT_EPOCHS) -> DataFrame:
    lf = labelled_tfidf(spark, data_dir)
    fit = training.full_batch_fit(lf.features, lf.rows, lf.vocab,
                                  SoftmaxSettings(epochs=epochs, init="zeros"))
    return _weights_out(fit.weights)


def loss_history(spark: SparkSession, data_dir: str, epochs: int = DEFAULT_EPOCHS) -> DataFrame:
    lf = labelled_tfidf(spark, data_dir)
    fit = training.full_batch_fit(lf.features, lf.rows, lf.vocab,
                                  SoftmaxSettings(epochs=epochs, init="zeros"))
    return spark.createDataFrame(fit.history, "epoch int, loss double, lr double")


def fit_softmax_gd(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                   settings: SoftmaxSettings = SoftmaxSettings()) -> DataFrame:
    """Mini-batch training; writes the per-epoch loss and rate next to the weights."""
    lf = labelled_tfidf(spark, data_dir)
    fit = training.minibatch_fit(lf.features, lf.rows, lf.vocab, settings)
    out_dir = out_dir or work_dir(spark, "fit-gd")
    fit.weights.write.parquet(os.path.join(out_dir, "weights"))
    spark.createDataFrame(fit.history, "epoch int, loss double, lr double").coalesce(1).write.parquet(
        os.path.join(out_dir, "loss"))
    return spark.read.parquet(os.path.join(out_dir, "weights"))


def fit_softmax_lbfgs(spark: SparkSession, data_dir: str) -> DataFrame:
    lf = labelled_tfidf(spark, data_dir)
    fit = training.lbfgs_fit(lf.features, lf.rows, lf.vocab)
    return _weights_out(fit.weights)


def gradient_step(spark: SparkSession, data_dir: str, lr: float = 0.3, l2: float = 0.0005) -> DataFrame:
    """One full-batch update of the latest published TF-IDF model on the labelled corpus."""
    from polarity.operators import scoring

    latest = model_source.latest_models(model_source.models(spark, data_dir)).where(F.col("kind") == "tfidf")
    latest = cut_lineage(latest)
    terms = cut_lineage(model_source.model_terms(spark, data_dir).join(F.broadcast(latest.select("model_id")),
                                                                     "model_id"))
    n_classes = model_source.n_classes(latest)
    docs = cut_lineage(phrases.labelled_documents(phrases.raw_phrases(spark, data_dir)))
    clean = cleaning.clean_text_table(docs.select("doc_id", "text"))
    model_id = latest.first()["model_id"]
    assignment = scoring.all_docs_assignment(clean, [model_id])
    feats = scoring.model_features(clean, assignment, latest, terms).select("doc_id", "term", "value")
    settings = SoftmaxSettings(lr=lr, l2=l2, n_classes=n_classes)
    d = training.design(feats, docs.select("doc_id", "label"), settings)
    weights = (terms.select("term", "weights")
               .unionByName(latest.select(F.lit(BIAS).alias("term"), F.col("bias").alias("weights"))))
    n_rows = docs.count()
    return training.gradient_step(d, cut_lineage(weights), n_rows, settings)


# --- the training pipeline ------------------------------------------------------------

class NothingToTrainOn(ValueError):
    """The selected rows have no label, or no term that is frequent enough."""


@dataclass
class TrainRun:
    report: DataFrame | None   # (model, split, rows, accuracy), once it is written
    out_dir: str | None


def train_and_compare(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      n_samples: int = phrases.DEFAULT_N_SAMPLES, epochs: int = DEFAULT_EPOCHS,
                      lr: float = DEFAULT_LR, model_ids: tuple[int, int] = (1, 2), version: int = 1,
                      published_at=None, raw: DataFrame | None = None, fit_on: str = "all") -> DataFrame:
    """Train TF-IDF and n-gram models on one split; report accuracy per model and split."""
    return run_training(spark, data_dir, out_dir, n_samples, epochs, lr, model_ids, version,
                        published_at, raw, fit_on).report


@dataclass
class TrainedModel:
    terms: DataFrame                             # (fit, term, idx, idf, weights), perhaps of other models too
    number: int                                  # its ``fit`` there
    bias: list[float]
    history: list[tuple[int, float, float]]      # (epoch, loss, lr after decay)
    report: list[tuple]                          # (kind, split, rows, accuracy)


@dataclass
class TrainingData:
    """What training runs on the same leading rows have in common."""

    rows: DataFrame                              # (doc_id, label, train)
    features: dict[str, DocumentFeatures]        # by model kind
    reports: dict[str, tuple[str, list[tuple]]]  # schema and rows of the class distribution and the feature statistics
    fits: dict[tuple, Future] = field(default_factory=dict)
    lock: threading.Lock = field(default_factory=threading.Lock)

    def fit(self, kind: str, settings: SoftmaxSettings) -> TrainedModel:
        """The trained model; runs with equal settings share it, as training is reproducible."""
        with self.lock:
            begun = (kind, settings) in self.fits
            done = self.fits.setdefault((kind, settings), Future())
        if not begun:
            try:
                [model] = self._fit(kind, [settings])
                done.set_result(model)
            except Exception as error:
                done.set_exception(error)
        return done.result()

    def fit_together(self, choices: Iterable[SoftmaxSettings]) -> None:
        """Train both models with all settings in shared passes, for ``fit`` to hand out."""
        choices = sorted(set(choices), key=lambda settings: (settings.lr, settings.epochs))

        def fit_kind(kind: str) -> None:
            # As many at a time as fit into the array of one large model.
            size = max(1, training.ARRAY_TERMS // self.features[kind].vocab.count())
            for first in range(0, len(choices), size):
                some = choices[first:first + size]
                for settings, model in zip(some, self._fit(kind, some), strict=True):
                    self.fits[kind, settings] = Future()
                    self.fits[kind, settings].set_result(model)

        with ThreadPoolExecutor(2) as pool:
            list(pool.map(fit_kind, self.features))

    def _fit(self, kind: str, choices: list[SoftmaxSettings]) -> list[TrainedModel]:
        made, reports = self.features[kind].fit_all(choices), [[] for _ in choices]
        right = F.round(F.avg((F.col("pred") == F.col("label")).cast("double")), 4)
        for number, train, rows, accuracy in made.predicted.groupBy("fit", "train").agg(F.count("*"), right).collect():
            reports[number].append((kind, "train" if train else "test", rows, accuracy))
        return [TrainedModel(made.terms, i, made.biases[i], made.histories[i], reports[i]) for i in range(len(choices))]


class RunTables:
    """What training runs publish, gathered so that one write per table serves all of them."""

    def __init__(self) -> None:
        self.rows: dict[str, list[tuple]] = {}       # by table, the version first
        self.schemas: dict[str, str] = {}
        self.models: list[tuple[TrainedModel, int]] = []
        self.lock = threading.Lock()

    def add(self, version: int, tables: dict[str, tuple[str, list[tuple]]], models: list[tuple[TrainedModel, int]]) -> None:
        """Add the tables (schema, rows) of one run, and its models with their ids."""
        with self.lock:
            for name, (schema, rows) in tables.items():
                self.schemas[name] = schema
                self.rows.setdefault(name, []).extend((version, *row) for row in rows)
            self.models += models

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.createDataFrame(self.rows[name], "_version int, " + self.schemas[name]).coalesce(1)

    def model_terms(self, spark: SparkSession) -> DataFrame:
        """The terms of all models, in the layout of the published table."""
        together: dict[int, tuple[DataFrame, list[tuple]]] = {}
        for model, model_id in self.models:
            together.setdefault(id(model.terms), (model.terms, []))[1].append((model.number, model_id))
        return functools.reduce(DataFrame.unionByName, [
            terms.join(F.broadcast(spark.createDataFrame(ids, "fit int, model_id long")), "fit")
            .select("model_id", "term", "idx", "idf", "weights") for terms, ids in together.values()])


def training_data(raw: DataFrame, n_samples: int | None, fit_on: str = "all", clean: DataFrame | None = None) -> TrainingData:
    """Clean and split the leading rows, and compute the features of both models.

    ``clean`` has the tokens of these rows and perhaps of others, if they are known.
    """
    head = phrases.head_rows(raw, n_samples).where(F.col("rating").isNotNull())
    selected = cut_lineage(head.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                                       labels.collapse(F.col("rating")).alias("label")))
    n_rows = selected.count()
    if n_rows == 0:
        raise NothingToTrainOn("no labelled row among the selected corpus rows")
    if clean is None:
        clean = cleaning.clean_text_table(selected.select("doc_id", "text"))
    else:
        clean = clean.join(sized_lookup(selected.select("doc_id")), "doc_id", "left_semi")
    rows = cut_lineage(splitting.stratified_split(selected.select("doc_id", "label")).select(
        "doc_id", "label", (F.col("split") == "train").alias("train")))
    # Vocabularies and IDF are fitted on every selected row by default (test
    # text then shapes the features); "train" fits them on training rows only.
    fit_docs = clean if fit_on == "all" else clean.join(rows.where("train").select("doc_id"), "doc_id", "left_semi")
    with ThreadPoolExecutor(2) as pool:
        vocabularies = dict(zip(model_source.KINDS, pool.map(lambda fit: cut_lineage(fit()), (
            lambda: vocabulary.tfidf_vocabulary(fit_docs, TFIDF_MIN_FREQ),
            lambda: vocabulary.ngram_vocabulary(fit_docs, NGRAM_SIZES, NGRAM_MIN_FREQ))), strict=True))
        if any(vocab.isEmpty() for vocab in vocabularies.values()):
            raise NothingToTrainOn("no vocabulary term reaches the frequency threshold")
        documents = rows.join(clean, "doc_id")
        made = dict(zip(vocabularies, pool.map(lambda kind: document_features(
            documents, vocabularies[kind], kind, (1,) if kind == "tfidf" else NGRAM_SIZES), vocabularies), strict=True))
    stats = [features.feature_stats(kind, F.lit(n_rows), made[kind].vocab, made[kind].values) for kind in made]
    reports = {"class_distribution": classes.class_distribution(rows), "feature_stats": stats[0].unionByName(stats[1])}
    return TrainingData(rows, made, {
        name: (", ".join(f"{column} {kind}" for column, kind in table.dtypes), [tuple(row) for row in table.collect()])
        for name, table in reports.items()})


def run_training(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                 n_samples: int | None = phrases.DEFAULT_N_SAMPLES, epochs: int = DEFAULT_EPOCHS,
                 lr: float = DEFAULT_LR, model_ids: tuple[int, int] = (1, 2), version: int = 1,
                 published_at=None, raw: DataFrame | None = None, fit_on: str = "all",
                 data: TrainingData | None = None, tables: RunTables | None = None) -> TrainRun:
    """Train both models side by side; ``data`` has the prepared rows if an earlier run used the same.

    The results are written to ``out_dir``, or added to ``tables``, if given.
    """
    if fit_on not in ("all", "train"):
        raise ValueError(f"fit_on must be 'all' or 'train', got {fit_on!r}")
    settings = SoftmaxSettings(epochs=epochs, lr=lr).validate()
    data = data or training_data(raw if raw is not None else phrases.raw_phrases(spark, data_dir), n_samples, fit_on)
    with ThreadPoolExecutor(2) as pool:
        fits = dict(zip(model_source.KINDS, pool.map(lambda kind: data.fit(kind, settings), model_source.KINDS), strict=True))
    if not isinstance(published_at, datetime.datetime):
        at = F.current_timestamp() if published_at is None else F.lit(published_at).cast("timestamp")
        published_at = spark.range(1).select(at).first()[0]
    model_rows = []
    for model_id, (kind, model) in zip(model_ids, fits.items(), strict=True):
        tfidf = kind == "tfidf"
        model_rows.append((model_id, kind, version, published_at, settings.n_classes, model.bias,
                           TFIDF_MIN_FREQ if tfidf else NGRAM_MIN_FREQ, None if tfidf else list(NGRAM_SIZES),
                           None if tfidf else False, settings.epochs, settings.lr, settings.l2, settings.batch_size,
                           sum(rows for _, split, rows, _ in model.report if split == "train")))
    found = tables or RunTables()
    found.add(version, {
        "models": (MODEL_SCHEMA, model_rows),
        "loss_history": (LOSS_SCHEMA, [(kind, epoch, round(loss, 4), rate) for kind, model in fits.items()
                                       for epoch, loss, rate in model.history]),
        "report": (REPORT_SCHEMA, [row for model in fits.values() for row in model.report]),
        **data.reports,
    }, list(zip(fits.values(), model_ids, strict=True)))
    if tables is not None:
        return TrainRun(None, None)
    out_dir = out_dir or work_dir(spark, "train")
    for name in found.rows:
        found.table(spark, name).drop("_version").write.parquet(os.path.join(out_dir, name))
    found.model_terms(spark).write.parquet(os.path.join(out_dir, "model_terms"))
    return TrainRun(spark.read.parquet(os.path.join(out_dir, "report")), out_dir)


# --- training requests ----------------------------------------------------------------

def train_request_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effective settings of every training request and whether it may run."""
    req = read_table(spark, data_dir, "train_requests")
    n = F.coalesce(F.col("n_samples"), F.lit(phrases.DEFAULT_N_SAMPLES))
    e = F.coalesce(F.col("epoch"), F.lit(DEFAULT_EPOCHS))
    lr = F.coalesce(F.col("lr"), F.lit(DEFAULT_LR))
    finite = ~F.isnan(lr) & (F.abs(lr) != F.lit(float("inf")))
    reason = (F.when(n < 1, F.lit("bad_n_samples"))
              .when(e < 1, F.lit("bad_epoch"))
              .when(~(finite & (lr > 0)), F.lit("bad_lr")))
    return req.select("run_id", "requested_at", n.cast("int").alias("n_samples"), e.cast("int").alias("epoch"),
                      lr.cast("double").alias("lr"), reason.isNull().alias("accepted"), reason.alias("reason"))


def head_class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class counts among the rows each accepted request would train on."""
    from polarity.operators.prefix import leading_label_counts

    accepted = train_request_settings(spark, data_dir).where("accepted").select("run_id", "n_samples")
    rows = phrases.distinct_phrases(phrases.raw_phrases(spark, data_dir).select("phrase_id", "sentiment"))
    counts = leading_label_counts(rows, accepted)
    from pyspark.sql import Window

    total = F.sum("count").over(Window.partitionBy("run_id"))
    pct = F.when(total == 0, F.lit(None).cast("double")).otherwise(F.round(F.lit(100.0) * F.col("count") / total, 1))
    return counts.select("run_id", "label", "count", pct.alias("pct"))


def _run_requests(spark: SparkSession, data_dir: str, out_dir: str) -> tuple[DataFrame, RunTables, dict[int, int]]:
    """Train for every accepted request: the requests, the tables of the runs, and the run_id of each version.

    Versions are numbered in requested_at order.  A request whose run fails has
    none, and the others go on.  Requests for the same leading rows share their
    features and train side by side.  All model pairs are published in one go
    under ``out_dir/models`` and ``out_dir/model_terms``, what else a run reports beside them.
    """
    accepted = cut_lineage(train_request_settings(spark, data_dir).where("accepted"))
    raw, tables = cut_lineage(phrases.raw_phrases(spark, data_dir)), RunTables()
    n_phrases = raw.select("phrase_id").distinct().count()
    requests = list(enumerate(accepted.orderBy("requested_at", "run_id").collect(), start=1))
    by_rows: dict[int, list[tuple[int, Row]]] = {}
    for i, r in requests:
        by_rows.setdefault(min(r["n_samples"], n_phrases), []).append((i, r))
    if not by_rows:
        return accepted, tables, {}
    longest = phrases.head_rows(raw, max(by_rows)).where(F.col("rating").isNotNull())
    clean = cleaning.clean_text_table(longest.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))

    def run(i: int, r: Row, data: TrainingData) -> int | None:
        try:
            run_training(spark, data_dir, n_samples=r["n_samples"], epochs=r["epoch"], lr=r["lr"], model_ids=(2 * i - 1, 2 * i),
                         version=i, published_at=r["requested_at"], raw=raw, data=data, tables=tables)
        except Exception:
            LOG.exception("training request %s failed", r["run_id"])
            return None
        return i

    def run_all(n_samples: int) -> list[int | None]:
        ids = [r["run_id"] for _, r in by_rows[n_samples]]
        try:
            data = training_data(raw, n_samples, "all", clean)
        except Exception:
            LOG.exception("training requests %s failed", ids)
            return []
        try:
            data.fit_together(SoftmaxSettings(epochs=r["epoch"], lr=r["lr"]) for _, r in by_rows[n_samples])
        except Exception:
            LOG.exception("training requests %s failed together, so each is tried alone", ids)
        return [run(i, r, data) for i, r in by_rows[n_samples]]

    with ThreadPoolExecutor(PREPARED_TOGETHER) as pool:
        done = {i for results in pool.map(run_all, sorted(by_rows, reverse=True)) for i in results if i}
    if done:
        for name in tables.rows:
            table = tables.table(spark, name)
            versioned.replace(table.drop("_version") if name == "models" else table.withColumnRenamed("_version", "version"),
                              os.path.join(out_dir, name))
        versioned.replace(tables.model_terms(spark), os.path.join(out_dir, "model_terms"))
    return accepted, tables, {i: r["run_id"] for i, r in requests if i in done}


def _of_all_runs(spark: SparkSession, tables: RunTables, run_ids: dict[int, int], table: str, schema: str) -> DataFrame:
    """One table of all runs, with their run_ids."""
    rows = [(run_ids[version], *row) for version, *row in tables.rows.get(table, [])]
    return spark.createDataFrame(rows, "run_id long, " + schema)


def train_request_runs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the training pipeline for every accepted request, in requested_at order.

    Each run's model pair is published under ``out_dir/models`` and
    ``out_dir/model_terms`` with the next version number and the request time
    as publication time; the result is the accuracy report of every run.
    """
    out_dir = out_dir or work_dir(spark, "train-runs")
    _, tables, run_ids = _run_requests(spark, data_dir, out_dir)
    return versioned.replace(_of_all_runs(spark, tables, run_ids, "report", REPORT_SCHEMA).coalesce(1),
                             os.path.join(out_dir, "metrics"))


def train_run_metrics(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Class counts, loss per epoch and accuracies of every accepted request's run, per model.

    A request whose run fails has the status ``error``, for example because it
    leaves nothing to train on.
    """
    out_dir = out_dir or work_dir(spark, "train-metrics")
    accepted, tables, run_ids = _run_requests(spark, data_dir, out_dir)
    classes_of_run = head_class_distribution(spark, data_dir).groupBy("run_id").agg(
        F.array_sort(F.collect_list(F.struct("label", "count", "pct"))).alias("c"))
    losses = (_of_all_runs(spark, tables, run_ids, "loss_history", LOSS_SCHEMA)
              .groupBy("run_id", "model").agg(F.array_sort(F.collect_list(F.struct("epoch", "loss"))).alias("l")))
    accuracies = _of_all_runs(spark, tables, run_ids, "report", REPORT_SCHEMA).groupBy("run_id", "model").agg(*[
        F.max(F.when(F.col("split") == part, F.col("accuracy"))).alias(f"{part}_accuracy") for part in ("train", "test")])
    models = F.explode(F.array(*[F.lit(kind) for kind in model_source.KINDS])).alias("model")
    metrics = (accepted.select("run_id", models).join(classes_of_run, "run_id", "left")
               .join(losses, ["run_id", "model"], "left").join(accuracies, ["run_id", "model"], "left"))
    return versioned.replace(metrics.select(
        "run_id", "model", F.when(F.col("l").isNull(), "error").otherwise("done").alias("status"),
        F.col("c.count").alias("class_counts"), F.col("c.pct").alias("class_pct"), F.col("l.loss").alias("losses"),
        "train_accuracy", "test_accuracy").coalesce(1), os.path.join(out_dir, "metrics"))


def saved_model_scoring(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Score the corpus with the model pair saved in ``folder``, which need not be published.

    Without a folder, a pair is trained on the whole corpus and saved first.
    """
    if folder is None:
        run = run_training(spark, data_dir, n_samples=None)
        folder = work_dir(spark, "saved-models")
        trained = [spark.read.parquet(os.path.join(run.out_dir, name)) for name in ("models", "model_terms")]
        model_source.save_model_pair(spark, *trained, folder)
    return score_with_saved_models(spark, data_dir, folder)


def retrain_and_rescore(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        n_samples: int | None = None) -> DataFrame:
    """Train a fresh model pair on the whole corpus and score every stored request with it.

    ``n_samples`` bounds the training to that many leading phrases.

    The train-then-serve workflow in one job: the training pipeline's TF-IDF
    and n-gram models score all requests, whatever their receipt time, with
    the same status rules, features and softmax as the published models.
    """
    from polarity.operators.request_scoring import RESULT_COLUMNS, score_requests
    from polarity.plans.requests import parsed_requests

    run = run_training(spark, data_dir, out_dir, n_samples)
    models_df = cut_lineage(spark.read.parquet(os.path.join(run.out_dir, "models")))
    terms_df = cut_lineage(spark.read.parquet(os.path.join(run.out_dir, "model_terms")))
    serving = {m.kind: F.struct(F.lit(m.model_id).cast("long").alias("model_id"), F.lit(m.version).alias("version"))
               for m in models_df.select("kind", "model_id", "version").collect()}
    parsed = parsed_requests(spark, data_dir)
    scored = score_requests(parsed, models_df, terms_df, model_source.n_classes(models_df), serving=serving)
    return scored.select(*RESULT_COLUMNS)


# --- the same results in SQL (DuckDB) --------------------------------------------------
# Views: train_requests, phrases.  Used by the tests to check the DataFrame jobs above.

TRAIN_REQUEST_SETTINGS_SQL = """
WITH s AS (SELECT run_id, requested_at, coalesce(n_samples, 30000) AS n_samples, coalesce(epoch, 20) AS epoch,
                  coalesce(lr, 0.3) AS lr FROM train_requests)
SELECT run_id, requested_at, n_samples, epoch, lr, reason IS NULL AS accepted, reason
FROM (SELECT *, CASE WHEN n_samples < 1 THEN 'bad_n_samples' WHEN epoch < 1 THEN 'bad_epoch'
                     WHEN NOT (isfinite(lr) AND lr > 0) THEN 'bad_lr' END AS reason FROM s)
"""

HEAD_CLASS_DISTRIBUTION_SQL = f"""
WITH s AS ({TRAIN_REQUEST_SETTINGS_SQL}),
     a AS (SELECT run_id, n_samples FROM s WHERE accepted),
     p AS (SELECT phrase_id, sentiment, row_number() OVER (ORDER BY phrase_id) AS pos
           FROM (SELECT DISTINCT phrase_id, sentiment FROM phrases)),
     l AS (SELECT a.run_id, CASE WHEN p.sentiment = 2 THEN 1 WHEN p.sentiment IN (3, 4) THEN 2 ELSE 0 END AS label
           FROM a JOIN p ON p.pos <= a.n_samples WHERE p.sentiment IS NOT NULL),
     g AS (SELECT a.run_id, c.label FROM a, (VALUES (0), (1), (2)) c(label)),
     n AS (SELECT run_id, label, count(*) AS cnt FROM l GROUP BY run_id, label),
     j AS (SELECT g.run_id, g.label, coalesce(n.cnt, 0) AS count FROM g
           LEFT JOIN n ON n.run_id = g.run_id AND n.label = g.label)
SELECT run_id, label, count,
       CASE WHEN sum(count) OVER (PARTITION BY run_id) = 0 THEN NULL
            ELSE round(100.0 * count / sum(count) OVER (PARTITION BY run_id), 1) END AS pct
FROM j
"""
