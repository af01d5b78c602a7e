"""Model quality reports over labelled predictions.

Inputs are prediction tables with (doc_id, kind, label, pred, proba).  Every
report is an aggregation whose groups are bounded by kinds and classes, so
partial aggregation reduces each task's rows to a few counters before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from polarity.functions import arrays
from polarity.operators.classes import class_weights

EPSILON = 1e-15
CALIBRATION_BINS = 10
MISCLASSIFIED = 20


def accuracy(pred: DataFrame, group: tuple[str, ...] = ("kind",)) -> DataFrame:
    """(group..., rows, correct, accuracy); accuracy null for an empty group."""
    agg = pred.groupBy(*group).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("pred") == F.col("label")).alias("correct"))
    return agg.withColumn("accuracy", F.when(F.col("rows") == 0, F.lit(None).cast("double"))
                          .otherwise(F.col("correct") / F.col("rows")))


def _pair_grid(kinds: DataFrame, a: str, b: str, n_classes: int) -> DataFrame:
    ids = F.array(*[F.lit(c) for c in range(n_classes)])
    return kinds.select("kind", F.explode(ids).alias(a)).select("kind", a, F.explode(ids).alias(b))


def confusion_matrix(pred: DataFrame, kinds: DataFrame, n_classes: int) -> DataFrame:
    """(kind, label, pred, count): all K×K cells per kind, zero cells included."""
    counts = pred.groupBy("kind", "label", "pred").agg(F.count(F.lit(1)).alias("count"))
    grid = _pair_grid(kinds.select("kind").distinct(), "label", "pred", n_classes)
    return (grid.join(counts, ["kind", "label", "pred"], "left")
            .select("kind", F.col("label").cast("int"), F.col("pred").cast("int"),
                    F.coalesce("count", F.lit(0)).cast("long").alias("count")))


def class_metrics(confusion: DataFrame) -> DataFrame:
    """(kind, label, support, predicted, correct, precision, recall, f1)."""
    support = confusion.groupBy("kind", "label").agg(F.sum("count").alias("support"))
    predicted = (confusion.groupBy("kind", "pred").agg(F.sum("count").alias("predicted"))
                 .withColumnRenamed("pred", "label"))
    correct = (confusion.where(F.col("label") == F.col("pred"))
               .select("kind", "label", F.col("count").alias("correct")))
    m = support.join(predicted, ["kind", "label"]).join(correct, ["kind", "label"])

    def ratio(num, den):
        return F.when(F.col(den) == 0, F.lit(None).cast("double")).otherwise(F.col(num) / F.col(den))

    m = m.withColumn("precision", ratio("correct", "predicted")).withColumn("recall", ratio("correct", "support"))
    f1 = F.when(F.col("precision").isNull() | F.col("recall").isNull()
                | ((F.col("precision") + F.col("recall")) == 0), F.lit(None).cast("double")).otherwise(
        2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")))
    return m.select("kind", "label", F.col("support").cast("long"), F.col("predicted").cast("long"),
                    F.col("correct").cast("long"), "precision", "recall", f1.alias("f1"))


def calibration_bins(pred: DataFrame, bins: int = CALIBRATION_BINS) -> DataFrame:
    """(kind, bin, rows, mean_confidence, accuracy) for non-empty bins of proba[pred]."""
    conf = F.get(F.col("proba"), F.col("pred"))
    b = F.least(F.floor(conf * bins).cast("int"), F.lit(bins - 1))
    return (pred.withColumn("_conf", conf).withColumn("bin", b)
            .groupBy("kind", "bin")
            .agg(F.count(F.lit(1)).alias("rows"), F.avg("_conf").alias("mean_confidence"),
                 F.avg((F.col("pred") == F.col("label")).cast("double")).alias("accuracy")))


def misclassified(pred: DataFrame, k: int = MISCLASSIFIED) -> DataFrame:
    """(kind, rank, doc_id, label, pred, confidence): the k most confident errors."""
    wrong = pred.where(F.col("pred") != F.col("label")).withColumn(
        "confidence", F.get(F.col("proba"), F.col("pred")))
    w = Window.partitionBy("kind").orderBy(F.col("confidence").desc(), F.col("doc_id"))
    return (wrong.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("kind", F.col("rank").cast("int"), "doc_id", "label", "pred", "confidence"))


def agreement(pred: DataFrame, n_classes: int) -> DataFrame:
    """(tfidf_pred, ngram_pred, count): the K×K table of both kinds' predictions."""
    wide = pred.groupBy("doc_id").agg(
        F.max(F.when(F.col("kind") == "tfidf", F.col("pred"))).alias("tfidf_pred"),
        F.max(F.when(F.col("kind") == "ngram", F.col("pred"))).alias("ngram_pred"))
    counts = wide.groupBy("tfidf_pred", "ngram_pred").agg(F.count(F.lit(1)).alias("count"))
    ids = F.array(*[F.lit(c) for c in range(n_classes)])
    grid = (pred.sparkSession.range(1).select(F.explode(ids).alias("tfidf_pred"))
            .select("tfidf_pred", F.explode(ids).alias("ngram_pred")))
    return (grid.join(counts, ["tfidf_pred", "ngram_pred"], "left")
            .select(F.col("tfidf_pred").cast("int"), F.col("ngram_pred").cast("int"),
                    F.coalesce("count", F.lit(0)).cast("long").alias("count")))


def weighted_loss(pred: DataFrame, labelled: DataFrame, models_df: DataFrame, terms_df: DataFrame,
                  n_classes: int) -> DataFrame:
    """(kind, rows, loss): Σ cw[y]·-ln(p[y] + 1e-15) / N + l2/2 · Σ term weights².

    ``pred`` has the predictions of the rows ``labelled`` (doc_id, label), which
    the class weights come from; the bias is not penalised.  Null loss when there
    are no rows.
    """
    cw = F.broadcast(class_weights(labelled, n_classes).select("label", F.col("weight").alias("cw")))
    per_kind = (pred.join(cw, "label")
                .groupBy("kind", "model_id")
                .agg(F.count(F.lit(1)).alias("rows"),
                     F.sum(F.col("cw") * -F.log(F.get(F.col("proba"), F.col("label")) + F.lit(EPSILON)))
                     .alias("_ce")))
    penalty = terms_df.groupBy("model_id").agg(F.sum(arrays.sum_squares(F.col("weights"))).alias("_sq"))
    l2 = F.broadcast(models_df.select("model_id", "l2"))
    out = per_kind.join(penalty, "model_id", "left").join(l2, "model_id")
    loss = F.when(F.col("rows") == 0, F.lit(None).cast("double")).otherwise(
        F.col("_ce") / F.col("rows") + F.col("l2") / 2 * F.coalesce(F.col("_sq"), F.lit(0.0)))
    return out.select("kind", F.col("rows").cast("long"), loss.alias("loss"))


def top_model_terms(models_df: DataFrame, terms_df: DataFrame, k: int = 20) -> DataFrame:
    """(model_id, kind, version, class, rank, term, weight): k heaviest terms per class."""
    meta = F.broadcast(models_df.select("model_id", "kind", "version", "n_classes"))
    per_class = (terms_df.join(meta, "model_id")
                 .select("model_id", "kind", "version", "term",
                         F.posexplode("weights").alias("class", "weight"))
                 .where(F.col("class") < F.col("n_classes")))
    w = Window.partitionBy("model_id", "class").orderBy(F.col("weight").desc(), F.col("term"))
    return (per_class.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("model_id", "kind", "version", F.col("class").cast("int"), F.col("rank").cast("int"),
                    "term", "weight"))


def model_version_diff(models_df: DataFrame, terms_df: DataFrame) -> DataFrame:
    """(kind, from_version, to_version, term, status, max_abs_delta) between v and v + 1."""
    meta = models_df.select("model_id", "kind", "version")
    pairs = (meta.alias("a").join(meta.alias("b"),
                                  (F.col("a.kind") == F.col("b.kind"))
                                  & (F.col("b.version") == F.col("a.version") + 1))
             .select(F.col("a.kind").alias("kind"), F.col("a.version").alias("from_version"),
                     F.col("b.version").alias("to_version"), F.col("a.model_id").alias("old_id"),
                     F.col("b.model_id").alias("new_id")))
    pairs = F.broadcast(pairs)
    t = terms_df.select("model_id", "term", "weights")
    old = t.join(pairs.select("kind", "from_version", "to_version", F.col("old_id").alias("model_id")),
                 "model_id").select("kind", "from_version", "to_version", "term",
                                    F.col("weights").alias("w_old"))
    new = t.join(pairs.select("kind", "from_version", "to_version", F.col("new_id").alias("model_id")),
                 "model_id").select("kind", "from_version", "to_version", "term",
                                    F.col("weights").alias("w_new"))
    both = old.join(new, ["kind", "from_version", "to_version", "term"], "full_outer")
    delta = F.array_max(F.zip_with("w_new", "w_old", lambda a, b: F.abs(a - b)))
    status = (F.when(F.col("w_old").isNull(), F.lit("added"))
              .when(F.col("w_new").isNull(), F.lit("removed"))
              .when(~F.col("w_old").eqNullSafe(F.col("w_new")), F.lit("changed")))
    return (both.withColumn("status", status).where(F.col("status").isNotNull())
            .select("kind", F.col("from_version").cast("int"), F.col("to_version").cast("int"), "term", "status",
                    F.when(F.col("status") == "changed", delta).alias("max_abs_delta")))
