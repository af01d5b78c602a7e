"""Class-weighted softmax regression trained on long-form sparse features.

The model is a weight table ``(term, weights array<double>)`` with one row per
vocabulary term and a row with term ``''`` for the bias.  Training rows carry
a bias feature of value 1, so "documents without known terms" need no special
case: their logits come from the bias row alone.

Objective (per batch B, K classes, class weights cw):

    loss = Σ_B cw[y] · -ln(p[y] + 1e-15) / |B| + λ/2 · Σ non-bias weights²

Update rule of one step with rate lr:

    g = Σ_B cw[y] · (onehot(y) - p) · x / |B|
    w ← (w + lr · g) · (1 - lr · λ)      for every term, seen in B or not
    b ← b + lr · g_bias                   the bias is not shrunk

The solvers share this model:

* ``full_batch_fit``: every row in one batch per epoch; each epoch is one
  distributed step that reads the training table once (deterministic, zero start).
* ``minibatch_fit``: the mini-batch schedule (batches of ``batch_size``, short
  last batch, decayed rate), with batches dealt anew in every epoch.  Groups of
  whole batches train side by side and their weights are averaged after the epoch
  (parallel SGD, Zinkevich et al. 2010).  A group keeps its rows, so they are moved once.  Up to ``BATCHES_PER_GROUP`` batches are
  one group, which trains exactly like a sequential run.
* ``lbfgs_fit``: minimises the same objective to convergence, with
  ``array_lbfgs`` while the weights and past steps fit on the driver, and beyond
  that with ``vector_free_lbfgs``.

All of them read packed rows (``operators.packed_rows``) and keep the model as an
array as long as it has at most ``ARRAY_TERMS`` terms.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from polarity.functions import arrays
from polarity.operators import packed_rows
from polarity.operators.classes import class_weights
from polarity.operators.joins import BROADCAST_ROWS
from polarity.operators.splitting import epoch_orders, numbered_rows, shuffled_position
from polarity.session import bucketed_table, cut_lineage

BIAS = ""
EPSILON = 1e-15
# Batches that one group of the mini-batch solver trains on, in one task: half a
# million short texts.  Long features take more memory, so groups are smaller there.
BATCHES_PER_GROUP = 2048
JOINED_BATCHES = 128
# A model with up to so many terms is an array, which every task gets: about 200 MB with three classes.
ARRAY_TERMS = 8_000_000
# For vocabularies up to this size, L-BFGS keeps about 20 arrays as large as the model on the driver.
DRIVER_TERMS = 1_000_000
# Steps that vector-free L-BFGS remembers, and where it stops: the largest
# partial derivative.
MEMORY = 8
MAX_SLOPE = 1e-7


@dataclass(frozen=True)
class SoftmaxSettings:
    epochs: int = 20
    lr: float = 0.3
    lr_decay: float = 0.98
    l2: float = 0.0005
    batch_size: int = 256
    n_classes: int = 3
    class_weighted: bool = True
    init: str = "random"          # "random": 0.01 · N(0, 1), or "zeros"
    seed: int = 42

    def validate(self) -> "SoftmaxSettings":
        if self.epochs < 1 or self.batch_size < 1 or self.n_classes < 2:
            raise ValueError(f"invalid training settings: {self}")
        if not (math.isfinite(self.lr) and self.lr > 0):
            raise ValueError(f"learning rate must be finite and positive, got {self.lr}")
        return self


@dataclass
class FitResult:
    weights: DataFrame                      # (term, weights), bias under term ''
    history: list[tuple[int, float, float]]  # (epoch, loss, lr after decay)
    model: np.ndarray | None = None         # the weights as an array, if they fit into one


# --- inputs ---------------------------------------------------------------------

def row_weights(rows: DataFrame, settings: SoftmaxSettings) -> DataFrame:
    """(label, cw): balanced class weights of the training rows, or all ones."""
    cw = class_weights(rows, settings.n_classes).select("label", F.col("weight").alias("cw"))
    if not settings.class_weighted:
        cw = cw.select("label", F.lit(1.0).alias("cw"))
    return cw


def design(features: DataFrame, rows: DataFrame, settings: SoftmaxSettings) -> DataFrame:
    """(doc_id, term, value, label, cw): features of the training rows plus a bias feature.

    Stored as a table bucketed by doc_id, so the per-document logits and the
    join back to the residuals need no shuffle in any epoch: each training
    step moves only the per-term partial sums.
    """
    cw = F.broadcast(row_weights(rows, settings))
    labelled = rows.select("doc_id", "label").join(cw, "label")
    feats = features.select("doc_id", "term", "value").join(labelled, "doc_id")
    bias = labelled.select("doc_id", F.lit(BIAS).alias("term"), F.lit(1.0).alias("value"), "label", "cw")
    d = feats.select("doc_id", "term", "value", "label", "cw").unionByName(bias)
    return bucketed_table(d, "doc_id", "design")


def _normal(seed: int, term: F.Column, c: int) -> F.Column:
    """A standard normal draw fixed by (seed, term, class): Box-Muller on two hashes."""
    scale = float(2 ** 53)

    def uniform(salt: int) -> F.Column:
        h = F.xxhash64(F.lit(seed), F.lit(salt), F.lit(c), term)
        return (F.pmod(h, F.lit(2 ** 53)).cast("double") + F.lit(0.5)) / F.lit(scale)

    return F.sqrt(F.lit(-2.0) * F.log(uniform(1))) * F.cos(F.lit(2 * math.pi) * uniform(2))


def initial_weights(terms: DataFrame, settings: SoftmaxSettings) -> DataFrame:
    """(term, weights) for the vocabulary terms plus the bias row."""
    spark = terms.sparkSession
    all_terms = terms.select("term").unionByName(spark.range(1).select(F.lit(BIAS).alias("term")))
    k = settings.n_classes
    if settings.init == "zeros":
        w = F.array(*[F.lit(0.0) for _ in range(k)])
    elif settings.init == "random":
        w = F.array(*[F.lit(0.01) * _normal(settings.seed, F.col("term"), c) for c in range(k)])
    else:
        raise ValueError(f"unknown init {settings.init!r}")
    return all_terms.select("term", w.alias("weights"))


def _lookup(weights: DataFrame, n_terms: int) -> DataFrame:
    return F.broadcast(weights) if n_terms <= BROADCAST_ROWS else weights


def _class_sums(values: list[Column]) -> Column:
    return F.array(*[F.sum(value) for value in values])


def _apply_update(weights: DataFrame, grad: DataFrame, lr: float, l2: float) -> DataFrame:
    """w ← (w + lr·g)·(1 - lr·λ) for terms, b ← b + lr·g for the bias."""
    joined = weights.join(grad, "term", "left")
    stepped = arrays.add_arrays(F.col("weights"), arrays.scale(F.col("g"), F.lit(lr)))
    shrunk = arrays.scale(stepped, F.lit(1.0 - lr * l2))
    return joined.select("term", F.when(F.col("term") == BIAS, stepped).otherwise(shrunk).alias("weights"))


# --- one distributed step -------------------------------------------------------------

def batch_gradient(d: DataFrame, weights: DataFrame, n_rows, n_classes: int, n_terms: int) -> DataFrame:
    """(term, g, loss): the class-weighted gradient of the rows in ``d``.

    ``loss`` (on the bias row) is Σ cw·-ln(p[y] + ε) over the rows, computed
    from the same probabilities, before any update.

    The table is read once: each entry gets the scores of its document from a
    window over the document, which the table's buckets hold together, and adds
    its part to the gradient of its term.
    """
    classes = range(n_classes)
    document = Window.partitionBy("doc_id")
    scored = d.join(_lookup(weights, n_terms), "term").select("term", "value", "label", "cw", *[
        F.sum(F.col("value") * F.get("weights", c)).over(document).alias(f"z{c}") for c in classes])
    top = F.greatest(*[F.col(f"z{c}") for c in classes])
    powers = scored.select("term", "value", "label", "cw", *[F.exp(F.col(f"z{c}") - top).alias(f"e{c}") for c in classes])
    total = sum((F.col(f"e{c}") for c in classes), F.lit(0.0))
    chances = powers.select("term", "value", "label", "cw", *[(F.col(f"e{c}") / total).alias(f"p{c}") for c in classes])
    own = F.get(F.array(*[F.col(f"p{c}") for c in classes]), F.col("label"))
    errors = [F.col("value") * F.col("cw") * ((F.col("label") == c).cast("double") - F.col(f"p{c}")) for c in classes]
    sums = chances.groupBy("term").agg(
        _class_sums(errors).alias("s"),
        F.sum(F.when(F.col("term") == BIAS, F.col("cw") * -F.log(own + F.lit(EPSILON)))).alias("loss"))
    return sums.select("term", arrays.scale(F.col("s"), F.lit(1.0) / F.lit(n_rows)).alias("g"), "loss")


def gradient_step(d: DataFrame, weights: DataFrame, n_rows, settings: SoftmaxSettings,
                  lr: float | None = None) -> DataFrame:
    """One update of ``weights`` with all rows of ``d`` as the batch."""
    n_terms = weights.count()
    g = batch_gradient(d, weights, n_rows, settings.n_classes, n_terms)
    return _apply_update(weights, g.select("term", "g"), settings.lr if lr is None else lr, settings.l2)


# --- solvers --------------------------------------------------------------------------

def full_batch_fit(features: DataFrame, rows: DataFrame, terms: DataFrame,
                   settings: SoftmaxSettings = SoftmaxSettings(init="zeros"), array_terms: int = ARRAY_TERMS) -> FitResult:
    """Every training row in one batch per epoch; returns weights and loss history.

    Every epoch is one distributed pass over the packed rows.  Beyond
    ``array_terms`` terms the model stays a table.
    """
    settings.validate()
    n_rows = rows.count()
    if n_rows == 0:
        raise ValueError("no labelled training rows")
    if terms.count() > array_terms:
        return _full_batch_fit_by_joins(features, rows, terms, settings, n_rows)
    packed = packed_rows.pack(features, rows, terms)
    chunks, importance = packed_rows.in_chunks(packed), _importance(rows, settings)
    model = packed_rows.to_array(initial_weights(terms, settings), BIAS, packed, settings.n_classes)
    lr, history = settings.lr, []
    for epoch in range(1, settings.epochs + 1):
        ascent, loss = packed_rows.gradient(chunks, model, importance, EPSILON)
        model = model + lr / n_rows * ascent
        model[:, :-1] *= 1 - lr * settings.l2
        lr *= settings.lr_decay
        history.append((epoch, loss / n_rows + settings.l2 / 2 * float(np.sum(model[:, :-1] ** 2)), lr))
    return FitResult(packed_rows.to_table(model, BIAS, packed), history)


def _importance(rows: DataFrame, settings: SoftmaxSettings) -> np.ndarray:
    """The weight of each class."""
    importance = np.zeros(settings.n_classes)
    for row in row_weights(rows, settings).collect():
        importance[row.label] = row.cw
    return importance


def _full_batch_fit_by_joins(features: DataFrame, rows: DataFrame, terms: DataFrame, settings: SoftmaxSettings,
                             n_rows: int) -> FitResult:
    """``full_batch_fit`` for models too large for an array: weights stay a table, checkpointed after each epoch."""
    d = design(features, rows, settings)
    weights = cut_lineage(initial_weights(terms, settings))
    n_terms = weights.count()
    lr = settings.lr
    history = []
    for epoch in range(1, settings.epochs + 1):
        g = batch_gradient(d, weights, n_rows, settings.n_classes, n_terms)
        stepped = _apply_update(weights, g.select("term", "g"), lr, settings.l2)
        losses = g.select("term", F.col("loss").alias("ce"))
        weights_and_loss = cut_lineage(stepped.join(losses, "term", "left"))
        stats = weights_and_loss.agg(
            F.sum(F.when(F.col("term") == BIAS, F.col("ce"))).alias("ce"),
            F.sum(F.when(F.col("term") != BIAS, arrays.sum_squares(F.col("weights")))).alias("sq")).first()
        weights = weights_and_loss.select("term", "weights")
        lr *= settings.lr_decay
        history.append((epoch, (stats["ce"] or 0.0) / n_rows + settings.l2 / 2.0 * (stats["sq"] or 0.0), lr))
    return FitResult(weights, history)


GROUP_COLUMNS = ["term", "moved", "epoch", "loss", "squares", "kept", "share"]
GROUP_RESULT = ("term string, moved array<double>, epoch int, loss double, squares double, "
                "kept double, share double")


def _group_trainer(settings: SoftmaxSettings, bias: list[float], epochs: range, n_rows: int):
    """A function that trains one group for ``epochs`` and reports how its weights moved.

    A document's ``positions`` tell where it stands in each epoch.  Shrinkage
    multiplies all weights alike, so it is kept as one factor, and a batch touches
    only the terms it contains.  The factor is worked into the weights before it
    gets too small to divide by, as a high rate can shrink weights to nothing in
    one step.
    """
    import pandas as pd

    k, l2 = settings.n_classes, settings.l2

    def train(entries):
        # Weights may well overflow at high rates; the losses then show it.
        with np.errstate(all="ignore"):
            return trained(entries)

    def trained(entries):
        documents = entries[entries["term"] == BIAS].sort_values("doc_id")
        entries = entries[entries["term"] != BIAS]
        entries = entries.iloc[np.argsort(entries["doc_id"].to_numpy(), kind="stable")]
        labels, importance = documents["label"].to_numpy(np.int64), documents["cw"].to_numpy(np.float64)
        positions = np.stack(documents["positions"].to_numpy())
        begins, ends = (np.searchsorted(entries["doc_id"].to_numpy(), documents["doc_id"].to_numpy(), side)
                        for side in ("left", "right"))
        terms, first, column = np.unique(entries["term"].to_numpy(str), return_index=True, return_inverse=True)
        start = np.stack(entries["weights"].to_numpy()[first]) if len(terms) else np.zeros((0, k))
        value, unscaled, offset = entries["value"].to_numpy(np.float64), start.copy(), np.array(bias)
        factor, kept, share, report = np.float64(1), np.float64(1), len(documents) / n_rows, []
        for number, epoch in enumerate(epochs):
            rate, loss = settings.lr * settings.lr_decay ** epoch, 0.0
            order = np.argsort(positions[:, number])
            for batch in np.split(order, range(settings.batch_size, len(order), settings.batch_size)):
                lengths = ends[batch] - begins[batch]
                owner = np.repeat(np.arange(len(batch)), lengths)
                at = np.arange(len(owner)) + np.repeat(begins[batch] - np.cumsum(lengths) + lengths, lengths)
                scores = np.stack([np.bincount(owner, value[at] * unscaled[column[at], c], len(batch))
                                   for c in range(k)], axis=1) * factor + offset
                chances = np.exp(scores - scores.max(axis=1, keepdims=True))
                chances /= chances.sum(axis=1, keepdims=True)
                own = (np.arange(len(batch)), labels[batch])
                loss -= float(importance[batch] @ np.log(chances[own] + EPSILON))
                chances[own] -= 1.0
                error = chances * (importance[batch] / len(batch))[:, None]
                touched, place = np.unique(column[at], return_inverse=True)
                for c in range(k):
                    slope = np.bincount(place, value[at] * error[owner, c], len(touched))
                    unscaled[touched, c] -= rate / factor * slope
                offset = offset - rate * error.sum(axis=0)
                factor, kept = factor * (1 - rate * l2), kept * (1 - rate * l2)
                if abs(factor) < 1e-6:
                    unscaled, factor = unscaled * factor, np.float64(1)
            # Squares beyond those that all weights would have had by shrinking alone.
            report.append((epoch, loss, float(np.sum((factor * unscaled) ** 2) - np.sum((kept * start) ** 2)), float(kept)))
        moved = [*(share * (factor * unscaled - kept * start)), share * (offset - np.array(bias))]
        weights = pd.DataFrame({"term": [*terms, BIAS], "moved": moved})
        losses = pd.DataFrame(report, columns=["epoch", "loss", "squares", "kept"]).assign(
            term=None, moved=None, share=share)
        return pd.concat([weights, losses]).reindex(columns=GROUP_COLUMNS).astype({"epoch": "Int32"})

    return train


def minibatch_fit(features: DataFrame, rows: DataFrame, terms: DataFrame,
                  settings: SoftmaxSettings = SoftmaxSettings(),
                  batches_per_group: int = BATCHES_PER_GROUP, array_terms: int = ARRAY_TERMS) -> FitResult:
    """Mini-batch gradient descent with the schedule described in the module notes.

    One group has the batches of ``splitting.epoch_batches``.  Several have
    ``batches_per_group`` batches each, so only the last batch is short, and follow
    the order of the epoch within the group.  Beyond
    ``array_terms`` terms the model stays a table.
    """
    settings.validate()
    n_rows = rows.count()
    if n_rows == 0:
        raise ValueError("no labelled training rows")
    if terms.count() > array_terms:
        return _minibatch_fit_by_joins(features, rows, terms, settings, min(batches_per_group, JOINED_BATCHES), n_rows)
    return packed_minibatch_fit(packed_rows.pack(features, rows, terms), settings, batches_per_group)


def packed_minibatch_fit(packed: packed_rows.PackedRows, settings: SoftmaxSettings = SoftmaxSettings(),
                         batches_per_group: int = BATCHES_PER_GROUP) -> FitResult:
    """``minibatch_fit`` on packed rows."""
    [(model, history)] = packed_minibatch_models(packed, [settings], batches_per_group)
    return FitResult(packed_rows.to_table(model, BIAS, packed), history, model)


def packed_minibatch_models(packed: packed_rows.PackedRows, choices: Sequence[SoftmaxSettings],
                            batches_per_group: int = BATCHES_PER_GROUP) -> list[tuple[np.ndarray, list]]:
    """The model and the history that each of ``choices`` leads to; they may differ in rate and epochs.

    A run with fewer epochs is the beginning of a longer one, so every rate is
    trained once, for its largest number of epochs.  Different rates train side by side.
    """
    settings = replace(choices[0], epochs=max(choice.epochs for choice in choices))
    if any(replace(choice, lr=settings.lr, epochs=settings.epochs) != settings for choice in choices):
        raise ValueError("settings trained together may differ in rate and epochs only")
    rows, context = packed.rows.select("doc_id", "label"), packed.rows.sparkSession.sparkContext
    importance, numbers = _importance(rows, settings), cut_lineage(numbered_rows(rows))
    n_rows, group_rows = numbers.count(), batches_per_group * settings.batch_size
    orders = epoch_orders(packed.rows.sparkSession, n_rows, settings.seed, settings.epochs)
    # Every partition has whole groups, which stay there in all epochs.  This copy of the rows goes when they are over.
    numbered = (packed.rows.select("doc_id", "label", "at", "value").join(numbers, "doc_id").drop("doc_id")
                .withColumn("group", _group(n_rows, group_rows, settings))
                .repartitionByRange(math.ceil(n_rows / group_rows), "group").persist(StorageLevel.DISK_ONLY))
    start = packed_rows.to_array(initial_weights(packed.terms, settings), BIAS, packed, settings.n_classes)

    def fitted(lr: float) -> tuple[dict[int, np.ndarray], list]:
        """The models after each number of epochs that a choice with this rate has, and the history of all."""
        wanted = {choice.epochs for choice in choices if choice.lr == lr}
        own, model, models, history = replace(settings, lr=lr, epochs=max(wanted)), start, {}, []
        # A single group has nothing to average, so it trains all epochs in one go.
        at_once = own.epochs if n_rows <= group_rows else 1
        for first_epoch in range(0, own.epochs, at_once):
            epochs = range(first_epoch, first_epoch + at_once)
            stops = sorted({epochs.stop} | {epoch for epoch in wanted if epoch - 1 in epochs})
            shared = context.broadcast(model)
            trained = numbered.select("group", "label", "at", "value", "number").mapInArrow(
                _packed_trainer(own, shared, importance, epochs, n_rows, orders, stops), packed_rows.SUMS)
            moved, report = packed_rows.added_up(trained, len(stops) * (packed.n_terms + 1), own.n_classes)
            shared.destroy()
            losses, squares, kept = report[0].reshape(3, -1)
            with np.errstate(all="ignore"):
                before = model
                for stop, part in zip(stops, np.split(moved, len(stops), axis=1), strict=True):
                    model = before.copy()
                    model[:, :-1] *= kept[stop - 1 - first_epoch]
                    model += part
                    if stop in wanted:
                        models[stop] = model
                if at_once == 1:
                    squares = [float(np.sum(model[:, :-1] ** 2))]
            history += [(epoch + 1, float(loss / n_rows + own.l2 / 2 * square), lr * own.lr_decay ** (epoch + 1))
                        for epoch, loss, square in zip(epochs, losses, squares, strict=True)]
        return models, history

    rates = list(dict.fromkeys(choice.lr for choice in choices))
    if len(rates) > 1:
        numbered.count()  # stored once, before all rates read it
    with ThreadPoolExecutor(context.defaultParallelism) as pool:
        found = dict(zip(rates, pool.map(fitted, rates), strict=True))
    numbered.unpersist()
    return [(found[choice.lr][0][choice.epochs], found[choice.lr][1][:choice.epochs]) for choice in choices]


def _group(n_rows: int, group_rows: int, settings: SoftmaxSettings) -> Column:
    """The group of row ``number``: whole batches of the first epoch, which the group deals anew in each later one."""
    if n_rows <= group_rows:
        return F.lit(0).cast("long")
    return F.floor(shuffled_position(F.col("number"), n_rows, settings.seed, F.lit(1)) / group_rows)


def _packed_trainer(settings: SoftmaxSettings, shared, importance: np.ndarray, epochs: range, n_rows: int, orders,
                    stops: Sequence[int]):
    """A function that trains each group of a partition for ``epochs`` and returns how its weights moved, as sums per term.

    The sums after each number of epochs in ``stops`` stand side by side, as if they were of one model.
    ``orders`` tells where a row stands in each epoch.  Shrinkage is one factor
    for all weights, as in ``_group_trainer``, so a batch touches only its own terms.
    """
    blocks, epsilon = packed_rows.make_blocks(), EPSILON

    def train(batches):
        batches = list(batches)
        rows = pa.Table.from_batches(batches) if batches else {"group": pa.array([], pa.int64())}
        groups = rows["group"].to_numpy()
        # Weights may well overflow at high rates; the losses then show it.
        with np.errstate(all="ignore"):
            for group in np.unique(groups):
                yield trained(rows.filter(pa.array(groups == group)))

    def trained(rows):
        lists, start, size = rows["at"].combine_chunks(), shared.value, settings.batch_size
        labels, numbers = rows["label"].to_numpy(), rows["number"].to_numpy()
        lengths, all_at = np.diff(lists.offsets.to_numpy()), lists.flatten().to_numpy().astype(np.int64)
        all_values, begins = rows["value"].combine_chunks().flatten().to_numpy(), np.cumsum(lengths) - lengths
        unscaled, bias = start[:, :-1].copy(), start[:, -1].copy()
        factor, kept, share, report, moved = 1.0, 1.0, len(labels) / n_rows, [], []
        seen = np.zeros(start.shape[1], bool)
        seen[all_at] = seen[-1] = True
        touched = np.flatnonzero(seen)
        for epoch in epochs:
            rate, loss = settings.lr * settings.lr_decay ** epoch, 0.0
            # Entries in the order of the epoch, so that each batch is a slice.
            order = np.argsort(orders(numbers, epoch))
            length, label = lengths[order], labels[order]
            ends = np.cumsum(length)
            entry = np.arange(len(all_at)) + np.repeat(begins[order] - ends + length, length)
            at, values, ends = all_at[entry], all_values[entry], np.append(0, ends)
            for first in range(0, len(order), size):
                y, last = label[first:first + size], min(first + size, len(order))
                own, weight = np.arange(len(y)), importance[y]
                inside = slice(ends[first], ends[last])
                owner, terms, value = np.repeat(own, length[first:last]), at[inside], values[inside]
                scores = np.stack([np.bincount(owner, value * w[terms], len(y)) for w in unscaled]) * factor + bias[:, None]
                chances = np.exp(scores - scores.max(axis=0))
                chances /= chances.sum(axis=0)
                loss -= float(weight @ np.log(chances[y, own] + epsilon))
                chances[y, own] -= 1.0
                error = chances * (weight / len(y))
                step = value * (rate / factor)
                for c, w in enumerate(unscaled):
                    np.subtract.at(w, terms, step * error[c, owner])
                bias -= rate * error.sum(axis=1)
                factor, kept = factor * (1 - rate * settings.l2), kept * (1 - rate * settings.l2)
                if abs(factor) < 1e-6:
                    unscaled *= factor
                    factor = 1.0
            report.append((loss, float(np.sum((factor * unscaled) ** 2)), share * kept))
            if epoch + 1 in stops:
                before, after = start * kept, np.concatenate([unscaled * factor, bias[:, None]], axis=1)
                before[:, -1] = start[:, -1]
                moved.append(share * (after[:, touched] - before[:, touched]))
        reports = np.tile(np.array(report).T.ravel(), (len(start), 1))
        places = np.concatenate([touched + number * start.shape[1] for number in range(len(moved))])
        return blocks(places, np.concatenate(moved, axis=1), reports)

    return train


def _minibatch_fit_by_joins(features: DataFrame, rows: DataFrame, terms: DataFrame, settings: SoftmaxSettings,
                            batches_per_group: int, n_rows: int) -> FitResult:
    """``minibatch_fit`` for models too large for an array: each group gets the weights of its own terms by a join."""
    d = design(features, rows, settings)
    numbered = cut_lineage(numbered_rows(rows))
    weights = cut_lineage(initial_weights(terms, settings))
    n_terms = weights.count()
    group_rows = batches_per_group * settings.batch_size
    # A single group has nothing to average, so it trains all epochs in one go.
    at_once = settings.epochs if n_rows <= group_rows else 1
    history = []
    for first_epoch in range(0, settings.epochs, at_once):
        epochs = range(first_epoch, first_epoch + at_once)
        before = weights.agg(F.first(F.when(F.col("term") == BIAS, F.col("weights")), ignorenulls=True).alias("bias"),
                             F.sum(F.when(F.col("term") != BIAS, arrays.sum_squares(F.col("weights")))).alias("squares")
                             ).first()
        positions = F.transform(F.array(*[F.lit(epoch + 1) for epoch in epochs]),
                                lambda epoch: shuffled_position(F.col("number"), n_rows, settings.seed, epoch))
        dealt = numbered.select("doc_id", positions.alias("positions"), _group(n_rows, group_rows, settings).alias("group"))
        entries = (d.where(F.col("term") != BIAS).join(_lookup(weights, n_terms), "term")
                   .unionByName(d.where(F.col("term") == BIAS), allowMissingColumns=True))
        train = _group_trainer(settings, list(before["bias"]), epochs, n_rows)
        result = cut_lineage(entries.join(dealt, "doc_id").groupBy("group").applyInPandas(train, GROUP_RESULT))
        # What overflowed is not a number, which pandas hands over as null.
        overflow = F.lit(math.nan)
        reports = (result.where(F.col("epoch").isNotNull()).withColumns(
            {c: F.coalesce(c, overflow) for c in ("loss", "squares", "kept")}).groupBy("epoch")
                   .agg(F.sum("loss").alias("loss"), F.sum(F.col("share") * F.col("kept")).alias("kept"),
                        F.sum(F.col("share") * (F.col("kept") * F.col("kept") * F.lit(before["squares"] or 0.0) + F.col("squares")))
                        .alias("squares")).orderBy("epoch").collect())
        moved = (result.where(F.col("epoch").isNull()).groupBy("term")
                 .agg(F.array(*[F.sum(F.coalesce(F.get("moved", c), overflow)) for c in range(settings.n_classes)])
                        .alias("moved")))
        kept = F.when(F.col("term") == BIAS, F.lit(1.0)).otherwise(F.lit(reports[-1]["kept"]))
        weights = cut_lineage(weights.join(moved, "term", "left").select(
            "term", arrays.add_arrays(arrays.scale(F.col("weights"), kept), F.col("moved")).alias("weights")))
        history += [(r["epoch"] + 1, r["loss"] / n_rows + settings.l2 / 2 * r["squares"],
                     settings.lr * settings.lr_decay ** (r["epoch"] + 1)) for r in reports]
    return FitResult(weights, history)


def lbfgs_fit(features: DataFrame, rows: DataFrame, vocab: DataFrame,
              settings: SoftmaxSettings = SoftmaxSettings(), driver_terms: int = DRIVER_TERMS,
              packed: packed_rows.PackedRows | None = None) -> FitResult:
    """Minimise the class-weighted, L2-penalised loss to convergence.

    ``vocab`` holds (term, idx).  Weights are unique; biases are so up to a common
    shift, and are given with the sum 0.  All K classes must have rows.  A
    vocabulary of more than ``driver_terms`` terms is fitted without bringing a
    weight vector to the driver.  Smaller ones read ``packed`` rows, if given, and
    not the features.
    """
    settings.validate()
    if any(r["count"] == 0 for r in class_weights(rows, settings.n_classes).collect()):
        raise ValueError("every class must have training rows for the L-BFGS solver")
    size = vocab.count()
    if size == 0:
        raise ValueError("empty vocabulary")
    if size > driver_terms:
        return vector_free_lbfgs(features, rows, vocab, settings)
    return array_lbfgs(features, rows, vocab, settings, packed=packed)


def array_lbfgs(features: DataFrame, rows: DataFrame, vocab: DataFrame, settings: SoftmaxSettings,
                max_iter: int = 1000, max_slope: float = MAX_SLOPE, memory: int = MEMORY,
                packed: packed_rows.PackedRows | None = None) -> FitResult:
    """``lbfgs_fit`` with the weights and the last ``memory`` steps as arrays on the driver.

    Each iteration is one distributed pass over the packed rows.
    """
    packed = packed or packed_rows.pack(features, rows, vocab)
    return array_lbfgs_together([packed], settings, max_iter, max_slope, memory)[0]


def array_lbfgs_together(parts: Sequence[packed_rows.PackedRows], settings: SoftmaxSettings, max_iter: int = 1000,
                         max_slope: float = MAX_SLOPE, memory: int = MEMORY) -> list[FitResult]:
    """``array_lbfgs`` for several sets of rows at once.

    Each model goes its own way to its minimum, but one pass per iteration serves
    all that are still on theirs.
    """
    chunks = functools.reduce(DataFrame.unionByName, [
        packed_rows.in_chunks(packed).withColumn("part", F.lit(i)) for i, packed in enumerate(parts)])
    importances = [_importance(packed.rows.select("doc_id", "label"), settings) for packed in parts]
    models = [np.zeros((settings.n_classes, packed.n_terms + 1)) for packed in parts]
    searches = [_lbfgs_search(model, packed.rows.count(), settings, max_iter, max_slope, memory)
                for model, packed in zip(models, parts, strict=True)]
    asked, fits = {i: next(search) for i, search in enumerate(searches)}, {}
    while asked:
        for i, model in asked.items():
            models[i] = model
        found = packed_rows.gradients(chunks.where(F.col("part").isin(list(asked))), models, importances, EPSILON)
        for i in list(asked):
            try:
                asked[i] = searches[i].send(found[i])
            except StopIteration as end:
                fits[i] = end.value
                del asked[i]
    return [FitResult(packed_rows.to_table(fits[i][0], BIAS, packed), fits[i][1]) for i, packed in enumerate(parts)]


def _lbfgs_search(model: np.ndarray, n_rows: int, settings: SoftmaxSettings, max_iter: int, max_slope: float, memory: int):
    """Yields models, is sent the gradient and loss of each, and returns the best model and the history."""

    def at(model: np.ndarray):
        ascent, loss = yield model
        penalised = model.copy()
        penalised[:, -1] = 0
        return loss / n_rows + settings.l2 / 2 * float(np.sum(penalised ** 2)), settings.l2 * penalised - ascent / n_rows

    objective, slope = yield from at(model)
    steps, history = [], [(1, objective, settings.lr)]
    while np.abs(slope).max() > max_slope:
        if len(history) > max_iter:
            raise RuntimeError(f"the solver did not converge in {max_iter} iterations")
        direction, used = -slope, []
        for step, turn in steps:
            used.append(np.vdot(step, direction) / np.vdot(step, turn))
            direction = direction - used[-1] * turn
        if steps:
            step, turn = steps[0]
            direction = direction * (np.vdot(step, turn) / np.vdot(turn, turn))
        for (step, turn), share in zip(reversed(steps), reversed(used), strict=True):
            direction = direction + (share - np.vdot(turn, direction) / np.vdot(step, turn)) * step
        downhill = np.vdot(direction, slope)
        length = 1.0 if steps else min(1.0, 1.0 / float(np.linalg.norm(slope)))
        while True:
            tried, new_slope = yield from at(model + length * direction)
            # Rounding hides the gain of the last steps.
            if tried <= objective + 1e-4 * length * downhill + 1e-12 * abs(objective):
                break
            length /= 4
            if length < 1e-12:
                raise RuntimeError("the solver found no better weights along its direction")
        steps = [(length * direction, new_slope - slope), *steps][:memory]
        model, objective, slope = model + length * direction, tried, new_slope
        history.append((len(history) + 1, objective, settings.lr))
    model[:, -1] -= model[:, -1].mean()
    return model, history


def vector_free_lbfgs(features: DataFrame, rows: DataFrame, vocab: DataFrame, settings: SoftmaxSettings,
                      max_iter: int = 1000, max_slope: float = MAX_SLOPE, memory: int = MEMORY) -> FitResult:
    """``lbfgs_fit`` for models of any size (Chen, Wang and Zhou 2014).

    Weights, slopes and the last ``memory`` steps are columns of one table with a
    row per term.  A search direction is a linear combination of these columns.
    Its coefficients follow from their dot products, which are all that the driver
    sees.  Each iteration reads the training table once.
    """
    n_rows, k = rows.count(), settings.n_classes
    d = design(features, rows, settings)
    n_terms = vocab.count() + 1
    penalty = F.when(F.col("term") == BIAS, 0.0).otherwise(settings.l2)

    def at(weights: DataFrame) -> DataFrame:
        """The slope of the objective for every term of ``weights``, and the loss of the rows beside the bias."""
        ascent = batch_gradient(d, weights.select("term", "weights"), n_rows, k, n_terms)
        slope = [penalty * F.get("weights", c) - F.coalesce(F.get("g", c), F.lit(0.0)) for c in range(k)]
        return weights.join(ascent, "term", "left").withColumn("slope", F.array(*slope))

    def dot(a: Column, b: Column) -> Column:
        return F.sum(sum((F.get(a, c) * F.get(b, c) for c in range(k)), F.lit(0.0)))

    objective = (F.sum("loss") / n_rows + F.sum(penalty / 2 * arrays.sum_squares(F.col("weights")))).alias("objective")
    steepest = F.max(arrays.abs_max(F.col("slope"))).alias("steepest")
    none = F.array().cast("array<array<double>>")
    state = cut_lineage(at(initial_weights(vocab, replace(settings, init="zeros"))).select(
        "term", "weights", "slope", "loss", none.alias("steps"), none.alias("turns")))
    now = state.agg(objective, steepest, dot(F.col("slope"), F.col("slope")).alias("g.g")).first()
    # Dot products of remembered steps s0 (the newest), s1, ..., turns y0, y1, ... (changes of the slope) and the slope g.
    products, remembered, history = {("g", "g"): now["g.g"]}, 0, [(1, now["objective"], settings.lr)]
    while now["steepest"] > max_slope:
        if len(history) > max_iter:
            raise RuntimeError(f"the solver did not converge in {max_iter} iterations")
        direction = _direction(products, remembered)
        downhill = sum(share * _product(products, name, "g") for name, share in direction.items())
        columns = {"g": F.col("slope")} | {f"s{i}": F.get("steps", i) for i in range(remembered)} | {
            f"y{i}": F.get("turns", i) for i in range(remembered)}
        length = 1.0 if remembered else min(1.0, 1.0 / math.sqrt(now["g.g"]))
        while True:
            step = F.array(*[sum((F.lit(length * share) * F.get(columns[name], c) for name, share in direction.items()),
                                 F.lit(0.0)) for c in range(k)])
            tried = at(state.select("term", step.alias("step"), F.col("slope").alias("old"), "steps", "turns",
                                    arrays.add_arrays(F.col("weights"), step).alias("weights")))
            turn = F.zip_with("slope", "old", lambda new, old: new - old)
            after = cut_lineage(tried.select(
                "term", "weights", "slope", "loss", F.slice(F.concat(F.array("step"), "steps"), 1, memory).alias("steps"),
                F.slice(F.concat(F.array(turn), "turns"), 1, memory).alias("turns")))
            size = min(remembered + 1, memory)
            columns = {"g": F.col("slope")} | {f"s{i}": F.get("steps", i) for i in range(size)} | {
                f"y{i}": F.get("turns", i) for i in range(size)}
            then = after.agg(objective, steepest, *[dot(columns[a], columns[b]).alias(f"{a}.{b}")
                                                    for a in ("g", "s0", "y0") for b in columns]).first()
            # Rounding hides the gain of the last steps.
            if then["objective"] <= now["objective"] + 1e-4 * length * downhill + 1e-12 * abs(now["objective"]):
                break
            length /= 4
            columns = {"g": F.col("slope")} | {f"s{i}": F.get("steps", i) for i in range(remembered)} | {
                f"y{i}": F.get("turns", i) for i in range(remembered)}
            if length < 1e-12:
                raise RuntimeError("the solver found no better weights along its direction")
        # What was step i is step i + 1 from now on.
        older = {(a[0] + str(int(a[1:]) + 1), b[0] + str(int(b[1:]) + 1)): v for (a, b), v in products.items() if "g" not in (a, b)}
        products = older | {(a, b): then[f"{a}.{b}"] for a in ("g", "s0", "y0") for b in columns}
        state, now, remembered = after, then, size
        history.append((len(history) + 1, now["objective"], settings.lr))
    return FitResult(state.select("term", "weights"), history)


def _product(products: dict, a: str, b: str) -> float:
    return products[a, b] if (a, b) in products else products[b, a]


def _direction(products: dict, remembered: int) -> dict[str, float]:
    """The two loops of L-BFGS on coefficients of g, the steps s and the turns y instead of vectors."""
    share = {"g": -1.0} | {f"{kind}{i}": 0.0 for kind in "sy" for i in range(remembered)}

    def along(name: str) -> float:
        return sum(value * _product(products, other, name) for other, value in share.items() if value)

    used = {}
    for i in range(remembered):
        used[i] = along(f"s{i}") / _product(products, f"s{i}", f"y{i}")
        share[f"y{i}"] -= used[i]
    if remembered:
        curve = _product(products, "s0", "y0") / _product(products, "y0", "y0")
        share = {name: value * curve for name, value in share.items()}
    for i in reversed(range(remembered)):
        share[f"s{i}"] += used[i] - along(f"y{i}") / _product(products, f"s{i}", f"y{i}")
    return share


def predict_rows(features: DataFrame, docs: DataFrame, weights: DataFrame, n_classes: int) -> DataFrame:
    """(doc_id, z, proba, pred) for every row of ``docs`` (doc_id) under a weight table."""
    bias = weights.where(F.col("term") == BIAS).select(F.col("weights").alias("bias"))
    sums = (features.select("doc_id", "term", "value").join(_lookup(weights.where(F.col("term") != BIAS), weights.count()), "term")
            .groupBy("doc_id")
            .agg(F.array(*[F.sum(F.col("value") * F.get(F.col("weights"), c)) for c in range(n_classes)])
                 .alias("s")))
    z = arrays.add_arrays(F.col("bias"), F.col("s"))
    out = (docs.select("doc_id").join(sums, "doc_id", "left")
           .withColumn("bias", F.lit(bias.scalar())).select("doc_id", z.alias("z")))
    return (out.withColumn("proba", arrays.softmax(F.col("z")))
            .withColumn("pred", arrays.argmax(F.col("proba"))))
