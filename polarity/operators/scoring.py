"""Scoring documents with stored softmax models.

Input documents are clean stem lists keyed by any id column; an assignment
table says which model scores which document, so one plan serves both "the
latest model pair for the whole corpus" and "the version serving each request
at its receipt time".

For every (document, model) the features follow the model's kind:

* ``tfidf``: for each distinct known stem, ``count / max(length, 1) · idf``;
* ``ngram``: each known gram of the model's sizes, its count (or 1 when the
  model is binary);

then each row is divided by its Euclidean norm.  Logits are
``z[c] = bias[c] + Σ value · weights[c]``; documents with no known term keep
``z = bias``.  The model table (a handful of rows) is broadcast; the term
table is broadcast up to a measured size, and beyond that its most frequent part.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from polarity.functions import arrays
from polarity.operators.joins import BROADCAST_ROWS, lookup_join


def _model_terms_expr() -> Column:
    """The feature terms of a document under its model's kind and sizes."""
    grams = F.expr(
        "flatten(transform(ngram_sizes, n -> if(size(tokens) >= n, "
        "transform(sequence(0, size(tokens) - n), i -> array_join(slice(tokens, i + 1, n), '_')), "
        "array())))")
    return F.when(F.col("kind") == "tfidf", F.col("tokens")).otherwise(grams)


def model_features(clean: DataFrame, assignment: DataFrame | None, models_df: DataFrame, terms_df: DataFrame,
                   key: str = "doc_id", model_ids: list[int] | None = None,
                   broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """(key, model_id, kind, term, count, length, idf, weights, raw, value).

    ``raw`` is the un-normalised feature (TF-IDF or count), ``value`` the
    L2-normalised one.  Only terms known to the model appear.  With
    ``model_ids`` every document is scored by each of those models and no
    assignment table is needed: the pairing is a narrow explode, which keeps
    the documents' partitioning.
    """
    meta = F.broadcast(models_df.select("model_id", "kind", "ngram_sizes", "binary"))
    if model_ids is not None:
        ids = F.array(*[F.lit(int(m)).cast("long") for m in model_ids])
        docs = clean.select(key, "tokens", F.explode(ids).alias("model_id")).join(meta, "model_id")
    else:
        docs = clean.join(assignment.select(key, "model_id"), key).join(meta, "model_id")
    exploded = docs.select(key, "model_id", "kind", F.coalesce("binary", F.lit(False)).alias("binary"),
                           F.size("tokens").alias("length"), F.explode(_model_terms_expr()).alias("term"))
    counts = exploded.groupBy(key, "model_id", "term").agg(
        F.count(F.lit(1)).alias("count"), F.max("length").alias("length"),
        F.first("kind").alias("kind"), F.first("binary").alias("binary"))
    # A TF-IDF term stored without an IDF is known but weighs nothing.
    # Terms are numbered by first appearance, so frequent ones come early.
    terms = terms_df.select("model_id", "term", F.coalesce("idf", F.lit(0.0)).alias("idf"), "weights", (-F.col("idx")).alias("early"))
    known = lookup_join(counts, terms, ["model_id", "term"], "early", broadcast_rows).drop("early")
    raw = (F.when(F.col("kind") == "tfidf",
                  F.col("count") / F.greatest(F.col("length"), F.lit(1)) * F.col("idf"))
           .when(F.col("binary"), F.lit(1.0))
           .otherwise(F.col("count").cast("double")))
    known = known.withColumn("raw", raw)
    # Summing in term order makes the result independent of partitioning.
    rows = (Window.partitionBy(key, "model_id").orderBy("term")
            .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(rows))
    value = F.col("raw") / F.when(norm == 0, F.lit(1.0)).otherwise(norm)
    return known.withColumn("value", value).drop("binary")


def _class_term(c: int):
    """Fold step adding one feature's contribution to class ``c``."""
    return lambda acc, x: acc + x["value"] * F.get(x["weights"], c)


def linear_scores(clean: DataFrame, assignment: DataFrame | None, models_df: DataFrame, terms_df: DataFrame,
                  n_classes: int, key: str = "doc_id", feats: DataFrame | None = None,
                  model_ids: list[int] | None = None, broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """(key, model_id, kind, z) for every assignment row, known terms or not.

    With ``model_ids`` each of those models scores every document.  Without
    ``feats``, and with up to ``broadcast_rows`` terms, documents are scored in place.
    """
    if feats is None and terms_df.count() <= broadcast_rows:
        docs = (clean.select(key, "tokens").join(assignment.select(key, "model_id"), key) if model_ids is None
                else clean.select(key, "tokens", F.explode(F.array(*[F.lit(int(m)).cast("long") for m in model_ids])).alias("model_id")))
        return _scores_in_place(docs.select(key, "model_id", "tokens"), models_df, terms_df)
    if model_ids is not None:
        assignment = all_docs_assignment(clean, model_ids, key)
    if feats is None:
        feats = model_features(clean, assignment, models_df, terms_df, key)
    # Each document's terms are summed in term order, so logits are
    # bit-for-bit the same however the rows were partitioned.
    per_doc = feats.groupBy(key, "model_id").agg(
        F.array_sort(F.collect_list(F.struct("term", "value", "weights"))).alias("f"))
    sums = per_doc.select(key, "model_id", F.array(*[
        F.aggregate("f", F.lit(0.0), _class_term(c)) for c in range(n_classes)]).alias("s"))
    meta = F.broadcast(models_df.select("model_id", "kind", "bias"))
    base = assignment.select(key, "model_id").join(meta, "model_id")
    return (base.join(sums, [key, "model_id"], "left")
            .select(key, "model_id", "kind", arrays.add_arrays(F.col("bias"), F.col("s")).alias("z")))


def term_finder() -> Callable:
    """A function that finds the known terms of token lists and their features.

    It returns (document, term, count, raw, value), one entry per document and term,
    sorted by both; terms are numbers in ``vocabulary``.  A closure, so that workers
    get it by value and need not have this package.
    """

    def known_terms(lists: pa.ListArray, vocabulary: pa.StringArray, idf: np.ndarray, kind: str, sizes: Sequence[int],
                    binary: bool) -> tuple[np.ndarray, ...]:
        words, length = lists.flatten(), np.diff(lists.offsets.to_numpy())
        document, end = np.repeat(np.arange(len(length)), length), np.repeat(np.cumsum(length), length)
        found = [np.zeros(0, np.int64)]
        for n in sizes:
            count = max(len(words) - n + 1, 0)
            grams = words if n == 1 else pc.binary_join_element_wise(*[words.slice(i, count) for i in range(n)], "_")
            at = pc.fill_null(pc.index_in(grams, value_set=vocabulary), -1).to_numpy()
            known = (at >= 0) & (np.arange(count) + n <= end[:count])
            found.append(document[:count][known] * len(vocabulary) + at[known])
        entry, count = np.unique(np.concatenate(found), return_counts=True)
        document, term = np.divmod(entry, max(len(vocabulary), 1))
        raw = (count / np.maximum(length, 1)[document] * idf[term] if kind == "tfidf"
               else np.ones(len(count)) if binary else count.astype(float))
        norm = np.sqrt(np.bincount(document, raw * raw, len(length)))
        return document, term, count, raw, raw / np.where(norm == 0, 1.0, norm)[document]

    return known_terms


def _scores_in_place(docs: DataFrame, models_df: DataFrame, terms_df: DataFrame) -> DataFrame:
    """(key, model_id, kind, z) of each row (key, model_id, tokens); every task gets all model terms."""
    kinds = F.broadcast(models_df.select("model_id", "kind"))
    return with_scores(docs, models_df, terms_df, {"z": "model_id"}).join(kinds, "model_id").select(
        docs.columns[0], "model_id", "kind", "z")


def with_scores(docs: DataFrame, models_df: DataFrame, terms_df: DataFrame, scores: dict[str, str],
                words: dict[str, str] | None = None, k: int = 0) -> DataFrame:
    """``docs`` with scores in place of its column ``tokens``; nothing is shuffled, and every task gets all model terms.

    ``scores`` names new columns of logits and, for each, the column with the
    model_id.  ``words`` does so for columns with the ``k`` words (word, scores)
    that contribute most to any class, as ``explain.top_words`` ranks them.  Both
    are null where there is no such model.
    """
    terms = terms_df.select("model_id", "term", F.coalesce("idf", F.lit(0.0)).alias("idf"), "weights").toArrow()
    models = {}
    for m in models_df.select("model_id", "kind", "ngram_sizes", "binary", "bias").collect():
        # In term order, so that sums are the same as those over sorted features.
        own = terms.filter(pc.equal(terms["model_id"], m.model_id)).sort_by("term").combine_chunks()
        weights = own["weights"].combine_chunks().flatten().to_numpy().reshape(-1, len(m.bias)).T
        sizes = [1] if m.kind == "tfidf" else m.ngram_sizes or []
        models[m.model_id] = (m.kind, sizes, bool(m.binary), m.bias, own["term"].combine_chunks(), own["idf"].to_numpy(), weights)
    shared, known_terms, words = docs.sparkSession.sparkContext.broadcast(models), term_finder(), words or {}

    def lists_of(values: np.ndarray) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]), pa.array(values.ravel()))

    def logits(found: tuple, n_docs: int, model: tuple) -> pa.ListArray:
        (document, term, _, _, value), bias, weights = found, model[3], model[-1]
        sums = [np.bincount(document, value * w[term], n_docs) for w in weights]
        return lists_of(np.stack([b + s for b, s in zip(bias, sums, strict=True)], axis=1))

    def top_words(found: tuple, n_docs: int, model: tuple) -> pa.ListArray:
        (document, term, _, raw, _), vocabulary, weights = found, model[4], model[-1]
        parts = (weights[:, term] * raw).T
        # Terms are numbered in their order, which decides between equal words.
        order = np.lexsort((term, -np.abs(parts).max(axis=1, initial=0), document))
        size = np.bincount(document, minlength=n_docs)
        kept = order[np.arange(len(order)) - np.repeat(np.cumsum(size) - size, size) < k]
        ends = np.append(0, np.cumsum(np.minimum(size, k))).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(
            [vocabulary.take(pa.array(term[kept])), lists_of(parts[kept])], names=["word", "scores"]))

    wanted = [(column, logits) for column in scores.values()] + [(column, top_words) for column in words.values()]

    def scored(batches):
        for batch in batches:
            tokens, features, results = batch.column("tokens"), {}, []
            for column, result in wanted:
                ids, parts, rows = batch.column(column), [], []
                for model_id in pc.unique(ids).to_pylist():
                    if model_id in shared.value:
                        model, at = shared.value[model_id], np.flatnonzero(pc.fill_null(pc.equal(ids, model_id), False).to_numpy(False))
                        if (column, model_id) not in features:
                            kind, sizes, binary, _, vocabulary, idf, _ = model
                            features[column, model_id] = known_terms(tokens.take(pa.array(at)), vocabulary, idf, kind, sizes, binary)
                        parts.append(result(features[column, model_id], len(at), model))
                        rows.append(at)
                place = np.full(len(batch), -1)
                place[np.concatenate([np.zeros(0, int), *rows])] = np.arange(sum(map(len, rows)))
                results.append(pa.concat_arrays(parts).take(pa.array(place, mask=place < 0)) if parts else None)
            others = [batch.column(name) for name in kept]
            yield pa.RecordBatch.from_arrays(
                others + [pa.nulls(len(batch), kind) if result is None else result for result, kind in zip(results, types, strict=True)],
                names=[*kept, *scores, *words])

    kept = [name for name in docs.columns if name != "tokens"]
    number = pa.list_(pa.float64())
    types = [number] * len(scores) + [pa.list_(pa.struct([("word", pa.string()), ("scores", number)]))] * len(words)
    none = {name: F.lit(None).cast("array<double>") for name in scores} | {
        name: F.lit(None).cast("array<struct<word:string,scores:array<double>>>") for name in words}
    return docs.mapInArrow(scored, docs.select(*kept, *[column.alias(name) for name, column in none.items()]).schema)


def predictions(scores: DataFrame) -> DataFrame:
    """Add ``proba`` (softmax of z) and ``pred`` (arg-max, lowest class on ties)."""
    return (scores.withColumn("proba", arrays.softmax(F.col("z")))
            .withColumn("pred", arrays.argmax(F.col("proba"))))


def all_docs_assignment(clean: DataFrame, model_ids: list[int], key: str = "doc_id") -> DataFrame:
    """Every document paired with each of the given models."""
    ids = F.array(*[F.lit(int(m)).cast("long") for m in model_ids])
    return clean.select(key, F.explode(ids).alias("model_id"))
