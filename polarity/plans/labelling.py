"""What annotators should look at: doubtful labels of the corpus, and requests worth labelling."""

from __future__ import annotations

import functools
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from polarity.functions import arrays, labels
from polarity.operators import cleaning, scoring, training, vocabulary
from polarity.operators.document_features import DocumentFeatures, document_features
from polarity.operators.pair_scoring import score_pairs
from polarity.operators.training import BIAS, SoftmaxSettings
from polarity.plans.model_choice import FOLDS, PARALLEL_FITS
from polarity.plans.published import latest_pair
from polarity.plans.requests import parsed_requests
from polarity.plans.training import TFIDF_MIN_FREQ, NothingToTrainOn
from polarity.session import bucketed_table, cut_lineage
from polarity.sources import phrases
from polarity.sources.models import n_classes

QUEUE_LENGTH = 500


def find_label_errors(spark: SparkSession, data_dir: str, settings: SoftmaxSettings = SoftmaxSettings()) -> DataFrame:
    """Every labelled phrase with the class that models trained on other sentences suggest instead of its label.

    Sentences are dealt into five folds.  The phrases of a fold are scored by a
    TF-IDF model fitted on the other four, so no model has seen their labels.  A
    class is suggested where its probability reaches the mean that the class has
    among the phrases labelled with it (confident learning, Northcutt et al. 2021),
    so that a model that is rarely sure of a class still finds its errors.
    ``suggested_label`` is null where nothing speaks against the label.

    Raises ``NothingToTrainOn`` without labelled phrases, and ``ValueError`` when the
    training rows of a fold lack a class.
    """
    raw = phrases.raw_phrases(spark, data_dir).where(F.col("sentiment").isNotNull())
    fold = F.pmod(F.coalesce("sentence_id", F.lit(0)), F.lit(FOLDS)).cast("int")
    docs = cut_lineage(raw.select(F.col("phrase_id").alias("doc_id"), F.coalesce("phrase", F.lit("")).alias("text"),
                                  labels.collapse(F.col("sentiment")).cast("int").alias("label"), fold.alias("fold")).distinct())
    folds = sorted(r.fold for r in docs.select("fold").distinct().collect())
    if not folds:
        raise NothingToTrainOn("no labelled phrase")
    sizes = {fold: {} for fold in folds}
    for r in docs.groupBy("fold", "label").count().collect():
        sizes[r.fold][r.label] = r["count"]
    for tested in folds:
        if len({label for fold in folds if fold != tested for label in sizes[fold]}) < settings.n_classes:
            raise ValueError(f"no model for fold {tested}: every class must have training rows for the L-BFGS solver")
    clean = bucketed_table(cleaning.clean_text(docs, key=["doc_id", "label", "fold"]), "doc_id", "folds")
    rows = clean.select("doc_id", "label", "fold")

    def prepared(tested: int) -> DocumentFeatures:
        """The training rows for a fold; each fold's words are counted once, for all models that see it."""
        others = [fold for fold in folds if fold != tested]
        stats = vocabulary.merge_statistics(*[counted[fold] for fold in others])
        n_docs = sum(sum(sizes[fold].values()) for fold in others)
        vocab = cut_lineage(vocabulary.with_idf(vocabulary.vocabulary_of(stats, TFIDF_MIN_FREQ), n_docs))
        if vocab.isEmpty():
            raise ValueError(f"no model for fold {tested}: empty vocabulary")
        seen = clean.where(F.col("fold") != tested).select("doc_id", "label", F.lit(True).alias("train"), "tokens")
        return document_features(seen, vocab, "tfidf")

    def saved(tested: int, vocab: DataFrame, weights: DataFrame) -> tuple[DataFrame, DataFrame]:
        """The model for a fold, in the layout of published ones: (models, model_terms)."""
        model_id = F.lit(tested).cast("long").alias("model_id")
        model = weights.where(F.col("term") == BIAS).select(
            model_id, F.lit("tfidf").alias("kind"), F.lit(None).cast("array<int>").alias("ngram_sizes"),
            F.lit(False).alias("binary"), F.col("weights").alias("bias"))
        return model, vocab.join(weights, "term").select(model_id, "term", "idx", "idf", "weights")

    with ThreadPoolExecutor(PARALLEL_FITS) as pool:
        counted = dict(zip(folds, pool.map(
            lambda fold: cut_lineage(vocabulary.term_statistics(clean.where(F.col("fold") == fold))), folds), strict=True))
        made = list(pool.map(prepared, folds))
    if all(m.packed for m in made) and sum(m.packed.n_terms for m in made) <= training.DRIVER_TERMS:
        results = training.array_lbfgs_together([m.packed for m in made], settings.validate())
    else:
        results = [training.lbfgs_fit(m.entries, m.documents, m.vocab, settings, packed=m.packed) for m in made]
    fits = [saved(tested, m.vocab, result.weights) for tested, m, result in zip(folds, made, results, strict=True)]
    models, terms = (cut_lineage(functools.reduce(DataFrame.unionByName, tables)) for tables in zip(*fits, strict=True))
    assignment = rows.select("doc_id", F.col("fold").cast("long").alias("model_id"))
    scores = scoring.predictions(scoring.linear_scores(clean, assignment, models, terms, settings.n_classes))
    judged = cut_lineage(rows.join(scores.select("doc_id", "proba"), "doc_id"))

    usual = {r.label: r.p for r in judged.groupBy("label").agg(F.avg(F.get("proba", F.col("label"))).alias("p")).collect()}
    # Every class has rows, or a model would have lacked it.
    bars = F.array(*[F.lit(usual[c]) for c in range(settings.n_classes)])
    likely = F.zip_with("proba", bars, lambda p, bar: F.when(p >= bar, p).otherwise(F.lit(-1.0)))
    suggested = F.when((F.array_max("likely") >= 0) & (arrays.argmax(F.col("likely")) != F.col("label")),
                       arrays.argmax(F.col("likely")))
    return (judged.withColumn("likely", likely)
            .select("doc_id", "label", "fold", "proba", suggested.alias("suggested_label")))


def labelling_queue(spark: SparkSession, data_dir: str, length: int = QUEUE_LENGTH) -> DataFrame:
    """The request texts that the latest TF-IDF model is least sure about and the labelled corpus lacks.

    Requests whose texts clean to the same words are one entry, shown by the text of
    the smallest request_id.  Texts without any word that the model knows are left
    out: it can't be unsure about what it doesn't read.
    """
    parsed = parsed_requests(spark, data_dir).where(F.col("reason").isNull()).select("request_id", "text")
    # Stems have letters only, so the joined text stands for the list and takes less room.
    words = F.array_join("tokens", " ").alias("words")
    groups = (cleaning.clean_text(parsed, key="request_id").where(F.size("tokens") > 0).groupBy(words)
              .agg(F.min("request_id").alias("doc_id"), F.count(F.lit(1)).alias("requests")))
    labelled = phrases.raw_phrases(spark, data_dir).where(F.col("sentiment").isNotNull())
    known = cleaning.stem_tokens(cut_lineage(phrases.content_tokens(labelled))).select(words).distinct()
    new = groups.join(known, "words", "left_anti")

    models_df, terms_df = latest_pair(spark, data_dir)
    latest = {m.kind: m.model_id for m in models_df.select("kind", "model_id").collect()}
    docs = new.select("doc_id", "requests", "words", F.lit(latest.get("tfidf")).cast("long").alias("tfidf_model_id"),
                      F.lit(None).cast("long").alias("ngram_model_id"), F.split("words", " ").alias("tokens"))
    scored = score_pairs(docs, models_df, cut_lineage(terms_df), n_classes(models_df), top_words=1)
    confidence = F.round(F.array_max("tfidf_proba"), 6).alias("confidence")
    unsure = scored.where(F.size("word_scores") > 0).select(
        "doc_id", F.col("words").alias("tokens"), "requests", F.col("tfidf_pred").alias("pred"), confidence)
    order = [F.col("confidence"), F.col("requests").desc(), F.col("tokens")]
    # Each task keeps its first rows, and only those of the queue are numbered and get their texts.
    queue = unsure.orderBy(*order).limit(length).withColumn(
        "rank", F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(*order)).cast("int"))
    return (parsed.withColumnRenamed("request_id", "doc_id").join(F.broadcast(queue), "doc_id")
            .select("rank", F.col("doc_id").alias("request_id"), "text", "tokens", "requests", "pred", "confidence"))
