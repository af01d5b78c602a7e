"""Reports per client: what drives its sentiment, and what each model release changes for it.

Both read the request log once per request_id and aggregate per client with
map-side combining, so a client that sends most requests is no bottleneck.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from polarity.operators import cleaning, explain, scoring
from polarity.operators.joins import BROADCAST_ROWS
from polarity.operators.request_scoring import KEY, servable_requests
from polarity.plans.requests import parsed_requests
from polarity.session import cut_lineage
from polarity.sources import models as model_source

DRIVER_WORDS = 10


def client_sentiment_drivers(spark: SparkSession, data_dir: str, k: int = DRIVER_WORDS) -> DataFrame:
    """The ``k`` stems that pushed a client's requests most towards each class.

    A stem's score is the sum of its contributions to the class over all of the
    client's requests, each under the TF-IDF model that served it.  Only scores
    above 0 count; ties go to the word that sorts first.
    """
    models_df = cut_lineage(model_source.models(spark, data_dir))
    tfidf = F.broadcast(models_df.where(F.col("kind") == "tfidf").select("model_id"))
    terms = cut_lineage(model_source.model_terms(spark, data_dir).join(tfidf, "model_id"))
    served = servable_requests(parsed_requests(spark, data_dir), models_df)
    clean = cleaning.clean_text(served, key=[KEY, "client_id", "model_id"])
    if terms.count() <= BROADCAST_ROWS:
        # Every word counts here, not only the top ones.
        words = (scoring.with_scores(clean, models_df, terms, {}, {"words": "model_id"}, k=sys.maxsize)
                 .select("client_id", F.explode("words").alias("_word")).select("client_id", "_word.*"))
    else:
        feats = scoring.model_features(clean.select(KEY, "tokens"), served, models_df, terms, key=KEY)
        words = explain.word_contributions(feats, key=KEY).join(served.select(KEY, "client_id"), KEY)
    totals = words.groupBy("client_id", "word").agg(
        F.array(*[F.sum(F.get("scores", F.lit(c))) for c in range(model_source.n_classes(models_df))]).alias("totals"),
        F.count(F.lit(1)).alias("requests"))
    per_class = totals.select("client_id", "word", "requests", F.posexplode("totals").alias("label", "score"))
    best = Window.partitionBy("client_id", "label").orderBy(F.col("score").desc(), "word")
    return (per_class.where(F.col("score") > 0).withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= k).select("client_id", "label", "rank", "word", "score", "requests"))


def release_impact_by_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of a client's answers each published version changes against the one before it.

    Every version predicts every request with a valid body, whenever it was
    received.  ``reversed`` counts answers that went from Negative to Positive
    or back.  Of models with the same kind and version the highest model_id
    counts.
    """
    published = (model_source.models(spark, data_dir).groupBy("kind", "version")
                 .agg(F.max("model_id").alias("model_id")))
    models_df = cut_lineage(model_source.models(spark, data_dir)
                            .join(F.broadcast(published.select("model_id")), "model_id").dropDuplicates(["model_id"]))
    ids = [m.model_id for m in models_df.select("model_id").collect()]
    terms = cut_lineage(model_source.model_terms(spark, data_dir))
    requests = parsed_requests(spark, data_dir).where(F.col("reason").isNull())
    clean = cleaning.clean_text_table(requests.select(KEY, "text"), key=KEY)
    scores = scoring.linear_scores(clean, None, models_df, terms, model_source.n_classes(models_df), key=KEY, model_ids=ids)
    answers = (scoring.predictions(scores).select(KEY, "model_id", "pred")
               .join(F.broadcast(models_df.select("model_id", "kind", "version")), "model_id"))
    releases = Window.partitionBy(KEY, "kind").orderBy("version")
    compared = (answers.withColumn("from_version", F.lag("version").over(releases))
                .withColumn("before", F.lag("pred").over(releases)).where(F.col("from_version").isNotNull())
                .join(requests.select(KEY, "client_id"), KEY))
    return (compared.groupBy("kind", "from_version", F.col("version").alias("to_version"), "client_id")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count_if(F.col("pred") != F.col("before")).alias("changed"),
                 F.count_if(F.abs(F.col("pred") - F.col("before")) == 2).alias("reversed")))
