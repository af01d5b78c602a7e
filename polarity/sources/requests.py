"""The scoring-request log: deliveries, de-duplication and body parsing.

A request may be delivered more than once: retries repeat its request_id,
body and sent_at with a later received_at, and replays repeat a whole row.
Every job works on one row per request_id, the earliest delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polarity.functions import request_body
from polarity.sources.tables import read_table

REQUEST_SCHEMA = ("request_id bigint, client_id bigint, sent_at timestamp, "
                  "received_at timestamp, body string")


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "requests")


def first_deliveries(deliveries: DataFrame) -> DataFrame:
    """One row per request_id: the row with the earliest received_at.

    Also carries last_received_at and the number of deliveries.  The pick is
    an aggregate (``min_by``), so it combines map-side before the shuffle.
    """
    first = F.min_by(F.struct("client_id", "sent_at", "body"), F.col("received_at"))
    return (deliveries.groupBy("request_id")
            .agg(first.alias("f"),
                 F.min("received_at").alias("received_at"),
                 F.max("received_at").alias("last_received_at"),
                 F.count(F.lit(1)).alias("deliveries"))
            .select("request_id", "f.client_id", "f.sent_at", "f.body", "received_at",
                    "last_received_at", "deliveries"))


def with_parsed_body(first: DataFrame) -> DataFrame:
    """Add ``reason`` (null when valid) and ``text`` (the string to score)."""
    return (first.withColumn("_p", request_body.parse_body(F.col("body")))
            .withColumn("reason", F.col("_p.reason"))
            .withColumn("text", F.col("_p.text"))
            .drop("_p"))
