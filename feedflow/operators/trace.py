"""Follow every story's url from the API responses over the topic to the store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STAGES = ["fetched", "arrived", "accepted", "stored"]


def trace_urls(messages: DataFrame, decoded: DataFrame, store: DataFrame) -> DataFrame:
    """Per url: how often each stage holds it, when it was first seen, and the stage that lost it.

    The stages are counted in one aggregation over their union, so a url that
    many rows share is summed up before it is moved, and no stage is joined.
    """
    none, no_time = F.lit(0), F.lit(None).cast("timestamp")

    def stage(rows: DataFrame, fetched=none, first_fetched=no_time, arrived=none, first_arrived=no_time, accepted=none, stored=none) -> DataFrame:
        return rows.where("url != ''").select(
            "url", fetched.alias("fetched"), first_fetched.alias("first_fetched"), arrived.alias("arrived"),
            first_arrived.alias("first_arrived"), accepted.alias("accepted"), stored.alias("stored"),
        )

    one = F.lit(1)
    every = (
        stage(messages, fetched=one, first_fetched=F.col("fetched_at"))
        .unionAll(stage(decoded.where("parsed"), arrived=one, first_arrived=F.col("arrived_at"), accepted=F.col("reason").isNull().cast("int")))
        .unionAll(stage(store, stored=one))
    )
    counted = every.groupBy("url").agg(
        *[F.sum(name).alias(name) for name in STAGES], *[F.min(name).alias(name) for name in ("first_fetched", "first_arrived")]
    )
    lost_at = F.when(F.col("stored") > 0, None).when(F.col("arrived") == 0, "topic").when(F.col("accepted") == 0, "ingest").otherwise("store")
    return counted.select("url", "fetched", "first_fetched", "arrived", "first_arrived", "accepted", "stored", lost_at.alias("lost_at"))
