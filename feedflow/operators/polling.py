"""What the headline poller's requests bring."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def poll_yield(requests: DataFrame, messages: DataFrame) -> DataFrame:
    """Per category and UTC hour of day: requests, messages, new stories and pages that held nothing known.

    A story is new in the first message of its category with its url, in the
    order of fetching; messages without a url are never new. A page is full when
    it gave as many messages as were asked for and all of them were new, so that
    further stories were probably missed. Requests without messages count too.
    """
    first = F.min(F.struct("fetched_at", "request_id", "position")).alias("first")
    new = messages.where("url != ''").groupBy("category", "url").agg(first).select("first.request_id", F.lit(0).alias("sent"), F.lit(1).alias("new"))
    sent = messages.select("request_id", F.lit(1).alias("sent"), F.lit(0).alias("new"))
    pages = sent.unionByName(new).groupBy("request_id").agg(F.sum("sent").alias("sent"), F.sum("new").alias("new"))
    hour = F.floor(F.pmod(F.unix_seconds("requested_at"), F.lit(86_400)) / 3600).cast("int")
    full = (F.col("sent") == F.col("page_size")) & (F.col("new") == F.col("sent"))
    counted = requests.join(pages, "request_id", "left").groupBy("category", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.coalesce(F.sum("sent"), F.lit(0)).alias("messages"),
        F.coalesce(F.sum("new"), F.lit(0)).alias("new_stories"),
        F.count_if(full).alias("full_pages"),
    )
    return counted.withColumn("new_per_request", F.col("new_stories") / F.col("requests"))
