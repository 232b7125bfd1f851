"""How long stories stay in the headlines, from the messages that the poller sends again and again.

A stay is a longest row of messages of one story and category in which none
arrives more than `gap` after the one before. Each micro-batch folds its
messages to spans no longer than the gap; spans add up in any order, so no
message is ever late, a repeated micro-batch changes nothing, and a story with
very many messages needs one span for each gap's time. Reading joins the spans
to stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from feedflow.operators import ingest as ing
from feedflow.streaming.epoch_tables import read_epochs, write_epoch

GAP_SECONDS = 3600
STORY = ["category", "url"]
SPAN = T.StructType(
    [
        T.StructField("category", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("span", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("first", T.TimestampType()),
        T.StructField("last", T.TimestampType()),
        T.StructField("records", T.LongType()),
    ]
)


def fold_spans(records: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Accepted messages with a url, counted per story, title and span of `gap_seconds`."""
    accepted = ing.accepted(ing.with_batch_and_reason(ing.decode_topic(records))).where("url != ''")
    span = ing.arrival_batch(F.col("arrived_at"), gap_seconds).alias("span")
    return accepted.groupBy(*STORY, span, "title").agg(
        F.min("arrived_at").alias("first"), F.max("arrived_at").alias("last"), F.count(F.lit(1)).alias("records")
    )


def stays(spans: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """One row per stay: category, url, entered_at, last_seen, stay_seconds, records and titles."""
    each = spans.groupBy(*STORY, "span").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("records").alias("records"))
    in_order = Window.partitionBy(*STORY).orderBy("span")
    waited = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    begins = F.coalesce(waited > gap_seconds * 1_000_000, F.lit(True))
    numbered = each.withColumn("begins", begins.cast("int")).withColumn("stay", F.sum("begins").over(in_order))
    # Titles are counted apart: a live page has a new one in every message.
    titles = spans.where("title IS NOT NULL").select(*STORY, "span", "title").distinct()
    counted = titles.join(numbered.select(*STORY, "span", "stay"), [*STORY, "span"]).groupBy(*STORY, "stay").agg(F.count_distinct("title").alias("titles"))
    whole = numbered.groupBy(*STORY, "stay").agg(
        F.min("first").alias("entered_at"), F.max("last").alias("last_seen"), F.sum("records").alias("records")
    )
    seconds = (F.unix_micros("last_seen") - F.unix_micros("entered_at")) / 1_000_000
    return whole.join(counted, [*STORY, "stay"], "left").select(
        *STORY, "entered_at", "last_seen", seconds.alias("stay_seconds"), "records", F.coalesce("titles", F.lit(0)).alias("titles")
    )


def start_stays(records: DataFrame, root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Fold a stream of topic records to spans under `root`; `current_stays` reads them at any time."""
    if not checkpoint:
        raise ValueError("a checkpoint location is required so that a restart does not count messages again")
    writer = records.writeStream.foreachBatch(lambda batch, epoch: write_epoch(fold_spans(batch), root, "spans", epoch))
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": "60 seconds"})).start()


def current_stays(spark: SparkSession, root: str) -> DataFrame:
    return stays(read_epochs(spark, root, "spans", SPAN))
