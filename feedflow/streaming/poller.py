"""The producer as a stream: poll rounds become micro-batches of messages on a topic folder.

Each micro-batch answers the requests of its poll rounds (see
`sources.headlines`), unnests the articles of ok answers and appends them
to the topic folder as keyless records. A repeated micro-batch overwrites what
it had published; offsets continue from the last record of earlier ones.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedflow.functions.decode import json_document, message_from_document
from feedflow.operators import responses as rs
from feedflow.operators.ranking import with_rank
from feedflow.sources import headlines
from feedflow.sources.topic import TOPIC_FOLDER_RECORD, TOPIC_NAME
from feedflow.streaming.epoch_tables import read_epochs, write_epoch

log = logging.getLogger(__name__)


def topic_records(root: str, spark: SparkSession) -> DataFrame:
    """Records of the topic folder the poller writes, with their epoch."""
    return read_epochs(spark, root, "topic", TOPIC_FOLDER_RECORD)


def start_poller(
    spark: SparkSession,
    source_options: dict,
    root: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Poll the headline source round by round and append messages to the topic folder at `root`."""
    if not checkpoint:
        raise ValueError("a checkpoint location is required so a restart neither skips nor repeats a round")
    headlines.register(spark)
    rows = spark.readStream.format("headlines").options(**source_options).load()

    def each_batch(batch: DataFrame, epoch: int) -> None:
        status = rs.answered_source_rows(batch).persist()
        try:
            messages = rs.with_value(rs.unnest_messages(status))
            ranked = with_rank(messages, ["fetched_at", "request_id", "position"], name="_rank")
            last = topic_records(root, spark).where(F.col("epoch") < epoch).agg(F.max("offset_no")).first()[0]
            first = 0 if last is None else last + 1
            published = ranked.select(
                F.lit(0).alias("partition_no"),
                (F.col("_rank") - 1 + F.lit(first)).alias("offset_no"),
                F.col("fetched_at").alias("arrived_at"),
                F.lit(0).alias("ts_type"),
                F.lit(TOPIC_NAME).alias("topic_name"),
                F.lit(None).cast("binary").alias("msg_key"),
                F.col("value").alias("msg_value"),
                F.col("request_id").cast("long").alias("request_id"),
                F.col("position").cast("int").alias("position"),
            )
            write_epoch(published, root, "topic", epoch)
            unhealthy = status.where(F.col("status") != rs.STATUS_OK).groupBy("category", "status").count()
            # One row per (category, status): bounded by the request configuration.
            for row in unhealthy.collect():
                log.warning("epoch %d: %d %s requests for %s", epoch, row["count"], row.status, row.category)
        finally:
            status.unpersist()

    writer = rows.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "60 seconds"})).start()


def published_messages(spark: SparkSession, root: str) -> DataFrame:
    """Messages the poller published, decoded from their JSON values."""
    records = topic_records(root, spark)
    documents = records.select(
        "request_id", "position", "msg_value", json_document(F.col("msg_value")).alias("_doc")
    )
    message = message_from_document(F.col("msg_value"), F.col("_doc"))
    decoded = documents.select("request_id", "position", "msg_value", message.alias("m"))
    return decoded.select(
        "request_id", "position", "m.category", "m.title", "m.description", "m.url", "m.publishedAt", "m.source",
        F.col("msg_value").alias("value"),
    )
