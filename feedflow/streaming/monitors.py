"""Streaming monitors over the topic: arrivals per category and reject rates.

Both are windowed aggregations over arrival time with tumbling windows
aligned to the Unix epoch. No watermark is set, so no record is ever
dropped as late; the state holds one row per (window, key), bounded by the
topic's time span, not by its volume. Results are emitted in update mode into a
table of epochs; the current value of a window is its row from the newest
epoch that updated it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from feedflow.operators import ingest as ing
from feedflow.streaming.epoch_tables import read_epochs, write_epoch


def _decoded(records: DataFrame) -> DataFrame:
    return ing.with_batch_and_reason(ing.decode_topic(records))


def category_arrivals(records: DataFrame, window_seconds: int = 600) -> DataFrame:
    """Records and accepted records per (arrival window, decoded category)."""
    decoded = _decoded(records)
    return decoded.groupBy(
        F.window("arrived_at", f"{window_seconds} seconds").start.alias("window_start"), "category"
    ).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("accepted"),
    )


def reject_rates(records: DataFrame, window_seconds: int = 3600) -> DataFrame:
    """Records and rejected records by reason per arrival window, with the rejected share."""
    decoded = _decoded(records)
    counts = decoded.groupBy(F.window("arrived_at", f"{window_seconds} seconds").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("reason") == ing.REJECT_MALFORMED, 1)).alias("malformed"),
        F.count(F.when(F.col("reason") == ing.REJECT_BAD_CATEGORY, 1)).alias("bad_category"),
        F.count(F.when(F.col("reason") == ing.REJECT_BAD_TIMESTAMP, 1)).alias("bad_timestamp"),
    )
    return counts.withColumn(
        "reject_share",
        (F.col("malformed") + F.col("bad_category") + F.col("bad_timestamp")) / F.col("records"),
    )


def start_monitor(
    aggregated: DataFrame, root: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Run a streaming aggregation in update mode, keeping each epoch's updated rows."""
    if not checkpoint:
        raise ValueError("a checkpoint location is required so a restart does not double-count")
    writer = (
        aggregated.writeStream.outputMode("update")
        .foreachBatch(lambda batch, epoch: write_epoch(batch, root, "updates", epoch))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "10 seconds"}))
    )
    return writer.start()


def current_values(spark: SparkSession, root: str, schema: T.StructType, keys: Sequence[str]) -> DataFrame:
    """Each key's row from the newest epoch that updated it."""
    rows = read_epochs(spark, root, "updates", schema)
    newest = Window.partitionBy(*keys).orderBy(F.col("epoch").desc())
    return rows.withColumn("_n", F.row_number().over(newest)).where(F.col("_n") == 1).drop("_n", "epoch")


ARRIVALS_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("category", T.StringType()),
        T.StructField("records", T.LongType()),
        T.StructField("accepted", T.LongType()),
    ]
)
REJECT_RATE_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("records", T.LongType()),
        T.StructField("malformed", T.LongType()),
        T.StructField("bad_category", T.LongType()),
        T.StructField("bad_timestamp", T.LongType()),
        T.StructField("reject_share", T.DoubleType()),
    ]
)
