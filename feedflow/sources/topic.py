"""A message topic kept as a folder of Parquet files, and the broker-backed equivalent.

A topic folder holds records with the same columns as a broker topic as a
stream source delivers it (partition_no, offset_no, arrived_at, ts_type,
topic_name, msg_key, msg_value), plus the request id and position of the
message that produced each record. Offsets rise with arrival within each
partition, and are assigned by a distributed rank, never by one task.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedflow.operators.ranking import with_rank
from feedflow.schemas import TOPIC_RECORD

TOPIC_NAME = "news"

TOPIC_FOLDER_RECORD = T.StructType(
    list(TOPIC_RECORD.fields)
    + [T.StructField("request_id", T.LongType()), T.StructField("position", T.IntegerType())]
)


def publish(
    messages: DataFrame,
    path: str,
    partitions: int = 1,
    topic: str = TOPIC_NAME,
    start_offsets: DataFrame | None = None,
) -> None:
    """Append messages to a topic folder, without a key.

    `messages` has request_id, position, fetched_at (the append time) and
    value. Records are spread over `partitions` by request id; offsets count
    from `start_offsets` (partition_no, next_offset) or from 0, in the order
    (fetched_at, request_id, position).
    """
    placed = messages.withColumn(
        "partition_no", F.pmod(F.xxhash64("request_id"), F.lit(partitions)).cast("int")
    )
    ranked = with_rank(placed, ["fetched_at", "request_id", "position"], ["partition_no"], name="_rank")
    offset = F.col("_rank") - 1
    if start_offsets is not None:
        ranked = ranked.join(F.broadcast(start_offsets), "partition_no", "left")
        offset = offset + F.coalesce(F.col("next_offset"), F.lit(0))
    records = ranked.select(
        "partition_no",
        offset.cast("long").alias("offset_no"),
        F.col("fetched_at").alias("arrived_at"),
        F.lit(0).alias("ts_type"),
        F.lit(topic).alias("topic_name"),
        F.lit(None).cast("binary").alias("msg_key"),
        F.col("value").alias("msg_value"),
        F.col("request_id").cast("long").alias("request_id"),
        F.col("position").cast("int").alias("position"),
    )
    records.write.mode("append").parquet(path)


def next_offsets(spark: SparkSession, path: str) -> DataFrame | None:
    """Per partition, the offset after the last record already in a topic folder."""
    try:
        existing = read_topic_folder(spark, path)
    except AnalysisException:
        return None
    return existing.groupBy("partition_no").agg((F.max("offset_no") + 1).alias("next_offset"))


def read_topic_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read a topic folder as a bounded table of topic records."""
    return spark.read.schema(TOPIC_FOLDER_RECORD).parquet(path)


def read_topic_folder_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a topic folder as a stream, from its earliest file.

    Files removed before they are read (retention) are skipped instead of
    failing the query.
    """
    reader = spark.readStream.schema(TOPIC_FOLDER_RECORD).option("ignoreMissingFiles", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def broker_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str = TOPIC_NAME,
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to a broker topic from the earliest offset, tolerating lost offsets.

    Needs the Kafka connector on the classpath. The columns are renamed to
    those of a topic record, so the ingest reads broker and folder alike.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .option("failOnDataLoss", "false")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load().select(
        F.col("partition").alias("partition_no"),
        F.col("offset").alias("offset_no"),
        F.col("timestamp").alias("arrived_at"),
        F.col("timestampType").alias("ts_type"),
        F.col("topic").alias("topic_name"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
    )


def broker_publish(messages: DataFrame, bootstrap_servers: str, topic: str = TOPIC_NAME) -> None:
    """Publish message values to a broker topic without a key (Kafka connector required)."""
    (
        messages.select(F.col("value"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )
