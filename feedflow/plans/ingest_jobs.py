"""Batch ingest jobs: topic records into the article store.

Each job decodes the topic once into a staged table (decoded fields, arrival
batch, reject reason, raw text of rejected records). The store, the rejects
table and the per-batch counts are then computed from that staged table, so
the JSON is parsed once and a lost executor recomputes from files, not from
the topic.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedflow.functions.decode import readable_value
from feedflow.operators import ingest as ing
from feedflow.operators.store import read_store_table, rejects_dir, store_dir, write_store
from feedflow.schemas import MESSAGE_FIELDS, STORE_COLUMNS
from feedflow.sources.tables import read_store, read_topic
from feedflow.workspace import new_run_dir

REJECT_COLUMNS = [
    "partition_no", "offset_no", "arrived_at", "batch_id", "reason", "raw_value", "category", "publishedAt",
]


def stage_topic(topic: DataFrame, path: str, batch_seconds: int = ing.BATCH_SECONDS) -> None:
    """Decode every record once and write it with its batch and reject reason.

    Filters on decoded fields, applied to the JSON expression itself, would be
    pushed below the decode and parse each record again; on the staged table
    they read plain columns. The raw bytes are kept as text for rejected
    records only, and as a SHA-256 digest and length for finding resends.
    """
    decoded = ing.with_batch_and_reason(ing.decode_topic(topic, keep_value=True), batch_seconds)
    staged = (
        decoded.withColumn("raw_value", F.when(F.col("reason").isNotNull(), readable_value(F.col("msg_value"))))
        .withColumn("value_sha256", F.sha2(F.col("msg_value"), 256))
        .withColumn("value_bytes", F.octet_length("msg_value"))
        .drop("msg_value")
    )
    staged.write.mode("errorifexists").parquet(path)


def staged_topic(spark: SparkSession, tables_dir: str, job: str) -> DataFrame:
    """The topic decoded once into a new staged table of the job's run folder."""
    path = os.path.join(new_run_dir(spark, job), "staged")
    stage_topic(read_topic(spark, tables_dir), path)
    return read_staged(spark, path)


def read_staged(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def write_rejects(staged: DataFrame, path: str) -> None:
    """Append rejected records, with their reason, to a table apart from the store."""
    staged.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS).write.mode("append").parquet(path)


def batch_counts(staged: DataFrame) -> DataFrame:
    """Per arrival batch: records, rejected, accepted, and kept after url dedup.

    kept = distinct urls among accepted records, all null urls counting as one.
    Only batches holding records appear.
    """
    acc = F.col("reason").isNull()
    return staged.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(~acc, 1)).alias("rejected"),
        F.count(F.when(acc, 1)).alias("accepted"),
        (
            F.count_distinct(F.when(acc, F.col("url")))
            + F.max(F.when(acc & F.col("url").isNull(), 1).otherwise(0))
        ).alias("kept"),
    ).select(
        "batch_id", ing.batch_start(F.col("batch_id")).alias("window_start"),
        "records", "rejected", "accepted", "kept",
    )


def kept_store_rows(staged: DataFrame, position_ids: bool = False) -> DataFrame:
    """Accepted records deduplicated per batch, as store rows with ordering columns."""
    records = staged.select(
        "partition_no", "offset_no", "arrived_at", "batch_id", "reason", *MESSAGE_FIELDS, "published_ts"
    )
    if position_ids:
        records = ing.position_ids(records)
    kept = ing.dedup_per_batch(ing.accepted(records).drop("reason"))
    if not position_ids:
        return ing.to_store_rows(kept)
    return kept.select(
        "category", F.col("published_ts").alias("publishedat"), F.col("position_id").alias("new_id"),
        "title", "description", "url", "source", "batch_id", *ing.ARRIVAL_ORDER,
    )


def run_ingest(
    spark: SparkSession,
    topic: DataFrame | None,
    base: DataFrame | None,
    run_dir: str,
    position_ids: bool = False,
    batch_seconds: int = ing.BATCH_SECONDS,
    counts: bool = True,
    staged: DataFrame | None = None,
) -> DataFrame:
    """Ingest a bounded topic (or an already staged one) into a new store folder; return the stored rows.

    Writes `staged/` (unless given), `rejects/`, `store/` and, when `counts`,
    the per-batch record counts `batch_counts/` under run_dir.
    """
    if staged is None:
        staged_path = os.path.join(run_dir, "staged")
        stage_topic(topic, staged_path, batch_seconds)
        staged = read_staged(spark, staged_path)
    write_rejects(staged, rejects_dir(run_dir))
    if counts:
        batch_counts(staged).write.mode("errorifexists").parquet(os.path.join(run_dir, "batch_counts"))
    store = ing.upsert(base, kept_store_rows(staged, position_ids))
    write_store(store, store_dir(run_dir))
    return read_store_table(spark, store_dir(run_dir))


def topic_ingest_batch(spark: SparkSession, tables_dir: str, empty_store: bool = False) -> DataFrame:
    """Bounded consumer run: the whole topic upserted into the article store.

    Rejected records go to a rejects table, kept rows get url-hash ids, and
    a later arrival replaces an earlier row with the same key, stored or new.
    """
    base = None if empty_store else read_store(spark, tables_dir)
    return run_ingest(spark, read_topic(spark, tables_dir), base, new_run_dir(spark, "topic_ingest_batch"))


def topic_ingest_position_ids(spark: SparkSession, tables_dir: str, empty_store: bool = False) -> DataFrame:
    """The consumer with positional ids, reproducing their overwrites."""
    base = None if empty_store else read_store(spark, tables_dir)
    return run_ingest(
        spark, read_topic(spark, tables_dir), base, new_run_dir(spark, "topic_ingest_position_ids"),
        position_ids=True,
    )


def ingest_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rejected topic record with its reason, written to a rejects table."""
    run_dir = new_run_dir(spark, "ingest_rejects")
    write_rejects(staged_topic(spark, tables_dir, "ingest_rejects"), rejects_dir(run_dir))
    return spark.read.parquet(rejects_dir(run_dir)).select(*REJECT_COLUMNS)


def ingest_batch_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-batch ingest metrics: records, rejected, accepted and kept after url dedup."""
    decoded = ing.with_batch_and_reason(ing.decode_topic(read_topic(spark, tables_dir)))
    return batch_counts(decoded)


def bulk_article_insert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insert every accepted message as a new row under a random UUID, with no dedup.

    The ids are random, so the rows are written first and read back: a
    retried task must not hand out different ids to rows already returned.
    """
    from feedflow.functions.ids import random_uuid_id

    rows = ing.accepted(staged_topic(spark, tables_dir, "bulk_article_insert")).select(
        "category", F.col("published_ts").alias("publishedat"), random_uuid_id().alias("new_id"),
        "title", "description", "url", "source",
    )
    path = store_dir(new_run_dir(spark, "bulk_article_insert"))
    rows.select(*STORE_COLUMNS).write.mode("append").partitionBy("category").parquet(path)
    return read_store_table(spark, path)
