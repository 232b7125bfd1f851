"""Jobs that keep the article store as one table, updated in place.

Each job creates its table in a new folder, or takes the name of one that exists.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedflow.functions.decode import parse_published
from feedflow.functions.ids import url_hash_id
from feedflow.operators import ingest as ing
from feedflow.operators import store_table
from feedflow.operators.archive import archive_old
from feedflow.operators.repair import DEAD, RECOVERED, repair
from feedflow.operators.responses import answered_requests, unnest_messages
from feedflow.operators.store import rejects_dir
from feedflow.operators.trace import trace_urls
from feedflow.plans.ingest_jobs import staged_topic
from feedflow.sources.tables import read_store, read_table
from feedflow.workspace import new_run_dir


def new_store(spark: SparkSession, job: str) -> str:
    """An empty store table of its own for one run of a job."""
    path = new_run_dir(spark, job)
    return store_table.create(spark, f"{job}_{os.path.basename(path)}", os.path.join(path, "store"))


def with_url_ids(store: DataFrame) -> DataFrame:
    """Store rows under the hash of their url.

    Of rows that then share a key, the one that had this id stays, else the
    one with the greatest old id as text.
    """
    target = url_hash_id(F.col("url"))
    ranked = store.select("category", "publishedat", target.alias("new_id"), F.struct(*store_table.TEXTS).alias("row"), F.struct(F.col("new_id") == target, "new_id").alias("old"))
    return ranked.groupBy("category", "publishedat", "new_id").agg(F.max_by("row", "old").alias("row")).select("category", "publishedat", "new_id", "row.*")


def migrate_ids(spark: SparkSession, old: DataFrame, table: str, work: str) -> DataFrame:
    """Add all rows of an old store to `table` under url-hash ids; returns rows before and after per category.

    Rows that the table has stay, so a repeated migration changes nothing,
    whatever was ingested in the meantime.
    """
    store_table.merge(spark, table, with_url_ids(old), os.path.join(work, "moved"))
    before = old.groupBy("category").agg(F.count(F.lit(1)).alias("rows_before"))
    after = store_table.read(spark, table).groupBy("category").agg(F.count(F.lit(1)).alias("rows_after"))
    before.join(after, "category", "full").na.fill(0).write.parquet(os.path.join(work, "report"))
    return spark.read.parquet(os.path.join(work, "report"))


def store_id_migration(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Move the stored articles from positional ids to a table with url-hash ids, so that resends overwrite them."""
    table = table or new_store(spark, "store_id_migration")
    migrate_ids(spark, read_store(spark, tables_dir), table, new_run_dir(spark, "store_id_migration"))
    return store_table.read(spark, table)


def rejects_reprocess(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Repair the ingest's rejects: recovered articles enter the store, the rest stay in the rejects table.

    A recovered article never replaces a stored one. Without `table`, a new
    store begins with the stored articles.
    """
    work = new_run_dir(spark, "rejects_reprocess")
    if table is None:
        table = new_store(spark, "rejects_reprocess")
        store_table.merge(spark, table, read_store(spark, tables_dir), os.path.join(work, "seed"))
    staged = staged_topic(spark, tables_dir, "rejects_reprocess")
    repair(staged.where("reason IS NOT NULL"), ing.accepted(staged)).write.parquet(os.path.join(work, "repaired"))
    repaired = spark.read.parquet(os.path.join(work, "repaired"))
    recovered = repaired.where(F.col("status") == RECOVERED).withColumnRenamed("published_ts", "publishedat")
    store_table.merge(spark, table, recovered, os.path.join(work, "recovered"))
    dead = repaired.where(F.col("status") == DEAD).select("partition_no", "offset_no")
    staged.join(dead, ["partition_no", "offset_no"], "left_semi").write.mode("append").parquet(rejects_dir(work))
    return repaired


def store_archive(spark: SparkSession, tables_dir: str, cutoff: str = "2026-03-16T00:00:00Z", store: str | None = None, archive: str | None = None) -> DataFrame:
    """Move old articles to an archive table; returns the rows of both tables, with `archived` for those of the archive.

    Without `store`, a new store begins with the stored articles.
    """
    work = new_run_dir(spark, "store_archive")
    if store is None:
        store = new_store(spark, "store_archive")
        store_table.merge(spark, store, read_store(spark, tables_dir), os.path.join(work, "seed"))
    archive = archive or new_store(spark, "archive")
    archive_old(spark, store, archive, cutoff, os.path.join(work, "archive"))
    kept, moved = (store_table.read(spark, table) for table in (store, archive))
    return kept.withColumn("archived", F.lit(False)).unionByName(moved.withColumn("archived", F.lit(True)))


def delivery_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every story got lost on its way from the API responses over the topic to the store."""
    answered = answered_requests(read_table(spark, tables_dir, "headline_requests"), read_table(spark, tables_dir, "api_responses"))
    return trace_urls(unnest_messages(answered), staged_topic(spark, tables_dir, "delivery_trace"), read_store(spark, tables_dir))


def refill_from_responses(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """Put the articles of all saved API responses into a store table; returns the rows that it did not have.

    Stored rows stay, so the refill may run before, during or after an ingest
    of the topic. Messages that the ingest would reject go to a rejects table.
    Of messages with one key the last one fetched counts.
    """
    work = new_run_dir(spark, "refill_from_responses")
    answered = answered_requests(read_table(spark, tables_dir, "headline_requests"), read_table(spark, tables_dir, "api_responses"))
    messages = unnest_messages(answered).withColumns({"parsed": F.lit(True), "published_ts": parse_published(F.col("publishedAt"))})
    messages.withColumn("reason", ing.reject_reason()).write.parquet(os.path.join(work, "messages"))
    judged = spark.read.parquet(os.path.join(work, "messages"))
    judged.where("reason IS NOT NULL").write.mode("append").parquet(rejects_dir(work))
    last = F.max_by(F.struct(*store_table.TEXTS), F.struct("fetched_at", "request_id", "position"))
    rows = ing.accepted(judged).groupBy("category", F.col("published_ts").alias("publishedat"), url_hash_id(F.col("url")).alias("new_id")).agg(last.alias("row"))
    return store_table.merge(spark, table, rows.select("category", "publishedat", "new_id", "row.*"), os.path.join(work, "changed"))
