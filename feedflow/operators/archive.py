"""Moving old articles from the store table to an archive table of the same layout.

All rows of a category with one url move together: when the newest of them is
older than the cutoff, and the latest feed does not show the url. The feed
keeps its rows (ages count from the newest stored article, so a cutoff should
not lie after that one).

A move rewrites the partitions it takes rows from. Their rows are first set down
in a table `<store>_moving`, each marked as moving or staying. The table exists
from the moment it is complete until the move is done, so a run that finds one
finishes the move of a run that was broken off, and no row is lost or doubled.
Nothing else may write to the store until then.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedflow.operators import store_table
from feedflow.operators.feed import latest_feed
from feedflow.operators.store_table import COLUMNS, PARTITIONS


def group_key() -> Column:
    """Category and url; in a struct, null urls compare as equal."""
    return F.struct("category", "url").alias("group")


def old_groups(store: DataFrame, cutoff: str) -> DataFrame:
    """The (category, url) groups that may leave the store, as a column `group`."""
    newest = store.groupBy(group_key()).agg(F.max("publishedat").alias("newest"))
    shown = latest_feed(store).select(group_key())
    return newest.where(F.col("newest") < F.lit(cutoff).cast("timestamp")).join(shown, "group", "left_anti").select("group")


def plan_move(store: DataFrame, cutoff: str) -> DataFrame:
    """The rows of all partitions that a move takes rows from, with `archived` for those that move."""
    old = old_groups(store, cutoff).withColumn("old", F.lit(True))
    marked = store.withColumn("group", group_key()).join(old, "group", "left").select(*COLUMNS, F.col("old").isNotNull().alias("archived"))
    return marked.join(marked.where("archived").select(*PARTITIONS).distinct(), PARTITIONS, "left_semi")


def finish_move(spark: SparkSession, store: str, archive: str, moving: str, work: str) -> None:
    """Carry out a planned move; every step may be repeated."""
    plan = spark.table(moving)
    store_table.merge(spark, archive, plan.where("archived"), work)
    store_table.replace_partitions(spark, store, plan.where("NOT archived"))
    emptied = plan.groupBy(*PARTITIONS).agg(F.every("archived").alias("emptied")).where("emptied")
    store_table.clear_partitions(spark, store, emptied)
    spark.sql(f"DROP TABLE {moving}")


def archive_old(spark: SparkSession, store: str, archive: str, cutoff: str, work: str) -> None:
    """Move the articles older than `cutoff` to the archive; `work` is a new folder."""
    moving = f"{store}_moving"
    if spark.catalog.tableExists(moving):
        finish_move(spark, store, archive, moving, os.path.join(work, "resumed"))
    plan = plan_move(spark.table(store), cutoff)
    plan.write.option("path", os.path.join(work, "plan")).saveAsTable(moving)
    finish_move(spark, store, archive, moving, os.path.join(work, "moved"))
