"""The article store as Parquet tables partitioned by category.

A store folder holds the resolved rows, one per key (category, publishedat,
new_id), partitioned by `category` and sorted by the clustering key inside
each file, so a category filter reads one partition and a feed scan reads
rows nearly in stored order.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from feedflow.schemas import STORE_COLUMNS, STORE_ROW


def write_store(rows: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write store rows partitioned by category, clustered by (publishedat, new_id).

    Repartitioning on the category alone would give each category one
    task; hashing the full key spreads a large category over many tasks,
    at the price of one file per category per task.
    """
    (
        rows.select(*STORE_COLUMNS)
        .sortWithinPartitions("category", "publishedat", "new_id")
        .write.mode(mode)
        .partitionBy("category")
        .parquet(path)
    )


def read_store_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a store folder back with the declared schema (no partition type inference)."""
    return spark.read.schema(STORE_ROW).parquet(path).select(*STORE_COLUMNS)


def create_store_table(spark: SparkSession, name: str, path: str, database: str | None = None) -> str:
    """Register a store folder as a catalog table; safe to repeat.

    Partitions written by path become visible through the catalog after
    their discovery, which this runs each time.
    """
    qualified = f"{database}.{name}" if database else name
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {qualified} "
        "(title STRING, description STRING, url STRING, source STRING, "
        "publishedat TIMESTAMP, new_id STRING, category STRING) "
        f"USING parquet PARTITIONED BY (category) LOCATION '{path}'"
    )
    spark.catalog.recoverPartitions(qualified)
    return qualified


def store_dir(run_dir: str) -> str:
    return os.path.join(run_dir, "store")


def rejects_dir(run_dir: str) -> str:
    return os.path.join(run_dir, "rejects")
