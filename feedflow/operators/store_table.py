"""The article store as a catalog table that batch jobs and streams update in place.

The table is partitioned by category and publication day. A merge rewrites the
partitions in which a row is new or changed, and no others, so its cost follows
what arrives and not what is stored. Rows are told apart by the store's key.

Each row keeps the place on the topic that it came from (arrived_at,
partition_no, offset_no). Of two rows with one key the later place wins,
whichever is written first. A row from elsewhere has no place: it is stored if
its key is new, and never replaces a stored row. Merging rows again therefore
changes nothing, and writers may run in any order, one at a time.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedflow.operators.ingest import ARRIVAL_ORDER
from feedflow.schemas import STORE_COLUMNS, STORE_KEY

DATABASE = "articles"
OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"
TEXTS = [c for c in STORE_COLUMNS if c not in STORE_KEY]
PARTITIONS = ["category", "day"]
COLUMNS = ["publishedat", "new_id", *TEXTS, *ARRIVAL_ORDER, *PARTITIONS]


def create(spark: SparkSession, name: str, path: str, database: str = DATABASE) -> str:
    """Create the database and the table under `path` unless they exist; returns the table's full name."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{os.path.join(os.path.dirname(path), database)}.db'")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {database}.{name} (publishedat TIMESTAMP, new_id STRING, title STRING, description STRING, "
        "url STRING, source STRING, arrived_at TIMESTAMP, partition_no INT, offset_no BIGINT, category STRING, day DATE) "
        f"USING parquet PARTITIONED BY (category, day) LOCATION '{path}'"
    )
    return f"{database}.{name}"


def read(spark: SparkSession, table: str) -> DataFrame:
    """The stored articles."""
    return spark.table(table).select(*STORE_COLUMNS)


@contextmanager
def only_partitions_written(spark: SparkSession) -> Iterator[None]:
    """Overwriting a table replaces only the partitions that rows are written to."""
    before = spark.conf.get(OVERWRITE_MODE)
    spark.conf.set(OVERWRITE_MODE, "dynamic")
    try:
        yield
    finally:
        spark.conf.set(OVERWRITE_MODE, before)


def _laid_out(rows: DataFrame) -> DataFrame:
    """Rows with every column of the table; those without a place on the topic get an empty one."""
    places = {"arrived_at": "timestamp", "partition_no": "int", "offset_no": "long"}
    missing = {c: F.lit(None).cast(kind) for c, kind in places.items() if c not in rows.columns}
    return rows.withColumns({**missing, "day": F.to_date("publishedat")}).select(*COLUMNS)


def merge(spark: SparkSession, table: str, rows: DataFrame, work: str) -> DataFrame:
    """Merge store rows into the table and return those that were new or changed, kept in the new folder `work`.

    Of `rows` with one key and no place on the topic, the one with the greatest texts counts.
    """
    place = F.struct(*ARRIVAL_ORDER)
    laid_out = _laid_out(rows)
    best = laid_out.groupBy(*STORE_KEY, "day").agg(F.max_by(F.struct(*TEXTS, *ARRIVAL_ORDER), F.struct(*ARRIVAL_ORDER, *TEXTS)).alias("row"))
    new = best.select(*STORE_KEY, "day", "row.*")
    span = laid_out.agg(F.min("day"), F.max("day")).first()
    if span[0] is None:
        return spark.createDataFrame([], spark.table(table).schema)
    in_span = F.col("day").between(*span)
    stored = spark.table(table).where(in_span)
    known = stored.select(*STORE_KEY, "day", place.alias("stored_place"))
    changed = new.join(known, [*STORE_KEY, "day"], "left").where(F.col("stored_place").isNull() | (place > F.col("stored_place")))
    changed.select(*COLUMNS).write.parquet(work)
    changed = spark.read.schema(spark.table(table).schema).parquet(work)
    touched = changed.where(in_span).select(*PARTITIONS).distinct()
    others = stored.join(touched, PARTITIONS, "left_semi").join(changed, [*STORE_KEY, "day"], "left_anti")
    replace_partitions(spark, table, others.select(*COLUMNS).unionByName(changed.select(*COLUMNS)))
    return changed


def replace_partitions(spark: SparkSession, table: str, rows: DataFrame) -> None:
    """Overwrite the partitions that `rows` belong to, and no others."""
    # Rebalancing gives a small partition one file and spreads a large one over several tasks.
    balanced = rows.select(*COLUMNS).hint("rebalance", *[F.col(c) for c in PARTITIONS]).sortWithinPartitions(*PARTITIONS, "publishedat", "new_id")
    with only_partitions_written(spark):
        balanced.write.insertInto(table, overwrite=True)


def clear_partitions(spark: SparkSession, table: str, partitions: DataFrame) -> None:
    """Overwrite whole partitions with nothing, which takes one statement each."""
    nothing = "SELECT " + ", ".join(["NULL"] * (len(COLUMNS) - len(PARTITIONS))) + " WHERE false"
    for row in partitions.select("category", F.col("day").cast("string")).toLocalIterator():
        spark.sql(f"INSERT OVERWRITE {table} PARTITION (category = :category, day = :day) {nothing}", {"category": row.category, "day": row.day})
