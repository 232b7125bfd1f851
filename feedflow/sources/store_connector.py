"""The article store in an external wide-column store, through its Spark connector.

The table is keyed like the file store: partition key `category`,
clustering key (publishedat, new_id), both ascending. A write with an
existing key replaces that row, so appending resolved rows is an upsert.
Needs the connector on the classpath; without it these calls fail at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedflow.schemas import STORE_COLUMNS

CONNECTOR_FORMAT = "org.apache.spark.sql.cassandra"
CATALOG_CLASS = "com.datastax.spark.connector.datasource.CassandraCatalog"


def create_store_table(spark: SparkSession, catalog: str, keyspace: str, table: str, replication: int = 1) -> None:
    """Create the keyspace and article table if absent; safe to repeat."""
    spark.conf.set(f"spark.sql.catalog.{catalog}", CATALOG_CLASS)
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {catalog}.{keyspace} WITH DBPROPERTIES "
        f"(class='SimpleStrategy', replication_factor='{replication}')"
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {catalog}.{keyspace}.{table} ("
        "category STRING, publishedat TIMESTAMP, new_id STRING, title STRING, description STRING, "
        "url STRING, source STRING) USING cassandra PARTITIONED BY (category) "
        "TBLPROPERTIES (clustering_key='publishedat.asc,new_id.asc')"
    )


def upsert_rows(rows: DataFrame, keyspace: str, table: str) -> None:
    """Write store rows; rows with an existing key overwrite it."""
    (
        rows.select(*STORE_COLUMNS)
        .write.format(CONNECTOR_FORMAT)
        .options(keyspace=keyspace, table=table)
        .mode("append")
        .save()
    )


def read_rows(spark: SparkSession, keyspace: str, table: str) -> DataFrame:
    """The stored articles; a category filter is pushed to the partition key."""
    return spark.read.format(CONNECTOR_FORMAT).options(keyspace=keyspace, table=table).load().select(*STORE_COLUMNS)


def upsert_batches(kept_rows: DataFrame, keyspace: str, table: str) -> None:
    """Upsert kept rows of one or more arrival batches into the external table.

    Rows are first resolved to one per key, the latest arrival winning, so
    the parallel write needs no ordering between tasks.
    """
    from feedflow.operators.ingest import upsert

    upsert_rows(upsert(None, kept_rows), keyspace, table)
