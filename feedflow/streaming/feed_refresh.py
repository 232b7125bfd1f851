"""A served feed table kept current while the article store changes.

The feed table is partitioned by category. After each merge into the store the
latest feed is computed anew for the categories of the changed rows, from their
partitions of the store, and overwrites these categories only. The age text
depends on the clock, so it is computed when the table is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedflow.functions.display import time_ago
from feedflow.operators import feed as fd
from feedflow.operators import store_table
from feedflow.schemas import FEED_COLUMNS

STORED = ["rank", "publishedat", "new_id", "title", "description", "source", "url", "category"]


class FeedRefresher:
    """Keeps the table `feed_table` equal to the latest feed of a store table."""

    def __init__(self, spark: SparkSession, feed_table: str, path: str, store: str, limit: int = fd.FEED_LIMIT):
        self.spark, self.store, self.limit = spark, store, limit
        self.table = f"{store_table.DATABASE}.{feed_table}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (rank BIGINT, publishedat TIMESTAMP, new_id STRING, title STRING, "
            f"description STRING, source STRING, url STRING, category STRING) USING parquet PARTITIONED BY (category) LOCATION '{path}'"
        )

    def refresh(self, changed: DataFrame | None = None) -> None:
        """Compute the feed of the categories of `changed`, by default of all."""
        rows = store_table.read(self.spark, self.store)
        if changed is not None:
            rows = rows.join(changed.select("category").distinct(), "category", "left_semi")
        feed = fd.latest_feed(rows, F.lit(None).cast("timestamp"), self.limit).select(*STORED)
        with store_table.only_partitions_written(self.spark):
            feed.repartition("category").write.insertInto(self.table, overwrite=True)

    def feed(self, as_of=None) -> DataFrame:
        """The served feed with ages at `as_of`, by default the newest publication time in the store."""
        clock = fd.resolve_as_of(store_table.read(self.spark, self.store), as_of)
        return self.spark.table(self.table).withColumn("time_ago", time_ago(F.col("publishedat"), clock)).select(*FEED_COLUMNS)
