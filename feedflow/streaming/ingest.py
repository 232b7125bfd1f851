"""The consumer as a long-running stream: topic records to the article store.

Each micro-batch decodes its records once and writes them, with the reason of
those it rejects, to a log. The log alone decides what is stored: per arrival
batch of 600 seconds the first record of each url, and per key the latest of
those. The result does not depend on how records were split into micro-batches
or in which order they came.

Given a store table, the stream also keeps it up to date in place. An arrival
batch is merged once it is closed, that is once a record has been read that
arrived `settle_seconds` after its end. Records that come later than that are
still merged, but no longer take back what their batch has stored.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from feedflow.operators import ingest as ing
from feedflow.operators import store_table
from feedflow.streaming.epoch_tables import read_epochs, write_epoch
from feedflow.workspace import new_run_dir

log = logging.getLogger(__name__)

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("partition_no", T.IntegerType()),
        T.StructField("offset_no", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("reason", T.StringType()),
        T.StructField("raw_value", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("publishedAt", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("published_ts", T.TimestampType()),
    ]
)
REJECT_COLUMNS = [
    "partition_no", "offset_no", "arrived_at", "batch_id", "reason", "raw_value", "category", "publishedAt",
]


class IngestStream:
    """Micro-batch handler of one log folder, and readers of what it has ingested."""

    def __init__(self, spark: SparkSession, root: str, table: str | None = None, settle_seconds: int = 3600):
        self.spark, self.root, self.table = spark, root, table
        self.settle_batches = -(-settle_seconds // ing.BATCH_SECONDS)
        #: Newest arrival batch read, and newest one merged into the table.
        self.newest = self.merged = None

    # -- readers ---------------------------------------------------------

    def records(self) -> DataFrame:
        """Every record read so far, with the reason of those rejected."""
        return read_epochs(self.spark, self.root, "records", RECORD_SCHEMA).drop("epoch")

    def kept_rows(self, records: DataFrame) -> DataFrame:
        """Store rows of the accepted records that their arrival batches keep."""
        return ing.to_store_rows(ing.dedup_per_batch(ing.accepted(records).drop("reason", "raw_value")))

    def store(self, base: DataFrame | None) -> DataFrame:
        """`base` with everything ingested so far on top, computed from the log."""
        return ing.upsert(base, self.kept_rows(self.records()))

    def rejects(self) -> DataFrame:
        return self.records().where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)

    def counts(self) -> DataFrame:
        """Per arrival batch: records, rejected and accepted."""
        return self.records().groupBy("batch_id").agg(
            F.count(F.lit(1)).alias("records"),
            F.count(F.col("reason")).alias("rejected"),
            F.count(F.when(F.col("reason").isNull(), 1)).alias("accepted"),
        )

    # -- writer ----------------------------------------------------------

    def process(self, records: DataFrame, epoch: int) -> DataFrame | None:
        """Handle one micro-batch; returns the rows that it changed in the store table, if there is one.

        An empty micro-batch writes nothing.
        """
        if records.isEmpty():
            log.info("epoch %d: empty, nothing written", epoch)
            return None
        decoded = ing.with_batch_and_reason(ing.decode_topic(records, keep_value=True))
        rejected = F.col("reason").isNotNull()
        raw_value = F.when(rejected, F.make_valid_utf8(F.col("msg_value").cast("string")))
        # The totals are observed while the records are written: no separate job.
        totals = Observation()
        logged = decoded.withColumn("raw_value", raw_value).select(*RECORD_SCHEMA.fieldNames()).observe(
            totals, F.count(F.lit(1)).alias("records"), F.count("reason").alias("rejected"),
            F.min("batch_id").alias("oldest"), F.max("batch_id").alias("newest"),
        )
        write_epoch(logged, self.root, "records", epoch)
        seen = totals.get
        log.info("epoch %d: %d records, %d rejected", epoch, seen["records"], seen["rejected"])
        if self.table is None:
            return None
        return self._merge_closed(seen["oldest"], seen["newest"])

    def _take_up(self) -> bool:
        """Find out, once in a run, what the log holds and how far it was merged; false for an empty log."""
        if self.newest is None:
            logged = self.records().agg(F.min("batch_id"), F.max("batch_id")).first()
            if logged[0] is None:
                return False
            stored = self.spark.table(self.table).select(ing.arrival_batch(F.max("arrived_at"))).first()[0]
            self.merged = logged[0] - 1 if stored is None else stored - 1
            self.newest = logged[1]
        return True

    def _merge_closed(self, oldest: int, newest: int) -> DataFrame | None:
        """Merge the batches that this micro-batch has closed, and closed ones that it has added records to."""
        self._take_up()
        self.newest = max(self.newest, newest)
        return self._merge_batches(min(oldest, self.merged + 1), self.newest - self.settle_batches)

    def _merge_batches(self, first: int, last: int) -> DataFrame | None:
        if last < first:
            return None
        rows = self.kept_rows(self.records().where(F.col("batch_id").between(first, last)))
        changed = store_table.merge(self.spark, self.table, rows, os.path.join(new_run_dir(self.spark, "ingest_merge"), "changed"))
        self.merged = max(self.merged, last)
        return changed

    def finish(self) -> DataFrame | None:
        """Merge every batch that is still open, at the end of a bounded run; returns the rows changed."""
        if self.table is None or not self._take_up():
            return None
        return self._merge_batches(self.merged + 1, self.newest)


def start_ingest(
    records: DataFrame,
    handler: IngestStream,
    checkpoint: str,
    trigger: dict | None = None,
    on_change: Callable[[DataFrame], None] | None = None,
) -> StreamingQuery:
    """Start the streaming ingest of a stream of topic records.

    `checkpoint` is required: a missing one would silently restart from the
    earliest offset. `trigger` defaults to a 10-second processing-time
    trigger; pass {"availableNow": True} for a bounded run. `on_change` is
    called with the rows that each merge has changed in the store table.
    """
    if not checkpoint:
        raise ValueError("a checkpoint location is required to resume the ingest")

    def each_batch(batch: DataFrame, epoch: int) -> None:
        changed = handler.process(batch, epoch)
        if changed is not None and on_change is not None:
            on_change(changed)

    writer = records.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "10 seconds"})).start()
