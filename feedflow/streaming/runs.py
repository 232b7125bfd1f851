"""Bounded runs of the streaming ingest, for backfills and for checking it against the batch job."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from feedflow.sources.topic import read_topic_folder_stream
from feedflow.streaming.ingest import IngestStream, start_ingest


def ingest_available(
    spark: SparkSession, topic_folder: str, root: str, checkpoint: str, max_files_per_trigger: int | None = None,
    table: str | None = None, on_change: Callable[[DataFrame], None] | None = None,
) -> IngestStream:
    """Ingest every record currently in a topic folder, resuming from `checkpoint`, then stop."""
    handler = IngestStream(spark, root, table)
    records = read_topic_folder_stream(spark, topic_folder, max_files_per_trigger)
    start_ingest(records, handler, checkpoint, {"availableNow": True}, on_change).awaitTermination()
    changed = handler.finish()
    if changed is not None and on_change is not None:
        on_change(changed)
    return handler
