"""Streaming ingest and monitors against the batch jobs, whatever order files arrive in."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from feedflow.operators import ingest as ing
from feedflow.operators import store_table
from feedflow.operators.reports import utc_date
from feedflow.plans import ingest_jobs, store_jobs
from feedflow.schemas import TOPIC_RECORD
from feedflow.sources.tables import read_store, read_topic
from feedflow.sources.topic import read_topic_folder_stream
from feedflow.streaming import monitors
from feedflow.streaming.ingest import IngestStream, start_ingest
from feedflow.streaming.runs import ingest_available


def _stage_reversed(spark, tables, folder, parts=4):
    """Topic records as `parts` files, newest arrivals written first."""
    topic = read_topic(spark, tables).withColumn("request_id", F.lit(None).cast("long")).withColumn(
        "position", F.lit(None).cast("int")
    )
    days = sorted(r.d for r in topic.select(utc_date(F.col("arrived_at")).alias("d")).distinct().collect())
    size = -(-len(days) // parts)
    chunks = [days[i : i + size] for i in range(0, len(days), size)]
    for chunk in reversed(chunks):
        topic.where(utc_date(F.col("arrived_at")).isin(chunk)).coalesce(1).write.mode("append").parquet(folder)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_stream_in_reverse_order_equals_batch(spark, sf0001, tmp_path):
    folder = str(tmp_path / "topic")
    _stage_reversed(spark, sf0001, folder)
    stream = ingest_available(spark, folder, str(tmp_path / "store"), str(tmp_path / "checkpoint"), 1)
    streamed = stream.store(read_store(spark, sf0001))
    batch = ingest_jobs.topic_ingest_batch(spark, sf0001)
    assert _rows(streamed) == _rows(batch)
    batch_rejects = ingest_jobs.ingest_rejects(spark, sf0001)
    assert _rows(stream.rejects()) == _rows(batch_rejects)
    counts = ingest_jobs.ingest_batch_counts(spark, sf0001).select("batch_id", "records", "rejected", "accepted")
    assert _rows(stream.counts()) == _rows(counts)


def test_restart_with_nothing_new_writes_nothing(spark, sf0001, tmp_path):
    folder, root, checkpoint = (str(tmp_path / p) for p in ("topic", "log", "checkpoint"))
    _stage_reversed(spark, sf0001, folder, parts=2)
    ingest_available(spark, folder, root, checkpoint, 1)
    written = sorted(os.listdir(os.path.join(root, "records")))
    ingest_available(spark, folder, root, checkpoint, 1)
    assert written == ["epoch=0", "epoch=1"] == sorted(os.listdir(os.path.join(root, "records")))


def _record(minute, url, title, category="c"):
    at = dt.datetime(2026, 3, 1, 10, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minute)
    value = json.dumps({"title": title, "url": url, "publishedAt": "2026-03-01", "category": category}).encode()
    return 0, minute, at, 0, "news", None, value


def test_store_table_holds_closed_batches_and_takes_up_after_a_restart(spark, tmp_path):
    table = store_jobs.new_store(spark, "stream_test")
    log = str(tmp_path / "log")

    def titles():
        return sorted(r.title for r in store_table.read(spark, table).collect())

    def run(handler, epoch, *records):
        handler.process(spark.createDataFrame(records, TOPIC_RECORD), epoch)

    first = IngestStream(spark, log, table, settle_seconds=600)
    run(first, 0, _record(5, "u", "second"), _record(6, "v", "v"))
    assert titles() == []
    run(first, 1, _record(3, "u", "first"), _record(21, "w", "w"))  # late, but its batch was still open
    assert titles() == ["first", "v"]
    run(first, 1, _record(3, "u", "first"), _record(21, "w", "w"))
    again = IngestStream(spark, log, table, settle_seconds=600)
    run(again, 2, _record(33, "u", "newest"), _record(7, "x", "late"))
    assert titles() == ["first", "late", "v", "w"]
    assert again.finish().count() == 1 and titles() == ["late", "newest", "v", "w"]
    assert IngestStream(spark, log, table).finish().count() == 0
    assert IngestStream(spark, str(tmp_path / "nothing"), table).finish() is None


def test_checkpoint_is_required(spark, sf0001, tmp_path):
    folder = str(tmp_path / "topic")
    _stage_reversed(spark, sf0001, folder, parts=1)
    with pytest.raises(ValueError):
        start_ingest(read_topic_folder_stream(spark, folder), IngestStream(spark, str(tmp_path / "log")), "")


def test_reject_monitor_equals_batch_counts(spark, sf0001, tmp_path):
    folder = str(tmp_path / "topic")
    _stage_reversed(spark, sf0001, folder)
    out = str(tmp_path / "out")
    query = monitors.start_monitor(
        monitors.reject_rates(read_topic_folder_stream(spark, folder, 1)), out, str(tmp_path / "ck"),
        trigger={"availableNow": True},
    )
    query.awaitTermination()
    got = monitors.current_values(spark, out, monitors.REJECT_RATE_SCHEMA, ["window_start"])
    expected = monitors.reject_rates(read_topic(spark, sf0001))
    assert _rows(got) == _rows(expected.select(*monitors.REJECT_RATE_SCHEMA.fieldNames()))
    assert ing.BATCH_SECONDS == 600
