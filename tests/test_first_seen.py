"""The first-seen filter: chains of repeats, and dates outside what pandas can hold."""

from __future__ import annotations

import datetime as dt
import json
import random

import pandas as pd
from pyspark.sql import functions as F

from feedflow.sources.topic import TOPIC_FOLDER_RECORD, read_topic_folder_stream
from feedflow.streaming import buckets
from feedflow.streaming.first_seen import chains, first_seen


def test_chains_do_not_depend_on_how_records_are_split():
    frame = pd.DataFrame({"arrived_at": [0, 30, 8, 16, 41, 60, 16], "partition_no": 0, "offset_no": range(7)})
    frame["last"] = frame["arrived_at"]
    whole = chains(frame, 10)
    assert whole["arrived_at"].tolist() == [0, 30, 41, 60]
    assert whole["last"].tolist() == [16, 30, 41, 60]
    for cut in range(1, 7):
        joined = chains(pd.concat([chains(frame[:cut], 10), frame[cut:]]), 10)
        assert joined.to_numpy().tolist() == whole.to_numpy().tolist()


def test_far_off_dates_pass_and_a_restart_remembers_urls(spark, tmp_path):
    folder, out, checkpoint = (str(tmp_path / p) for p in ("topic", "out", "checkpoint"))
    start = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    names = TOPIC_FOLDER_RECORD.fieldNames()

    def run(messages):
        """Messages are made up for this test: (offset, hour of arrival, url, publication time)."""
        rows = []
        for offset, hour, url, published in messages:
            value = json.dumps({"title": "t", "description": None, "url": url, "publishedAt": published, "source": "s", "category": "general"})
            known = {"partition_no": 0, "offset_no": offset, "arrived_at": start + dt.timedelta(hours=hour), "msg_value": value.encode()}
            rows.append(tuple(known.get(name) for name in names))
        spark.createDataFrame(rows, TOPIC_FOLDER_RECORD).write.mode("append").parquet(folder)
        writer = first_seen(read_topic_folder_stream(spark, folder)).writeStream.format("parquet")
        query = writer.option("path", out).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        query.awaitTermination()
        return {r[0]: r[1] for r in spark.read.parquet(out).select("offset_no", F.col("published_ts").cast("string")).collect()}

    first = run([(0, 0, "a", "9999-12-31T00:00:00Z"), (1, 1, "a", "2026-03-01T00:00:00Z"), (2, 1, "b", "1500-01-01T00:00:00Z")])
    assert first == {0: "9999-12-31 00:00:00", 2: "1500-01-01 00:00:00"}
    assert set(run([(3, 20, "a", "2026-03-01T00:00:00Z"), (4, 50, "b", "2026-03-01T00:00:00Z")])) == {0, 2, 4}


def test_many_urls_share_few_states(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(buckets, "BUCKETS", 3)
    folder, out, checkpoint = (str(tmp_path / p) for p in ("topic", "out", "checkpoint"))
    start = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rng = random.Random(5)
    # Arrivals made up for this test: (hour, url).
    arrivals = sorted((rng.randrange(400), f"u{rng.randrange(40)}") for _ in range(600))
    rows, kept, last = [], set(), {}
    for n, (hour, url) in enumerate(arrivals):
        if url not in last or hour - last[url] > 24:
            kept.add(n)
        last[url] = hour
        value = json.dumps({"title": "t", "url": url, "publishedAt": "2026-03-01", "source": "s", "category": "general"})
        rows.append((0, n, start + dt.timedelta(hours=hour), 0, "news", None, value.encode(), None, None))
    for part in (rows[:300], rows[300:]):
        spark.createDataFrame(part, TOPIC_FOLDER_RECORD).write.mode("append").parquet(folder)
        writer = first_seen(read_topic_folder_stream(spark, folder)).writeStream.format("parquet")
        query = writer.option("path", out).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        query.awaitTermination()
        assert query.lastProgress["stateOperators"][0]["numRowsTotal"] <= 3
    assert sorted(r.offset_no for r in spark.read.parquet(out).collect()) == sorted(kept)
