"""Alerts for stories that a second publisher carries."""

from __future__ import annotations

import datetime as dt
import json
import random

from feedflow.schemas import TOPIC_RECORD
from feedflow.streaming import buckets
from feedflow.streaming.second_source import second_source_alerts

START = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
DAY = 86_400


def expected(records):
    """Every record compared with all before it."""
    alerts, last = [], {}
    for n, (second, story, source) in enumerate(records):
        first = next((r for r in records[:n] if r[1] == story and r[2] != source and second - r[0] <= DAY), None)
        if first and (story not in last or second - last[story] > DAY):
            last[story] = second
            alerts.append((n, story, source, first[2], first[0]))
    return alerts


def test_alerts_match_a_comparison_of_all_records(spark, tmp_path):
    rng = random.Random(3)
    # Edges first: exactly a day apart, a second more, and an alert exactly a day after the last one.
    edges = [(0, "a", "x"), (DAY, "a", "y"), (2 * DAY, "a", "x"), (2 * DAY + 1, "a", "y"), (0, "b", "x"), (DAY + 1, "b", "y")]
    made_up = [(rng.randrange(12 * DAY), rng.choice("cdefg"), rng.choice("xxxxxyz")) for _ in range(300)]
    records = sorted(edges + made_up, key=lambda r: r[0])
    rows = []
    for n, (second, story, source) in enumerate(records):
        value = {"title": f" {story.upper()} ", "url": None, "publishedAt": "2026-03-01", "source": source, "category": "c"}
        rows.append((0, n, START + dt.timedelta(seconds=second), 0, "news", None, json.dumps(value).encode()))
    for source, title in ((None, "a"), ("", "a"), ("z", None), ("z", "[Removed]"), ("w", "[Removed]")):
        value = {"title": title, "publishedAt": "2026-03-01", "source": source, "category": "c"}
        rows.append((1, len(rows), START, 0, "news", None, json.dumps(value).encode()))
    # Three micro-batches, with a restart after each.
    for part in range(3):
        spark.createDataFrame(rows[part * 110 : (part + 1) * 110], TOPIC_RECORD).write.mode("append").parquet(str(tmp_path / "topic"))
        stream = spark.readStream.schema(TOPIC_RECORD).parquet(str(tmp_path / "topic"))
        out = second_source_alerts(stream).writeStream.format("parquet").option("path", str(tmp_path / "alerts"))
        out.option("checkpointLocation", str(tmp_path / "checkpoint")).trigger(availableNow=True).start().awaitTermination()
    got = spark.read.parquet(str(tmp_path / "alerts")).orderBy("offset_no").collect()
    assert [(r.offset_no, r.story, r.source, r.first_source, int((r.first_seen.astimezone(dt.timezone.utc) - START).total_seconds())) for r in got] == expected(records)
    assert {"a", "c"} <= {r.story for r in got} and "b" not in {r.story for r in got}


def test_many_stories_share_few_states(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(buckets, "BUCKETS", 3)
    rng = random.Random(7)
    # Arrivals made up for this test: (second, story, source).
    records = sorted(((rng.randrange(20 * DAY), f"s{rng.randrange(30)}", rng.choice("xxxyz")) for _ in range(500)), key=lambda r: r[0])
    rows = []
    for n, (second, story, source) in enumerate(records):
        value = {"title": story, "url": None, "publishedAt": "2026-03-01", "source": source, "category": "c"}
        rows.append((0, n, START + dt.timedelta(seconds=second), 0, "news", None, json.dumps(value).encode()))
    for part in (rows[:250], rows[250:]):
        spark.createDataFrame(part, TOPIC_RECORD).write.mode("append").parquet(str(tmp_path / "topic"))
        stream = spark.readStream.schema(TOPIC_RECORD).parquet(str(tmp_path / "topic"))
        out = second_source_alerts(stream).writeStream.format("parquet").option("path", str(tmp_path / "alerts"))
        query = out.option("checkpointLocation", str(tmp_path / "checkpoint")).trigger(availableNow=True).start()
        query.awaitTermination()
        assert query.lastProgress["stateOperators"][0]["numRowsTotal"] <= 3
    got = spark.read.parquet(str(tmp_path / "alerts")).orderBy("offset_no").collect()
    assert [(r.offset_no, r.story, r.source, r.first_source, int((r.first_seen.astimezone(dt.timezone.utc) - START).total_seconds())) for r in got] == expected(records)
