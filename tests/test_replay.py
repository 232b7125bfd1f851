"""The hourly replay on small made-up stores: articles without a url, and articles dated far ahead."""

from __future__ import annotations

import datetime as dt

from feedflow.functions.ids import url_hash_id
from feedflow.operators import replay as rp

HOUR = dt.timedelta(hours=1)
START = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
FIRST_H = int(START.timestamp()) * 1_000_000 + rp.HOUR_MICROS


def _feeds(spark, rows, hours, limit=20):
    """{hour number: titles in feed order}; rows are (arrival hour, publication hour, url, title)."""
    kept = spark.createDataFrame(
        [
            ("general", START + p * HOUR, url, title, None, None, int((START + a * HOUR).timestamp()) // 600,
             START + a * HOUR, 0, number)
            for number, (a, p, url, title) in enumerate(rows)
        ],
        "category string, publishedat timestamp, url string, title string, description string, source string, "
        "batch_id long, arrived_at timestamp, partition_no int, offset_no long",
    )
    kept = kept.withColumn("new_id", url_hash_id(kept["url"]))
    segments = rp.display_segments(rp.versions(kept))
    found = rp.hourly_feeds(segments, FIRST_H, FIRST_H + (hours - 1) * rp.HOUR_MICROS, limit).collect()
    feeds = {}
    for row in sorted(found, key=lambda r: (r["h"], r["rank"])):
        feeds.setdefault((row["h"] - FIRST_H) // rp.HOUR_MICROS, []).append(row["title"])
    return feeds


def test_a_null_url_shows_its_next_article_when_an_empty_url_takes_its_key(spark):
    rows = [(0, 0, None, "a"), (0, 1, None, "b"), (2, 0, "", "c"), (4, 0, None, "d")]
    # Hour 2 on, the key of "a" belongs to the empty url, so the null url falls back to "b"; "d" takes it back.
    assert _feeds(spark, rows, 5) == {0: ["a"], 1: ["a"], 2: ["b", "c"], 3: ["b", "c"], 4: ["d"]}


def test_articles_dated_ahead_stay_on_top_of_every_later_hour(spark):
    rows = [(0, 5000, "ahead", "ahead")] + [(n, n, f"u{n}", f"t{n}") for n in range(40)]
    expected = {h: ["ahead", *[f"t{n}" for n in range(h, max(-1, h - 2), -1)]] for h in range(40)}
    assert _feeds(spark, rows, 40, limit=3) == expected
