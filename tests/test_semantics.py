"""Dedup, upsert and feed semantics on small made-up rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from feedflow.functions.decode import encode_message
from feedflow.operators import feed as fd
from feedflow.operators import ingest as ing
from feedflow.schemas import STORE_ROW, TOPIC_RECORD

T0 = dt.datetime(2026, 3, 2, 12, 0, 0)


def _topic(spark, messages):
    """Topic records from (seconds after T0, partition, offset, message dict); messages are made up."""
    rows = [(p, o, T0 + dt.timedelta(seconds=s), 0, "news", None, m) for s, p, o, m in messages]
    df = spark.createDataFrame(
        [r[:6] + (None,) for r in rows], TOPIC_RECORD
    )
    payload = spark.createDataFrame(
        [(r[0], r[1]) + tuple(r[6].get(k) for k in ("title", "description", "url", "publishedAt", "source", "category"))
         for r in rows],
        "partition_no int, offset_no long, title string, description string, url string, publishedAt string, "
        "source string, category string",
    )
    value = payload.select(
        "partition_no", "offset_no",
        encode_message(*[F.col(c) for c in ("title", "description", "url", "publishedAt", "source", "category")]).alias("v"),
    )
    return df.drop("msg_value").join(value, ["partition_no", "offset_no"]).withColumnRenamed("v", "msg_value")


def _msg(url, category, published="2026-03-02T10:00:00Z", title="t"):
    return {"title": title, "description": "d", "url": url, "publishedAt": published, "source": "s", "category": category}


def test_one_batch_keeps_the_first_category_of_a_url(spark):
    topic = _topic(spark, [(1, 0, 0, _msg("u", "sports")), (2, 0, 1, _msg("u", "general"))])
    store = ing.ingest(topic, None).collect()
    assert [(r.category, r.url) for r in store] == [("sports", "u")]


def test_null_urls_count_as_one_url_per_batch(spark):
    topic = _topic(spark, [(1, 0, 0, _msg(None, "sports", title="first")), (2, 0, 1, _msg(None, "sports", title="second"))])
    assert [r.title for r in ing.ingest(topic, None).collect()] == ["first"]


def test_resend_in_a_later_batch_overwrites_with_url_hash_ids(spark):
    topic = _topic(spark, [(1, 0, 0, _msg("u", "sports", title="old")), (700, 0, 1, _msg("u", "sports", title="new"))])
    assert [r.title for r in ing.ingest(topic, None).collect()] == ["new"]
    # Both are the first record of their batch: the same positional id, so the later one overwrites too.
    assert [(r.new_id, r.title) for r in ing.ingest_position_ids(topic, None).collect()] == [("0", "new")]


def test_positional_ids_overwrite_different_articles(spark):
    # Two one-record batches, different urls, same category and time: both get id 0.
    topic = _topic(spark, [(1, 0, 0, _msg("a", "sports", title="A")), (700, 0, 1, _msg("b", "sports", title="B"))])
    assert [(r.new_id, r.title) for r in ing.ingest_position_ids(topic, None).collect()] == [("0", "B")]
    assert sorted(r.title for r in ing.ingest(topic, None).collect()) == ["A", "B"]


def _store(spark, rows):
    return spark.createDataFrame(rows, STORE_ROW)


def test_ids_order_as_text(spark):
    rows = [("sports", T0, "2", "two", None, "u2", None), ("sports", T0, "10", "ten", None, "u10", None)]
    feed = fd.latest_feed(_store(spark, rows), as_of=F.lit(T0)).orderBy("rank").collect()
    assert [r.new_id for r in feed] == ["10", "2"]


def test_latest_and_as_written_feeds_on_25_hours(spark):
    rows = [("sports", T0 + dt.timedelta(hours=h), f"id{h:02d}", f"h{h}", None, f"u{h}", None) for h in range(1, 26)]
    store = _store(spark, rows)
    latest = [r.title for r in fd.latest_feed(store, as_of=F.lit(T0)).orderBy("rank").collect()]
    written = [r.title for r in fd.as_written_feed(store, as_of=F.lit(T0)).orderBy("rank").collect()]
    assert latest == [f"h{h}" for h in range(25, 5, -1)]
    assert written == [f"h{h}" for h in range(20, 0, -1)]


def test_as_written_feed_dedups_after_the_limit(spark):
    rows = [("sports", T0 + dt.timedelta(hours=h), f"id{h:02d}", f"h{h}", None, "same" if h <= 3 else f"u{h}", None)
            for h in range(1, 26)]
    written = fd.as_written_feed(_store(spark, rows), as_of=F.lit(T0)).collect()
    assert len(written) == 18


def test_unknown_category_gives_an_empty_feed_with_schema(spark):
    rows = [("sports", T0, "1", "t", None, "u", None)]
    feed = fd.category_feed(_store(spark, rows), "no-such-category")
    assert feed.count() == 0
    assert feed.columns == ["category", "rank", "publishedat", "new_id", "title", "description", "source", "url", "time_ago"]


def test_source_filter_comes_before_the_limit(spark):
    rows = [("sports", T0 + dt.timedelta(hours=h), f"id{h:02d}", "t", None, f"u{h}", "A" if h % 2 else "B")
            for h in range(1, 60)]
    feed = fd.category_feed(_store(spark, rows), "sports", source="A", as_of=F.lit(T0)).collect()
    assert len(feed) == 20 and {r.source for r in feed} == {"A"}


def test_results_do_not_depend_on_the_session_time_zone(spark, sf0001):
    from feedflow.plans import feed_jobs, ingest_jobs, report_jobs

    def snapshot():
        volume = sorted(tuple(r) for r in report_jobs.publisher_daily_volume(spark, sf0001).collect())
        counts = sorted(
            (r.batch_id, r.records, r.accepted)
            for r in ingest_jobs.ingest_batch_counts(spark, sf0001).collect()
        )
        feed = sorted(
            (r.category, r.rank, r.url, r.time_ago)
            for r in feed_jobs.latest_feed(spark, sf0001).collect()
        )
        return volume, counts, feed

    original = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        in_utc = snapshot()
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        elsewhere = snapshot()
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)
    assert in_utc == elsewhere
