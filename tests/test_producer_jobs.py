"""Producer jobs: response status, published messages and the end-to-end feed."""

from __future__ import annotations

import json
from collections import Counter

from helpers import assert_same_rows
from pyspark.sql import functions as F

from feedflow.operators.details import with_details
from feedflow.operators.polling import poll_yield
from feedflow.plans import producer_jobs, producer_sql


def test_fetch_status_report_matches_sql(spark, tables):
    df = producer_jobs.fetch_status_report(spark, tables)
    assert_same_rows(df, producer_sql.FETCH_STATUS_REPORT_SQL, tables)
    statuses = {r.status for r in df.select("status").distinct().collect()}
    assert statuses <= {"ok", "empty", "failed"}


def test_fetch_category_summary_matches_sql(spark, tables):
    df = producer_jobs.fetch_category_summary(spark, tables)
    assert_same_rows(df, producer_sql.FETCH_CATEGORY_SUMMARY_SQL, tables)


def test_published_messages_round_trip(spark, tables):
    df = producer_jobs.headline_fetch_to_topic(spark, tables)
    assert_same_rows(df.drop("value"), producer_sql.HEADLINE_FETCH_TO_TOPIC_FIELDS_SQL, tables)
    for row in df.collect():
        message = json.loads(bytes(row.value).decode("utf-8"))
        assert set(message) == {"title", "description", "url", "publishedAt", "source", "category"}
        for field in message:
            assert message[field] == row[field]


def test_responses_to_feed_matches_sql(spark, tables):
    df = producer_jobs.responses_to_feed(spark, tables)
    assert assert_same_rows(df, producer_sql.RESPONSES_TO_FEED_SQL, tables) > 0


def test_published_values_match_sql_bytes(spark, tables):
    df = producer_jobs.headline_fetch_to_topic(spark, tables)
    assert_same_rows(df, producer_sql.HEADLINE_FETCH_TO_TOPIC_SQL, tables)


def test_poll_yield_matches_sql(spark, tables):
    df = producer_jobs.poll_yield(spark, tables)
    assert assert_same_rows(df, producer_sql.POLL_YIELD_SQL, tables) > 0
    assert df.agg({"full_pages": "sum"}).first()[0] > 0


def test_article_details_match_sql(spark, tables):
    df = producer_jobs.article_details(spark, tables)
    assert assert_same_rows(df, producer_sql.ARTICLE_DETAILS_SQL, tables) > 0
    assert df.where("author IS NOT NULL").count() > 0


def test_details_come_from_the_last_message_even_if_null(spark):
    messages = [
        (1, 0, "u", 1, "old", "i", "c"), (2, 0, "u", 2, "", None, "[1]"), (2, 1, "", 3, "x", "x", "x"), (3, 0, None, 3, "x", "x", "x"),
    ]
    columns = "request_id long, position int, url string, fetched_at int, author string, urlToImage string, content string"
    store = spark.createDataFrame([("u",), ("u",), ("",), (None,), ("v",)], "url string")
    got = with_details(store, spark.createDataFrame(messages, columns)).collect()
    none = (None, None, None, None)
    assert Counter(map(tuple, got)) == Counter([("u", "", None, "[1]", 2)] * 2 + [("", *none), (None, *none), ("v", *none)])


def test_a_full_page_holds_new_stories_only(spark):
    requests = spark.createDataFrame(
        [(1, "a", 2, "2026-03-01 23:59:59"), (2, "a", 2, "2026-03-02 23:00:00"), (3, "a", 1, "2026-03-02 00:00:00"), (4, "a", 1, "2026-03-02 23:10:00")],
        "request_id long, category string, page_size int, requested_at string",
    ).withColumn("requested_at", F.col("requested_at").cast("timestamp"))
    rows = [(1, 0, "a", "u", 1), (1, 1, "a", "v", 1), (2, 0, "a", "w", 2), (2, 1, "a", "u", 2), (3, 0, "a", None, 3)]
    messages = spark.createDataFrame(rows, "request_id long, position int, category string, url string, fetched_at int")
    got = {tuple(r) for r in poll_yield(requests, messages).collect()}
    assert got == {("a", 23, 3, 4, 3, 1, 1.0), ("a", 0, 1, 1, 0, 0, 0.0)}
