"""Feed and ingest jobs against independent SQL statements of their rules."""

from __future__ import annotations

from helpers import assert_same_rows

from feedflow.plans import feed_jobs, feed_sql, ingest_jobs, ingest_sql


def test_latest_feed_matches_sql(spark, tables):
    n = assert_same_rows(feed_jobs.latest_feed(spark, tables), feed_sql.LATEST_FEED_SQL, tables)
    assert n > 0


def test_as_written_feed_matches_sql(spark, tables):
    df = feed_jobs.category_feed_as_written(spark, tables)
    assert_same_rows(df, feed_sql.CATEGORY_FEED_AS_WRITTEN_SQL, tables)


def test_publisher_feed_matches_sql(spark, tables):
    assert_same_rows(feed_jobs.publisher_feed(spark, tables), feed_sql.PUBLISHER_FEED_SQL, tables)


def test_single_category_feed_matches_sql(spark, tables):
    df = feed_jobs.single_category_feed(spark, tables, "general")
    assert assert_same_rows(df, feed_sql.SINGLE_CATEGORY_FEED_SQL, tables) == 20


def test_feed_counts_and_difference(spark, tables):
    assert_same_rows(feed_jobs.category_feed_counts(spark, tables), feed_sql.CATEGORY_FEED_COUNTS_SQL, tables)
    assert_same_rows(feed_jobs.feed_q1_difference(spark, tables), feed_sql.FEED_Q1_DIFFERENCE_SQL, tables)


def test_topic_ingest_batch_matches_sql(spark, tables):
    store = ingest_jobs.topic_ingest_batch(spark, tables)
    assert_same_rows(store, ingest_sql.STORE_AFTER_INGEST_SQL, tables)


def test_topic_to_latest_feed_matches_sql(spark, tables):
    df = feed_jobs.topic_to_latest_feed(spark, tables)
    assert_same_rows(df, feed_sql.TOPIC_TO_LATEST_FEED_SQL, tables)


def test_batch_counts_match_sql(spark, tables):
    assert_same_rows(ingest_jobs.ingest_batch_counts(spark, tables), ingest_sql.INGEST_BATCH_COUNTS_SQL, tables)


def test_hourly_replay_matches_brute_force(spark, tables):
    df = feed_jobs.hourly_feed_replay(spark, tables)
    assert assert_same_rows(df, feed_sql.HOURLY_FEED_REPLAY_SQL, tables) > 0


def test_position_id_ingest_matches_sql(spark, tables):
    store = ingest_jobs.topic_ingest_position_ids(spark, tables)
    assert_same_rows(store, ingest_sql.STORE_AFTER_POSITION_INGEST_SQL, tables)


def test_position_id_collisions_match_sql(spark, tables):
    from feedflow.plans import report_jobs

    assert_same_rows(report_jobs.position_id_collisions(spark, tables), ingest_sql.POSITION_ID_COLLISIONS_SQL, tables)


def test_feed_churn_matches_sql(spark, tables):
    df = feed_jobs.feed_churn_hourly(spark, tables)
    assert assert_same_rows(df, feed_sql.FEED_CHURN_HOURLY_SQL, tables) > 0
