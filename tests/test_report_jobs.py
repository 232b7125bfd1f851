"""Report jobs against independent SQL statements, and sketches against exact answers."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from helpers import assert_same_rows, duckdb_rows

from feedflow.plans import ingest_sql, report_jobs, report_sql

EXACT = [
    ("topic_decode_audit", ingest_sql.TOPIC_DECODE_AUDIT_SQL),
    ("store_url_latest", report_sql.STORE_URL_LATEST_SQL),
    ("cross_category_urls", report_sql.CROSS_CATEGORY_URLS_SQL),
    ("publisher_daily_volume", report_sql.PUBLISHER_DAILY_VOLUME_SQL),
    ("store_partition_stats", report_sql.STORE_PARTITION_STATS_SQL),
    ("category_list", report_sql.CATEGORY_LIST_SQL),
    ("category_freshness", report_sql.CATEGORY_FRESHNESS_SQL),
    ("topic_partition_summary", report_sql.TOPIC_PARTITION_SUMMARY_SQL),
    ("ingest_lag_stats", report_sql.INGEST_LAG_STATS_SQL),
    ("resend_report", report_sql.RESEND_REPORT_SQL),
    ("category_variant_audit", report_sql.CATEGORY_VARIANT_AUDIT_SQL),
    ("palette_darken", report_sql.PALETTE_DARKEN_SQL),
    ("approx_top_publishers", report_sql.APPROX_TOP_PUBLISHERS_EXACT_SQL),
    ("article_revision_history", report_sql.ARTICLE_REVISION_HISTORY_SQL),
    ("trending_words", report_sql.TRENDING_WORDS_SQL),
]


@pytest.mark.parametrize("name,sql", EXACT, ids=[e[0] for e in EXACT])
def test_report_matches_sql(spark, tables, name, sql):
    assert_same_rows(getattr(report_jobs, name)(spark, tables), sql, tables)


def _accepted_sql(select: str) -> str:
    return f"SELECT {select} FROM ({ingest_sql.DECODED_TOPIC_SQL}) WHERE reason IS NULL"


def test_distinct_url_estimates_within_five_percent(spark, tables):
    got = {(r.category, r.day): r for r in report_jobs.approx_distinct_urls_daily(spark, tables).collect()}
    _, exact = duckdb_rows(
        _accepted_sql("category, CAST(timezone('UTC', arrived_at) AS DATE) AS day, count(*), count(DISTINCT url)")
        + " GROUP BY ALL",
        tables,
    )
    assert len(got) == len(exact)
    for category, day, records, urls in exact:
        row = got[(category, day)]
        assert row.records == records
        assert abs(row.urls_estimate - urls) <= 0.05 * urls


def test_lag_quantiles_within_rank_tolerance(spark, tables):
    got = {r.category: r for r in report_jobs.ingest_lag_quantiles_approx(spark, tables).collect()}
    _, lags = duckdb_rows(
        _accepted_sql("category, (epoch_us(arrived_at) - epoch_us(published_ts)) / 1000000.0"), tables
    )
    by_category = defaultdict(list)
    for category, lag in lags:
        by_category[category].append(lag)
    assert set(got) == set(by_category)
    for category, values in by_category.items():
        values.sort()
        n = len(values)
        row = got[category]
        assert row.records == n
        for q, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(values) if abs(v - estimate) < 1e-6]
            assert positions, (category, q, estimate)
            assert min(abs(p - target) for p in positions) <= 0.01 * n + 1e-9
