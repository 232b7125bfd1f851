"""The headline source with the HTTP transport: failures become rows, and the key never leaks."""

from __future__ import annotations

import os

import pyarrow.dataset as ds
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from feedflow.sources import headlines
from feedflow.sources.tables import table_path


def test_unreachable_api_gives_failed_rows_without_the_key(spark, sf0001):
    headlines.register(spark)
    # A made-up key and an address that cannot be reached, for the test.
    secret = "test-key-0000"
    rows = (
        spark.read.format("headlines")
        .option("requests", table_path(sf0001, "headline_requests"))
        .option("url", "http://127.0.0.1:9/v2/top-headlines")
        .option("api_key", secret)
        .option("timeout", "1")
        .option("partitions", "4")
        .load()
        .collect()
    )
    requests = spark.read.parquet(os.path.join(sf0001, "headline_requests.parquet")).count()
    assert len(rows) == requests
    assert all(r.http_status is None and r.body is None and r.error.startswith("request failed") for r in rows)
    assert not any(secret in str(v) for r in rows for v in r)


def test_retries_are_logged_as_attempts(spark, sf0001):
    from feedflow.operators.responses import answered_source_rows

    headlines.register(spark)
    # An address that cannot be reached, for the test: every attempt fails.
    rows = (
        spark.read.format("headlines")
        .option("requests", table_path(sf0001, "headline_requests"))
        .option("url", "http://127.0.0.1:9/v2/top-headlines")
        .option("timeout", "1")
        .option("retries", "1")
        .option("partitions", "2")
        .load()
    )
    per_request = rows.groupBy("request_id").agg(F.sort_array(F.collect_list("attempt")).alias("attempts"))
    assert {tuple(r.attempts) for r in per_request.collect()} == {(1, 2)}
    status = answered_source_rows(rows)
    assert {(r.status, r.attempts) for r in status.select("status", "attempts").distinct().collect()} == {("failed", 2)}


def test_tasks_read_row_groups_and_filters_choose_requests(spark, sf0001, tmp_path):
    requests = pq.read_table(table_path(sf0001, "headline_requests")).sort_by("request_id")
    responses = pq.read_table(table_path(sf0001, "api_responses")).sort_by("request_id")
    pq.write_table(requests, tmp_path / "requests", row_group_size=5)
    pq.write_table(responses, tmp_path / "responses", row_group_size=5)
    headlines.register(spark)
    source = spark.read.format("headlines").options(
        requests=str(tmp_path / "requests"), transport="replay", responses=str(tmp_path / "responses"), partitions="2"
    )
    groups = -(-len(requests) // 5)
    tasks = source.load().groupBy(F.spark_partition_id()).agg(F.count_distinct("request_id").alias("n")).collect()
    assert len(tasks) == groups and max(r.n for r in tasks) == 5
    chosen = source.load().where("category = 'sports' AND poll_round > 1 AND http_status = 200")
    want = {r["request_id"] for r in requests.to_pylist() if r["category"] == "sports" and r["poll_round"] > 1}
    want &= {r["request_id"] for r in responses.to_pylist() if r["http_status"] == 200}
    assert {r.request_id for r in chosen.collect()} == want
    parts = headlines._plan(str(tmp_path / "requests"), 2, ds.field("request_id") == requests["request_id"][7].as_py())
    assert len(parts) <= 5 and sum(len(p.read()) for p in parts) == 1
