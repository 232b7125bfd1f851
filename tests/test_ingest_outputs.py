"""Rejects, bulk inserts and plans of the ingest jobs."""

from __future__ import annotations

import json
import re
from collections import Counter

from feedflow.functions.decode import parse_published
from feedflow.plans import feed_jobs, ingest_jobs
from feedflow.sources.tables import read_topic
from pyspark.sql import functions as F


def _python_reason(value, published_ok):
    if value is None:
        return "malformed", None
    try:
        message = json.loads(bytes(value).decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return "malformed", None
    if not isinstance(message, dict):
        return "malformed", None
    category = message.get("category")
    if category is not None and not isinstance(category, str):
        category = json.dumps(category, separators=(",", ":"))
    if category is None or category == "":
        return "bad_category", message
    if not published_ok:
        return "bad_timestamp", message
    return None, message


def test_rejects_match_python_rules(spark, tables):
    topic = read_topic(spark, tables)
    rows = topic.select(
        "partition_no", "offset_no", "msg_value",
        parse_published(F.get_json_object(F.col("msg_value").cast("string"), "$.publishedAt")).isNotNull().alias("ok"),
    ).collect()
    expected = {}
    for r in rows:
        reason, _ = _python_reason(r.msg_value, r.ok)
        if reason is not None:
            expected[(r.partition_no, r.offset_no)] = reason
    got = ingest_jobs.ingest_rejects(spark, tables).collect()
    assert {(r.partition_no, r.offset_no): r.reason for r in got} == expected
    assert len(got) == len(expected)
    for r in got:
        assert r.raw_value is None or "�" in r.raw_value or r.raw_value.isprintable() or "\n" in r.raw_value


def test_bulk_insert_keeps_every_accepted_message(spark, tables):
    inserted = ingest_jobs.bulk_article_insert(spark, tables).collect()
    ids = [r.new_id for r in inserted]
    assert len(ids) == len(set(ids))
    assert all(re.fullmatch(r"[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}", i) for i in ids)
    counts = ingest_jobs.ingest_batch_counts(spark, tables).agg(F.sum("accepted")).first()[0]
    assert len(inserted) == counts
    store_cols = Counter((r.category, r.url) for r in inserted)
    assert sum(store_cols.values()) == counts


def test_feed_plan_limits_before_the_category_shuffle(spark, tables):
    plan = feed_jobs.latest_feed(spark, tables)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_single_category_reads_one_partition(spark, tmp_path, tables):
    from feedflow.operators import feed as fd
    from feedflow.operators.store import read_store_table, write_store
    from feedflow.sources.tables import read_store

    path = str(tmp_path / "store")
    write_store(read_store(spark, tables), path)
    feed = fd.category_feed(read_store_table(spark, path), "sports")
    plan = feed._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(category" in plan and "(category#" in plan
    assert feed.count() <= 20
    unknown = fd.category_feed(read_store_table(spark, path), "no such category")
    assert unknown.count() == 0 and "time_ago" in unknown.columns


def test_store_folder_registers_as_a_catalog_table(spark, tmp_path, sf0001):
    from feedflow.operators.store import create_store_table, write_store
    from feedflow.sources.tables import read_store

    path = str(tmp_path / "store")
    write_store(read_store(spark, sf0001), path)
    name = create_store_table(spark, "articles_test", path)
    assert create_store_table(spark, "articles_test", path) == name
    stored = spark.table(name)
    assert stored.count() == read_store(spark, sf0001).dropDuplicates(["category", "publishedat", "new_id"]).count()
    categories = {r.category for r in spark.sql(f"SELECT DISTINCT category FROM {name}").collect()}
    assert categories == {r.category for r in read_store(spark, sf0001).select("category").distinct().collect()}
