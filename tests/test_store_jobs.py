"""The store as one table that every writer updates in place."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from helpers import assert_same_rows
from pyspark.sql import functions as F

from feedflow.functions.decode import parse_mail_date
from feedflow.operators import store_table
from feedflow.operators.repair import repair
from feedflow.plans import store_jobs, store_sql
from feedflow.schemas import STORE_COLUMNS
from feedflow.sources.tables import read_store

DAY = dt.datetime(2026, 3, 1, 12, tzinfo=dt.timezone.utc)
ROW = "category string, publishedat timestamp, new_id string, title string, description string, url string, source string"
PLACED = ROW + ", arrived_at timestamp, partition_no int, offset_no long"


def files_of(table_dir):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(table_dir) for f in names if f.endswith(".parquet")}


def article(category, day, title, place=None):
    base = (category, DAY + dt.timedelta(days=day), "id", title, None, "u", None)
    return base if place is None else (*base, DAY + dt.timedelta(days=place), 0, place)


def test_a_merge_rewrites_only_the_partitions_it_changes(spark, tmp_path):
    table = store_table.create(spark, "merged", str(tmp_path / "store"))
    assert store_table.create(spark, "merged", str(tmp_path / "store")) == table
    first = [article(c, d, "old") for c in ("a", "b") for d in (0, 1)]
    store_table.merge(spark, table, spark.createDataFrame(first, ROW), str(tmp_path / "1"))
    before = files_of(tmp_path / "store")
    changed = store_table.merge(spark, table, spark.createDataFrame([article("a", 1, "new", 5)], PLACED), str(tmp_path / "2"))
    after = files_of(tmp_path / "store")
    assert changed.count() == 1
    assert {os.path.dirname(f) for f in set(before.items()) ^ set(after.items()) for f in [f[0]]} == {str(tmp_path / "store/category=a/day=2026-03-02")}
    titles = Counter(r.title for r in store_table.read(spark, table).collect())
    assert titles == {"old": 3, "new": 1}
    # Rows that are older on the topic, or from elsewhere, change nothing, nor do repeats or no rows at all.
    for n, rows in enumerate(([article("a", 1, "late", 4)], [article("a", 1, "new", 5)], [])):
        store_table.merge(spark, table, spark.createDataFrame(rows, PLACED), str(tmp_path / f"3{n}"))
    store_table.merge(spark, table, spark.createDataFrame([article("a", 1, "elsewhere")], ROW), str(tmp_path / "4"))
    assert files_of(tmp_path / "store") == after


def test_migration_equals_sql_and_can_be_repeated(spark, tables, tmp_path):
    table = store_jobs.new_store(spark, "migration_test")
    assert_same_rows(store_jobs.store_id_migration(spark, tables, table), store_sql.STORE_ID_MIGRATION_SQL, tables)
    path = spark.sql(f"DESCRIBE FORMATTED {table}").where("col_name = 'Location'").first().data_type.removeprefix("file:")
    files = files_of(path)
    report = store_jobs.migrate_ids(spark, read_store(spark, tables), table, str(tmp_path / "again")).collect()
    store_jobs.migrate_ids(spark, store_table.read(spark, table), table, str(tmp_path / "own"))
    assert files and files_of(path) == files
    assert sum(r.rows_before for r in report) == read_store(spark, tables).count()
    assert sum(r.rows_after for r in report) == store_table.read(spark, table).count()


def test_repaired_rejects_equal_sql_and_enter_the_store(spark, tables):
    table = store_jobs.new_store(spark, "repair_test")
    store_table.merge(spark, table, read_store(spark, tables), store_jobs.new_run_dir(spark, "repair_test"))
    before = Counter(map(tuple, store_table.read(spark, table).collect()))
    repaired = store_jobs.rejects_reprocess(spark, tables, table)
    assert assert_same_rows(repaired, store_sql.REJECTS_REPROCESS_SQL, tables) > 0
    after = Counter(map(tuple, store_table.read(spark, table).collect()))
    assert not before - after
    keys = {(r.category, r.published_ts, r.new_id) for r in repaired.where("status = 'recovered'").collect()}
    assert keys <= {row[:3] for row in after} and {row[:3] for row in after - before} <= keys


def test_trace_equals_sql(spark, tables):
    assert assert_same_rows(store_jobs.delivery_trace(spark, tables), store_sql.DELIVERY_TRACE_SQL, tables) > 0


def test_rejects_are_read_as_they_were_meant(spark):
    # Messages made up for the test.
    raw = [
        '{"url": "u", "category": "", "publishedat": "2026-03-01"}',
        '{"url": "u", "category": "x", "publishedAt": null, "publishedat": "2026-03-01"}',
        '{"url": "v", "category": "x", "publishedAt": "Sun, 1 Mar 2026 12:00:00 +0200"}',
        '{"url": "v", "category": "", "publishedAt": "2026-03-01"}', "[1]", None, "{} {}", '{"url": "�", "category": "x", "publishedAt": "2026-03-01"}',
    ]
    rejects = spark.createDataFrame([(0, i, r) for i, r in enumerate(raw)], "partition_no int, offset_no long, raw_value string")
    accepted = spark.createDataFrame(
        [("u", "late", None, "s", "c2", DAY, DAY + dt.timedelta(1), 0, 9), ("u", "t", None, "s", "c", DAY, DAY, 0, 8)],
        "url string, title string, description string, source string, category string, published_ts timestamp, arrived_at timestamp, partition_no int, offset_no long",
    )
    rows = repair(rejects, accepted).orderBy("offset_no").select("status", "category", F.date_format("published_ts", "dd HH").alias("t"), "title").collect()
    assert [tuple(r) for r in rows] == [
        ("recovered", "c", "01 00", "t"), ("recovered", "x", "01 12", "t"), ("recovered", "x", "01 10", None), ("dead", "", "01 00", None),
        ("dead", None, None, None), ("dead", None, None, None), ("dead", None, None, None), ("recovered", "x", "01 00", None),
    ]


@pytest.mark.parametrize("text, time", [
    ("Tue, 03 Mar 2026 09:05:00 GMT", "2026-03-03 09:05:00"), ("Mon, 3 Dec 2026 09:05:00 -0130", "2026-12-03 10:35:00"),
    ("Tue, 31 Feb 2026 09:05:00 GMT", None), ("Tue, 03 Mar 2026 09:05:00 EST", None), ("03 Mar 2026 09:05:00 GMT", None), (None, None),
])
def test_mail_dates(spark, text, time):
    row = spark.range(1).select(parse_mail_date(F.lit(text).cast("string")).cast("string").alias("t")).first()
    assert row.t == time


def test_store_columns_are_kept(spark, sf0001):
    assert store_jobs.store_id_migration(spark, sf0001).columns == STORE_COLUMNS
