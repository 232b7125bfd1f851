"""Old articles move to the archive table, and a move that was broken off is finished."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from helpers import assert_same_rows

from feedflow.operators import archive, store_table
from feedflow.operators.feed import latest_feed
from feedflow.plans import store_jobs, store_sql
from feedflow.sources.tables import read_store
from feedflow.workspace import new_run_dir

CUTOFF = "2026-03-16T00:00:00Z"
ROW = "category string, publishedat timestamp, new_id string, title string, description string, url string, source string"


def rows_of(frame):
    return Counter(map(tuple, frame.collect()))


@pytest.fixture
def seeded(spark, tables):
    """A store with the stored articles, and an empty archive."""
    store = store_jobs.new_store(spark, "archive_test")
    store_table.merge(spark, store, read_store(spark, tables), new_run_dir(spark, "archive_test"))
    return store, store_jobs.new_store(spark, "archive_test")


def test_archive_equals_sql_and_keeps_the_feed(spark, tables, seeded):
    store, old = seeded
    feed = rows_of(latest_feed(store_table.read(spark, store)))
    moved = store_jobs.store_archive(spark, tables, CUTOFF, store, old)
    assert assert_same_rows(moved, store_sql.STORE_ARCHIVE_SQL, tables) > 0
    assert rows_of(latest_feed(store_table.read(spark, store))) == feed
    before = rows_of(moved)
    assert rows_of(store_jobs.store_archive(spark, tables, CUTOFF, store, old)) == before


@pytest.mark.parametrize("step", ["merge", "replace_partitions", "clear_partitions"])
def test_a_broken_off_move_is_finished(spark, monkeypatch, step):
    store, old = (store_jobs.new_store(spark, "broken_test") for _ in range(2))
    # Two urls a day, of which the feed shows twenty: two days become empty, the third keeps the row with the smaller id.
    rows = [("it's", dt.datetime(2026, 2, 1 + n // 2, tzinfo=dt.timezone.utc), str(n), None, None, f"u{n}", None) for n in range(25)]
    store_table.merge(spark, store, spark.createDataFrame(rows, ROW), new_run_dir(spark, "broken_test"))
    done = getattr(store_table, step)

    def stop_after(*args):
        done(*args)
        raise RuntimeError("stopped within the move")

    with monkeypatch.context() as broken:
        broken.setattr(store_table, step, stop_after)
        with pytest.raises(RuntimeError):
            archive.archive_old(spark, store, old, CUTOFF, new_run_dir(spark, "broken_test"))
    archive.archive_old(spark, store, old, CUTOFF, new_run_dir(spark, "broken_test"))
    kept, moved = ([r.url for r in store_table.read(spark, t).collect()] for t in (store, old))
    assert set(moved) == {"u0", "u1", "u2", "u3", "u5"} and len(moved) == 5 and len(kept) == len({*kept, *moved}) - 5 == 20
    assert not spark.catalog.tableExists(f"{store}_moving")
    # Nothing is left in the folders of the days that became empty.
    assert len({os.path.dirname(path) for path in spark.table(store).inputFiles()}) == 11
