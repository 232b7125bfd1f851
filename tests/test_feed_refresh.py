"""The served feed table against the latest feed of the same store."""

from __future__ import annotations

import datetime as dt
import os

from feedflow.operators import feed as fd
from feedflow.operators import store_table
from feedflow.plans.store_jobs import new_store
from feedflow.schemas import FEED_COLUMNS
from feedflow.streaming.feed_refresh import FeedRefresher

ROW = "category string, publishedat timestamp, new_id string, title string, description string, url string, source string"


def test_only_changed_categories_are_written_and_ages_follow_the_store(spark, tmp_path):
    day = [dt.datetime(2026, 3, n, tzinfo=dt.timezone.utc) for n in (1, 2, 3)]
    store = new_store(spark, "refresh_test")

    def merge(name, *rows):
        return store_table.merge(spark, store, spark.createDataFrame(rows, ROW), str(tmp_path / name))

    merge("1", ("general", day[0], "1", "t", None, "u", "s"), ("general", day[1], "2", "t", None, "u", "s"), ("sports", day[0], "3", "t", None, "v", "s"))
    refresher = FeedRefresher(spark, "refreshed_feed", str(tmp_path / "feed"), store)
    refresher.refresh()
    general = os.listdir(tmp_path / "feed" / "category=general")
    refresher.refresh(merge("2", ("sports", day[2], "4", "new", None, "w", "s"), ("science", day[0], "5", "new", None, "x", "s")))
    served = sorted(map(tuple, refresher.feed().select(*FEED_COLUMNS).collect()))
    assert served == sorted(map(tuple, fd.latest_feed(store_table.read(spark, store)).select(*FEED_COLUMNS).collect()))
    assert {row[-1] for row in served} == {"48h 0m ago", "0h 0m ago"} and len(served) == 4
    assert os.listdir(tmp_path / "feed" / "category=general") == general
