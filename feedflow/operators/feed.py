"""Feeds served from the article store.

`latest_feed` is the feed as intended: per category, the newest distinct-url
articles. `as_written_feed` is the viewer's original query, which limits
before it sorts and therefore shows the oldest rows of a category.

Stored order is (publishedat, new_id) ascending, new_id compared as text.
Both feeds rank with `row_number() <= limit`, which Spark turns into a
per-partition group limit before the shuffle, so even a category holding a
third of the store sends only `limit` rows per map task to its reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedflow.functions.display import time_ago

FEED_LIMIT = 20


def newest_published(store: DataFrame) -> Column:
    """The store's greatest publishedat, as a scalar subquery (no collect)."""
    return store.select(F.max("publishedat")).scalar()


def resolve_as_of(store: DataFrame, as_of) -> Column:
    """A feed clock: a literal time, a Column, or by default the newest stored article."""
    if as_of is None:
        return newest_published(store)
    if isinstance(as_of, Column):
        return as_of
    return F.lit(as_of).cast("timestamp")


def first_per_url(store: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """One row per (group, url): the first in stored order; null urls form one group."""
    payload = [c for c in store.columns if c not in (*group_cols, "url")]
    order = F.struct(F.col("publishedat"), F.col("new_id"))
    kept = store.groupBy(*group_cols, "url").agg(F.min_by(F.struct(*payload), order).alias("_row"))
    return kept.select(*group_cols, "url", "_row.*")


def _rank_newest(rows: DataFrame, group_cols: Sequence[str], limit: int) -> DataFrame:
    w = Window.partitionBy(*group_cols).orderBy(F.col("publishedat").desc(), F.col("new_id").asc())
    return rows.withColumn("rank", F.row_number().over(w).cast("long")).where(F.col("rank") <= limit)


def _feed_columns(ranked: DataFrame, group_cols: Sequence[str], as_of: Column) -> DataFrame:
    others = [c for c in ("publishedat", "new_id", "title", "description", "source", "url") if c not in group_cols]
    return ranked.select(
        *group_cols, "rank", *others, time_ago(F.col("publishedat"), as_of).alias("time_ago")
    )


def latest_feed(
    store: DataFrame,
    as_of=None,
    limit: int = FEED_LIMIT,
    group_cols: Sequence[str] = ("category",),
) -> DataFrame:
    """Per group, the `limit` newest distinct-url articles, newest first, with an age.

    Ties on publishedat go to the smaller new_id. Every group gets
    min(limit, its distinct urls) rows; an empty input gives an empty feed
    with the full schema.
    """
    group_cols = list(group_cols)
    clock = resolve_as_of(store, as_of)
    deduped = first_per_url(store, group_cols)
    return _feed_columns(_rank_newest(deduped, group_cols, limit), group_cols, clock)


def as_written_feed(store: DataFrame, as_of=None, limit: int = FEED_LIMIT) -> DataFrame:
    """The viewer's query as originally run: first `limit` stored rows, then url dedup.

    Because the limit runs before the sort, a category shows its oldest rows,
    and dedup after the limit can leave fewer than `limit` of them.
    """
    clock = resolve_as_of(store, as_of)
    stored_order = Window.partitionBy("category").orderBy(F.col("publishedat").asc(), F.col("new_id").asc())
    oldest = store.withColumn("_pos", F.row_number().over(stored_order)).where(F.col("_pos") <= limit).drop("_pos")
    deduped = first_per_url(oldest, ["category"])
    return _feed_columns(_rank_newest(deduped, ["category"], limit), ["category"], clock)


def category_feed(
    store: DataFrame, category: str, source: str | None = None, as_of=None, limit: int = FEED_LIMIT
) -> DataFrame:
    """One category's latest feed, optionally for one publisher.

    The category equality is on the partition column, so a store partitioned
    by category is read for that partition alone. The source filter comes
    before the limit; a null source never matches.
    """
    rows = store.where(F.col("category") == F.lit(category))
    if source is not None:
        rows = rows.where(F.col("source") == F.lit(source))
    clock = resolve_as_of(store, as_of)
    return latest_feed(rows, as_of=clock, limit=limit)


def publisher_feed(store: DataFrame, as_of=None, limit: int = FEED_LIMIT) -> DataFrame:
    """Per (category, source) with a known source, its `limit` newest distinct-url articles."""
    clock = resolve_as_of(store, as_of)
    rows = store.where(F.col("source").isNotNull())
    return latest_feed(rows, as_of=clock, limit=limit, group_cols=["category", "source"])
