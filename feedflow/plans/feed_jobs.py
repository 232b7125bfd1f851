"""Feed jobs over the article store.

The feed clock `as_of` is a parameter; by default it is the newest stored
publication time, so a replayed job gives the same ages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedflow.operators import feed as fd
from feedflow.operators.cards import feed_cards as render_cards
from feedflow.plans.ingest_jobs import run_ingest
from feedflow.sources.tables import read_store, read_topic
from feedflow.workspace import new_run_dir


def latest_feed(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Per category, the 20 newest distinct-url stored articles, newest first."""
    return fd.latest_feed(read_store(spark, tables_dir), as_of=as_of)


def category_feed_as_written(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """The original viewer query: the oldest 20 rows per category, deduplicated, newest first."""
    return fd.as_written_feed(read_store(spark, tables_dir), as_of=as_of)


def single_category_feed(
    spark: SparkSession, tables_dir: str, category: str = "general", source: str | None = None, as_of=None
) -> DataFrame:
    """One category's latest feed, optionally for one publisher, reading only its partition.

    The clock defaults to the category's own newest article.
    """
    store = read_store(spark, tables_dir).where(F.col("category") == category)
    return fd.category_feed(store, category, source=source, as_of=fd.resolve_as_of(store, as_of))


def publisher_feed(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """For every category and known publisher, its 20 newest distinct-url articles."""
    return fd.publisher_feed(read_store(spark, tables_dir), as_of=as_of)


def feed_cards(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Display-ready cards for every row of the latest feed."""
    return render_cards(fd.latest_feed(read_store(spark, tables_dir), as_of=as_of))


def category_feed_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows each category's feed shows, as written and as intended, against its stored rows."""
    store = read_store(spark, tables_dir)
    stored = store.groupBy("category").agg(F.count(F.lit(1)).alias("stored_rows"))
    latest = fd.latest_feed(store, as_of=F.lit(None).cast("timestamp")).groupBy("category").agg(
        F.count(F.lit(1)).alias("latest_rows")
    )
    written = fd.as_written_feed(store, as_of=F.lit(None).cast("timestamp")).groupBy("category").agg(
        F.count(F.lit(1)).alias("as_written_rows")
    )
    return (
        stored.join(latest, "category", "left")
        .join(written, "category", "left")
        .select(
            "category", "stored_rows",
            F.coalesce("latest_rows", F.lit(0)).cast("long").alias("latest_rows"),
            F.coalesce("as_written_rows", F.lit(0)).cast("long").alias("as_written_rows"),
        )
    )


def feed_q1_difference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category, latest-feed urls missing from the as-written feed and each feed's newest time."""
    store = read_store(spark, tables_dir)
    no_clock = F.lit(None).cast("timestamp")
    latest = fd.latest_feed(store, as_of=no_clock).select("category", "url", "publishedat").alias("l")
    written = fd.as_written_feed(store, as_of=no_clock).select("category", "url", "publishedat").alias("w")
    same = (F.col("l.category") == F.col("w.category")) & F.col("l.url").eqNullSafe(F.col("w.url"))
    missing = (
        latest.join(written, same, "left_anti")
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("missing_urls"))
    )
    newest_latest = latest.groupBy("category").agg(F.max("publishedat").alias("newest_latest"))
    newest_written = written.groupBy("category").agg(F.max("publishedat").alias("newest_as_written"))
    categories = store.select("category").distinct()
    return (
        categories.join(missing, "category", "left")
        .join(newest_latest, "category", "left")
        .join(newest_written, "category", "left")
        .select(
            "category",
            F.coalesce("missing_urls", F.lit(0)).cast("long").alias("missing_urls"),
            "newest_latest", "newest_as_written",
        )
    )


def topic_to_latest_feed(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Ingest the whole topic into the store, then serve every category's latest feed."""
    store = run_ingest(
        spark, read_topic(spark, tables_dir), read_store(spark, tables_dir), new_run_dir(spark, "topic_to_latest_feed"),
        counts=False,
    )
    return fd.latest_feed(store, as_of=as_of)


def hourly_feed_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest feed as it stood at every hour boundary of the topic's history.

    The topic is ingested into an empty store with the batch rules; the feed
    at hour h reflects every arrival batch that started before h, with ages
    at h.
    """
    from feedflow.operators import replay as rp
    from feedflow.plans.ingest_jobs import kept_store_rows, staged_topic

    run_dir = new_run_dir(spark, "hourly_feed_replay")
    kept_store_rows(staged_topic(spark, tables_dir, "hourly_feed_replay")).write.parquet(f"{run_dir}/kept")
    kept = spark.read.parquet(f"{run_dir}/kept")
    span = read_topic(spark, tables_dir).agg(
        F.unix_micros(F.min("arrived_at")).alias("lo"), F.unix_micros(F.max("arrived_at")).alias("hi")
    ).first()
    if span.lo is None:
        return rp.feed_rows(spark.createDataFrame([], "h long, category string, rank long, publishedat timestamp, "
                                                     "new_id string, title string, description string, "
                                                     "source string, url string"))
    hour = rp.HOUR_MICROS
    first_h, last_h = (span.lo // hour + 1) * hour, (span.hi // hour + 1) * hour
    rp.display_segments(rp.versions(kept)).write.parquet(f"{run_dir}/segments")
    segments = spark.read.parquet(f"{run_dir}/segments")
    return rp.feed_rows(rp.hourly_feeds(segments, first_h, last_h))


def feed_churn_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category and hour, urls shown in the latest feed and how many entered or left since the hour before.

    Built on the hourly replay; null urls count as one url. The first hour a
    category appears, every url it shows has entered.
    """
    feeds = hourly_feed_replay(spark, tables_dir).select("as_of", "category", "url")
    last_hour = feeds.select(F.max("as_of")).scalar()
    now = feeds.select("as_of", "category", "url", F.lit(1).alias("_now"), F.lit(0).alias("_before"))
    before = feeds.select(
        (F.col("as_of") + F.expr("INTERVAL 1 HOUR")).alias("as_of"), "category", "url",
        F.lit(0).alias("_now"), F.lit(1).alias("_before"),
    ).where(F.col("as_of") <= last_hour)
    per_url = now.unionByName(before).groupBy("as_of", "category", "url").agg(
        F.max("_now").alias("_now"), F.max("_before").alias("_before")
    )
    return per_url.groupBy("as_of", "category").agg(
        F.sum("_now").cast("long").alias("shown"),
        F.count(F.when((F.col("_now") == 1) & (F.col("_before") == 0), 1)).alias("entered"),
        F.count(F.when((F.col("_now") == 0) & (F.col("_before") == 1), 1)).alias("left"),
    )
