"""Reports over the store and the topic: health, volume, repeats, delays and variants.

All are aggregations with map-side partial aggregation; none gathers a
group into one task. Categories, urls and sources compare exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedflow.functions.display import time_ago
from feedflow.operators import ingest as ing
from feedflow.operators.ranking import value_at_ranks

_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(ing.floor_div(F.unix_micros(ts), _MICROS_PER_DAY).cast("int"))


def seconds_between(later: Column, earlier: Column) -> Column:
    """later - earlier in seconds, fraction kept."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def store_url_latest(store: DataFrame) -> DataFrame:
    """Per (category, url), the newest stored row and the number of copies."""
    order = F.struct(F.col("publishedat"), F.col("new_id"))
    rest = ["publishedat", "new_id", "title", "description", "source"]
    grouped = store.groupBy("category", "url").agg(
        F.max_by(F.struct(*rest), order).alias("_row"), F.count(F.lit(1)).alias("copies")
    )
    return grouped.select("category", "url", *[F.col(f"_row.{c}").alias(c) for c in rest], "copies")


def cross_category_urls(store: DataFrame) -> DataFrame:
    """Urls stored under two or more categories, with the sorted category list."""
    rows = store.where(F.col("url").isNotNull() & (F.col("url") != ""))
    grouped = rows.groupBy("url").agg(
        F.array_sort(F.collect_set("category")).alias("categories"),
        F.count(F.lit(1)).alias("stored_rows"),
    )
    return grouped.select(
        "url", "categories", F.size("categories").cast("long").alias("n_categories"), "stored_rows"
    ).where(F.col("n_categories") >= 2)


def publisher_daily_volume(store: DataFrame) -> DataFrame:
    """Rows and distinct urls per (source, category, UTC publication day)."""
    return store.groupBy("source", "category", utc_date(F.col("publishedat")).alias("day")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("url").alias("urls")
    )


def store_partition_stats(store: DataFrame) -> DataFrame:
    """Health of each category partition: rows, urls, empty texts and time range."""
    return store.groupBy("category").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("url").alias("distinct_urls"),
        F.count(F.when(F.col("url").isNull(), 1)).alias("null_urls"),
        F.count(F.when(F.coalesce(F.col("title"), F.lit("")) == "", 1)).alias("no_title"),
        F.count(F.when(F.coalesce(F.col("description"), F.lit("")) == "", 1)).alias("no_description"),
        F.min("publishedat").alias("first_published"),
        F.max("publishedat").alias("last_published"),
    )


def category_list(store: DataFrame) -> DataFrame:
    """Categories holding at least one stored article (reads only the category column)."""
    return store.select("category").distinct()


def category_freshness(store: DataFrame, as_of: Column) -> DataFrame:
    """How old each category's newest article is at `as_of`."""
    grouped = store.groupBy("category").agg(
        F.count(F.lit(1)).alias("stored_rows"), F.max("publishedat").alias("newest")
    )
    return grouped.select(
        "category", "stored_rows", "newest",
        seconds_between(as_of, F.col("newest")).alias("age_seconds"),
        time_ago(F.col("newest"), as_of).alias("time_ago"),
    )


def topic_partition_summary(decoded: DataFrame) -> DataFrame:
    """Per topic partition: offset range, records, gaps, arrival span and unparsed records."""
    grouped = decoded.groupBy("partition_no").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("offset_no").alias("first_offset"),
        F.max("offset_no").alias("last_offset"),
        F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("last_arrival"),
        F.count(F.when(~F.col("parsed"), 1)).alias("unparsed"),
    )
    return grouped.select(
        "partition_no", "records", "first_offset", "last_offset",
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("records")).alias("gaps"),
        "first_arrival", "last_arrival", "unparsed",
    )


def with_lag(accepted_records: DataFrame) -> DataFrame:
    """Publication-to-arrival delay in seconds, fraction kept."""
    return accepted_records.withColumn("lag", seconds_between(F.col("arrived_at"), F.col("published_ts")))


def ingest_lag_stats(accepted_records: DataFrame) -> DataFrame:
    """Exact delay statistics per category, median included.

    The median is the lag at rank ceil(n / 2); it is found by a distributed
    rank, not by collecting a category's lags.
    """
    lags = with_lag(accepted_records).select("category", "lag")
    stats = lags.groupBy("category").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("lag") < 0, 1)).alias("early"),
        F.min("lag").alias("min_lag"),
        F.avg("lag").alias("mean_lag"),
        F.max("lag").alias("max_lag"),
    )
    wanted = stats.select(
        "category", F.ceil(F.col("records") / 2).cast("long").alias("rank"), F.lit("median").alias("which")
    )
    median = value_at_ranks(lags, "lag", ["category"], wanted).select("category", F.col("value").alias("median_lag"))
    return stats.join(median, "category", "left").select(
        "category", "records", "early", "min_lag", "median_lag", "mean_lag", "max_lag"
    )


def resend_report(accepted_records: DataFrame) -> DataFrame:
    """Per category: accepted records, unchanged resends, distinct urls, urls seen in several batches.

    Equal message bytes are found by grouping on a SHA-256 digest and the
    length (`value_sha256`, `value_bytes`, as staged) instead of on the
    bytes, so a 50 kB message shuffles a few dozen bytes.
    """
    digest = accepted_records.select(
        "category", "url", "batch_id", F.col("value_sha256").alias("_digest"), F.col("value_bytes").alias("_len")
    )
    copies = digest.groupBy("category", "_digest", "_len").agg(F.count(F.lit(1)).alias("_n")).groupBy("category").agg(
        F.sum("_n").alias("records"), F.sum(F.col("_n") - 1).alias("exact_resends")
    )
    per_url = digest.where(F.col("url").isNotNull()).groupBy("category", "url").agg(
        F.count_distinct("batch_id").alias("_batches")
    ).groupBy("category").agg(
        F.count(F.lit(1)).alias("distinct_urls"),
        F.count(F.when(F.col("_batches") >= 2, 1)).alias("cross_batch_urls"),
    )
    return copies.join(per_url, "category", "left").select(
        "category",
        F.col("records").cast("long").alias("records"),
        F.col("exact_resends").cast("long").alias("exact_resends"),
        F.coalesce("distinct_urls", F.lit(0)).cast("long").alias("distinct_urls"),
        F.coalesce("cross_batch_urls", F.lit(0)).cast("long").alias("cross_batch_urls"),
    )


def fold_category(value: Column) -> Column:
    """Category with surrounding white space removed and Unicode lower case applied."""
    return F.lower(F.regexp_replace(value, r"(?U)^\s+|\s+$", ""))


def category_variant_audit(accepted_categories: DataFrame, store: DataFrame) -> DataFrame:
    """Category values that differ only by case or surrounding white space."""
    topic_side = accepted_categories.groupBy("category").agg(F.count(F.lit(1)).alias("topic_records"))
    store_side = store.groupBy("category").agg(F.count(F.lit(1)).alias("stored_rows"))
    variants = topic_side.join(store_side, "category", "full_outer").select(
        fold_category(F.col("category")).alias("folded"),
        F.col("category").alias("variant"),
        F.coalesce("topic_records", F.lit(0)).cast("long").alias("topic_records"),
        F.coalesce("stored_rows", F.lit(0)).cast("long").alias("stored_rows"),
    )
    # After the aggregation there is one row per distinct category value, a small table.
    per_folded = Window.partitionBy("folded")
    return variants.withColumn("_n", F.count(F.lit(1)).over(per_folded)).where(F.col("_n") >= 2).drop("_n")


def approx_distinct_urls_daily(accepted_records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Records and a HyperLogLog estimate of distinct urls per (category, UTC arrival day)."""
    return accepted_records.groupBy("category", utc_date(F.col("arrived_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("records"),
        F.approx_count_distinct("url", rsd).cast("double").alias("urls_estimate"),
    )


def ingest_lag_quantiles_approx(accepted_records: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th lag percentiles per category (rank error <= n / accuracy)."""
    lags = with_lag(accepted_records)
    grouped = lags.groupBy("category").agg(
        F.count(F.lit(1)).alias("records"),
        F.percentile_approx("lag", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return grouped.select(
        "category", "records",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


def top_publishers(accepted_records: DataFrame, k: int = 10) -> DataFrame:
    """The k publishers with the most accepted messages per category.

    Counts per (category, source) are exact: the partial aggregate keeps one
    counter per publisher per task, which is smaller than a sketch would be,
    and exact counts are within any error bound. Ties go to the smaller name.
    """
    counts = accepted_records.where(F.col("source").isNotNull()).groupBy("category", "source").agg(
        F.count(F.lit(1)).alias("count_estimate")
    )
    w = Window.partitionBy("category").orderBy(F.col("count_estimate").desc(), F.col("source").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("long")).where(F.col("rank") <= k)
    return ranked.select("category", "rank", "source", "count_estimate")
