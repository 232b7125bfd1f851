"""Report jobs over the article store and the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedflow.operators import feed as fd
from feedflow.operators import headline_changes as hc
from feedflow.operators import ingest as ing
from feedflow.operators import reports as rp
from feedflow.operators.cards import palette_darken as darken_entries
from feedflow.operators.ranking import with_rank
from feedflow.plans.ingest_jobs import kept_store_rows, run_ingest, staged_topic
from feedflow.sources.tables import read_store, read_table, read_topic
from feedflow.workspace import new_run_dir


def _accepted(spark: SparkSession, tables_dir: str, job: str) -> DataFrame:
    return ing.accepted(staged_topic(spark, tables_dir, job))


def topic_decode_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every topic record decoded, with its 1-based arrival rank `seq` and parsed time."""
    decoded = ing.decode_topic(read_topic(spark, tables_dir))
    ranked = with_rank(decoded, ing.ARRIVAL_ORDER, name="seq")
    return ranked.select(
        "partition_no", "offset_no", "arrived_at", "seq", "parsed",
        "title", "description", "url", "publishedAt", "source", "category", "published_ts",
    )


def store_url_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category and url, the newest stored row and how many copies exist."""
    return rp.store_url_latest(read_store(spark, tables_dir))


def cross_category_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Urls stored under more than one category."""
    return rp.cross_category_urls(read_store(spark, tables_dir))


def publisher_daily_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows and distinct urls per publisher, category and publication day."""
    return rp.publisher_daily_volume(read_store(spark, tables_dir))


def store_partition_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Health of each category partition of the store."""
    return rp.store_partition_stats(read_store(spark, tables_dir))


def category_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The categories that hold at least one stored article."""
    return rp.category_list(read_store(spark, tables_dir))


def category_freshness(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Age of each category's newest stored article at `as_of` (default: the newest stored time)."""
    store = read_store(spark, tables_dir)
    return rp.category_freshness(store, fd.resolve_as_of(store, as_of))


def topic_partition_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offset range, record count, gaps and arrival span of each topic partition."""
    return rp.topic_partition_summary(ing.decode_topic(read_topic(spark, tables_dir)))


def ingest_lag_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact publication-to-arrival delay statistics per category."""
    return rp.ingest_lag_stats(_accepted(spark, tables_dir, "ingest_lag_stats"))


def resend_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of the topic is unchanged resends and cross-batch repeats, per category."""
    return rp.resend_report(_accepted(spark, tables_dir, "resend_report"))


def category_variant_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category values that differ only by case or surrounding white space."""
    return rp.category_variant_audit(
        _accepted(spark, tables_dir, "category_variant_audit").select("category"), read_store(spark, tables_dir)
    )


def palette_darken(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Caller colours validated and normalized, with the darker border shade."""
    return darken_entries(read_table(spark, tables_dir, "palette_entries"))


def approx_distinct_urls_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted records and estimated distinct urls per category and arrival day."""
    return rp.approx_distinct_urls_daily(_accepted(spark, tables_dir, "approx_distinct_urls_daily"))


def ingest_lag_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate delay percentiles per category."""
    return rp.ingest_lag_quantiles_approx(_accepted(spark, tables_dir, "ingest_lag_quantiles_approx"))


def approx_top_publishers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten publishers with the most accepted messages in each category."""
    return rp.top_publishers(_accepted(spark, tables_dir, "approx_top_publishers"))


def position_id_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category, how many stored articles positional ids lose against url-hash ids.

    Both ingests run into empty stores; the kept records are the same for
    both, only the ids differ.
    """
    staged = staged_topic(spark, tables_dir, "position_id_collisions")
    by_hash = run_ingest(
        spark, None, None, new_run_dir(spark, "position_id_collisions_hash"), counts=False, staged=staged
    )
    by_position = run_ingest(
        spark, None, None, new_run_dir(spark, "position_id_collisions_position"), position_ids=True, counts=False,
        staged=staged,
    )
    kept = kept_store_rows(staged).select("category", "url")
    written = kept.groupBy("category").agg(F.count(F.lit(1)).alias("written"))
    hash_rows = by_hash.groupBy("category").agg(F.count(F.lit(1)).alias("stored_url_hash"))
    pos_rows = by_position.groupBy("category").agg(F.count(F.lit(1)).alias("stored_position"))
    kept_urls = kept.select("category", "url").distinct().alias("k")
    held = by_position.select("category", "url").distinct().alias("p")
    lost = (
        kept_urls.join(
            held, (F.col("k.category") == F.col("p.category")) & F.col("k.url").eqNullSafe(F.col("p.url")), "left_anti"
        )
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("lost_urls"))
    )
    return (
        written.join(hash_rows, "category", "left")
        .join(pos_rows, "category", "left")
        .join(lost, "category", "left")
        .select(
            "category", "written",
            F.coalesce("stored_url_hash", F.lit(0)).cast("long").alias("stored_url_hash"),
            F.coalesce("stored_position", F.lit(0)).cast("long").alias("stored_position"),
            F.coalesce("lost_urls", F.lit(0)).cast("long").alias("lost_urls"),
        )
    )


def article_revision_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each article's title and description, and when it appeared and was replaced."""
    return hc.revision_history(_accepted(spark, tables_dir, "article_revision_history"))


def trending_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten words per category and day that rise most in the headlines against the week before."""
    first_day = read_topic(spark, tables_dir).select(F.min(rp.utc_date(F.col("arrived_at")))).scalar()
    return hc.rising_words(_accepted(spark, tables_dir, "trending_words"), first_day)
