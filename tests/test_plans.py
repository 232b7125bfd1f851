"""Physical plans: pruned scans, partial aggregation before shuffles, no Python in the hot paths."""

from __future__ import annotations

from feedflow.operators import ingest as ing
from feedflow.operators import reports as rp
from feedflow.operators.ranking import with_rank
from feedflow.plans import feed_jobs, report_jobs
from feedflow.sources.tables import read_store, read_topic


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_category_list_reads_only_the_category_column(spark, sf0001):
    plan = _plan(report_jobs.category_list(spark, sf0001))
    assert "ReadSchema: struct<category:string>" in plan


def _read_schemas(plan: str) -> list[str]:
    return [line.split("ReadSchema: ")[1] for line in plan.splitlines() if "ReadSchema: " in line]


def test_store_stats_prune_unused_columns(spark, sf0001):
    schemas = _read_schemas(_plan(rp.publisher_daily_volume(read_store(spark, sf0001))))
    assert schemas
    for schema in schemas:
        assert "description" not in schema and "title" not in schema and "new_id" not in schema


def test_dedup_and_upsert_aggregate_before_shuffling(spark, sf0001):
    store = ing.ingest(read_topic(spark, sf0001), read_store(spark, sf0001))
    plan = _plan(store)
    assert plan.count("partial_min_by") >= 1 and plan.count("partial_max_by") >= 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_feed_limits_per_category_before_the_shuffle(spark, sf0001):
    plan = _plan(feed_jobs.latest_feed(spark, sf0001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_global_rank_holds_when_the_range_sample_is_tiny(spark, sf001):
    """Ranks must not depend on which range bounds Spark happens to sample."""
    setting = "spark.sql.execution.rangeExchange.sampleSizePerPartition"
    spark.conf.set(setting, "1")
    try:
        topic = read_topic(spark, sf001)
        ranks = sorted((r.rank, r.arrived_at) for r in with_rank(topic, ing.ARRIVAL_ORDER).select("rank", "arrived_at").collect())
    finally:
        spark.conf.unset(setting)
    assert [r for r, _ in ranks] == list(range(1, len(ranks) + 1))
    assert [t for _, t in ranks] == sorted(t for _, t in ranks)
