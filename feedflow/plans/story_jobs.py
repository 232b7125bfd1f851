"""Jobs that relate stories across urls."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedflow.operators import digest as dg
from feedflow.operators import feed as fd
from feedflow.operators import ingest as ing
from feedflow.operators import related as rel
from feedflow.operators import stories as st
from feedflow.plans.ingest_jobs import staged_topic
from feedflow.sources.tables import read_store
from feedflow.workspace import new_run_dir


def _components(spark: SparkSession, accepted_records: DataFrame) -> DataFrame:
    nodes, links = st.story_links(accepted_records)
    run_dir = new_run_dir(spark, "story_link_components")
    nodes.write.parquet(os.path.join(run_dir, "nodes"))
    links.write.parquet(os.path.join(run_dir, "links"))
    return st.link_components(
        spark.read.parquet(os.path.join(run_dir, "nodes")),
        spark.read.parquet(os.path.join(run_dir, "links")),
        os.path.join(run_dir, "labels"),
    )


def story_link_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group urls that carry the same story, linked through shared normalized titles."""
    return _components(spark, ing.accepted(staged_topic(spark, tables_dir, "story_link_components")))


def daily_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newsletter: each day's ten biggest stories over all categories, each listed once."""
    records = ing.accepted(staged_topic(spark, tables_dir, "daily_digest"))
    return dg.daily_digest(records, _components(spark, records))


def near_duplicate_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of stored urls whose latest titles are nearly the same (Jaccard >= 0.8)."""
    return st.near_duplicates(st.latest_titles(read_store(spark, tables_dir)))


def related_stories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read-more lists: the five stored stories most similar to each story of the latest feed."""
    store, run_dir = read_store(spark, tables_dir), new_run_dir(spark, "related_stories")
    texts = rel.latest_texts(store)
    rel.count_words(texts).write.parquet(os.path.join(run_dir, "words"))
    counts = spark.read.parquet(os.path.join(run_dir, "words"))
    rel.weigh_words(counts, texts.count()).write.parquet(os.path.join(run_dir, "vectors"))
    vectors = spark.read.parquet(os.path.join(run_dir, "vectors"))
    found = rel.related_stories(vectors, fd.latest_feed(store))
    titles = texts.select(F.col("url").alias("related_url"), F.col("title").alias("related_title"))
    return found.join(titles, "related_url").select("url", "rank", "related_url", "related_title", "similarity")
