"""The daily newsletter: the stories that most publishers carried."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedflow.operators import stories as st
from feedflow.operators.ingest import ARRIVAL_ORDER
from feedflow.operators.reports import utc_date


def daily_digest(accepted_records: DataFrame, components: DataFrame, stories_a_day: int = 10) -> DataFrame:
    """Per UTC day of arrival, the stories with the most publishers, then the most records.

    `components` gives the story of each url. A story is shown as its last
    record of the day had it. Records without a url or a telling title take no
    part; those without a source count, but bring no publisher. Records are
    counted per url before they meet their stories, so a hot url is one row.
    """
    telling = accepted_records.where(st.usable_url(F.col("url")) & st.telling(st.normalize_title(F.col("title"))))
    last = F.max(F.struct(*ARRIVAL_ORDER, "title", "url", "source")).alias("last")
    per_url = telling.groupBy(utc_date(F.col("arrived_at")).alias("day"), "url", "source", "category").agg(F.count(F.lit(1)).alias("records"), last)
    stories = per_url.join(components.select("url", F.col("component").alias("story")), "url").groupBy("day", "story").agg(
        F.count_distinct(F.when(F.col("source") != "", F.col("source"))).alias("publishers"),
        F.sum("records").alias("records"),
        F.array_sort(F.collect_set("category")).alias("categories"),
        F.max("last").alias("last"),
    )
    biggest = Window.partitionBy("day").orderBy(F.desc("publishers"), F.desc("records"), "story")
    ranked = stories.withColumn("rank", F.row_number().over(biggest)).where(F.col("rank") <= stories_a_day)
    return ranked.select(
        "day", F.col("rank").cast("long").alias("rank"), "story", "last.title", "last.url", "last.source", "publishers", "records", "categories"
    )
