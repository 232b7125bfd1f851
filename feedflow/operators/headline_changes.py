"""How headlines change: the versions of an article's text, and the words that rise in a category.

Both take accepted topic records. Repeats collapse in partial aggregates, so
a url or word that is resent all day costs its tasks one row per version or
day before any window runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedflow.operators import ingest as ing
from feedflow.operators.reports import utc_date
from feedflow.operators.stories import usable_url

BASELINE_DAYS = 7


def revision_history(accepted_records: DataFrame) -> DataFrame:
    """One row per url and distinct (title, description), numbered in order of first arrival.

    A later resend of an old text counts for that text's version and makes no new one.
    """
    order = ing.arrival_order()
    texts = accepted_records.where(usable_url(F.col("url"))).groupBy("url", "title", "description").agg(
        F.min(order).alias("_first"), F.max(order).alias("_last"), F.count(F.lit(1)).alias("records")
    )
    in_order = Window.partitionBy("url").orderBy("_first")
    return texts.select(
        "url", F.row_number().over(in_order).cast("long").alias("version"), "title", "description",
        F.col("_first.arrived_at").alias("first_seen"), F.col("_last.arrived_at").alias("last_seen"),
        F.lead("_first.arrived_at").over(in_order).alias("replaced_at"), "records",
    )


def rising_words(accepted_records: DataFrame, first_day: Column, limit: int = 10) -> DataFrame:
    """Per category and arrival day, the words whose number of stories rose most over its mean of the week before.

    `first_day` is the day the history begins: earlier days do not enter a
    mean, and that day itself has no baseline and gives no rows.
    """
    words = F.split(F.lower("title"), r"[^\p{L}\p{Nd}]+")
    held = accepted_records.where(usable_url(F.col("url"))).select(
        "category", "url", utc_date(F.col("arrived_at")).alias("day"), F.explode(F.array_distinct(words)).alias("word")
    )
    daily = held.where("word != ''").groupBy("category", "day", "word").agg(F.count_distinct("url").alias("stories"))
    week = Window.partitionBy("category", "word").orderBy(F.unix_date("day")).rangeBetween(-BASELINE_DAYS, -1)
    compared = daily.withColumn("_before", F.coalesce(F.sum("stories").over(week), F.lit(0))).withColumn(
        "_days", F.least(F.lit(BASELINE_DAYS), F.date_diff("day", first_day))
    )
    # All words of a day share `_days`, so whole numbers rank them exactly.
    gain = F.col("stories") * F.col("_days") - F.col("_before")
    risen = compared.withColumn("_gain", gain).where("_days > 0 AND _gain > 0")
    best = Window.partitionBy("category", "day").orderBy(F.col("_gain").desc(), "word")
    ranked = risen.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= limit)
    baseline = F.col("_before") / F.col("_days")
    return ranked.select(
        "category", "day", "rank", "word", "stories", baseline.alias("baseline"), (F.col("stories") - baseline).alias("rise")
    )
