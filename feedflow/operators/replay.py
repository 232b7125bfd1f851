"""What the latest feed showed at every hour of the topic's history.

The store at hour boundary h holds every arrival batch whose window starts
before h. A stored row version is therefore visible from the first hour
boundary after its batch starts until the next version of its key becomes
visible. Keys never leave the store, so per (category, url) the row a feed
shows (the first in stored order) only changes when an older key of that
url becomes visible, or when that key gets a new version.

1. Versions: kept rows collapsed per (key, visible-from hour), with the
   hour the next version of the key replaces them.
2. Display segments: per (category, url), the smallest visible key over
   time, split by that key's versions. A segment shows one fixed row over
   [from, to). Ids are hashes of the url, so a key keeps its url and the
   smallest key is a running minimum; only null and empty urls share an id
   and can take a key from each other, and such passing versions count for
   each hour they last. Both are collapsed to one row per hour before any
   window runs.
3. Blocks: hours form a binary tree, and a segment's hours are cut into the
   few largest blocks of that tree that cover them. Each block keeps its
   `limit` newest rows; no other row of it can be in a feed of its hours.
4. Feeds: each hour ranks the rows of the blocks that hold it. Their number
   depends on the length of the history, not on the number of articles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedflow.functions.display import time_ago
from feedflow.operators import ingest as ing

HOUR_MICROS = 3_600_000_000
_PAYLOAD = ["title", "description", "source"]


def _hour_after(micros: Column) -> Column:
    """The first hour boundary strictly after a time, in microseconds."""
    return ing.floor_div(micros, HOUR_MICROS) * HOUR_MICROS + HOUR_MICROS


def versions(kept_rows: DataFrame, batch_seconds: int = ing.BATCH_SECONDS) -> DataFrame:
    """Row versions with the hours they are visible: [from_h, to_h), micros; to_h null = open.

    `passing` marks versions whose key is later taken over by another url.
    """
    start = F.col("batch_id") * F.lit(batch_seconds * 1_000_000)
    order = F.struct("batch_id", *ing.ARRIVAL_ORDER)
    per_hour = kept_rows.withColumn("from_h", _hour_after(start)).groupBy(
        "category", "publishedat", "new_id", "from_h"
    ).agg(F.max_by(F.struct("url", *_PAYLOAD), order).alias("_v"))
    key = Window.partitionBy("category", "publishedat", "new_id")
    onward = key.orderBy("from_h")
    followed = per_hour.withColumn("to_h", F.lead("from_h").over(onward)).withColumn(
        "_taken", F.col("to_h").isNotNull() & ~F.col("_v.url").eqNullSafe(F.lead("_v.url").over(onward))
    )
    from_here = onward.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return followed.select(
        "category", "publishedat", "new_id", "from_h", "to_h", F.max("_taken").over(from_here).alias("passing"),
        "_v.url", *[F.col(f"_v.{c}").alias(c) for c in _PAYLOAD],
    )


def display_segments(vers: DataFrame) -> DataFrame:
    """Per (category, url): the row the feed shows, as segments [from_h, to_h)."""
    row_key = F.struct("publishedat", "new_id")
    nothing = F.lit(None)
    lasting = vers.where(~F.col("passing")).groupBy("category", "url", F.col("from_h").alias("h")).agg(
        F.min(row_key).alias("_lasting")
    )
    spans = vers.where("passing").groupBy("category", "url", "from_h", "to_h").agg(F.min(row_key).alias("_key"))
    # The hour after a span ends has no key of it: there the url may show another row.
    passing = spans.withColumn("h", F.explode(F.sequence("from_h", "to_h", F.lit(HOUR_MICROS)))).groupBy(
        "category", "url", "h"
    ).agg(F.min(F.when(F.col("h") < F.col("to_h"), F.col("_key"))).alias("_passing"))
    hourly = lasting.withColumn("_passing", nothing).unionByName(passing.withColumn("_lasting", nothing)).groupBy(
        "category", "url", "h"
    ).agg(F.min("_lasting").alias("_lasting"), F.min("_passing").alias("_passing"))
    in_time = Window.partitionBy("category", "url").orderBy("h")
    so_far = in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    smallest = hourly.withColumn("_rep", F.least(F.min("_lasting").over(so_far), F.col("_passing")))
    changes = smallest.withColumn("_prev", F.lag("_rep").over(in_time)).where(~F.col("_rep").eqNullSafe(F.col("_prev")))
    reps = changes.select(
        "category", "url",
        F.col("_rep.publishedat").alias("publishedat"), F.col("_rep.new_id").alias("new_id"),
        F.col("h").alias("rep_from"),
        F.lead("h").over(in_time).alias("rep_to"),
    )
    v = vers.alias("v")
    r = reps.alias("r")
    joined = r.join(
        v,
        (F.col("r.category") == F.col("v.category"))
        & (F.col("r.publishedat") == F.col("v.publishedat"))
        & (F.col("r.new_id") == F.col("v.new_id"))
        & F.col("r.url").eqNullSafe(F.col("v.url")),
    )
    seg_from = F.greatest(F.col("r.rep_from"), F.col("v.from_h"))
    seg_to = F.least(F.col("r.rep_to"), F.col("v.to_h"))  # least ignores nulls: null means open
    segments = joined.select(
        F.col("r.category").alias("category"), F.col("r.url").alias("url"),
        F.col("r.publishedat").alias("publishedat"), F.col("r.new_id").alias("new_id"),
        *[F.col(f"v.{c}").alias(c) for c in _PAYLOAD],
        seg_from.alias("from_h"), seg_to.alias("to_h"),
    )
    return segments.where(F.col("to_h").isNull() | (F.col("from_h") < F.col("to_h")))


def _newest(rows: DataFrame, group_cols: list[str], limit: int) -> DataFrame:
    w = Window.partitionBy(*group_cols).orderBy(F.col("publishedat").desc(), F.col("new_id").asc())
    return rows.withColumn("rank", F.row_number().over(w).cast("long")).where(F.col("rank") <= limit)


def _covering_blocks(start: Column, stop: Column, hours: int) -> Column:
    """The largest blocks (level, block) that together hold the hours [start, stop); a block has 2**level hours."""
    pieces = []
    for level in range(hours.bit_length()):
        low = F.shiftright(start + F.lit((1 << level) - 1), level)
        high = F.shiftright(stop, level)
        # An odd block at either end is not half of a larger block inside the range.
        for odd, block in ((low, low), (high, high - 1)):
            piece = F.struct(F.lit(level).alias("level"), block.cast("int").alias("block"))
            pieces.append(F.when((low < high) & (odd % 2 == 1), piece))
    return F.array_compact(F.array(*pieces))


def hourly_feeds(segments: DataFrame, first_h: int, last_h: int, limit: int = 20) -> DataFrame:
    """Latest feed per (hour boundary h, category) for h in [first_h, last_h] (micros)."""
    hours = (last_h - first_h) // HOUR_MICROS + 1

    def hour_number(micros: Column) -> Column:
        return F.greatest(F.lit(0), F.least(F.lit(hours), ing.floor_div(micros - F.lit(first_h), HOUR_MICROS))).cast("int")

    stop = F.when(F.col("to_h").isNull(), F.lit(hours)).otherwise(hour_number(F.col("to_h")))
    blocks = segments.withColumn("_b", F.explode(_covering_blocks(hour_number(F.col("from_h")), stop, hours)))
    blocks = blocks.select("category", "_b.level", "_b.block", "publishedat", "new_id", "title", "description", "source", "url")
    newest = _newest(blocks, ["category", "level", "block"], limit).drop("rank")
    size = F.expr("shiftleft(1, level)")
    first = size * F.col("block")
    last = F.least(first + size, F.lit(hours)) - 1
    by_hour = newest.withColumn("_hour", F.explode(F.sequence(first, last))).drop("level", "block")
    by_hour = by_hour.withColumn("h", F.lit(first_h) + F.col("_hour") * F.lit(HOUR_MICROS)).drop("_hour")
    return _newest(by_hour, ["category", "h"], limit)


def feed_rows(hourly: DataFrame) -> DataFrame:
    """Feed columns for each hour, the hour being the feed clock."""
    as_of = F.timestamp_micros(F.col("h"))
    return hourly.select(
        as_of.alias("as_of"), "category", "rank", "publishedat", "new_id", "title", "description", "source", "url",
        time_ago(F.col("publishedat"), as_of).alias("time_ago"),
    )
