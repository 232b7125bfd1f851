"""Alerts for the newsroom: a second publisher carries a story within a day of the first.

Records of one story, told by its normalized title, are read in arrival order. A
record confirms the story when another source carried it at most `horizon`
seconds before. The first confirming record raises an alert; further ones raise
none until the last alert is older than the horizon.

State per story is the time of its last alert, and the time and source of each
record since then that the horizon still covers. It is kept for buckets of
stories and checkpointed, so a restart neither loses nor repeats an alert, and
no record is dropped as late.
Alerts are exact when the source delivers each story's records in arrival order
across micro-batches, as an arrival-ordered topic folder does. A task holds the
records of one bucket and micro-batch at a time.
"""

from __future__ import annotations

from collections import Counter, deque
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from feedflow.operators import ingest as ing
from feedflow.operators.stories import normalize_title, telling
from feedflow.streaming.buckets import bucket

HORIZON_SECONDS = 86_400
ALERT = "partition_no int, offset_no long, arrived long, story string, source string, url string, first_source string, first_seen long"
# By story.
STATE = "times map<string, array<long>>, sources map<string, array<string>>, alerted map<string, long>"


def _raise_alerts(horizon: int):
    def step(key: tuple[int], batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        times, sources, alerted = state.get if state.exists else ({}, {}, {})
        told = {}
        alerts = []
        records = pd.concat(batches).sort_values(["arrived", "partition_no", "offset_no"])
        columns = (records[name].tolist() for name in ("partition_no", "offset_no", "arrived", "story", "source", "url"))
        for partition_no, offset_no, arrived, story, source, url in zip(*columns):
            if story not in told:
                before = sources.get(story, [])
                told[story] = deque(zip(times.get(story, []), before)), Counter(before)
            recent, carried = told[story]
            while recent and recent[0][0] < arrived - horizon:
                carried[recent.popleft()[1]] -= 1
            others = len(recent) - carried[source]
            if others and (story not in alerted or arrived - alerted[story] > horizon):
                seen, first = next(r for r in recent if r[1] != source)
                alerts.append((partition_no, offset_no, arrived, story, source, url, first, seen))
                alerted[story] = arrived
                # The next alert comes more than a horizon later, so nothing up to here can confirm it.
                recent.clear()
                carried.clear()
            else:
                recent.append((arrived, source))
                carried[source] += 1
        for story, (recent, _) in told.items():
            times[story], sources[story] = [t for t, _ in recent], [s for _, s in recent]
        state.update((times, sources, alerted))
        yield pd.DataFrame(alerts, columns=[field.split()[0] for field in ALERT.split(", ")])

    return step


def second_source_alerts(records: DataFrame, horizon_seconds: int = HORIZON_SECONDS) -> DataFrame:
    """One row per alert: the record that raised it, and the first record of another source that it confirms (stream or batch)."""
    accepted = ing.accepted(ing.with_batch_and_reason(ing.decode_topic(records))).where("source != ''")
    # Times cross into Python as microseconds.
    arrived = F.unix_micros("arrived_at").alias("arrived")
    told = accepted.select("partition_no", "offset_no", arrived, normalize_title(F.col("title")).alias("story"), "source", "url")
    alerts = told.where(telling(F.col("story"))).withColumn("bucket", bucket("story")).groupBy("bucket").applyInPandasWithState(
        _raise_alerts(horizon_seconds * 1_000_000), ALERT, STATE, "append", GroupStateTimeout.NoTimeout
    )
    return alerts.select(
        "partition_no", "offset_no", F.timestamp_micros("arrived").alias("arrived_at"), "story", "source", "url",
        "first_source", F.timestamp_micros("first_seen").alias("first_seen"),
    )
