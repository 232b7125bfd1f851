"""Streaming dedup across batches: pass a story on only when its url was not seen in the last 24 hours.

A record is kept when no earlier accepted record with the same url arrived
at most `horizon` seconds before it. The state per url is the arrival time
of its latest record, so a url seen again after a longer gap is kept again.

Records are grouped by buckets of urls in each micro-batch, and
`applyInPandasWithState` hands each group over in Arrow batches; the decision
is sequential within a url, which no built-in operator expresses. Records of a
url that follow each other within the horizon form a chain, of which only the
first can be kept, so a group is folded to its chains batch by batch and a hot
url needs no more memory than a rare one. The state is checkpointed, so a
restart gives the same result. Decisions are exact when the source delivers
each url's records in arrival order across micro-batches, as a single-partition
topic or an arrival-ordered topic folder does.

Times cross into Python as microseconds, since publication dates may lie
outside what pandas can hold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from feedflow.operators import ingest as ing
from feedflow.streaming.buckets import bucket

HORIZON_SECONDS = 86_400

OUTPUT = T.StructType(
    [
        T.StructField("partition_no", T.IntegerType()),
        T.StructField("offset_no", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("url", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("published_ts", T.TimestampType()),
    ]
)
# Of every url in the bucket.
STATE = T.StructType([T.StructField("last_micros", T.MapType(T.StringType(), T.LongType()))])
TIMES = [f.name for f in OUTPUT.fields if isinstance(f.dataType, T.TimestampType)]
IN_MICROS = T.StructType([T.StructField(f.name, T.LongType()) if f.name in TIMES else f for f in OUTPUT.fields])


def chains(records: pd.DataFrame, horizon_micros: int, key: str | None = None) -> pd.DataFrame:
    """The first record of each chain, with `last`, the latest arrival of the chain.

    Records that differ in the column `key` are never in one chain. `records`
    may themselves be first records of chains found before.
    """
    keys = np.zeros(len(records), dtype=int) if key is None else pd.factorize(records[key])[0]
    order = np.lexsort([records["offset_no"], records["partition_no"], records["arrived_at"], keys])
    ordered, keys = records.iloc[order], keys[order]
    reached = ordered["last"].groupby(keys).cummax().to_numpy()
    begins = np.ones(len(records), dtype=bool)
    begins[1:] = (keys[1:] != keys[:-1]) | (ordered["arrived_at"].to_numpy()[1:] - reached[:-1] > horizon_micros)
    return ordered[begins].assign(last=reached[np.append(begins[1:], True)])


def _keep_first_seen(horizon_micros: int):
    def step(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        found = None
        for batch in batches:
            batch = batch.assign(last=batch["arrived_at"])
            found = chains(batch if found is None else pd.concat([found, batch]), horizon_micros, "url")
        seen = state.get[0] if state.exists else {}
        urls = found["url"].tolist()
        # A chain that goes on from an earlier micro-batch has been passed on already.
        passed = [url not in seen or arrived - seen[url] > horizon_micros for url, arrived in zip(urls, found["arrived_at"].tolist())]
        for url, last in zip(urls, found["last"].tolist()):
            seen[url] = max(last, seen.get(url, last))
        state.update((seen,))
        yield found.loc[passed, IN_MICROS.fieldNames()]

    return step


def first_seen(records: DataFrame, horizon_seconds: int = HORIZON_SECONDS) -> DataFrame:
    """Accepted records whose url was not seen within `horizon_seconds` before them (stream or batch)."""
    decoded = ing.accepted(ing.with_batch_and_reason(ing.decode_topic(records)))
    candidates = decoded.where(F.col("url").isNotNull() & (F.col("url") != "")).select(
        *[F.unix_micros(c).alias(c) if c in TIMES else F.col(c) for c in OUTPUT.fieldNames()]
    )
    kept = candidates.withColumn("bucket", bucket("url")).groupBy("bucket").applyInPandasWithState(
        _keep_first_seen(horizon_seconds * 1_000_000),
        outputStructType=IN_MICROS,
        stateStructType=STATE,
        outputMode="append",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )
    return kept.select(*[F.timestamp_micros(c).alias(c) if c in TIMES else F.col(c) for c in OUTPUT.fieldNames()])
