"""Properties: JSON round trips, idempotent upserts and dedup, results independent of partitioning."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedflow.functions.decode import decode_message, encode_message
from feedflow.operators import feed as fd
from feedflow.operators import ingest as ing
from feedflow.schemas import MESSAGE_FIELDS
from feedflow.sources.tables import read_store, read_topic

_text = st.one_of(st.none(), st.text(max_size=40))
_messages = st.lists(st.tuples(*[_text for _ in MESSAGE_FIELDS]), min_size=1, max_size=60)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=_messages)
def test_encode_then_decode_gives_the_message_back(spark, rows):
    df = spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in MESSAGE_FIELDS))
    back = df.select(*MESSAGE_FIELDS, decode_message(encode_message(*[F.col(c) for c in MESSAGE_FIELDS])).alias("m"))
    for row in back.collect():
        assert row.m.parsed
        for name in MESSAGE_FIELDS:
            assert row.m[name] == row[name]


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_upsert_is_idempotent(spark, sf0001):
    decoded = ing.with_batch_and_reason(ing.decode_topic(read_topic(spark, sf0001)))
    kept = ing.to_store_rows(ing.dedup_per_batch(ing.accepted(decoded).drop("reason", "parsed")))
    once = ing.upsert(read_store(spark, sf0001), kept)
    twice = ing.upsert(once, kept)
    assert _sorted(once) == _sorted(twice)


def test_dedup_is_idempotent(spark, sf0001):
    decoded = ing.with_batch_and_reason(ing.decode_topic(read_topic(spark, sf0001)))
    records = ing.accepted(decoded).drop("reason", "parsed")
    once = ing.dedup_per_batch(records)
    assert _sorted(ing.dedup_per_batch(once)) == _sorted(once)


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(parts=st.integers(min_value=1, max_value=13))
def test_feed_does_not_depend_on_partitioning(spark, sf0001, parts):
    store = read_store(spark, sf0001)
    clock = F.lit(dt.datetime(2026, 4, 1))
    expected = _sorted(fd.latest_feed(store, as_of=clock))
    assert _sorted(fd.latest_feed(store.repartition(parts), as_of=clock)) == expected
    assert _sorted(fd.latest_feed(store.repartition(parts, "url"), as_of=clock)) == expected
