"""The consumer's transforms: topic records to validated, deduplicated store rows.

The stages run in this order: decode, assign arrival batches, reject bad
messages, keep one record per url within each batch, give ids, upsert.

Arrival order is (arrived_at, partition_no, offset_no). Instead of a global
sequence number, which would need one task to number every record, that
triple itself is the ordering key wherever "earliest" or "latest" is asked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedflow.functions.decode import json_document, message_from_document, parse_published, readable_value
from feedflow.functions.ids import url_hash_id
from feedflow.schemas import MESSAGE_FIELDS, STORE_COLUMNS, STORE_KEY

BATCH_SECONDS = 600
ARRIVAL_ORDER = ["arrived_at", "partition_no", "offset_no"]

REJECT_MALFORMED = "malformed"
REJECT_BAD_CATEGORY = "bad_category"
REJECT_BAD_TIMESTAMP = "bad_timestamp"


def floor_div(micros: Column, step_micros: int) -> Column:
    """Exact floor division of a long by a positive constant."""
    return ((micros - F.pmod(micros, F.lit(step_micros))) / step_micros).cast("long")


def arrival_batch(arrived_at: Column, seconds: int = BATCH_SECONDS) -> Column:
    """Arrival batch number: floor(unix seconds / seconds)."""
    return floor_div(F.unix_micros(arrived_at), seconds * 1_000_000)


def batch_start(batch_id: Column, seconds: int = BATCH_SECONDS) -> Column:
    return F.timestamp_micros(batch_id * F.lit(seconds * 1_000_000))


def arrival_order() -> Column:
    """Sortable struct that orders records as they arrived on the topic."""
    return F.struct(*[F.col(c) for c in ARRIVAL_ORDER])


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over the cluster when a scan yields fewer partitions than cores.

    JSON decoding is CPU-bound; a topic held in a few large files would
    otherwise decode in a few tasks. Inputs already split into at least as
    many partitions as the cluster has cores are left as they are, so large
    topics pay no extra shuffle.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        partitions = df.rdd.getNumPartitions()
    except Exception:  # sessions without RDD access keep the scan as it is
        return df
    if partitions >= cores:
        return df
    return df.repartition(cores)


def decode_topic(topic: DataFrame, keep_value: bool = False) -> DataFrame:
    """One row per topic record with the decoded message and its parsed time.

    Columns: partition_no, offset_no, arrived_at, parsed, the six message
    fields, published_ts (and msg_value when keep_value).
    """
    if not topic.isStreaming:
        topic = spread(topic)
    extra = [F.col("msg_value")] if keep_value else []
    # The JSON is parsed once into `_doc`, in a projection of its own; fields
    # are then read from it. Referencing fields of one inline from_json would
    # let the optimizer split it into one pruned parse per field.
    documents = topic.select(
        "partition_no", "offset_no", "arrived_at", "msg_value", json_document(F.col("msg_value")).alias("_doc")
    )
    message = message_from_document(F.col("msg_value"), F.col("_doc"))
    decoded = documents.select(
        "partition_no", "offset_no", "arrived_at", *extra, message.alias("_m")
    ).select(
        "partition_no", "offset_no", "arrived_at", *extra,
        F.col("_m.parsed").alias("parsed"),
        *[F.col(f"_m.{name}").alias(name) for name in MESSAGE_FIELDS],
    )
    return decoded.withColumn("published_ts", parse_published(F.col("publishedAt")))


def reject_reason() -> Column:
    """Why the ingest rejects a decoded record, or null when it is accepted."""
    return (
        F.when(~F.col("parsed"), F.lit(REJECT_MALFORMED))
        .when(F.col("category").isNull() | (F.col("category") == ""), F.lit(REJECT_BAD_CATEGORY))
        .when(F.col("published_ts").isNull(), F.lit(REJECT_BAD_TIMESTAMP))
    )


def with_batch_and_reason(decoded: DataFrame, batch_seconds: int = BATCH_SECONDS) -> DataFrame:
    return decoded.withColumn("batch_id", arrival_batch(F.col("arrived_at"), batch_seconds)).withColumn(
        "reason", reject_reason()
    )


def accepted(decoded: DataFrame) -> DataFrame:
    """Records that pass validation (decoded must carry `reason`)."""
    return decoded.where(F.col("reason").isNull())


def rejects(topic: DataFrame, batch_seconds: int = BATCH_SECONDS) -> DataFrame:
    """Quarantine side output: each rejected record with its reason and raw text.

    A filter on decoded fields is pushed below the decode and parses the JSON
    again; over large topics, stage the decoded topic first (as the ingest
    jobs do) and filter the staged table.
    """
    decoded = with_batch_and_reason(decode_topic(topic, keep_value=True), batch_seconds)
    return decoded.where(F.col("reason").isNotNull()).select(
        "partition_no", "offset_no", "arrived_at", "batch_id", "reason",
        readable_value(F.col("msg_value")).alias("raw_value"),
        "category", "publishedAt",
    )


def dedup_per_batch(records: DataFrame) -> DataFrame:
    """Keep the earliest-arriving record per (batch_id, url); null urls are one url.

    An aggregation rather than a window: partial aggregation collapses a hot
    url on the map side, so no single task receives all of its copies.
    """
    payload = [c for c in records.columns if c not in ("batch_id", "url")]
    kept = records.groupBy("batch_id", "url").agg(
        F.min_by(F.struct(*payload), arrival_order()).alias("_row")
    )
    return kept.select("batch_id", "url", "_row.*").select(*records.columns)


def to_store_rows(kept: DataFrame) -> DataFrame:
    """Map kept records to store rows with url-hash ids, keeping the ordering columns."""
    return kept.select(
        "category",
        F.col("published_ts").alias("publishedat"),
        url_hash_id(F.col("url")).alias("new_id"),
        "title", "description", "url", "source",
        "batch_id", *ARRIVAL_ORDER,
    )


def position_ids(decoded: DataFrame) -> DataFrame:
    """Number every record of a batch 0, 1, 2, ... in arrival order, rejects included.

    This reproduces positional ids, which restart in every batch. The rank is
    computed by a range-partitioned sort, so a large batch spreads over many
    tasks instead of being sorted in one.
    """
    from feedflow.operators.ranking import with_rank

    ranked = with_rank(decoded, ARRIVAL_ORDER, ["batch_id"], name="_position")
    return ranked.withColumn("position_id", (F.col("_position") - 1).cast("string")).drop("_position")


def upsert(base: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Apply store rows on top of a base store; on an equal key the latest write wins.

    `updates` carries the arrival-order columns; base rows rank below every
    update and are copies of each other when their keys are equal. Resolved
    with max_by per key, so the partial aggregate collapses repeats early.
    """
    rest = [c for c in STORE_COLUMNS if c not in STORE_KEY]
    order = F.struct(F.col("_src"), *[F.col(c) for c in ARRIVAL_ORDER])
    ups = updates.select(*STORE_COLUMNS, F.lit(1).alias("_src"), *ARRIVAL_ORDER)
    if base is not None:
        base_rows = base.select(
            *STORE_COLUMNS,
            F.lit(0).alias("_src"),
            F.lit(None).cast("timestamp").alias("arrived_at"),
            F.lit(None).cast("int").alias("partition_no"),
            F.lit(None).cast("long").alias("offset_no"),
        )
        ups = base_rows.unionByName(ups)
    resolved = ups.groupBy(*STORE_KEY).agg(F.max_by(F.struct(*rest), order).alias("_row"))
    return resolved.select(*STORE_KEY, *[F.col(f"_row.{c}").alias(c) for c in rest])


def ingest(topic: DataFrame, base: DataFrame | None, batch_seconds: int = BATCH_SECONDS) -> DataFrame:
    """The whole consumer as one plan: topic records to the resulting store."""
    decoded = with_batch_and_reason(decode_topic(topic), batch_seconds)
    kept = dedup_per_batch(accepted(decoded).drop("reason", "parsed"))
    return upsert(base, to_store_rows(kept))


def ingest_position_ids(
    topic: DataFrame, base: DataFrame | None, batch_seconds: int = BATCH_SECONDS
) -> DataFrame:
    """The consumer with positional ids instead of url hashes."""
    decoded = position_ids(with_batch_and_reason(decode_topic(topic), batch_seconds))
    kept = dedup_per_batch(accepted(decoded).drop("reason", "parsed"))
    rows = kept.select(
        "category", F.col("published_ts").alias("publishedat"), F.col("position_id").alias("new_id"),
        "title", "description", "url", "source", "batch_id", *ARRIVAL_ORDER,
    )
    return upsert(base, rows)
