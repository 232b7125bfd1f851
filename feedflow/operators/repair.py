"""Repair messages that the ingest has rejected.

Two mistakes of publishers are read as they were meant: the key `publishedat`
where `publishedAt` is absent, and dates in the form of mail headers. What a
message still lacks is taken from the first accepted message of its url.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedflow.functions.decode import json_document, json_objects, message_from_document, parse_mail_date, parse_published
from feedflow.functions.ids import url_hash_id
from feedflow.operators.ingest import arrival_order

RECOVERED, DEAD = "recovered", "dead"
BORROWED = ["title", "description", "source", "category", "published_ts"]
_LOWER_KEY = T.StructType([T.StructField("publishedat", T.StringType())])


def read_again(rejects: DataFrame) -> DataFrame:
    """Each reject with the fields of its raw text; all are null unless it is one JSON object."""
    raw = F.col("raw_value")
    parsed = rejects.select(
        "partition_no", "offset_no", "raw_value", json_document(raw).alias("document"),
        F.when(~F.array_contains(F.json_object_keys(raw), "publishedAt"), F.get(json_objects(raw, _LOWER_KEY), F.lit(0))["publishedat"]).alias("lower_key"),
    )
    fields = parsed.select("partition_no", "offset_no", "lower_key", message_from_document(raw, F.col("document")).alias("m"))
    time = F.when(F.col("m.parsed"), F.coalesce("m.publishedAt", "lower_key"))
    return fields.select(
        "partition_no", "offset_no", F.col("m.parsed").alias("parsed"), "m.title", "m.description", "m.url", "m.source", "m.category",
        F.coalesce(parse_published(time), parse_mail_date(time)).alias("published_ts"),
    )


def first_accepted(accepted: DataFrame, urls: DataFrame) -> DataFrame:
    """The fields of the first accepted record of each of the given urls."""
    wanted = accepted.join(urls.distinct(), "url", "left_semi")
    return wanted.groupBy("url").agg(F.min_by(F.struct(*BORROWED), arrival_order()).alias("first"))


def repair(rejects: DataFrame, accepted: DataFrame) -> DataFrame:
    """One row per reject: its status, and the store row that it gives or what is known of it."""
    fields = read_again(rejects)
    first = first_accepted(accepted, fields.where("url != ''").select("url"))
    filled = {name: F.coalesce(name, f"first.{name}") for name in BORROWED}
    filled["category"] = F.coalesce(F.nullif("category", F.lit("")), "first.category", "category")
    repaired = fields.join(first, "url", "left").withColumns(filled)
    complete = F.coalesce(F.col("parsed") & (F.col("category") != "") & F.col("published_ts").isNotNull(), F.lit(False))
    return repaired.select(
        "partition_no", "offset_no", F.when(complete, RECOVERED).otherwise(DEAD).alias("status"), "category", "published_ts",
        F.when(complete, url_hash_id(F.col("url"))).alias("new_id"), "title", "description", "url", "source",
    )
