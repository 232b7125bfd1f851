"""Producer jobs: saved API responses to messages on a topic folder, and the whole app end to end."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedflow.functions.decode import json_document, message_from_document
from feedflow.operators import feed as fd
from feedflow.operators import polling
from feedflow.operators import responses as rs
from feedflow.operators.details import DETAILS, with_details
from feedflow.plans.ingest_jobs import run_ingest
from feedflow.schemas import MESSAGE_FIELDS
from feedflow.sources import headlines
from feedflow.sources import topic as tp
from feedflow.sources.tables import read_store, read_table, table_path
from feedflow.workspace import new_run_dir

log = logging.getLogger(__name__)

OUTPUT_COLUMNS = ["request_id", "position", "category", "title", "description", "url", "publishedAt", "source", "value"]


def _answered(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rs.answered_requests(
        read_table(spark, tables_dir, "headline_requests"), read_table(spark, tables_dir, "api_responses")
    )


def fetch_status_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request: ok, empty or failed, attempts, HTTP status and messages it yields."""
    return rs.fetch_status(_answered(spark, tables_dir))


def fetch_category_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category and country: requests by status and messages produced."""
    return rs.fetch_summary(rs.fetch_status(_answered(spark, tables_dir)))


def poll_yield(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many new stories the requests of each category and hour of day bring, and how often a page was too short."""
    path = os.path.join(new_run_dir(spark, "poll_yield"), "messages")
    messages = rs.unnest_messages(_answered(spark, tables_dir))
    messages.select("request_id", "position", "category", "url", "fetched_at").write.parquet(path)
    return polling.poll_yield(read_table(spark, tables_dir, "headline_requests"), spark.read.parquet(path))


def article_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored articles with author, picture and text excerpt from the saved API responses."""
    return with_details(read_store(spark, tables_dir), rs.unnest_messages(_answered(spark, tables_dir), DETAILS.values()))


def report_unhealthy_categories(summary: DataFrame) -> None:
    """Log categories with failed or empty requests.

    The summary has one row per (category, country), a table bounded by the
    request configuration, not by the data. No error text or request url is
    logged, so an API key can never reach the log.
    """
    for row in summary.where((F.col("failed") > 0) | (F.col("empty") > 0)).collect():
        log.warning(
            "category %s/%s: %d failed, %d empty of %d requests",
            row.category, row.country, row.failed, row.empty, row.requests,
        )


def publish_responses(
    spark: SparkSession, requests: DataFrame, responses: DataFrame, topic_path: str, partitions: int = 1
) -> DataFrame:
    """Publish the messages of every ok request to a topic folder; return the status rows."""
    answered = rs.answered_requests(requests, responses)
    messages = rs.with_value(rs.unnest_messages(answered))
    tp.publish(messages, topic_path, partitions=partitions, start_offsets=tp.next_offsets(spark, topic_path))
    return rs.fetch_status(answered)


def published_messages(spark: SparkSession, topic_path: str) -> DataFrame:
    """Messages read back from a topic folder, decoded from their JSON value."""
    records = tp.read_topic_folder(spark, topic_path)
    documents = records.select(
        "request_id", "position", "msg_value", json_document(F.col("msg_value")).alias("_doc")
    )
    message = message_from_document(F.col("msg_value"), F.col("_doc"))
    decoded = documents.select("request_id", "position", "msg_value", message.alias("m"))
    return decoded.select(
        "request_id", "position", "m.category", "m.title", "m.description", "m.url", "m.publishedAt",
        "m.source", F.col("msg_value").alias("value"),
    )


def headline_fetch_to_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The producer as a batch job: saved responses to keyless JSON messages on a topic folder.

    Failed and empty requests are reported in the log and skipped; the
    returned rows are read back from the topic folder and decoded.
    """
    run_dir = new_run_dir(spark, "headline_fetch_to_topic")
    topic_path = os.path.join(run_dir, "topic")
    status = publish_responses(
        spark, read_table(spark, tables_dir, "headline_requests"), read_table(spark, tables_dir, "api_responses"),
        topic_path,
    )
    report_unhealthy_categories(rs.fetch_summary(status))
    return published_messages(spark, topic_path).select(*OUTPUT_COLUMNS)


def responses_to_feed(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """End to end on saved responses: publish, ingest into an empty store, serve the latest feed.

    The topic folder has one partition, so arrival order is exactly
    (fetched_at, request_id, position).
    """
    run_dir = new_run_dir(spark, "responses_to_feed")
    topic_path = os.path.join(run_dir, "topic")
    publish_responses(
        spark, read_table(spark, tables_dir, "headline_requests"), read_table(spark, tables_dir, "api_responses"),
        topic_path,
    )
    store = run_ingest(spark, tp.read_topic_folder(spark, topic_path), None, run_dir)
    return fd.latest_feed(store, as_of=as_of)


def headline_live_fetch(spark: SparkSession, tables_dir: str, source_options: dict | None = None) -> DataFrame:
    """Fetch every request in headline_requests from the headline API in parallel and publish the messages.

    `source_options` configure the `headlines` source (url, api_key_env,
    timeout, partitions, or a replay transport). Answers are landed before
    they are parsed: HTTP calls are not repeatable, so a retried task must
    not change what was already published.
    """
    options = {"requests": table_path(tables_dir, "headline_requests"), "transport": "http", **(source_options or {})}
    headlines.register(spark)
    run_dir = new_run_dir(spark, "headline_live_fetch")
    answers_path = os.path.join(run_dir, "answers")
    spark.read.format("headlines").options(**options).load().write.parquet(answers_path)
    answered = rs.answered_source_rows(spark.read.parquet(answers_path))
    topic_path = os.path.join(run_dir, "topic")
    tp.publish(rs.with_value(rs.unnest_messages(answered)), topic_path)
    report_unhealthy_categories(rs.fetch_summary(rs.fetch_status(answered)))
    return published_messages(spark, topic_path).select(*OUTPUT_COLUMNS)
