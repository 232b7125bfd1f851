"""The producer's transforms: API responses to tagged messages.

A request is answered by its last logged attempt. Its status is `failed`
when there is no answer, the HTTP status is missing or not 2xx, or the body
is not a JSON object; `empty` when `articles` is missing, null or an empty
array; else `ok`, also if `articles` is no array and so gives no messages.
Only `ok` requests give messages, at most `page_size` of them, in array
order, tagged with the category that was requested (never one from the body).
A failed or empty request never stops the others: it is a row, not an error.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedflow.functions.decode import STRICT_JSON, encode_message, is_json_object, json_objects
from feedflow.schemas import API_ARTICLE, MESSAGE_FIELDS

STATUS_OK = "ok"
STATUS_EMPTY = "empty"
STATUS_FAILED = "failed"

# The body is first read with `articles` as raw JSON text, so any JSON object
# parses whatever its `articles` holds; the array and then each of its elements
# are parsed in further steps, so one odd element does not lose the others.
_BODY_SHAPE = T.StructType([T.StructField("articles", T.StringType())])


def last_attempts(responses: DataFrame) -> DataFrame:
    """Per request: the response with the highest attempt number and the number of attempts."""
    payload = F.struct("response_id", "attempt", "fetched_at", "http_status", "body", "error")
    return responses.groupBy("request_id").agg(
        F.max_by(payload, F.col("attempt")).alias("_used"),
        F.count_distinct("attempt").cast("int").alias("attempts"),
    ).select("request_id", "attempts", "_used.*")


def parse_body(body: Column) -> tuple[Column, Column, Column]:
    """Whether a response body is a JSON object, whether it has `articles`, and the articles if these are an array.

    An element that is not an object gives an article without values. As raw
    text, a string that holds JSON looks like the JSON itself; the types in the
    body's variant tell them apart. (A body with repeated keys has no variant.)
    """
    objects = json_objects(body, _BODY_SHAPE)
    is_object = is_json_object(body, objects)
    raw = F.get(objects, F.lit(0)).getField("articles")
    elements = F.from_json(raw, "array<string>", STRICT_JSON)
    variant = F.try_parse_json(body)
    typed = F.try_variant_get(variant, "$.articles", "array<variant>")

    def article(element: Column, place: Column) -> Column:
        is_text = F.schema_of_variant(F.get(typed, place)) == "STRING"
        return F.when(~F.coalesce(is_text, F.lit(False)), F.from_json(element, API_ARTICLE, STRICT_JSON))

    articles = F.when(is_object & (variant.isNull() | typed.isNotNull()), F.transform(elements, article))
    return is_object, is_object & raw.isNotNull(), articles


def answered_requests(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Every request with the response used, its status and its parsed articles.

    Columns: the request columns, attempts, http_status, fetched_at, error,
    status, articles (array or null) and n_articles (messages it yields).
    """
    used = last_attempts(responses)
    joined = requests.join(used, "request_id", "left")
    is_object, has_articles, articles = parse_body(F.col("body"))
    good_http = F.col("http_status").between(200, 299)
    status = (
        F.when(F.col("response_id").isNull() | ~F.coalesce(good_http, F.lit(False)) | ~is_object, F.lit(STATUS_FAILED))
        .when(~has_articles | (F.size(articles) == 0), F.lit(STATUS_EMPTY))
        .otherwise(F.lit(STATUS_OK))
    )
    shaped = joined.withColumn("articles", articles).withColumn("status", status)
    n = F.when(
        (F.col("status") == STATUS_OK) & F.col("articles").isNotNull(), F.least(F.col("page_size"), F.size("articles"))
    ).otherwise(F.lit(0))
    return shaped.withColumn("n_articles", n.cast("int")).withColumn(
        "attempts", F.coalesce(F.col("attempts"), F.lit(0)).cast("int")
    )


_REQUEST_FIELDS = ["request_id", "poll_round", "category", "country", "page_size", "requested_at"]
_RESPONSE_FIELDS = ["request_id", "response_id", "attempt", "fetched_at", "http_status", "body", "error"]


def answered_source_rows(rows: DataFrame) -> DataFrame:
    """`answered_requests` over rows of the headline source (request and response columns together)."""
    requests = rows.select(*_REQUEST_FIELDS).dropDuplicates(["request_id"])
    responses = rows.where(F.col("response_id").isNotNull()).select(*_RESPONSE_FIELDS)
    return answered_requests(requests, responses)


def fetch_status(answered: DataFrame) -> DataFrame:
    """One row per request: its status, attempts, HTTP status and article count."""
    return answered.select(
        "request_id", "category", "country", "status", "attempts", "http_status",
        F.col("n_articles").alias("articles"),
    )


def fetch_summary(status_rows: DataFrame) -> DataFrame:
    """Per (category, country): requests by status and messages produced."""
    return status_rows.groupBy("category", "country").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("status") == STATUS_OK, 1)).alias("ok"),
        F.count(F.when(F.col("status") == STATUS_EMPTY, 1)).alias("empty"),
        F.count(F.when(F.col("status") == STATUS_FAILED, 1)).alias("failed"),
        F.coalesce(F.sum("articles"), F.lit(0)).cast("long").alias("messages"),
    )


def unnest_messages(answered: DataFrame, more_fields: Sequence[str] = ()) -> DataFrame:
    """One message per article of an `ok` request: the first page_size elements, in order.

    `source` is lifted from `source.name` and the category is the requested one.
    Also carries fetched_at for arrival ordering, and those of the article's
    own fields that `more_fields` names.
    """
    ok = answered.where(F.col("status") == STATUS_OK).select(
        "request_id", "category", "page_size", "fetched_at",
        F.posexplode(F.slice(F.col("articles"), 1, F.col("page_size"))).alias("position", "article"),
    )
    return ok.select(
        "request_id",
        F.col("position").cast("int").alias("position"),
        "category",
        F.col("article.title").alias("title"),
        F.col("article.description").alias("description"),
        F.col("article.url").alias("url"),
        F.col("article.publishedAt").alias("publishedAt"),
        F.col("article.source.name").alias("source"),
        "fetched_at",
        *[F.col(f"article.{name}").alias(name) for name in more_fields],
    )


def with_value(messages: DataFrame) -> DataFrame:
    """Add the UTF-8 JSON encoding of the six message fields, nulls written as null."""
    return messages.withColumn("value", encode_message(*[F.col(c) for c in MESSAGE_FIELDS]))
