"""Shapes of an article as it moves from the headline API to the served feed.

Every shape is declared once here and read with an explicit schema, so that
Parquet partition discovery or JSON inference never guesses a type.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The six fields of one published message, all text on the wire.
MESSAGE_FIELDS = ["title", "description", "url", "publishedAt", "source", "category"]

MESSAGE = T.StructType([T.StructField(name, T.StringType()) for name in MESSAGE_FIELDS])

# One logged record of the message topic, as a stream source delivers it.
TOPIC_RECORD = T.StructType(
    [
        T.StructField("partition_no", T.IntegerType()),
        T.StructField("offset_no", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("ts_type", T.IntegerType()),
        T.StructField("topic_name", T.StringType()),
        T.StructField("msg_key", T.BinaryType()),
        T.StructField("msg_value", T.BinaryType()),
    ]
)

# The article store: partition key `category`, clustering key (publishedat, new_id).
STORE_KEY = ["category", "publishedat", "new_id"]
STORE_COLUMNS = ["category", "publishedat", "new_id", "title", "description", "url", "source"]
STORE_ROW = T.StructType(
    [
        T.StructField("category", T.StringType()),
        T.StructField("publishedat", T.TimestampType()),
        T.StructField("new_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("source", T.StringType()),
    ]
)

# A scheduled API call of the headline poller.
HEADLINE_REQUEST = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("poll_round", T.LongType()),
        T.StructField("category", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("page_size", T.IntegerType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

# One logged answer to a request (a retry is a second attempt).
API_RESPONSE = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("request_id", T.LongType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)

# The fields of the API body that the producer reads.
API_ARTICLE = T.StructType(
    [
        T.StructField("title", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("publishedAt", T.StringType()),
        T.StructField("source", T.StructType([T.StructField("name", T.StringType())])),
        T.StructField("author", T.StringType()),
        T.StructField("urlToImage", T.StringType()),
        T.StructField("content", T.StringType()),
    ]
)
API_BODY = T.StructType([T.StructField("articles", T.ArrayType(API_ARTICLE))])

# Caller-supplied category colours.
PALETTE_ENTRY = T.StructType(
    [
        T.StructField("palette", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("color", T.StringType()),
    ]
)

# Rows of a served feed.
FEED_COLUMNS = [
    "category", "rank", "publishedat", "new_id", "title", "description", "source", "url", "time_ago",
]

TABLE_SCHEMAS = {
    "topic_records": TOPIC_RECORD,
    "news_articles": STORE_ROW,
    "headline_requests": HEADLINE_REQUEST,
    "api_responses": API_RESPONSE,
    "palette_entries": PALETTE_ENTRY,
}
