"""The headline API as Spark data sources.

`spark.read.format("headlines")` answers a table of requests;
`spark.readStream.format("headlines")` does the same with poll rounds as
offsets, so a checkpointed query neither skips nor repeats a round after a
restart.

Each row group of the requests table is a task of its own, or several where it
holds more than its share of the `partitions` asked for, so calls run in
parallel across executors. Filters on the request's columns choose the requests
before they are sent. A transport answers one request:

- `http` calls the endpoint given by the `url` option with `apiKey`,
  `category`, `country` and `pageSize`, with a timeout. The key is read
  from the `api_key` option or the environment variable named by
  `api_key_env`, and never enters a row, an error text or a log. With
  `retries`, timeouts, transport errors, 429 and 5xx answers are retried.
- `replay` answers from saved responses (a table shaped like the response
  log), which makes runs repeatable and needs no network.

A task reads its own row group only, and of saved responses those row groups
that can answer its range of request ids. It returns every logged attempt as a
row; choosing the attempt and parsing the body happen in Spark.
"""

from __future__ import annotations

import datetime as dt
import os
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Iterator

from pyspark.sql.datasource import (
    DataSource, DataSourceReader, DataSourceStreamReader, EqualTo, Filter, GreaterThan, GreaterThanOrEqual, In, InputPartition, LessThan,
    LessThanOrEqual,
)
from pyspark.sql.types import StructType

RESPONSE_ROW = (
    "request_id bigint, poll_round bigint, category string, country string, page_size int, "
    "requested_at timestamp, response_id bigint, attempt int, fetched_at timestamp, "
    "http_status int, body string, error string"
)
_REQUEST_COLUMNS = ["request_id", "poll_round", "category", "country", "page_size", "requested_at"]
_RESPONSE_COLUMNS = ["response_id", "attempt", "fetched_at", "http_status", "body", "error"]


#: Filters that are applied to requests before they are sent, as comparisons of Arrow expressions.
_COMPARISONS = {
    EqualTo: lambda field, value: field == value, In: lambda field, values: field.isin(list(values)),
    GreaterThan: lambda field, value: field > value, GreaterThanOrEqual: lambda field, value: field >= value,
    LessThan: lambda field, value: field < value, LessThanOrEqual: lambda field, value: field <= value,
}
_FILTERED = ["request_id", "poll_round", "category", "country", "page_size"]


class _Requests(InputPartition):
    """Rows `start` to `start + count` of one row group, as far as they meet the condition."""

    def __init__(self, group, start: int, count: int, condition):
        self.group, self.start, self.count, self.condition = group, start, count, condition

    def read(self) -> list[dict]:
        rows = self.group.to_table(columns=_REQUEST_COLUMNS).slice(self.start, self.count)
        return (rows if self.condition is None else rows.filter(self.condition)).to_pylist()


def _plan(path: str, tasks: int, condition=None) -> list[_Requests]:
    """The row groups that can hold matching requests, by their statistics; large ones are cut into about `tasks` parts."""
    import pyarrow.dataset as ds

    groups = [g for file in ds.dataset(path, format="parquet").get_fragments() for g in file.split_by_row_group(condition)]
    sizes = [g.row_groups[0].num_rows for g in groups]
    share = max(1, -(-sum(sizes) // tasks))
    return [_Requests(g, at, min(share, n - at), condition) for g, n in zip(groups, sizes) for at in range(0, n, share)]


def _round_bounds(path: str) -> tuple[int, int]:
    """Least and greatest poll round, from Parquet footer statistics (no rows are read)."""
    import pyarrow.dataset as ds

    low, high = None, None
    for fragment in ds.dataset(path, format="parquet").get_fragments():
        meta = fragment.metadata
        column = meta.schema.names.index("poll_round")
        for group in range(meta.num_row_groups):
            stats = meta.row_group(group).column(column).statistics
            low = stats.min if low is None else min(low, stats.min)
            high = stats.max if high is None else max(high, stats.max)
    if low is None:
        raise ValueError(f"no requests in {path}")
    return int(low), int(high)


def _replay(responses_path: str, requests: list[dict]) -> dict[int, list[dict]]:
    """Saved responses by request id; statistics rule out row groups beyond the range of ids."""
    import pyarrow.dataset as ds

    wanted = {r["request_id"] for r in requests}
    if not wanted:
        return {}
    number = ds.field("request_id")
    in_range = (number >= min(wanted)) & (number <= max(wanted))
    answers: dict[int, list[dict]] = {}
    for batch in ds.dataset(responses_path, format="parquet").to_batches(columns=["request_id", *_RESPONSE_COLUMNS], filter=in_range):
        for row in batch.to_pylist():
            if row["request_id"] in wanted:
                answers.setdefault(row["request_id"], []).append(row)
    return answers


def _http(options: dict, request: dict) -> dict:
    """One GET of the headline API; errors carry no url, so the key cannot leak."""
    key = options.get("api_key") or os.environ.get(options.get("api_key_env", "HEADLINE_API_KEY"), "")
    params = urllib.parse.urlencode(
        {"apiKey": key, "category": request["category"], "country": request["country"], "pageSize": request["page_size"]}
    )
    url = f"{options['url']}?{params}"
    timeout = float(options.get("timeout", "10"))
    fetched = dt.datetime.now(dt.timezone.utc)
    try:
        with urllib.request.urlopen(url, timeout=timeout) as reply:
            body = reply.read().decode("utf-8", errors="replace")
            return {"attempt": 1, "fetched_at": fetched, "http_status": reply.status, "body": body, "error": None}
    except urllib.error.HTTPError as exc:
        body = exc.read().decode("utf-8", errors="replace") if exc.fp else None
        return {"attempt": 1, "fetched_at": fetched, "http_status": exc.code, "body": body, "error": f"HTTP {exc.code}"}
    except (urllib.error.URLError, TimeoutError, OSError) as exc:
        reason = getattr(exc, "reason", exc)
        return {"attempt": 1, "fetched_at": fetched, "http_status": None, "body": None,
                "error": f"request failed: {type(reason).__name__}"}


def _answer(options: dict, requests: list[dict]) -> Iterator[tuple]:
    transport = options.get("transport", "http")
    if transport == "replay":
        answers = _replay(options["responses"], requests)
    for request in requests:
        base = tuple(request[c] for c in _REQUEST_COLUMNS)
        if transport == "replay":
            logged = answers.get(request["request_id"], [])
            if not logged:
                yield base + (None,) * len(_RESPONSE_COLUMNS)
            for response in logged:
                yield base + tuple(response[c] for c in _RESPONSE_COLUMNS)
        else:
            # Timeouts, transport errors, 429 and 5xx are retried up to `retries`
            # times; every attempt is a row, numbered from 1.
            retries = int(options.get("retries", "0"))
            for attempt in range(1, retries + 2):
                response = _http(options, request)
                response["attempt"] = attempt
                response_id = request["request_id"] * 100 + attempt
                yield base + (response_id,) + tuple(response[c] for c in _RESPONSE_COLUMNS[1:])
                status = response["http_status"]
                if status is not None and status != 429 and status < 500:
                    break


class HeadlineReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = options
        self.condition = None

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Keep the filters that choose requests; Spark applies the others to the answers."""
        import pyarrow.dataset as ds

        for f in filters:
            compare = _COMPARISONS.get(type(f))
            if compare is None or f.attribute[0] not in _FILTERED:
                yield f
                continue
            chosen = compare(ds.field(f.attribute[0]), f.value)
            self.condition = chosen if self.condition is None else self.condition & chosen

    def partitions(self):
        return _plan(self.options["requests"], int(self.options.get("partitions", "8")), self.condition)

    def read(self, partition: _Requests):
        yield from _answer(self.options, partition.read())


class HeadlineRoundReader(DataSourceStreamReader):
    """Offsets are poll rounds: a micro-batch answers rounds (start, end].

    The latest offset is the greatest round in the requests table, or the
    `until_round` option when set lower, so rounds become available as the
    table grows.
    """

    def __init__(self, options: dict):
        self.options = options

    def initialOffset(self) -> dict:
        first, _ = _round_bounds(self.options["requests"])
        return {"round": first - 1}

    def latestOffset(self) -> dict:
        _, last = _round_bounds(self.options["requests"])
        if "until_round" in self.options:
            last = min(last, int(self.options["until_round"]))
        return {"round": last}

    def partitions(self, start: dict, end: dict):
        first, last = int(start["round"]) + 1, int(end["round"])
        if first > last:
            return []
        import pyarrow.dataset as ds

        rounds = (ds.field("poll_round") >= first) & (ds.field("poll_round") <= last)
        return _plan(self.options["requests"], int(self.options.get("partitions", "4")), rounds)

    def read(self, partition: _Requests):
        yield from _answer(self.options, partition.read())


class HeadlineDataSource(DataSource):
    """The `headlines` format, batch and streaming."""

    @classmethod
    def name(cls) -> str:
        return "headlines"

    def schema(self) -> str:
        return RESPONSE_ROW

    def reader(self, schema: StructType) -> HeadlineReader:
        return HeadlineReader(dict(self.options))

    def streamReader(self, schema: StructType) -> HeadlineRoundReader:
        return HeadlineRoundReader(dict(self.options))


def register(spark) -> None:
    """Make the `headlines` format available to this session.

    The module imports only the standard library, PySpark and Arrow, so it is
    sent to Python workers by value and needs no installation there.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(HeadlineDataSource)
