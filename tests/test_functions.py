"""Column functions on hand-written vectors, including odd and hostile inputs."""

from __future__ import annotations

import datetime as dt
import json
import re

import pytest
from pyspark.sql import functions as F

from feedflow.functions import decode, display, ids
from feedflow.operators import responses
from feedflow.operators.cards import feed_cards, palette_darken
from feedflow.schemas import API_RESPONSE


def _one_column(spark, values, ddl):
    return spark.createDataFrame([(v,) for v in values], f"v {ddl}")


def test_decode_message_vectors(spark):
    values = [
        b"{bad", b'[{"title":"a"}]', b"{}", b"", None,
        b'{"title":5,"source":{"name":"x"},"zz":1}', b'{"publishedat":"x","url":"u"}',
        b'{"titl\xe9": "x", "url": "u"}', b'{"title": "r\\u00e9sum\\u00e9"}', b'{"title": "a"} trailing', b"null",
    ]
    rows = _one_column(spark, values, "binary").select(decode.decode_message(F.col("v")).alias("m")).collect()
    got = [(r.m.parsed, r.m.title, r.m.url, r.m.source, r.m.publishedAt) for r in rows]
    assert got == [
        (False, None, None, None, None),
        (False, None, None, None, None),
        (True, None, None, None, None),
        (False, None, None, None, None),
        (False, None, None, None, None),
        (True, "5", None, '{"name":"x"}', None),
        (True, None, "u", None, None),
        (False, None, None, None, None),
        (True, "résumé", None, None, None),
        (False, None, None, None, None),
        (False, None, None, None, None),
    ]


def test_parse_published_vectors(spark):
    cases = {
        "2024-01-01T10:00:00Z": dt.datetime(2024, 1, 1, 10),
        "2024-01-01T10:00:00+02:00": dt.datetime(2024, 1, 1, 8),
        "2024-01-01T10:00:00-05:30": dt.datetime(2024, 1, 1, 15, 30),
        "2024-01-01T10:00:00.1234567Z": dt.datetime(2024, 1, 1, 10, 0, 0, 123000),
        "2024-01-01T10:00:00": dt.datetime(2024, 1, 1, 10),
        "2024-01-01": dt.datetime(2024, 1, 1),
        "": None,
        "not a date": None,
        "Mon, 01 Jan 2024 10:00:00 GMT": None,
        "2024-02-30": None,
        "2024-01-01 10:00:00": None,
        "2024-01": None,
        None: None,
    }
    df = _one_column(spark, list(cases), "string").select("v", decode.parse_published(F.col("v")).alias("ts"))
    assert {r.v: r.ts for r in df.collect()} == cases


def test_encode_round_trip_keeps_nulls(spark):
    df = spark.createDataFrame([("T", None, "u", "2024-01-01", "S", "sports")], ",".join(
        f"{c} string" for c in ("title", "description", "url", "publishedAt", "source", "category")))
    value = df.select(decode.encode_message(*[F.col(c) for c in df.columns]).alias("v")).first().v
    assert json.loads(bytes(value)) == {
        "title": "T", "description": None, "url": "u", "publishedAt": "2024-01-01", "source": "S", "category": "sports",
    }
    back = spark.createDataFrame([(bytes(value),)], "v binary").select(decode.decode_message(F.col("v")).alias("m"))
    assert back.first().m.asDict() == {"parsed": True, **json.loads(bytes(value))}


@pytest.mark.parametrize(
    "seconds,text",
    [(0, "0h 0m ago"), (59, "0h 0m ago"), (3660, "1h 1m ago"), (180000, "50h 0m ago"),
     (-60, "-1h 59m ago"), (-3600, "-1h 0m ago"), (59.5, "0h 0m ago"), (-0.5, "-1h 59m ago")],
)
def test_time_ago_vectors(spark, seconds, text):
    as_of = dt.datetime(2024, 1, 10, 12, 34, 56)
    published = as_of - dt.timedelta(seconds=seconds)
    df = spark.createDataFrame([(published, as_of)], "p timestamp, a timestamp")
    assert df.select(display.time_ago(F.col("p"), F.col("a"))).first()[0] == text


def test_palette_vectors(spark):
    expected = {
        "health": ("#1abc9c", "#009474"), "sports": ("#e74c3c", "#bf2414"), "politics": ("#3498db", "#0c70b3"),
        "tech": ("#9b59b6", "#73318e"), "entertainment": ("#f39c12", "#cb7400"), "business": ("#2ecc71", "#06a449"),
        "science": ("#e67e22", "#be5600"), "world": ("#34495e", "#0c2136"), "finance": ("#16a085", "#00785d"),
        "education": ("#8e44ad", "#661c85"), "technology": ("#95a5a6", "#6d7d7e"), "general": ("#95a5a6", "#6d7d7e"),
        "Health": ("#1abc9c", "#009474"),
    }
    df = _one_column(spark, list(expected), "string")
    color = display.category_color(F.col("v"))
    got = {r.v: (r.c, r.d) for r in df.select("v", color.alias("c"), display.darken_color(color).alias("d")).collect()}
    assert got == expected


def test_caller_colours_are_validated(spark):
    rows = [("p", "a", c) for c in ["#1ABC9C", "2ECC71", " #e74c3c ", "##abcdef", "#abc", "#12345g", None, "#0a0a0a"]]
    df = palette_darken(spark.createDataFrame(rows, "palette string, category string, color string"))
    got = [(r.normalized, r.dark_color) for r in df.collect()]
    assert got == [
        ("#1abc9c", "#009474"), ("#2ecc71", "#06a449"), ("#e74c3c", "#bf2414"), ("#abcdef", "#83a5c7"),
        (None, None), (None, None), (None, None), ("#0a0a0a", "#000000"),
    ]


def test_url_hash_ids(spark):
    df = _one_column(spark, ["https://a.example/x", "", None], "string").select(ids.url_hash_id(F.col("v")).alias("i"))
    got = [r.i for r in df.collect()]
    assert got[1] == got[2] == "d41d8cd98f00b204e9800998ecf8427e"
    assert re.fullmatch(r"[0-9a-f]{32}", got[0])


def test_cards_escape_text_and_link_only_http(spark):
    # A hostile title and links made up for the test.
    feed = spark.createDataFrame(
        [
            ("sports", 1, "<b>A & B</b>", None, None, "2h 0m ago", "HTTPS://ok.example/a?x=1&y=2"),
            ("general", 2, None, "", "Src's \"Wire\"", "0h 5m ago", "javascript:alert(1)"),
            ("tech", 3, "t", " ", "s", "1h 0m ago", None),
        ],
        "category string, rank bigint, title string, description string, source string, time_ago string, url string",
    )
    cards = {r.rank: r for r in feed_cards(feed).collect()}
    assert cards[1].title_text == "&lt;b&gt;A &amp; B&lt;/b&gt;"
    assert cards[1].description_text == "No description available"
    assert cards[1].source_text == ""
    assert cards[1].link == "HTTPS://ok.example/a?x=1&y=2"
    assert cards[1].color == "#e74c3c" and cards[1].dark_color == "#bf2414" and cards[1].label == "SPORTS"
    assert cards[2].title_text == "" and cards[2].link is None
    assert cards[2].source_text == "Src&#x27;s &quot;Wire&quot;"
    assert cards[3].description_text == " "
    assert cards[3].color == "#9b59b6"
    for card in cards.values():
        assert "<b>" not in card.html and "javascript:" not in card.html
    assert 'href="HTTPS://ok.example/a?x=1&amp;y=2"' in cards[1].html


def test_only_one_strict_json_object_is_a_message(spark):
    # Made-up values around the edge of what counts as one JSON object.
    good = [b'{"title":"a"}\n', b'\t{"title":"a"}\t', b'{}']
    bad = [b'{"title":"a"} {"title":"b"}', b'{"title":"a"}}', b'{"title":"a"}x}', b"{'title':'a'}", b'{"title":NaN}', b'{"title":"a"}]', b'{"title":"a"},{}', b'"{}"', b"[{}]"]
    rows = _one_column(spark, good + bad, "binary").select("v", decode.decode_message(F.col("v")).alias("m")).collect()
    assert {bytes(r.v) for r in rows if r.m.parsed} == set(good)


def test_published_time_with_a_final_newline_is_rejected(spark):
    rows = _one_column(spark, ["2026-03-02\n", "2026-03-02"], "string").select(decode.parse_published(F.col("v")).alias("t")).collect()
    assert sorted(r.t is None for r in rows) == [False, True]


def test_numbers_keep_their_digits(spark):
    # Made-up messages.
    values = {b'{"title":12345678901234567890.5}': "12345678901234567890.5", b'{"url":"x","title": 1.10 }': "1.10", b'{"title":"1.1","zz":1.10}': "1.1",
              b'{"title":1e5}': "1e5", b'{"title":12345678901234567890123}': "12345678901234567890123", b'{"title":-0.50,"x":{"title":2.50}}': "-0.50"}
    rows = _one_column(spark, list(values), "binary").select("v", decode.decode_message(F.col("v")).alias("m")).collect()
    assert {bytes(r.v): r.m.title for r in rows} == values


def test_only_objects_in_an_array_are_articles(spark):
    # Made-up response bodies, with the number of articles, their titles, and whether there is anything to read.
    cases = {
        '{"articles":["x",{"title":"a"}]}\n': ([None, "a"], True),
        '{"articles":["{\\"title\\":\\"b\\"}",{"title":"a"},5,null]}': ([None, "a", None, None], True),
        '{"articles":"[{\\"title\\":\\"a\\"}]"}': (None, True),
        '{"articles":{"a":1}}': (None, True),
        '{"articles":[{"title":"a"}],"x":1,"x":2}': (["a"], True),
        '{"articles":null}': (None, False), "{}": (None, False), '{"articles":[]}': ([], True), "[1]": (None, False),
    }
    is_object, has_articles, articles = responses.parse_body(F.col("v"))
    rows = _one_column(spark, list(cases), "string").select("v", is_object.alias("o"), has_articles.alias("h"), articles.alias("a")).collect()
    assert {r.v: (r.a if r.a is None else [a and a.title for a in r.a], r.h) for r in rows} == cases
    assert [r.v for r in rows if not r.o] == ["[1]"]


def test_articles_that_are_no_array_give_an_ok_answer_without_messages(spark):
    requests = spark.createDataFrame([(i, "c", 5) for i in range(4)], "request_id long, category string, page_size int")
    bodies = ['{"articles":{"a":1}}', '{"articles":"[]"}', '{"articles":[]}', '{"articles":[{"title":"a"}]}']
    answers = spark.createDataFrame([(i, i, 1, None, 200, b, None) for i, b in enumerate(bodies)], API_RESPONSE)
    answered = responses.answered_requests(requests, answers)
    assert [(r.status, r.n_articles) for r in answered.orderBy("request_id").collect()] == [("ok", 0), ("ok", 0), ("empty", 0), ("ok", 1)]
    assert responses.unnest_messages(answered).count() == 1
