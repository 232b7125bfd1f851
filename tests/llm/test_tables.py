"""Archives, url rules, vector search and source mixing."""

from __future__ import annotations

import hashlib
import math
from collections import Counter

import numpy as np
from helpers import assert_same_rows
from pyspark.sql import functions as F

from feedflow.llm import jobs, mixing, url_rules, vector_search, warc
from feedflow.llm.url_sql import URL_VERDICTS_SQL


def test_archives_give_back_every_page(spark, tmp_path):
    html = "<p>" + "é" * 100 + "</p>"
    pages = [(3, "http://a/\r\nx: y", html), (1, None, html), (2, "http://b", "short"), (4, "c", "short"), (5, "d", None), (2**60 + 1, "e", html)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    for name in ("one", "two"):
        manifest = warc.write_archives(df.repartition(3), str(tmp_path / name), shard_bytes=300, roll_bytes=200)
    assert manifest.count() > 1
    files = {n: {p.name: p.read_bytes() for p in (tmp_path / n / "data").glob("*.gz")} for n in ("one", "two")}
    assert files["one"] == files["two"]
    rows = {r.page_id: r for r in warc.read_archives(spark, str(tmp_path / "one")).collect()}
    for page_id, _, text in pages:
        payload = (text or "").encode()
        row = rows[page_id]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        revisit = text == html and page_id != 1
        assert (row.record_type, row.refers_to) == (("revisit", 1) if revisit else ("response", None))
        assert revisit or bytes(row.payload) == payload
    warc.write_archives(df.limit(0), str(tmp_path / "none"))
    assert warc.read_archives(spark, str(tmp_path / "none")).count() == 0


def test_a_shard_of_usual_size_is_cut_into_several_files(spark, tmp_path):
    rng = np.random.default_rng(5)
    pages = [(i, "u", rng.bytes(100_000).hex()) for i in range(100)]
    manifest = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "w")).collect()
    assert {r.shard for r in manifest} == {0} and len(manifest) > 1 and sum(r.records for r in manifest) == 100


def test_archives_are_read_by_several_tasks_and_keep_urls(spark, tmp_path):
    urls = ["http://a/%20b?x=%C3%A9#ü", "http://b/c d", "http://c/\x01"]
    pages = spark.createDataFrame([(i, urls[i % 3], f"{i}" * 200) for i in range(60)], "page_id long, url string, html string")
    assert warc.write_archives(pages, str(tmp_path / "w"), shard_bytes=3000).count() > 3
    read = warc.read_archives(spark, str(tmp_path / "w"))
    tasks = read.select(F.spark_partition_id().alias("task"), "page_id", "url").collect()
    assert len({r.task for r in tasks}) > 3
    assert {r.page_id: r.url for r in tasks} == {i: urls[i % 3].replace("\x01", "%01") for i in range(60)}


def test_url_verdicts_match_sql(spark, tables):
    assert assert_same_rows(jobs.url_verdicts(spark, tables), URL_VERDICTS_SQL, tables) > 0


def test_url_rules_nest(spark):
    rules = [("com", "", "block"), ("a.com", "", "allow"), ("b.a.com", "/x", "block"), ("a.com", "/x", "allow")]
    urls = ["http://com", "http://A.com/x", "http://c.b.a.com/xy", "http://ba.com", "http://b.a.com/", "com", None, "http://a.com.net/", "s://a.com#/x"]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, host string")
    rows = url_rules.judge_urls(pages, rules).orderBy("page_id").collect()
    assert [r.rule for r in rows] == ["com", "a.com/x", "b.a.com/x", "com", "a.com", None, None, None, "a.com"]
    assert [r.verdict for r in rows] == ["block", "allow", "block", "block", "allow", "allow", "allow", "allow", "allow"]


def test_vector_search_recalls_the_nearest(spark):
    rng = np.random.default_rng(0)
    vectors = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(1500, 16)) * rng.uniform(0.5, 2, size=(1500, 1)))]
    vectors += [(2000 + i, vectors[0][1]) for i in range(40)]
    odd = [(3000, None), (3001, [0.0] * 16), (3002, [math.nan] * 16), (3003, [1.0, None]), (3004, [1.0, 2.0]), (None, [1.0] * 16)]
    df = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    found = vector_search.nearest_vectors(df, df.where("vec_id % 100 = 0"), 10).collect()
    ids, matrix = np.array([v[0] for v in vectors]), np.array([v[1] for v in vectors])
    right = total = 0
    for query in (i for i in ids if i % 100 == 0):
        score = matrix @ matrix[np.flatnonzero(ids == query)[0]]
        want = [i for i in ids[np.lexsort((ids, -score))] if i != query][:10]
        got = [r.vec_id for r in sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])]
        assert len(got) == 10
        right, total = right + len(set(want) & set(got)), total + 10
    assert right / total >= 0.95
    assert not {3000, 3001, 3002, 3003} & {r.vec_id for r in found}


def test_vectors_of_any_size_are_found(spark):
    for size in (1e200, 1e-200, 1e-30, 1.0):
        rows = [(0, [size, 0.0]), (1, [size, size]), (2, [-size, size]), (3, [2 * size, 1.0])]
        df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
        found = vector_search.nearest_vectors(df, df.where("vec_id = 0"), 5).orderBy("rank").collect()
        assert sorted(r.vec_id for r in found) == [1, 2, 3]
        assert {r.vec_id: r.score for r in found} == {i: size * v[0] for i, v in rows[1:]}


def test_poisson_counts_follow_the_distribution():
    for rate in (0.3, 4.0, 900.0):
        chance = (np.arange(20_000) + 0.5) / 20_000
        counts = mixing.poisson_quantile(rate, chance)
        assert abs(counts.mean() - rate) < 0.01 * rate + 0.01 and abs(counts.var() - rate) < 0.03 * rate
    assert mixing.poisson_quantile(0.0, np.array([0.5])).tolist() == [0]


def test_mixture_reaches_the_target_shares(spark):
    rows = [(i, "abcd" * 5, "big" if i % 10 else None, 7) for i in range(4000)] + [(9000, None, "empty", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copy int")
    mixed = mixing.mix_sources(docs, {"big": 1.0, None: 3.0, "absent": 5.0})
    shares = Counter(r.source for r in mixed.collect())
    assert abs(shares[None] / 3000 - 1) < 0.1 and abs(shares["big"] / 1000 - 1) < 0.15 and len(shares) == 2
    assert Counter(mixed.collect()) == Counter(mixing.mix_sources(docs, {"big": 1.0, None: 3.0}).collect())
    assert mixing.mix_sources(docs.limit(0)).count() == 0
