"""Periodic runs, against a direct search by their definition."""

from __future__ import annotations

import hashlib
import random
import time

from pyspark.sql import functions as F

from feedflow.llm import jobs, word_runs


def runs_by_definition(words):
    """Every maximal stretch, tried with every period from the smallest on."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        for i in range(period, len(words) + 1):
            if i == len(words) or words[i] != words[i - period]:
                if i - start >= max(6, 4 * period) and (start, i - start) not in found:
                    found[start, i - start] = period
                start = i - period + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_equal_a_direct_search():
    rng = random.Random(2)
    for _ in range(150):
        texts = []
        for _ in range(rng.randrange(1, 6)):
            words = []
            while len(words) < rng.randrange(1, 150):
                part = rng.choices([b"a", b"b", b"c"], k=rng.randrange(1, 25))
                words += (part * rng.randrange(1, 7))[: rng.randrange(1, 120)]
            texts.append(words)
        assert list(word_runs.find_runs(texts)) == [runs_by_definition(words) for words in texts]


def test_every_period_is_found_at_every_offset():
    for period in range(1, 40):
        for offset in range(20):
            words = [b"x%d" % i for i in range(offset)] + [b"w%d" % (i % period) for i in range(max(6, 4 * period))] + [b"end"]
            assert list(word_runs.find_runs([words])) == [[(offset, max(6, 4 * period), period)]]


def test_texts_are_folded(spark):
    texts = ["go go go\tgo go go home", None, "", " \n", "a b c", "é ü " * 5 + "é", "a b a b a b a", "x\u00a0x " * 6, "no repeats", "a b c"]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    rows = word_runs.fold_runs(docs).orderBy("doc_id").collect()
    assert [r.folded for r in rows] == ["go home", "", "", "", "a b c", "é ü", "a b a b a b a", "x\u00a0x", "no repeats", "a b c"]
    assert [tuple(x) for x in rows[0].runs] == [(0, 6, 1)] and [tuple(x) for x in rows[5].runs] == [(0, 11, 2)]
    assert word_runs.fold_runs(docs.limit(0)).count() == 0


def test_report_describes_the_longest_run(spark):
    docs = spark.createDataFrame([(1, "go go go go go go home a b a b a b a b"), (2, None)], "doc_id long, text string")
    one, none = jobs.repeated_stretches(docs).orderBy("doc_id").collect()

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert tuple(one) == (1, 2, 7, 8, 2, 4000, digest("0,6,1\n7,8,2\n"), digest("go home a b"))
    assert tuple(none) == (2, 0, None, None, None, None, digest(""), digest(""))


def test_very_long_texts_take_little_time(spark):
    rng = random.Random(3)
    page = " ".join(f"w{rng.randrange(3000)}" for _ in range(10_000))
    docs = spark.createDataFrame([(1, "ha " * 400_000), (2, (page + " ") * 20)], "doc_id long, text string")
    start = time.monotonic()
    rows = word_runs.fold_runs(docs).select(F.length("folded").alias("n"), "runs").orderBy("n").collect()
    assert [r.n for r in rows] == [2, len(page)] and [tuple(r.runs[0]) for r in rows] == [(0, 400_000, 1), (0, 200_000, 10_000)]
    assert time.monotonic() - start < 60
