"""Exact searches by inner product, against a comparison of all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest

from feedflow.llm import hard_negatives, top_k

SCHEMA = "vec_id long, embedding array<double>, label int, score string"
#: Rows that take no part in a search.
LEFT_OUT = [(9001, None, 1, "x"), (9002, [math.nan] * 6, 1, "x"), (9003, [1.0] * 5 + [None], 1, "x"), (9004, [math.inf] * 6, 1, "x"), (None, [1.0] * 6, 1, "x")]


def made_up_vectors(clustered: bool) -> list[tuple]:
    rng = np.random.default_rng(3)
    centers = rng.normal(size=(8, 6))
    rows = [(i, centers[i % 8] + rng.normal(size=6) * (0.05 if clustered else 3), int(rng.integers(3))) for i in range(400)]
    rows += [(1000 + i, rows[0][1], i % 2) for i in range(40)] + [(2000, np.zeros(6), 0)]
    rows = [(i, np.round(v, 2).tolist(), label, "x") for i, v, label in rows]
    return rows + rows[:3]


def scores_of(rows):
    """id -> (whole vector, label), one entry for each id."""
    return {i: (np.floor(256 * np.array(v)).astype(np.int64), label) for i, v, label, _ in rows}


@pytest.mark.parametrize("clustered", [True, False])
def test_top_scores_equal_those_of_all_pairs(spark, clustered):
    rows = made_up_vectors(clustered)
    df = spark.createDataFrame(rows + LEFT_OUT + [(9005, [1.0, 2.0], 1, "x")], SCHEMA)
    found = top_k.top_vectors(df, df.where("vec_id % 20 = 0 OR vec_id > 9000"), 5, shard_rows=150, block_rows=20).collect()
    known = scores_of(rows)
    want = set()
    for query in (i for i in known if i % 20 == 0):
        others = sorted((-int(v @ known[query][0]), i) for i, (v, _) in known.items() if i != query)
        want |= {(query, rank + 1, i, -score) for rank, (score, i) in enumerate(others[:5])}
    assert {tuple(r) for r in found} == want and len(found) == len(want)


def test_hard_negatives_equal_those_of_all_pairs(spark):
    for clustered in (True, False):
        rows = made_up_vectors(clustered)
        df = spark.createDataFrame(rows + LEFT_OUT + [(9005, [1.0] * 6, None, "x")], SCHEMA)
        found = hard_negatives.mine_hard_negatives(df, df.where("vec_id % 20 = 0"), shard_rows=150, block_rows=20).collect()
        known = scores_of(rows)
        want = set()
        for anchor in (i for i in known if i % 20 == 0):
            vector, label = known[anchor]
            ranked = sorted((-int(v @ vector), i) for i, (v, _) in known.items() if i != anchor)
            for high, positive in [(-s, i) for s, i in ranked if known[i][1] == label][:5]:
                inside = [(-s, i) for s, i in ranked if known[i][1] != label and 80 * high <= -100 * s <= 100 * high][:5]
                want |= {(anchor, positive, rank + 1, i, high, score) for rank, (score, i) in enumerate(inside)}
        assert {tuple(r) for r in found} == want and len(found) == len(want) > 0


def test_searches_of_few_or_odd_rows(spark):
    one = spark.createDataFrame([(100, [0.5], 1, "x")], SCHEMA)
    none, empty_vectors = one.limit(0), spark.createDataFrame([(i, [], i % 2, "x") for i in (100, 7, 8)], SCHEMA)
    huge = spark.createDataFrame([(i, [1e300, -1e300, 1.0], i % 2, "x") for i in (100, 7, 8)], SCHEMA)
    for df, count in ((one, 0), (none, 0), (empty_vectors, 2), (huge, 2)):
        assert top_k.top_vectors(df, df.where("vec_id = 100"), 5).count() == count
        assert hard_negatives.mine_hard_negatives(df, df.where("vec_id = 100")).count() == count // 2


def test_search_stops_before_all_cells_are_read():
    rng = np.random.default_rng(1)
    centers = rng.normal(size=(40, 16)) * 100
    vectors = np.round(np.repeat(centers, 100, axis=0) + rng.normal(size=(4000, 16)))
    index = hard_negatives.MultiIndex(vectors, [hard_negatives.fit_codebook(half, 40) for half in np.split(vectors, 2, axis=1)])
    seen = []
    visit = index.visit

    def watched(anchor):
        for places, bound in visit(anchor):
            seen.append(len(places))
            yield places, bound

    index.visit = watched
    everything = np.array([[-np.inf, np.inf]])
    (places, _), = hard_negatives.best_in_windows(index, vectors, np.ones(4000, bool), vectors[0], everything, 5)
    assert set(places) == set(np.lexsort((np.arange(4000), -(vectors @ vectors[0])))[:5]) and sum(seen) < 2000
