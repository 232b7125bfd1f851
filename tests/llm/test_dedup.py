"""Exact and near duplicates against brute force, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from feedflow.llm import exact_dedup, near_dedup

SCHEMA = "doc_id long, text string, kept string"
COPIES = [(1, "a b", "x"), (2, "a  b\n", "x"), (3, "ab", None), (4, None, "x"), (5, " ", "x"), (6, "ab ", "x"), (7, "c", "x"), (7, "c", "x"), (None, "c", "x")]


def expected_groups(rows):
    groups = {}
    for doc_id, text, _ in rows:
        groups.setdefault(re.sub(r"[ \t-\r]", "", text or ""), []).append((-len(text or ""), doc_id is None, doc_id or 0))
    best = {key: min(members)[2] for key, members in groups.items()}
    return Counter((i, best[k := re.sub(r"[ \t-\r]", "", t or "")], len(groups[k]), i == best[k]) for i, t, _ in rows)


def test_exact_groups_match_brute_force_even_with_colliding_hashes(spark):
    docs = spark.createDataFrame(COPIES, SCHEMA)
    for content_hash in (exact_dedup.content_md5, lambda c: F.unhex(F.lit("00"))):
        rows = exact_dedup.exact_groups(docs, content_hash=content_hash).collect()
        assert Counter((r.doc_id, r.keep_id, r.group_size, r.kept) for r in rows) == expected_groups(COPIES)
        kept = exact_dedup.drop_copies(docs, content_hash=content_hash)
        assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [2, 5, 7]
    assert exact_dedup.exact_groups(docs.limit(0)).count() == 0


def bag(text):
    words = text.lower().split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))


def jaccard(a, b):
    shared = sum((bag(a) & bag(b)).values())
    return shared / (sum(bag(a).values()) + sum(bag(b).values()) - shared)


def edited(words, edits, rng):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(1000)}"
    return " ".join(words)


def test_signatures_estimate_weighted_jaccard_without_bias():
    rng = random.Random(1)
    errors = []
    for trial in range(150):
        base = [f"{trial}-{rng.randrange(60)}" for _ in range(120)] + ["again"] * rng.choice([0, 7, 60])
        left, right = " ".join(base), edited(base, rng.randrange(12), rng)
        exact = jaccard(left, right)
        assert abs(near_dedup.bag_similarity([left], [right])[0] - exact) < 1e-9
        signatures = near_dedup.bag_signatures([left, right])
        errors.append((signatures[0] == signatures[1]).mean() - exact)
    assert abs(np.mean(errors)) < 4 * np.std(errors) / np.sqrt(len(errors)) and np.std(errors) < 0.06


def test_near_groups_are_the_connected_pairs(spark):
    rng = random.Random(2)
    texts = []
    for family in range(6):
        base = [f"{family}.{rng.randrange(300)}" for _ in range(150)]
        texts += [edited(base, rng.randrange(7), rng) for _ in range(12)]
    texts += [texts[0], "", "", "one two", "one two", "one two three", None]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            a, b = texts[i] or "", texts[j] or ""
            if a == b or (a and b and jaccard(a, b) >= 0.8):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.class_id, r.class_size) for r in near_dedup.near_groups(docs).collect()}
    assert found == {i: (g, group.count(g)) for i, g in enumerate(group)}
    assert {r.doc_id for r in near_dedup.drop_near_copies(docs).collect()} == set(group)
    assert near_dedup.near_groups(docs.limit(0)).count() == 0


def test_one_row_of_each_group_stays_when_ids_are_missing_or_repeated(spark):
    rng = random.Random(4)
    words = [[f"{topic}.{rng.randrange(300)}" for _ in range(150)] for topic in range(6)]
    alone = [" ".join(w) for w in words]
    rows = [(None, alone[0]), (None, alone[1]), (None, alone[1]), (7, alone[2]), (7, alone[3]), (7, alone[3])]
    rows += [(None, edited(words[4], 1, rng)), (9, alone[4]), (8, edited(words[4], 1, rng)), (None, None), (7, alone[5]), (3, edited(words[5], 1, rng))]
    kept = near_dedup.drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r.doc_id, r.text) for r in kept) == Counter({rows[i]: 1 for i in (0, 1, 3, 4, 8, 9, 11)})


def test_tiles_link_groups_across_parts():
    rng = random.Random(3)
    base = [str(rng.randrange(500)) for _ in range(200)]
    texts = [" ".join(base), edited(base, 2, rng), " ".join(reversed(base))]
    places = near_dedup.bag_signatures(texts)
    band = int((places[0] == places[1]).reshape(-1, near_dedup.band_places(0.8)).all(axis=1).argmax())
    columns = {"node": [1, 2, 3], "label": [1, 2, 3], "part": [0, 1, 1], "places": places.tolist(), "text": texts}
    members = pa.table(columns | {"band": [band] * 3, "threshold": [0.8] * 3})
    links = near_dedup.links_across(members)
    assert [set(x.values()) for x in links.to_pylist()] == [{1, 2}]


def test_tiles_compare_every_pair_however_few_places_agree():
    base = [str(i) for i in range(204)]
    # The first two have a similarity of 0.802.
    texts = [" ".join(base[:182] + [f"{side}{i}" for i in range(22)]) for side in "ab"]
    texts += [" ".join(base[:182] + ["c"] * 90)]
    exact = [[jaccard(a, b) for b in texts] for a in texts]
    shingles = near_dedup.SharedShingles(texts)
    assert all(abs(shingles.similarity(i)[j] - exact[i][j]) < 1e-9 for j in range(3) for i in range(j))
    places = np.arange(2 * near_dedup.PLACES, dtype=np.int32).reshape(2, -1)
    places[1, : near_dedup.band_places(0.8)] = places[0, : near_dedup.band_places(0.8)]
    columns = {"node": [1, 2], "label": [1, 2], "part": [0, 0], "places": places.tolist(), "text": texts[:2], "band": [0, 0]}
    links = near_dedup.links_across(pa.table(columns | {"threshold": [0.8] * 2}))
    assert [set(x.values()) for x in links.to_pylist()] == [{1, 2}]


def test_bands_follow_the_similarity_asked_for(spark):
    assert [near_dedup.band_places(t) for t in (0.0, 0.8, 1.0)] == [1, 5, near_dedup.PLACES - 1]
    words = [[f"{topic}.{i}" for i in range(104)] for topic in range(200)]
    # 60 of 100 shingles stay: a similarity of 0.43 that bands for 0.8 would mostly miss.
    pairs = [" ".join(w) for w in words] + [" ".join(w[:64] + [f"{w[0]}x{i}" for i in range(40)]) for w in words]
    docs = spark.createDataFrame(list(enumerate(pairs)), "doc_id long, text string")
    found = near_dedup.near_groups(docs, threshold=0.42).collect()
    assert {r.doc_id: r.class_id for r in found} == {i: i % 200 for i in range(400)}
