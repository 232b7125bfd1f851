"""Story links and near-duplicate titles against brute-force Python versions."""

from __future__ import annotations

import itertools
from collections import defaultdict

from helpers import assert_same_rows

from feedflow.operators import ingest as ing
from feedflow.operators import stories as st
from feedflow.plans import story_jobs, story_sql
from feedflow.sources.tables import read_store, read_topic


def _norm_title(title):
    if title is None:
        return None
    return " ".join(title.lower().split())


def test_components_match_union_find(spark, tables):
    got = {r.url: (r.component, r.size) for r in story_jobs.story_link_components(spark, tables).collect()}
    decoded = ing.with_batch_and_reason(ing.decode_topic(read_topic(spark, tables)))
    rows = ing.accepted(decoded).select("url", "title").collect()
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_title = defaultdict(list)
    for r in rows:
        if r.url:
            parent.setdefault(r.url, r.url)
            t = _norm_title(r.title)
            if t and t != "[removed]":
                by_title[t].append(r.url)
    for urls in by_title.values():
        for u in urls[1:]:
            a, b = find(urls[0]), find(u)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for u in parent:
        groups[find(u)].append(u)
    expected = {u: (min(g), len(g)) for g in groups.values() for u in g}
    assert got == expected
    assert any(size > 1 for _, size in got.values())


def _words(title):
    cleaned = "".join(c if c.isalnum() else " " for c in title.lower())
    return set(cleaned.split())


def test_near_duplicates_match_all_pairs(spark, tables):
    got = {(r.url_a, r.url_b): r.similarity for r in story_jobs.near_duplicate_titles(spark, tables).collect()}
    latest = st.latest_titles(read_store(spark, tables)).collect()
    sets = {r.url: _words(r.title) for r in latest if r.title is not None}
    sets = {u: w for u, w in sets.items() if len(w) >= 3}
    expected = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if j >= 0.8:
            expected[(a, b)] = j
    assert set(got) == set(expected)
    for pair, sim in got.items():
        assert abs(sim - expected[pair]) < 1e-12


def test_near_duplicates_on_made_up_titles(spark):
    # Titles made up for the test: an edit, a syndicated copy, punctuation and case noise.
    titles = spark.createDataFrame(
        [
            ("u1", "Storm hits the coast tonight"),
            ("u2", "Updated: Storm hits the coast tonight"),
            ("u3", "STORM hits the coast, tonight!"),
            ("u4", "Markets rally on rate cut"),
            ("u5", "a b"),
            ("u6", None),
        ],
        "url string, title string",
    )
    got = {(r.url_a, r.url_b): round(r.similarity, 4) for r in st.near_duplicates(titles).collect()}
    assert got == {("u1", "u2"): round(5 / 6, 4), ("u1", "u3"): 1.0, ("u2", "u3"): round(5 / 6, 4)}


def test_pairs_exactly_at_the_threshold_are_kept(spark):
    # Made-up titles whose word sets have Jaccard exactly 0.8 (4 of 5, 8 of 10 words shared).
    titles = spark.createDataFrame(
        [
            ("a1", "w1 w2 w3 w4 w5"), ("a2", "w1 w2 w3 w4"),
            ("b1", "x1 x2 x3 x4 x5 x6 x7 x8 x9"), ("b2", "x1 x2 x3 x4 x5 x6 x7 x8 x10"),
        ],
        "url string, title string",
    )
    got = {(r.url_a, r.url_b): r.similarity for r in st.near_duplicates(titles).collect()}
    assert got == {("a1", "a2"): 0.8, ("b1", "b2"): 0.8}


def test_a_long_chain_of_titles_is_one_component(spark, tmp_path):
    # A made-up chain: url i shares a title with url i + 1, 40 links long.
    n = 41
    nodes = spark.createDataFrame([(f"u{i:03d}",) for i in range(n)], "url string")
    links = spark.createDataFrame(
        [(f"u{i:03d}", f"t{i}") for i in range(n - 1)] + [(f"u{i + 1:03d}", f"t{i}") for i in range(n - 1)],
        "url string, story_title string",
    )
    got = st.link_components(nodes, links, str(tmp_path / "labels")).collect()
    assert {(r.component, r.size) for r in got} == {("u000", n)}
    assert len(list((tmp_path / "labels").iterdir())) < 20


def test_digest_matches_sql(spark, tables):
    digest = story_jobs.daily_digest(spark, tables)
    assert assert_same_rows(digest, story_sql.DAILY_DIGEST_SQL, tables) > 0
    assert digest.groupBy("day", "story").count().where("count > 1").isEmpty()
