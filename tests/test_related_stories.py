"""Read-more lists against a comparison of all pairs."""

from __future__ import annotations

from helpers import assert_same_rows

from feedflow.operators import related
from feedflow.plans import story_jobs, story_sql


def test_related_stories_equal_a_comparison_of_all_pairs(spark, tables, monkeypatch):
    for size in (16_384, 100):
        monkeypatch.setattr(related, "SHARD_STORIES", size)
        monkeypatch.setattr(related, "STEP", size // 2)
        monkeypatch.setattr(related, "BLOCK_STORIES", size // 2)
        assert assert_same_rows(story_jobs.related_stories(spark, tables), story_sql.RELATED_STORIES_SQL, tables) > 0


def test_a_word_that_all_stories_share_relates_none(spark):
    texts = [("a", "the x x", None), ("b", "the x", "THE"), ("c", "the", None), ("d", None, "the y"), ("e", None, None)]
    counts = related.count_words(spark.createDataFrame(texts, "url string, title string, description string"))
    vectors = related.weigh_words(counts, 4)
    found = related.related_stories(vectors, spark.createDataFrame([(u,) for u in "abcdez"], "url string")).collect()
    assert sorted(map(tuple, found)) == [("a", 1, "b", 1.0), ("b", 1, "a", 1.0)]
    assert related.related_stories(vectors.limit(0), vectors).count() == 0
