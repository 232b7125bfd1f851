"""Stories across urls: linked groups by shared titles, and near-duplicate titles.

Both work on text normalised by built-in expressions and on joins and
aggregations only; no group is gathered into one task.
"""

from __future__ import annotations

import os
from fractions import Fraction
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedflow.operators import ingest as ing

# Titles that say nothing about the story.
EMPTY_TITLES = ["", "[removed]"]


def normalize_title(title: Column) -> Column:
    """Unicode lower case, white space trimmed and runs of it collapsed to one space."""
    collapsed = F.regexp_replace(F.lower(title), r"(?U)\s+", " ")
    return F.regexp_replace(collapsed, r"^ | $", "")


def telling(normalized: Column) -> Column:
    """Whether a normalized title says something about its story."""
    return normalized.isNotNull() & ~normalized.isin(EMPTY_TITLES)


def usable_url(url: Column) -> Column:
    return url.isNotNull() & (url != "")


def story_links(accepted_records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(nodes, links): distinct usable urls, and distinct (url, normalized title) pairs."""
    rows = accepted_records.where(usable_url(F.col("url"))).select(
        "url", normalize_title(F.col("title")).alias("story_title")
    )
    nodes = rows.select("url").distinct()
    links = rows.where(telling(F.col("story_title"))).distinct()
    return nodes, links


def link_components(nodes: DataFrame, links: DataFrame, work_dir: str) -> DataFrame:
    """Label every url with the smallest url connected to it through shared titles.

    Each round moves labels url -> title -> url by two min-aggregations
    (partial aggregation absorbs a title shared by many urls), also takes the
    label of the current label (pointer jumping, so a long chain shortens
    geometrically instead of by one link per round), and writes the labels
    out, so the lineage never grows and a lost executor recomputes one round.
    It stops when a round changes no label.
    """
    spark = nodes.sparkSession
    labels = nodes.select("url", F.col("url").alias("component"))
    for round_no in count():
        by_title = links.join(labels, "url").groupBy("story_title").agg(F.min("component").alias("title_min"))
        offered = links.join(by_title, "story_title").groupBy("url").agg(F.min("title_min").alias("offer"))
        # Pointer jumping: a label is itself a url of the same group, so its own
        # label may be smaller still; following it halves long chains each round.
        jumped = labels.alias("x").join(
            labels.alias("y"), F.col("x.component") == F.col("y.url")
        ).select(F.col("x.url").alias("url"), F.col("y.component").alias("jump"))
        updated = labels.join(offered, "url", "left").join(jumped, "url", "left").select(
            "url",
            F.least(
                F.col("component"),
                F.coalesce(F.col("offer"), F.col("component")),
                F.coalesce(F.col("jump"), F.col("component")),
            ).alias("component"),
            ((F.col("offer") < F.col("component")) | (F.col("jump") < F.col("component"))).alias("changed"),
        )
        path = os.path.join(work_dir, f"round={round_no}")
        updated.write.parquet(path)
        labels = spark.read.parquet(path)
        if labels.where(F.col("changed")).isEmpty():
            break
        labels = labels.drop("changed")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.select("url", "component").join(sizes, "component").select("url", "component", "size")


def title_words(title: Column) -> Column:
    """Distinct words of a title: Unicode lower case, split at every non-letter, non-digit."""
    pieces = F.split(F.lower(title), r"[^\p{L}\p{N}]+")
    return F.array_distinct(F.filter(pieces, lambda w: w != ""))


def latest_titles(store: DataFrame) -> DataFrame:
    """Per usable url, the title of its newest stored row (ties: greatest new_id)."""
    return (
        store.where(usable_url(F.col("url")))
        .groupBy("url")
        .agg(F.max_by(F.col("title"), F.struct(F.col("publishedat"), F.col("new_id"))).alias("title"))
    )


def near_duplicates(titles: DataFrame, threshold: float = 0.8, min_words: int = 3) -> DataFrame:
    """Pairs url_a < url_b whose title word sets have Jaccard similarity >= threshold.

    Exact all-pairs similarity join by prefix filtering: words are ordered by
    how many sets hold them (rarest first), and two sets with Jaccard >= t
    always share a word among the first |s| - ceil(t |s|) + 1 of each. Only
    sets sharing such a rare prefix word are compared, after a size filter,
    and every candidate is verified exactly. Titles with the same words are
    compared as one set; their urls are paired only when pairs are returned.
    """
    members = titles.select("url", F.array_sort(title_words(F.col("title"))).alias("words")).where(
        F.size("words") >= min_words
    )
    sets = members.select("words", F.size("words").alias("n")).distinct()
    pairs_of_words = sets.select("words", "n", F.explode("words").alias("word"))
    frequency = pairs_of_words.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    ordered = (
        pairs_of_words.join(frequency, "word")
        .groupBy("words", "n")
        .agg(F.array_sort(F.collect_list(F.struct("df", "word"))).alias("ranked"))
    )
    # Bounds in exact integer arithmetic, the threshold as a fraction p / q:
    # a float ceil(0.8 * 5) or ceil(0.8 / 1.8 * 9) can land one too high.
    ratio = Fraction(threshold).limit_denominator(10_000)
    p, q = ratio.numerator, ratio.denominator

    def at_least(size: Column) -> Column:
        """ceil(t * size)."""
        return ing.floor_div(size * F.lit(p) + F.lit(q - 1), q)

    prefix_len = (F.col("n") - at_least(F.col("n")) + 1).cast("int")
    prefixes = ordered.select(
        "words", "n", F.posexplode(F.slice(F.col("ranked"), 1, prefix_len)).alias("pos", "entry")
    ).select("words", "n", "pos", F.col("entry.word").alias("word"))
    a, b = prefixes.alias("a"), prefixes.alias("b")
    # Overlap needed for Jaccard >= t between sets of sizes x and y: ceil(p (x + y) / (p + q)).
    needed = ing.floor_div((F.col("a.n") + F.col("b.n")) * F.lit(p) + F.lit(p + q - 1), p + q)
    # Words still available from the shared word on, in each global order.
    reachable = F.least(F.col("a.n") - F.col("a.pos"), F.col("b.n") - F.col("b.pos"))
    candidates = (
        a.join(b, F.col("a.word") == F.col("b.word"))
        .where(F.col("a.words") < F.col("b.words"))
        .where(F.col("b.n") >= at_least(F.col("a.n")))
        .where(F.col("a.n") >= at_least(F.col("b.n")))
        .where(reachable >= needed)
        .select(F.col("a.words").alias("words_a"), F.col("b.words").alias("words_b"))
        .distinct()
    )
    shared = F.size(F.array_intersect("words_a", "words_b")) / F.size(F.array_union("words_a", "words_b"))
    similar = candidates.withColumn("similarity", shared).where(F.col("similarity") >= threshold)
    same = sets.select(F.col("words").alias("words_a"), F.col("words").alias("words_b"), F.lit(1.0).alias("similarity"))
    left, right = members.toDF("url_1", "words_a"), members.toDF("url_2", "words_b")
    across = similar.join(left, "words_a").join(right, "words_b")
    within = same.join(left, "words_a").join(right, "words_b").where(F.col("url_1") < F.col("url_2"))
    return across.unionByName(within).select(
        F.least("url_1", "url_2").alias("url_a"), F.greatest("url_1", "url_2").alias("url_b"), "similarity"
    )
