"""Stories with similar texts, by the cosine of their weighted words.

A word counts for as much as its number in the text times ln(stories / stories
that hold it), so a word that all stories share counts for nothing. The stories
asked for meet all stories shard by shard: a task adds up the products of a
shard through an index from each word to the asked stories that hold it, and
returns the best few only. Pairs that share a common word never leave the task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedflow.operators.stories import usable_url

#: Stories of a shard, stories asked for in a block, and stories compared in one step.
SHARD_STORIES, BLOCK_STORIES, STEP = 16_384, 512, 512
KEYS = ["shard", "block"]


def latest_texts(store: DataFrame) -> DataFrame:
    """Per url, the title and description of its newest row; ties go to the greatest id, then the smallest category."""
    text = F.struct("title", "description")
    one_category = store.where(usable_url(F.col("url"))).groupBy("url", "publishedat", "new_id").agg(F.min_by(text, "category").alias("text"))
    return one_category.groupBy("url").agg(F.max_by("text", F.struct("publishedat", "new_id")).alias("text")).select("url", "text.*")


def count_words(texts: DataFrame) -> DataFrame:
    """url, word and n, how often the story's title and description hold the word."""
    text = F.concat(F.coalesce("title", F.lit("")), F.lit(" "), F.coalesce("description", F.lit("")))
    words = texts.select("url", F.explode(F.split(F.lower(text), r"[^\p{L}\p{Nd}]+")).alias("word")).where("word != ''")
    return words.groupBy("url", "word").agg(F.count(F.lit(1)).alias("n"))


def weigh_words(counts: DataFrame, stories: int) -> DataFrame:
    """url, its words that count, their weights and the length of the weights; stories without any are left out."""
    rarity = F.log(F.lit(float(stories)) / F.count(F.lit(1)))
    held = counts.groupBy("word").agg(rarity.alias("rarity")).where("rarity > 0")
    weighed = counts.join(held, "word").select("url", F.struct("word", (F.col("n") * F.col("rarity")).alias("weight")).alias("entry"))
    vectors = weighed.groupBy("url").agg(F.array_sort(F.collect_list("entry")).alias("entries"))
    length = F.sqrt(F.aggregate("entries.weight", F.lit(0.0), lambda total, w: total + w * w))
    return vectors.select("url", F.col("entries.word").alias("words"), F.col("entries.weight").alias("weights"), length.alias("length"))


def flat(stories: pd.DataFrame, number: dict[str, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place of the story, number of the word (-1: none) and scaled weight, for every word of the stories."""
    sizes = stories["words"].map(len).to_numpy()
    word = np.fromiter((number.get(w, -1) for words in stories["words"] for w in words), np.int64, sizes.sum())
    weight = np.concatenate(stories["weights"].to_list()) / np.repeat(stories["length"].to_numpy(), sizes)
    return np.repeat(np.arange(len(stories)), sizes), word, weight


def best_of_shard(shard: pd.DataFrame, block: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k most similar stories of a shard for each story of a block."""
    shard = shard.sort_values("url", ignore_index=True)
    number = {w: i for i, w in enumerate({w for words in block["words"] for w in words})}
    holder, word, gain = flat(block, number)
    order = np.argsort(word, kind="stable")
    holder, gain = holder[order], gain[order]
    first = np.searchsorted(word[order], np.arange(len(number) + 1))
    place_of = {url: i for i, url in enumerate(block["url"])}
    best = pd.DataFrame({"asked": [], "story": [], "similarity": []})
    for low in range(0, len(shard), STEP):
        part = shard[low : low + STEP]
        story, word, weight = flat(part, number)
        story, word, weight = story[word >= 0], word[word >= 0], weight[word >= 0]
        # Every word of a story meets the asked stories that hold it: `times` entries from first[word] on.
        times = first[word + 1] - first[word]
        entry = np.arange(times.sum()) + np.repeat(first[word] - np.cumsum(times) + times, times)
        pair = np.repeat(story, times) * len(block) + holder[entry]
        cosine = np.bincount(pair, np.repeat(weight, times) * gain[entry], len(part) * len(block))
        similarity = (np.floor(cosine * 1e6 + 0.5) / 1e6).reshape(len(part), len(block))
        for i, url in enumerate(part["url"]):
            if url in place_of:
                similarity[i, place_of[url]] = 0
        story, asked = np.nonzero(similarity)
        new = pd.DataFrame({"asked": asked, "story": story + low, "similarity": similarity[story, asked]})
        ranked = pd.concat([best, new]).sort_values(["asked", "similarity", "story"], ascending=[True, False, True])
        best = ranked.groupby("asked").head(k).astype({"asked": int, "story": int})
    urls = block["url"].to_numpy()[best["asked"]], shard["url"].to_numpy()[best["story"]]
    return pd.DataFrame({"url": urls[0], "related_url": urls[1], "similarity": best["similarity"].to_numpy()})


def related_stories(vectors: DataFrame, asked: DataFrame, k: int = 5) -> DataFrame:
    """url, rank, related_url and similarity of the k stories most similar to each url of `asked`; ties go to the smaller url."""
    # Columns are made anew, as Spark cannot group a table together with itself.
    wanted = vectors.join(asked.select("url").distinct(), "url", "left_semi").toDF(*vectors.columns)
    shards = max(1, -(-vectors.count() // SHARD_STORIES))
    blocks = max(1, -(-wanted.count() // BLOCK_STORIES))

    def place(count: int, seed: int) -> Column:
        return F.pmod(F.xxhash64("url", F.lit(seed)), F.lit(count)).cast("int")

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    def search(shard: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if shard.empty or block.empty:
            return pd.DataFrame({"url": [], "related_url": [], "similarity": []}, dtype=object)
        return best_of_shard(shard, block, k)

    # The number of tasks is given: Spark would merge partitions by their size, which says little about the work.
    stories = vectors.withColumn("shard", place(shards, 1)).withColumn("block", every(blocks)).repartition(shards * blocks, *KEYS)
    asking = wanted.withColumn("block", place(blocks, 2)).withColumn("shard", every(shards)).repartition(shards * blocks, *KEYS)
    found = stories.groupBy(*KEYS).cogroup(asking.groupBy(*KEYS)).applyInPandas(search, "url string, related_url string, similarity double")
    best = Window.partitionBy("url").orderBy(F.desc("similarity"), "related_url")
    ranked = found.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= k)
    return ranked.select("url", "rank", "related_url", "similarity")
