"""Near duplicates: documents whose multisets of five-word shingles overlap by 0.8 or more.

BagMinHash signatures: every shingle emits random points in time, spread over
its weight (how often the document repeats it) and over the places of the
signature; a place keeps its earliest point. Two documents agree at a place
with the probability of their weighted Jaccard similarity. Weights are cut at
the powers of two, one Poisson process each, and a process is followed only
while it can still change the signature, so a signature costs a few points
per shingle rather than one per shingle and place.

Documents that agree on a whole band of places are candidates, and their
texts are compared. To spare all pairs of a large bucket, each member is first
compared with the most central one only. Links make groups; then members of a
bucket that are still in different groups are compared with each other, tile by
tile within tasks, so that only the links found leave a task.

Equal texts are handled as one. Words are split at white space and compared in
small letters. A text of one to four words is a single shingle; texts without
words are near duplicates only of equal texts. Null texts count as empty.
Rows that repeat an id each count.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType

from feedflow.llm.text_arrays import SPACE, U64, TextBatch, batches, mix, spread, strings
from feedflow.workspace import new_run_dir

SHINGLE_WORDS = 5
#: Places of a signature, and how likely a pair just as similar as asked for may share no band of them.
PLACES, MISSED = 125, 1e-4
#: What a tile of a bucket holds at most, in characters; each text counts as TEXT_COST characters more.
TILE_CHARS, TEXT_COST = 4_000_000, 2_000
#: Bits of a shingle's hash; the text's number in its batch stands above them.
HASH_BITS = U64(44)


def band_places(threshold: float) -> int:
    """Places in a band: as many as keep the loss at similarity `threshold` below MISSED (5 at 0.8, which loses 5e-5)."""
    return max([1, *(n for n in range(2, PLACES) if (1 - threshold**n) ** (PLACES // n) <= MISSED)])


def shingle_bag(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys (text index above the shingle's hash) and how often each occurs."""
    batch = TextBatch(texts, fold_case=True)
    start, end, text = batch.runs(~batch.of(SPACE))
    words = np.concatenate((batch.span_hash(start, end), np.zeros(SHINGLE_WORDS, U64)))
    owner = np.concatenate((text, np.full(SHINGLE_WORDS, -1)))
    count = len(start)
    total = np.zeros(count, dtype=U64)
    for i in range(SHINGLE_WORDS):
        same = owner[i : i + count] == text
        total = mix(total + np.where(same, words[i : i + count], U64(0)))
    whole = same | (np.diff(text, prepend=-1) > 0)  # a text's first words count even if fewer than five
    keys = (text[whole].astype(U64) << HASH_BITS) | (total[whole] >> (U64(64) - HASH_BITS))
    return np.unique(keys, return_counts=True)


def bag_signatures(texts: list[str]) -> np.ndarray:
    """One row of PLACES 32-bit values per text; all ones where a text has no words."""
    keys, weight = shingle_bag(texts)
    text = (keys >> HASH_BITS).astype(np.int64)
    shingle = keys & ((U64(1) << HASH_BITS) - U64(1))
    # Process 0 covers the weights up to 1, process k those from 2**(k-1) to 2**k.
    levels = np.ceil(np.log2(weight)).astype(np.int64) + 1
    element = np.repeat(np.arange(len(keys)), levels)
    level = np.arange(len(element)) - np.repeat(np.cumsum(levels) - levels, levels)
    width = np.where(level == 0, 1, 1 << np.maximum(level - 1, 0))
    below = np.where(level == 0, 0, width)
    state = mix(shingle[element] + level.astype(U64) * U64(0x9FB21C651E98DF25))
    text, weight = text[element], weight[element]
    time = np.zeros(len(element))
    earliest = np.full(len(texts) * PLACES, ~U64(0))
    while len(state):
        state = mix(state + U64(0xD1B54A32D192ED03))
        time = time - np.log(((state >> U64(11)).astype(np.float64) + 0.5) / (1 << 53)) / width
        draw = mix(state ^ U64(0x8CB92BA72F3D8DD7))
        place = ((draw >> U64(32)) * U64(PLACES) >> U64(32)).astype(np.int64)
        cell = below + ((draw & U64(0xFFFFFFFF)) * width.astype(U64) >> U64(32)).astype(np.int64)
        point = (time.astype(np.float32).view(np.uint32).astype(U64) << U64(32)) | (state & U64(0xFFFFFFFF))
        inside = cell < weight
        np.minimum.at(earliest, text[inside] * PLACES + place[inside], point[inside])
        open_ = point < earliest.reshape(-1, PLACES).max(axis=1)[text]
        state, time, text, weight, width, below = (x[open_] for x in (state, time, text, weight, width, below))
    return earliest.astype(np.uint32).reshape(-1, PLACES)


@F.arrow_udf(ArrayType(IntegerType()))
def signature(texts: pa.Array) -> pa.Array:
    rows = [bag_signatures(run) for run in batches(strings(texts))]
    flat = np.concatenate(rows).astype(np.uint32).view(np.int32).ravel() if rows else np.empty(0, np.int32)
    return pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1, dtype=np.int32) * PLACES), pa.array(flat))


def bag_similarity(left: list[str], right: list[str]) -> np.ndarray:
    """The weighted Jaccard similarity of each pair of texts."""
    (keys_a, count_a), (keys_b, count_b) = shingle_bag(left), shingle_bag(right)
    _, in_a, in_b = np.intersect1d(keys_a, keys_b, assume_unique=True, return_indices=True)

    def per_pair(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return np.bincount((keys >> HASH_BITS).astype(np.int64), counts, minlength=len(left))

    shared = per_pair(keys_a[in_a], np.minimum(count_a[in_a], count_b[in_b]))
    return shared / np.maximum(1, per_pair(keys_a, count_a) + per_pair(keys_b, count_b) - shared)


@F.arrow_udf(DoubleType())
def similarity(left: pa.Array, right: pa.Array) -> pa.Array:
    left, right, done, out = left.to_pylist(), right.to_pylist(), 0, []
    for run in batches(left):
        out.append(bag_similarity(run, right[done : done + len(run)]))
        done += len(run)
    return pa.array(np.concatenate(out) if out else np.empty(0))


class SharedShingles:
    """The shingles of several texts, sorted so that all texts with a shingle stand together.

    Comparing a text with all later ones costs a step per shingle that they
    really share, so many texts that have little in common are cheap.
    """

    def __init__(self, texts: Iterable[str]):
        keys, counts, owner, done = [], [], [], 0
        for run in batches(texts):
            run_keys, run_counts = shingle_bag(run)
            keys.append(run_keys & ((U64(1) << HASH_BITS) - U64(1)))
            counts.append(run_counts)
            owner.append((run_keys >> HASH_BITS).astype(np.int64) + done)
            done += len(run)
        keys, counts, owner = (np.concatenate(column) for column in (keys, counts, owner))
        self.size = np.bincount(owner, counts, minlength=done)
        self.bounds = np.searchsorted(owner, np.arange(done + 1))
        order = np.argsort(keys, kind="stable")
        self.counts, self.owner, keys = counts[order], owner[order], keys[order]
        self.place = np.empty_like(order)
        self.place[order] = np.arange(len(order))
        last = np.flatnonzero(np.diff(keys, append=~keys[-1:]))
        self.later = np.repeat(last, np.diff(last, prepend=-1)) - np.arange(len(keys))

    def similarity(self, i: int) -> np.ndarray:
        """The weighted Jaccard similarity of text i with each text; right for those after it only."""
        own = self.place[self.bounds[i] : self.bounds[i + 1]]
        shingle, turn = spread(self.later[own])
        own = own[shingle]
        at = own + 1 + turn
        shared = np.bincount(self.owner[at], np.minimum(self.counts[at], self.counts[own]), minlength=len(self.size))
        return shared / (self.size[i] + self.size - shared)


def links_across(members: pa.Table) -> pa.Table:
    """Links between the groups that meet in one tile of a bucket: for each text, one link to each other group.

    Members have a node, label, part, places and text. Two parts of a bucket
    meet in one tile; pairs within a part are left to the part's own tile.
    """
    label = members["label"].to_numpy()
    _, group, size = np.unique(label, return_inverse=True, return_counts=True)
    order = np.argsort(size[group], kind="stable")
    node, label, part = (members[c].to_numpy()[order] for c in ("node", "label", "part"))
    places = members["places"].combine_chunks().flatten().to_numpy().reshape(-1, PLACES)[order]
    band, threshold = (members[c][0].as_py() for c in ("band", "threshold"))
    width = band_places(threshold)
    two_parts = part.min() < part.max()
    # In many small tiles, every pair has met in an earlier band.
    shingles = cache(lambda: SharedShingles(members["text"][i].as_py() for i in order.tolist()))
    found = []
    for i in range(len(node) - 1):
        others = i + 1 + np.flatnonzero((label[i + 1 :] != label[i]) & ((part[i + 1 :] != part[i]) | (not two_parts)))
        # A pair may share several bands; the first stands for all.
        earlier = places[others, : band * width] == places[i, : band * width]
        others = others[~earlier.reshape(len(others), band, width).all(axis=2).any(axis=1)]
        if len(others):
            near = others[shingles().similarity(i)[others] >= threshold]
            found += [(node[i], node[near[j]]) for j in np.unique(label[near], return_index=True)[1]]
    a, b = np.array(found, dtype=np.int64).reshape(-1, 2).T
    return pa.table({"a": a, "b": b})


def band_keys(places: Column, width: int) -> Column:
    """A hash of each band of `width` places of a signature and its number."""
    return F.transform(F.sequence(F.lit(0), F.lit(PLACES // width - 1)), lambda i: F.xxhash64(i, F.slice(places, i * width + 1, width)))


def label_groups(links: DataFrame, path: str) -> DataFrame:
    """(node, label) for every linked node: the smallest node connected to it.

    Each round takes the smallest label among neighbours, then that label's own
    label, which shortens long chains, and writes the result, so a lost
    executor costs one round. It ends when no label changes.
    """
    spark = links.sparkSession
    both = links.select(F.inline(F.array(F.struct(F.col("a"), F.col("b")), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
    both.distinct().write.parquet(f"{path}/links")
    both = spark.read.parquet(f"{path}/links")
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("a")).alias("label"))
    turn = 0
    while True:
        offers = both.join(labels, both["b"] == labels["node"]).groupBy(F.col("a").alias("node")).agg(F.min("label").alias("offer"))
        lower = labels.join(offers, "node").select("node", F.col("label").alias("old"), F.least("label", "offer").alias("label"))
        own = labels.select(F.col("node").alias("label"), F.col("label").alias("further"))
        lower.join(own, "label").select("node", F.least("label", "further").alias("label"), "old").write.parquet(f"{path}/labels-{turn}")
        labels = spark.read.parquet(f"{path}/labels-{turn}")
        if labels.where("label != old").isEmpty():
            return labels.select("node", "label")
        labels, turn = labels.select("node", "label"), turn + 1


def text_key(text_col: str) -> Column:
    """A hash that stands for the text itself; not one for which colliding texts can be made."""
    return F.unhex(F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256))


def classify_texts(docs: DataFrame, id_col: str, text_col: str, threshold: float = 0.8) -> tuple[DataFrame, DataFrame]:
    """The rows of `docs` as (id, copy), and the group of each distinct text.

    `copy` is the text's key. A group has class_id (its smallest id), class_copy
    (the text that has this id, the smallest key if several do) and class_size.
    """
    spark = docs.sparkSession
    run = new_run_dir(spark, "near-dedup")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{run}/{name}")
        return spark.read.parquet(f"{run}/{name}")

    text = F.coalesce(F.col(text_col), F.lit(""))
    copy = text_key(text_col)
    columns = [F.col(id_col).alias("id"), copy.alias("copy"), F.length(text).alias("chars"), signature(text).alias("places")]
    rows = stored(docs.select(*columns), "rows")
    of_text = [F.any_value(c).alias(c) for c in ("chars", "places")]
    nodes = rows.groupBy("copy").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), *of_text)
    nodes = stored(nodes.withColumn("node", F.monotonically_increasing_id()), "nodes")

    with_words = nodes.where(F.exists("places", lambda p: p != -1))
    entries = with_words.select("node", F.posexplode(band_keys(F.col("places"), band_places(threshold))).alias("band", "bucket"))
    sizes = entries.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = stored(entries.join(sizes, "bucket"), "members")
    central = members.groupBy("node").agg(F.sum("size").alias("company"))
    leaders = members.join(central, "node").groupBy("bucket").agg(F.max_by("node", F.struct("company", -F.col("node"))).alias("b"))
    stars = members.join(leaders, "bucket").select(F.col("node").alias("a"), "b").where("a != b").distinct()

    involved = nodes.join(members.select("node").distinct(), "node").select("node", F.struct("id", "copy").alias("_row"))
    texts = docs.select(F.struct(F.col(id_col).alias("id"), copy.alias("copy")).alias("_row"), text.alias("text"))
    texts = stored(texts.join(involved, "_row").select("node", "text").dropDuplicates(["node"]), "texts")

    def similar(pairs: DataFrame) -> DataFrame:
        left, right = texts.toDF("a", "text_a"), texts.toDF("b", "text_b")
        return pairs.join(left, "a").join(right, "b").where(similarity("text_a", "text_b") >= threshold).select("a", "b")

    links = stored(similar(stars), "links")
    labels = label_groups(links, f"{run}/groups")
    grouped = members.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    split = grouped.groupBy("bucket").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low != high")
    apart = grouped.join(split.select("bucket"), "bucket").join(with_words.select("node", "places", "chars"), "node")
    apart = stored(apart.select("bucket", "band", "node", "label", "places", "chars"), "apart")
    cost = F.sum(F.col("chars") + TEXT_COST)
    parts = apart.groupBy("bucket").agg(F.ceil(cost / TILE_CHARS).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    tiles = apart.join(parts, "bucket").withColumn("part", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    tiles = tiles.withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other"), "threshold": F.lit(threshold)})
    tiles = tiles.select("bucket", "low", "high", "band", "node", "label", "part", "places", "threshold").join(texts, "node")
    across = tiles.groupBy("bucket", "low", "high").applyInArrow(links_across, "a long, b long")
    links = links.unionByName(stored(across, "more-links"))

    labels = label_groups(links, f"{run}/all-groups")
    placed = nodes.drop("places").join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    first = F.min(F.struct(F.col("id").isNull(), "id", "copy")).alias("first")
    classes = placed.groupBy("label").agg(first, F.sum("copies").alias("class_size"))
    of_copy = placed.join(classes, "label").select(
        "copy", F.col("first.id").alias("class_id"), F.col("first.copy").alias("class_copy"), "class_size"
    )
    return rows.select("id", "copy"), stored(of_copy, "classes")


def near_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.8) -> DataFrame:
    """One row per row of `docs`: its id, class_id (the smallest id of its group) and class_size."""
    rows, classes = classify_texts(docs, id_col, text_col, threshold)
    return rows.join(classes, "copy").select(F.col("id").alias(id_col), "class_id", "class_size")


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`docs` with one row of each group of near duplicates: that of the smallest id, a null id only if there is no other.

    Ids may be missing, or stand for several texts: rows are told apart by id and text.
    """
    _, classes = classify_texts(docs, id_col, text_col)
    # A struct compares null ids as equal, and keeps the join and the last step on one partitioning.
    kept = classes.where("copy = class_copy").select(F.struct(F.col("class_id").alias("id"), "copy").alias("key"))
    # The rows travel as one column, so that none of their names can clash with the key.
    keyed = docs.select(F.struct("*").alias("row"), F.struct(F.col(id_col).alias("id"), text_key(text_col).alias("copy")).alias("key"))
    return keyed.join(kept, "key", "left_semi").dropDuplicates(["key"]).select("row.*")
