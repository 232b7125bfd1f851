"""Nearest vectors by inner product, with a small-world graph per shard.

Equal vectors become one graph node, so thousands of copies cannot fill each
other's neighbour lists. Nodes are dealt over shards by a hash. Each shard is
a hierarchical navigable small-world graph, kept as a table with one row per
node: its vector and its neighbours on every level as flat arrays. A search
walks all shards and merges what they find.

Inner products are turned into distances by one more coordinate, which makes
all vectors equally long; without it, long vectors would hide the others.

Vectors that are null, zero, or hold a null or non-finite value take no part,
nor do rows with a null id; vectors of different lengths never meet. A row
that repeats an id counts once with each of its vectors.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedflow.workspace import new_run_dir

NODE = "dims int, shard int, node int, members array<long>, vector array<double>, links array<array<int>>"
FOUND = "query_id long, members array<long>, score double"
#: Neighbours on the upper levels; the ground level has twice as many.
DEGREE = 16
#: Nodes kept in view while a graph is built and searched: more finds more, slower.
BUILD_WIDTH, SEARCH_WIDTH = 64, 96
#: Walks that advance together.
WALKS = 256


class Graph:
    """Levels of flat neighbour arrays over unit vectors; -1 is no neighbour."""

    def __init__(self, vectors: np.ndarray, levels: list[np.ndarray]):
        self.vectors, self.levels = vectors, levels

    def walk(self, queries: np.ndarray, entry: np.ndarray, level: int, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The `width` nearest nodes seen from each query's entry nodes: indices (-1: none) and closeness, best first."""
        links, count = self.levels[level], len(queries)
        row = np.arange(count)[:, None]
        seen = np.zeros((count, len(self.vectors) + 1), dtype=bool)
        seen[row, entry] = True
        seen[:, -1] = True
        nodes = np.full((count, width), -1)
        close = np.full((count, width), -np.inf, dtype=np.float32)
        nodes[:, : entry.shape[1]] = entry
        close[:, : entry.shape[1]] = np.where(entry < 0, -np.inf, np.einsum("qd,qed->qe", queries, self.vectors[entry]))
        opened = nodes < 0
        active = np.arange(count)
        while len(active):
            waiting = np.where(opened[active], -np.inf, close[active])
            best = waiting.argmax(axis=1)
            going = waiting[np.arange(len(active)), best] > -np.inf
            active, best = active[going], best[going]
            if not len(active):
                break
            opened[active, best] = True
            near = links[nodes[active, best]]
            near = np.where(seen[active[:, None], near], -1, near)
            seen[active[:, None], near] = True
            gain = np.where(near < 0, -np.inf, np.einsum("qd,qed->qe", queries[active], self.vectors[near]))
            every_node = np.concatenate((nodes[active], near), axis=1)
            every_close = np.concatenate((close[active], gain.astype(np.float32)), axis=1)
            every_open = np.concatenate((opened[active], near < 0), axis=1)
            top = np.argpartition(-every_close, width - 1, axis=1)[:, :width]
            nodes[active] = np.take_along_axis(every_node, top, axis=1)
            close[active] = np.take_along_axis(every_close, top, axis=1)
            opened[active] = np.take_along_axis(every_open, top, axis=1)
        order = np.argsort(-close, axis=1, kind="stable")
        return np.take_along_axis(nodes, order, axis=1), np.take_along_axis(close, order, axis=1)

    def search(self, queries: np.ndarray, width: int, lowest: int = 0, top: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Descend from the top level's entry node, then look around on the lowest level."""
        top = len(self.levels) - 1 if top is None else top
        entry = np.zeros((len(queries), 1), dtype=np.int64)
        for level in range(top, lowest, -1):
            entry = self.walk(queries, entry, level, 4)[0][:, :1]
        return self.walk(queries, entry, lowest, width)


def choose(vectors: np.ndarray, nodes: np.ndarray, close: np.ndarray, degree: int) -> np.ndarray:
    """Of candidates sorted best first, those closer to the node than to any chosen before; the best others fill up."""
    between = np.einsum("ned,nfd->nef", vectors[nodes], vectors[nodes])
    valid = (nodes >= 0) & np.isfinite(close)
    chosen = np.zeros(nodes.shape, dtype=bool)
    for i in range(nodes.shape[1]):
        hidden = (chosen[:, :i] & (between[:, i, :i] > close[:, i : i + 1])).any(axis=1)
        chosen[:, i] = valid[:, i] & ~hidden & (chosen.sum(axis=1) < degree)
    order = np.argsort(np.where(chosen, 0, np.where(valid, 1, 2)), axis=1, kind="stable")[:, :degree]
    return np.where(np.take_along_axis(valid, order, axis=1), np.take_along_axis(nodes, order, axis=1), -1)


def build_graph(vectors: np.ndarray, degree: int = DEGREE, width: int = BUILD_WIDTH) -> Graph:
    """Insert the vectors in batches; a batch is searched in the graph so far and compared with itself.

    Vectors must come in random order. Node i reaches level l when i is below
    n / degree**l, so the first nodes span all levels and node 0 is the entry.
    """
    count = len(vectors)
    reach = [count]
    while reach[-1] > degree:
        reach.append(max(1, reach[-1] // degree))
    graph = Graph(vectors, [np.full((n + 1, degree * (1 if level else 2)), -1) for level, n in enumerate(reach)])
    done = 1
    while done < count:
        batch = np.arange(done, min(count, 2 * done, done + WALKS))
        inside = vectors[batch] @ vectors[batch].T
        np.fill_diagonal(inside, -np.inf)
        for level, table in enumerate(graph.levels):
            new = batch[batch < reach[level]]
            if not len(new):
                break
            nodes, close = graph.search(vectors[new], width, level)
            near = min(degree, len(new) - 1)
            among = inside[: len(new), : len(new)]
            peers = np.argsort(-among, axis=1)[:, :near]
            nodes = np.concatenate((nodes, new[peers]), axis=1)
            close = np.concatenate((close, np.take_along_axis(among, peers, axis=1)), axis=1)
            order = np.argsort(-close, axis=1, kind="stable")[:, : max(2 * degree, width // 2)]
            links = choose(vectors, np.take_along_axis(nodes, order, axis=1), np.take_along_axis(close, order, axis=1), degree)
            table[new, :degree] = links
            add_back_links(vectors, table, np.repeat(new, degree), links.ravel())
        done = batch[-1] + 1
    return graph


def add_back_links(vectors: np.ndarray, table: np.ndarray, source: np.ndarray, target: np.ndarray) -> None:
    """Link each target back to its source; a full neighbour list is chosen anew."""
    source, target = source[target >= 0], target[target >= 0]
    order = np.argsort(target, kind="stable")
    source, target = source[order], target[order]
    owners, first, counts = np.unique(target, return_index=True, return_counts=True)
    offered = np.full((len(owners), counts.max(initial=0)), -1)
    offered[np.repeat(np.arange(len(owners)), counts), np.arange(len(target)) - np.repeat(first, counts)] = source
    present = (table[owners][:, :, None] == offered[:, None, :]).any(axis=1)
    nodes = np.concatenate((table[owners], np.where(present, -1, offered)), axis=1)
    close = np.where(nodes < 0, -np.inf, np.einsum("nd,ned->ne", vectors[owners], vectors[nodes]))
    order = np.argsort(-close, axis=1, kind="stable")
    table[owners] = choose(vectors, np.take_along_axis(nodes, order, axis=1), np.take_along_axis(close, order, axis=1), table.shape[1])


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """id, vector (doubles) and dims of the rows that take part."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    rows = rows.where(F.col("id").isNotNull() & F.col("vector").isNotNull()).where(finite & F.exists("vector", lambda x: x != 0))
    return rows.withColumn("dims", F.size("vector"))


def build_index(vectors: DataFrame, path: str, keep: int, shard_nodes: int = 16_384, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Write the graphs of all shards under `path` and return them as a table of nodes.

    A node lists the `keep` smallest ids of its vector: with one more than a
    search returns, the query's own row can be left out and none is missed.
    """
    rows = usable(vectors, id_col, vector_col)
    place = Window.partitionBy("vector").orderBy("id")
    smallest = rows.distinct().withColumn("place", F.row_number().over(place)).where(F.col("place") <= keep)
    nodes = smallest.groupBy("dims", "vector").agg(F.array_sort(F.collect_list("id")).alias("members"))
    nodes.write.parquet(f"{path}/nodes")
    nodes = vectors.sparkSession.read.parquet(f"{path}/nodes")
    shards = max(1, -(-nodes.count() // shard_nodes))

    def build(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("place", kind="stable", ignore_index=True)
        graph = build_graph(equally_long(np.stack(frame["vector"])))
        links = [[level[i].astype(np.int32) for level in graph.levels if i < len(level) - 1] for i in range(len(frame))]
        return frame.assign(node=np.arange(len(frame)), links=links)[["dims", "shard", "node", "members", "vector", "links"]]

    dealt = nodes.withColumn("place", F.xxhash64("vector")).withColumn("shard", F.pmod("place", F.lit(shards)).cast("int"))
    dealt.groupBy("dims", "shard").applyInPandas(build, NODE).write.parquet(f"{path}/graphs")
    return vectors.sparkSession.read.parquet(f"{path}/graphs")


def equally_long(vectors: np.ndarray) -> np.ndarray:
    """Single-precision vectors with a last coordinate that brings all to the length of the longest, which becomes 1.

    They are scaled first, so that no square of a component overflows.
    """
    vectors = vectors / np.abs(vectors).max()
    longest = (vectors**2).sum(axis=1).max()
    rest = np.sqrt(np.maximum(0, longest - (vectors**2).sum(axis=1)))
    return (np.column_stack((vectors, rest)) / np.sqrt(longest)).astype(np.float32)


def search_index(index: DataFrame, queries: DataFrame, k: int, block: int = 8_192, width: int = SEARCH_WIDTH, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The k nearest indexed rows of each query but its own: query_id, rank, vec_id, score; ties go to the smaller id.

    Queries meet every shard in blocks, so a task holds one graph and one block.
    """
    asked = usable(queries, id_col, vector_col)
    blocks = max(1, -(-asked.count() // block))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
    shards = index.select("dims", "shard").distinct().toDF("dims", "shard")
    asked = asked.join(shards, "dims")
    graphs = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def look(nodes: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if nodes.empty or asked.empty:
            return pd.DataFrame({"query_id": [], "members": [], "score": []}, dtype=object)
        nodes = nodes.sort_values("node", ignore_index=True)
        exact = np.stack(nodes["vector"])
        depth = nodes["links"].map(len).to_numpy()
        levels = []
        for level in range(depth.max()):
            rows = [links[level] for links in nodes["links"][depth > level]]
            levels.append(np.vstack([*rows, np.full_like(rows[0], -1)]))
        graph = Graph(equally_long(exact), levels)
        wanted = np.stack(asked["vector"])
        out = []
        for low in range(0, len(wanted), WALKS):
            part = wanted[low : low + WALKS]
            unit = np.column_stack((part / np.abs(part).max(axis=1, keepdims=True), np.zeros(len(part)))).astype(np.float32)
            found, _ = graph.search(unit, max(width, k + 1))
            query, place = np.nonzero(found >= 0)
            node = found[query, place]
            score = (part[query] * exact[node]).sum(axis=1)
            best = np.lexsort((-score, query))
            place = np.arange(len(best)) - np.searchsorted(query, query[best])
            best = best[place <= k]
            ids = asked["id"].to_numpy()[low + query[best]]
            out.append(pd.DataFrame({"query_id": ids, "members": nodes["members"].to_numpy()[node[best]], "score": score[best]}))
        return pd.concat(out)

    keys = ["dims", "shard", "block"]
    found = graphs.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(look, FOUND)
    rows = found.select("query_id", "score", F.explode("members").alias("vec_id")).where("vec_id != query_id")
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = rows.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Index `vectors` and search them for the k nearest of each query."""
    path = new_run_dir(vectors.sparkSession, "vector-index")
    index = build_index(vectors, path, k + 1, id_col=id_col, vector_col=vector_col)
    return search_index(index, queries, k, id_col=id_col, vector_col=vector_col)
