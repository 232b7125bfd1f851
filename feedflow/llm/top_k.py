"""The k vectors with the greatest inner product, found by reading sorted lists.

Each component of a shard's vectors is a list sorted by value. The lists are
read in step, never out of order: from the greatest value down for queries with
a positive component there, from the smallest up for the others. After every
step each vector has a lower and an upper bound on its score: what has been
read, plus the worst or the best that the rest of the lists can still hold. A
query is settled once few vectors can reach the k-th best lower bound; only
their scores are then resolved. One reading serves all queries of a block.

Candidates are all rows but those with the query's id; ties go to the smaller
id. A repeated id counts once. See `integer_vectors` for rows that take no part.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedflow.llm.integer_vectors import as_long, search_shards, whole_vectors

#: Parts of the lists read before bounds are compared.
DEPTHS = (1 / 2, 3 / 4, 7 / 8, 15 / 16, 1)
#: Queries compared at once, and the share of vectors that may be left when a query is settled.
TOGETHER, LEFT = 64, 1 / 32


class SortedLists:
    """Two readings of each component's list: columns 0 to d start at the greatest value, d to 2d at the smallest."""

    def __init__(self, vectors: np.ndarray):
        order = np.argsort(-vectors, axis=0, kind="stable")
        values = np.take_along_axis(vectors, order, axis=0)
        self.places = np.hstack((order, order[::-1]))
        self.values = np.hstack((values, values[::-1]))
        self.read = 0
        #: Each vector's components as read, or the last of the list: the least that a query can gain.
        self.worst = np.tile(self.values[-1], (len(vectors), 1))

    def read_to(self, depth: int) -> np.ndarray:
        """Read on until `depth`; returns the components as read, or the best that the list can still hold."""
        new = slice(self.read, depth)
        self.worst[self.places[new], np.arange(self.worst.shape[1])] = self.values[new]
        self.read = depth
        half = self.worst.shape[1] // 2
        edge = self.values[depth - 1]
        return np.hstack((np.maximum(self.worst[:, :half], edge[:half]), np.minimum(self.worst[:, half:], edge[half:])))


def top_of_shard(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, vector, score) of each query's k best vectors, ids in ascending order."""
    lists = SortedLists(vectors)
    weights = np.hstack((np.maximum(queries, 0), np.minimum(queries, 0)))
    own = np.searchsorted(ids, query_ids)
    own = np.where(ids[np.minimum(own, len(ids) - 1)] == query_ids, own, -1)
    waiting = np.arange(len(queries))
    found = []
    for share in DEPTHS:
        best = lists.read_to(max(1, int(len(vectors) * share)))
        unsettled = []
        for low in range(0, len(waiting), TOGETHER):
            part = waiting[low : low + TOGETHER]
            least, most = weights[part] @ lists.worst.T, weights[part] @ best.T
            at = np.flatnonzero(own[part] >= 0)
            least[at, own[part][at]] = most[at, own[part][at]] = -np.inf
            needed = np.partition(least, -k, axis=1)[:, -k] if k < len(ids) else np.full(len(part), -np.inf)
            possible = (most >= needed[:, None]) & (most > -np.inf)
            settled = (possible.sum(axis=1) <= max(k, len(ids) * LEFT)) | (share == 1)
            query, place = np.nonzero(possible & settled[:, None])
            score = np.einsum("pd,pd->p", queries[part[query]], vectors[place])
            order = np.lexsort((place, -score, query))
            order = order[np.arange(len(order)) - np.searchsorted(query, query[order]) < k]
            found.append((part[query[order]], place[order], score[order]))
            unsettled.append(part[~settled])
        waiting = np.concatenate(unsettled) if unsettled else waiting
    query, place, score = map(np.concatenate, zip(*found))
    return query, place, score


def top_vectors(vectors: DataFrame, queries: DataFrame, k: int, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding", **sizes: int) -> DataFrame:
    """query_id, rank, vec_id and score of the k best rows of `vectors` for each row of `queries`."""

    def search(shard: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        ids, asked = shard["id"].to_numpy(), block["id"].to_numpy()
        query, place, score = top_of_shard(np.stack(shard["vector"]), ids, np.stack(block["vector"]), asked, k)
        return pd.DataFrame({"query_id": asked[query], "vec_id": ids[place], "score": as_long(score)})

    rows, asked = (whole_vectors(table, scale, id_col, vector_col) for table in (vectors, queries))
    found = search_shards(rows, asked, search, "query_id long, vec_id long, score long", **sizes)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
