"""Hard negatives: for an anchor and a positive, the rows of other labels that score nearly as high.

An inverted multi-index finds them. Vectors are cut in half, each half has a
codebook, and the nearest codewords of both halves name a vector's cell. No
vector of a codeword scores higher with half an anchor than the codeword does,
plus the anchor's length times the codeword's radius; the sum over both halves
bounds a cell. For each anchor a heap visits the cells by falling bound. A
search stops once the next bound certifies that no later cell can change its
result, so results are exact whatever the codebooks are.

Positives are searched first, as the best rows of the anchor's label over all
shards. Each then opens a window of scores in which its negatives are searched.

Rows with a null label take no part; `integer_vectors` names the others that
do not. Ties go to the smaller id, and a repeated id counts once.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedflow.llm.integer_vectors import as_long, in_range, search_shards, whole_vectors
from feedflow.workspace import new_run_dir

#: Codewords for each half of a vector, and about how many vectors they are fitted on; twice as many at most.
CODEWORDS, FITTED_ON = 16, 8_192
#: Vectors scored before the first test whether a search can stop; each further step takes twice as many.
FIRST_STEP = 256


def fit_codebook(halves: np.ndarray, size: int = CODEWORDS, rounds: int = 10) -> np.ndarray:
    """Codewords by k-means; each begins at the vector farthest from those before it."""
    words = halves[:1]
    distance = ((halves - words) ** 2).sum(axis=1)
    while len(words) < size and distance.max() > 0:
        words = np.vstack((words, halves[distance.argmax()]))
        distance = np.minimum(distance, ((halves - words[-1]) ** 2).sum(axis=1))
    for _ in range(rounds):
        near = nearest_word(halves, words)
        words = np.stack([halves[near == i].mean(axis=0) if (near == i).any() else word for i, word in enumerate(words)])
    return words


def nearest_word(halves: np.ndarray, words: np.ndarray) -> np.ndarray:
    return ((words**2).sum(axis=1) - 2 * halves @ words.T).argmin(axis=1)


def fit_codebooks(rows: DataFrame) -> dict[int, list[np.ndarray]]:
    """Two codebooks for each length of vectors, fitted on about FITTED_ON rows that a hash of the id chooses."""
    every = max(1, rows.count() // FITTED_ON)
    chosen = rows.where(F.pmod(F.xxhash64("id"), F.lit(every)) == 0).limit(2 * FITTED_ON).select("dims", "vector").toPandas()
    books = {}
    for dims, group in chosen.groupby("dims"):
        books[dims] = [fit_codebook(half) for half in np.split(np.stack(group["vector"]), [dims // 2], axis=1)]
    return books


class MultiIndex:
    """A shard's vectors sorted by cell, with the radius of every codeword."""

    def __init__(self, vectors: np.ndarray, books: list[np.ndarray] | None):
        middle = vectors.shape[1] // 2
        halves = vectors[:, :middle], vectors[:, middle:]
        self.books = books or [np.zeros((1, half.shape[1])) for half in halves]
        words = [nearest_word(half, book) for half, book in zip(halves, self.books)]
        self.radii = [np.zeros(len(book)) for book in self.books]
        for half, book, word, radius in zip(halves, self.books, words, self.radii):
            np.maximum.at(radius, word, np.linalg.norm(half - book[word], axis=1))
        cell = words[0] * len(self.books[1]) + words[1]
        self.order = np.argsort(cell, kind="stable")
        self.starts = np.searchsorted(cell[self.order], np.arange(len(self.books[0]) * len(self.books[1]) + 1))

    def visit(self, anchor: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
        """Places of the vectors in steps of growing size, each with a bound on the scores of all that follow."""
        middle = len(anchor) // 2
        halves = anchor[:middle], anchor[middle:]
        bounds = [book @ half + np.linalg.norm(half) * radius for half, book, radius in zip(halves, self.books, self.radii)]
        ranked = [np.argsort(-bound, kind="stable") for bound in bounds]
        left, right = (bound[rank].tolist() for bound, rank in zip(bounds, ranked))
        # Rounding may lower a bound by a tiny part of the numbers that were summed.
        slack = 1 + 1e-9 * sum(np.abs(bound).max() for bound in bounds)
        heap, cells, size, enough = [(-left[0] - right[0], 0, 0)], [], 0, FIRST_STEP
        while heap:
            _, i, j = heappop(heap)
            if j + 1 < len(right):
                heappush(heap, (-left[i] - right[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(left):
                heappush(heap, (-left[i + 1] - right[0], i + 1, 0))
            cell = ranked[0][i] * len(right) + ranked[1][j]
            low, high = self.starts[cell], self.starts[cell + 1]
            if low < high:
                cells.append(self.order[low:high])
                size += high - low
            if cells and (size >= enough or not heap):
                yield np.concatenate(cells), slack - heap[0][0] if heap else -np.inf
                cells, size, enough = [], 0, 2 * enough


def best_in_windows(index: MultiIndex, vectors: np.ndarray, allowed: np.ndarray, anchor: np.ndarray, windows: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each window (least, greatest score): places and scores of its k best allowed vectors, places in id order."""
    best = [(np.empty(0, np.int64), np.empty(0))] * len(windows)
    going = range(len(windows))
    for places, bound in index.visit(anchor):
        places = places[allowed[places]]
        scores = in_range(vectors[places] @ anchor)
        for w in going:
            inside = (scores >= windows[w, 0]) & (scores <= windows[w, 1])
            place = np.concatenate((best[w][0], places[inside]))
            score = np.concatenate((best[w][1], scores[inside]))
            top = np.lexsort((place, -score))[:k]
            best[w] = place[top], score[top]
        # A window is certain once later cells score below its k-th best, or below the window.
        going = [w for w in going if bound >= (best[w][1][-1] if len(best[w][1]) == k else windows[w, 0])]
        if not going:
            break
    return best


def search_windows(rows: DataFrame, asked: DataFrame, books: dict[int, list[np.ndarray]], same_label: bool, k: int, **sizes: int) -> DataFrame:
    """The k best rows for each anchor (id, vector, dims, label) and each of its `windows` (array of [least, greatest])."""

    def search(shard: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        vectors, ids = np.stack(shard["vector"]), shard["id"].to_numpy()
        labels, names = pd.factorize(shard["label"])
        number = {name: i for i, name in enumerate(names)}
        index = MultiIndex(vectors, books.get(vectors.shape[1]))
        found = []
        for anchor in block.itertuples():
            allowed = ((labels == number.get(anchor.label, -1)) == same_label) & (ids != anchor.id)
            windows = np.stack(anchor.windows)
            for window, (places, scores) in enumerate(best_in_windows(index, vectors, allowed, anchor.vector, windows, k)):
                found.append(pd.DataFrame({"anchor_id": anchor.id, "place": window, "other_id": ids[places], "score": as_long(scores)}))
        return pd.concat(found)

    found = search_shards(rows, asked, search, "anchor_id long, place int, other_id long, score long", **sizes)
    best = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "other_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def mine_hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, least_percent: int = 80, most_percent: int = 100,
    scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", **sizes: int,
) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    An anchor's positives are the best other rows of its label. A negative has
    another label and scores between `least_percent` and `most_percent` of the positive.
    """
    label = F.col(label_col).cast("string").alias("label")
    rows, asked = (whole_vectors(t, scale, id_col, vector_col, label).where("label IS NOT NULL") for t in (vectors, anchors))
    books = fit_codebooks(rows)
    everything = F.array(F.array(F.lit(float("-inf")), F.lit(float("inf"))))
    path = new_run_dir(vectors.sparkSession, "hard-negatives")
    search_windows(rows, asked.withColumn("windows", everything), books, True, positives, **sizes).write.parquet(path)
    found = vectors.sparkSession.read.parquet(path).select(
        "anchor_id", (F.col("rank") - 1).alias("place"), F.col("other_id").alias("positive_id"), F.col("score").alias("positive_score")
    )
    # Scores are whole, so a window ends at the next whole numbers within it.
    score = F.col("positive_score").cast("double")
    window = F.array(F.ceil(score * least_percent / 100).cast("double"), F.floor(score * most_percent / 100).cast("double"))
    windows = F.array_sort(F.collect_list(F.struct("place", window.alias("window"))))["window"]
    asked = asked.join(found.groupBy(F.col("anchor_id").alias("id")).agg(windows.alias("windows")), "id")
    mined = search_windows(rows, asked, books, False, negatives, **sizes).join(found, ["anchor_id", "place"])
    return mined.select(
        "anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
