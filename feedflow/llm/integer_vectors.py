"""Vectors with whole-number components, dealt over shards for exact searches by inner product.

A component x becomes floor(scale * x), so scores are whole numbers and do not
depend on the order of summation; they are exact below 2**53 and cut to the
range of a long beyond it. Rows with a null id, a null vector or a null or
non-finite component take no part. Vectors of different lengths never meet.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of a shard and queries of a block: one task holds one of each.
SHARD_ROWS, BLOCK_ROWS = 16_384, 8_192
KEYS = ["dims", "shard", "block"]


def whole_vectors(rows: DataFrame, scale: int, id_col: str, vector_col: str, *others: str) -> DataFrame:
    """id, vector (whole numbers as doubles), dims and the other columns of the rows that take part."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    named = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), *others)
    usable = named.where(F.col("id").isNotNull() & F.col("vector").isNotNull()).where(finite)
    whole = F.transform("vector", lambda x: F.floor(x * scale).cast("double"))
    return usable.withColumns({"vector": whole, "dims": F.size("vector")})


def one_per_id(frame: pd.DataFrame) -> pd.DataFrame:
    """Rows by id; of rows that repeat an id, the one whose vector sorts first, then whose label does."""
    if not frame["id"].is_unique:
        labels = frame["label"] if "label" in frame else [""] * len(frame)
        order = pd.Series(list(zip(frame["vector"].map(tuple), labels)), frame.index)
        frame = frame.assign(order=order).sort_values(["id", "order"]).drop_duplicates("id").drop(columns="order")
    return frame.sort_values("id", ignore_index=True)


def search_shards(
    rows: DataFrame, asked: DataFrame, search: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], found: str,
    shard_rows: int = SHARD_ROWS, block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Call `search` on every shard of `rows` with every block of `asked`, and return all that it finds.

    Both hold id, dims and vector. Rows are dealt by a hash of the id, so rows
    of one id share a shard. The number of tasks is set here: these tables are
    small for the work they cause, and Spark would merge their partitions.
    """
    shards = max(1, -(-rows.count() // shard_rows))
    blocks = max(1, -(-asked.count() // block_rows))

    def place(count: int, seed: int):
        return F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(count)).cast("int")

    def every(count: int):
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    dealt = rows.withColumn("shard", place(shards, 1)).withColumn("block", every(blocks)).repartition(shards * blocks, *KEYS)
    asking = asked.withColumn("block", place(blocks, 2)).withColumn("shard", every(shards)).repartition(shards * blocks, *KEYS)

    def look(shard: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if shard.empty or block.empty:
            return pd.DataFrame({name.split()[0]: [] for name in found.split(",")}, dtype=object)
        return search(one_per_id(shard), one_per_id(block))

    return dealt.groupBy(*KEYS).cogroup(asking.groupBy(*KEYS)).applyInPandas(look, found)


def in_range(scores: np.ndarray) -> np.ndarray:
    """Scores cut to the range of a 64-bit integer."""
    return np.clip(scores, -(2.0**63), 2.0**63 - 1024)


def as_long(scores: np.ndarray) -> np.ndarray:
    return in_range(scores).astype(np.int64)
