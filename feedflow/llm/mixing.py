"""Mix sources to target weights by Poisson replication.

A source's repetition rate is its target share of the mixture over its
present amount of text. Every document repeats k times, k drawn from the
Poisson distribution with that mean by inverting it at a uniform number
hashed from the document and a seed. So every document decides alone, reruns
agree, and no group is gathered. The copies are then dealt out in an order
hashed from the same numbers.

Null sources are a source of their own. Sources without a weight, and those
whose texts are all empty, do not enter the mixture. A null text has no
length. Rows that repeat whole repeat equally often.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from feedflow.workspace import new_run_dir


def poisson_quantile(rate: float, chance: np.ndarray) -> np.ndarray:
    """The smallest k with P(X <= k) >= chance, for a Poisson variable X of the given mean."""
    if not rate > 0:
        return np.zeros(len(chance), dtype=np.int64)
    reach = 40 + 12 * math.sqrt(rate)
    low = max(0, int(rate - reach))
    k = np.arange(low, int(rate + reach) + 1)
    log_mass = -rate + low * math.log(rate) - math.lgamma(low + 1)
    steps = np.concatenate(([0.0], np.log(rate / k[1:])))
    return k[np.minimum(np.searchsorted(np.cumsum(np.exp(log_mass + np.cumsum(steps))), chance), len(k) - 1)]


@F.arrow_udf(LongType())
def repetitions(rates: pa.Array, chances: pa.Array) -> pa.Array:
    rate, chance = rates.to_numpy(zero_copy_only=False), chances.to_numpy(zero_copy_only=False)
    counts = np.zeros(len(rate), dtype=np.int64)
    for value in np.unique(rate):
        chosen = rate == value
        counts[chosen] = poisson_quantile(value, chance[chosen])
    return pa.array(counts)


def uniform(bits: Column) -> Column:
    """A 64-bit hash as a number between 0 and 1, both excluded."""
    return (F.shiftrightunsigned(bits, 11) + F.lit(0.5)) / F.lit(float(1 << 53))


def repetition_rates(docs: DataFrame, weights: Mapping[str, float] | None, epochs: float, source_col: str, text_col: str) -> DataFrame:
    """One row for each source of the mixture: its name as `_source` and its mean number of repetitions as `_rate`."""
    amounts = docs.groupBy(F.col(source_col).alias("_source")).agg(F.sum(F.length(text_col)).alias("_amount"))
    amounts = amounts.where("_amount > 0").withColumn("_weight", F.lit(1.0))
    if weights is not None:
        given = docs.sparkSession.createDataFrame(list(weights.items()), "_name string, _weight double")
        amounts = amounts.drop("_weight").join(given, F.col("_source").eqNullSafe(F.col("_name"))).where("_weight > 0")
    total = amounts.agg(F.sum("_amount").alias("amount"), F.sum("_weight").alias("weight")).first()
    share = F.col("_weight") / F.lit(total.weight or 1.0)
    return amounts.select("_source", (share * F.lit(epochs * (total.amount or 0)) / F.col("_amount")).alias("_rate"))


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str, float] | None = None,
    epochs: float = 1.0,
    seed: int = 0,
    source_col: str = "source",
    text_col: str = "text",
    id_col: str = "doc_id",
) -> DataFrame:
    """`docs` repeated to the target weights and shuffled, with the number of each copy as `copy`, from 1.

    `weights` gives each source's share of the characters (none: all sources
    alike); `epochs` is the expected length of the mixture as a multiple of
    what the mixed sources hold.
    """
    spark = docs.sparkSession
    run = new_run_dir(spark, "mixing")
    # Written first, so that Spark knows the table's size when it plans the join.
    repetition_rates(docs, weights, epochs, source_col, text_col).write.parquet(f"{run}/rates")
    rates = spark.read.parquet(f"{run}/rates")
    # The rows travel as one column, so that none of their names can clash with those made here.
    drawn = docs.select(F.struct("*").alias("row"), F.col(source_col).alias("source"), F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)).alias("draw"))
    counted = drawn.join(rates, drawn["source"].eqNullSafe(rates["_source"]))
    counted = counted.withColumn("count", repetitions("_rate", uniform(F.col("draw")))).where("count > 0")
    copies = counted.select("row", "draw", F.explode(F.sequence(F.lit(1), F.col("count").cast("int"))).alias("copy"))
    placed = copies.withColumn("place", F.xxhash64(F.lit(seed), "draw", "copy")).repartition("place").sortWithinPartitions("place")
    return placed.select(*[F.col("row")[c].alias(c) for c in docs.columns if c != "copy"], "copy")
