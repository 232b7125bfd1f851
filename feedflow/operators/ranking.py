"""Exact ranks over a total order without moving a group into one task.

A window `row_number()` over a whole table, or over a group holding a third
of it, runs in a single task. Here rows are range-partitioned on
(group, order) so a large group spreads over many partitions; each row's
position inside its partition comes from `monotonically_increasing_id`
(whose low 33 bits count rows within the partition), and a small table of
per-partition counts, summed in partition order, gives every partition its
starting rank. The partitioned rows are written out before they are counted:
Spark chooses range bounds from a sample, so computing them once for the
counts and once for the ranks could place rows differently.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedflow.workspace import new_run_dir


def _orderings(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(o) if isinstance(o, str) else o for o in order]


def _default_partitions(df: DataFrame) -> int:
    """The larger of twice the cluster's cores and the shuffle partition setting.

    Range partitions are not split later by adaptive execution, so the count
    follows the setting a cluster sizes for its data.
    """
    configured = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    try:
        return max(configured, df.sparkSession.sparkContext.defaultParallelism * 2)
    except Exception:  # sessions without a SparkContext
        return configured


def with_rank(
    df: DataFrame,
    order: Sequence[Column | str],
    group_cols: Sequence[str] = (),
    name: str = "rank",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add a 1-based rank in `order` within each group (all rows when no group).

    Rows tied in `order` get distinct consecutive ranks in an unspecified order.
    """
    group_cols = list(group_cols)
    keys = [F.col(g) for g in group_cols] + _orderings(order)
    parts = num_partitions or _default_partitions(df)
    spark = df.sparkSession
    path = f"{new_run_dir(spark, 'ranking')}/laid"
    (
        df.repartitionByRange(parts, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .write.parquet(path)
    )
    laid = spark.read.parquet(path)
    counts = laid.groupBy("_pid", *group_cols).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first")
    )
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).select(
        F.col("_pid").alias("_s_pid"),
        *[F.col(g).alias(f"_s_{g}") for g in group_cols],
        "_first", "_before",
    )
    # Null group keys are a group of their own, so the join is null-safe.
    cond = F.col("_pid") == F.col("_s_pid")
    for g in group_cols:
        cond = cond & F.col(g).eqNullSafe(F.col(f"_s_{g}"))
    joined = laid.join(starts, cond)
    ranked = joined.withColumn(name, (F.col("_before") + F.col("_mid") - F.col("_first") + 1).cast("long"))
    return ranked.drop("_pid", "_mid", "_first", "_before", "_s_pid", *[f"_s_{g}" for g in group_cols])


def value_at_ranks(
    df: DataFrame,
    value_col: str,
    group_cols: Sequence[str],
    wanted: DataFrame,
) -> DataFrame:
    """The value at given 1-based ranks of each group, values sorted ascending.

    `wanted` has the group columns, `rank` and a label column `which`; the
    result has the group columns, `which` and `value`.
    """
    ranked = with_rank(df.select(*group_cols, value_col), [value_col], group_cols, name="rank")
    w = wanted.select(*[F.col(g).alias(f"_w_{g}") for g in group_cols], F.col("rank").alias("_w_rank"), "which")
    cond = F.col("rank") == F.col("_w_rank")
    for g in group_cols:
        cond = cond & F.col(g).eqNullSafe(F.col(f"_w_{g}"))
    return ranked.join(w, cond).select(*group_cols, "which", F.col(value_col).alias("value"))
