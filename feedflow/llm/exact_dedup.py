"""Exact duplicates: texts that are equal once white space is deleted.

Rows group by a 128-bit hash of their content. A group's size and best row
come from aggregations that combine before the shuffle, so a text held by a
third of all rows costs no more than any other. Hashes can collide, so the
texts of every larger group are compared byte by byte: a group holds one text
exactly when its smallest and greatest content are equal. A group that fails
this is split by content.

Null texts count as empty, and empty texts are equal to each other. Of equal
texts, the row with the most characters stays, then the smallest id; a null
id loses to any other. Every input row gets a result row, repeated rows too.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedflow.workspace import new_run_dir

#: The characters that do not count when texts are compared.
WHITE_SPACE = " \t\n\x0b\x0c\r"
#: A text is frequent if more than one row in this many holds it; its copies are compared in SALTS parts.
FREQUENT_TEXTS, SALTS = 1_000, 32


def content(text: Column) -> Column:
    """The text without white space; null gives the empty text."""
    return reduce(lambda c, space: F.replace(c, F.lit(space), F.lit("")), WHITE_SPACE, F.coalesce(text, F.lit("")))


def content_md5(text: Column) -> Column:
    return F.unhex(F.md5(text))


def exact_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    content_hash: Callable[[Column], Column] = content_md5,
) -> DataFrame:
    """The columns of `docs` but the text, with content_hash, keep_id, group_size and kept.

    Columns that already have one of those names are replaced. `content_hash`
    may be any hash: a weak one only means more groups to split.
    """
    spark = docs.sparkSession
    run = new_run_dir(spark, "exact-dedup")
    made = ("content_hash", "keep_id", "group_size", "kept", "_chars", "_content")
    carried = [c for c in docs.columns if c not in (text_col, *made)]
    hashed = docs.withColumn("_content", content(F.col(text_col))).withColumn("content_hash", content_hash(F.col("_content")))
    columns = [*carried, "content_hash", F.coalesce(F.length(text_col), F.lit(0)).alias("_chars")]
    hashed.select(*columns).write.parquet(f"{run}/rows")
    rows = spark.read.parquet(f"{run}/rows")

    rows.groupBy("content_hash").agg(F.count(F.lit(1)).alias("copies")).where("copies > 1").write.parquet(f"{run}/shared")
    shared = spark.read.parquet(f"{run}/shared")
    # The copies of a frequent text are dealt to several tasks, which combine them before they meet.
    frequent = F.col("copies") > F.lit(rows.count() // FREQUENT_TEXTS)
    named = shared.where(frequent).select("content_hash", F.lit(SALTS).alias("salts"))  # fewer than FREQUENT_TEXTS rows
    part = F.spark_partition_id() % F.coalesce("salts", F.lit(1))
    salted = hashed.join(F.broadcast(named), "content_hash", "left").select("content_hash", "_content", part.alias("salt"))
    salts = F.sequence(F.lit(0), F.when(frequent, SALTS - 1).otherwise(0))
    texts = salted.join(shared.select("content_hash", F.explode(salts).alias("salt")), ["content_hash", "salt"], "left_semi")
    extremes = texts.groupBy("content_hash").agg(F.min("_content").alias("low"), F.max("_content").alias("high"))
    extremes.where("low != high").select("content_hash").write.parquet(f"{run}/collided")
    collided = spark.read.parquet(f"{run}/collided")
    if not collided.isEmpty():
        mixed = hashed.join(collided, "content_hash", "left_semi")
        order = Window.partitionBy("content_hash").orderBy("_content")
        numbered = mixed.select("content_hash", "_content").distinct().withColumn("_text", F.row_number().over(order))
        split = mixed.join(numbered, ["content_hash", "_content"]).withColumn(
            "content_hash", F.concat("content_hash", F.unhex(F.hex("_text")))
        )
        rows = rows.join(collided, "content_hash", "left_anti").unionByName(split.select(*columns))

    best = F.min_by(F.col(id_col), F.struct(-F.col("_chars"), F.col(id_col).isNull(), F.col(id_col)))
    groups = rows.groupBy("content_hash").agg(F.count(F.lit(1)).alias("group_size"), best.alias("keep_id"))
    groups.where("group_size > 1").write.parquet(f"{run}/groups")
    joined = rows.join(spark.read.parquet(f"{run}/groups"), "content_hash", "left")
    alone = F.col("group_size").isNull()
    return joined.select(
        *carried,
        "content_hash",
        F.when(alone, F.col(id_col)).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (alone | F.col(id_col).eqNullSafe(F.col("keep_id"))).alias("kept"),
    )


def drop_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    content_hash: Callable[[Column], Column] = content_md5,
) -> DataFrame:
    """`docs` with one row of each group of equal texts; a row that repeats under one id stays once."""
    # Rows are found again by a hash for which no colliding texts can be made; that of the groups may collide.
    digest = F.unhex(F.sha2(content(F.col(text_col)), 256)).alias("_digest")
    kept = exact_groups(docs.select(id_col, text_col, digest), id_col, text_col, content_hash).where("kept")
    # A struct compares null ids as equal, and keeps the join and the last step on one partitioning.
    keys = kept.select(F.struct(id_col, "_digest").alias("key"))
    # The rows travel as one column, so that none of their names can clash with the key.
    keyed = docs.select(F.struct("*").alias("row"), F.struct(F.col(id_col), digest).alias("key"))
    return keyed.join(keys, "key", "left_semi").dropDuplicates(["key"]).select("row.*")
