"""Allow and block urls by host and path rules, as a sort-merge range join.

A host's key is its labels in reverse, each followed by a dot, so a host and
all its subdomains share a prefix and lie in one interval of the key order.
Rules and urls are sorted together by key. The sweep keeps the stack of rules
whose interval is open: a rule's start brings the stack with it, its end
brings back the stack around it, and a url reads the latest one. Among those
rules, the longest whose path starts the url's path decides.

Urls are dealt over many sweeps by a hash, and each sweep reads all rules in
order, so a host with a third of all urls is spread like any other, and rules
are never held in memory as a whole.

A null url, or one without `://`, has an empty host and path; only rules for
the empty host fit it. Repeated urls each get a verdict. Of equally long
rules, `block` wins.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Sweeps for each shuffle partition: several, so that partitions fill evenly.
SWEEPS = 4


def url_host(url: Column) -> Column:
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), URL_PARTS, 1), CAPITALS, SMALL)


def url_path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), URL_PARTS, 2)


def host_key(host: Column) -> Column:
    """`www.example.com` as the bytes of `com.example.www.`; the empty host's key is empty."""
    labels = F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))
    return F.encode(F.when(host == "", "").otherwise(labels), "UTF-8")


def rule_events(rules: DataFrame) -> DataFrame:
    """For each rule host, the start and the end of its interval, with the stack of rules that holds from there on."""
    rule = F.struct(
        (F.length("host") + F.length("path")).alias("length"),
        "verdict",
        F.concat("host", "path").alias("name"),
        "path",
    )
    hosts = rules.groupBy("host").agg(F.collect_set(rule).alias("own"))
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(2), F.size(labels) + 1), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    around = (
        hosts.where("host != ''").select("host", F.explode(parents).alias("parent"))
        .join(hosts.select(F.col("host").alias("parent"), F.col("own").alias("outer")), "parent")
        .groupBy("host").agg(F.flatten(F.collect_list("outer")).alias("outer"))
    )
    stacks = hosts.join(around, "host", "left").withColumn("outer", F.coalesce("outer", F.slice("own", 1, 0)))
    key = host_key(F.col("host"))
    start = F.struct(key.alias("key"), F.lit(1).alias("turn"), F.concat("outer", "own").alias("stack"))
    end = F.struct(F.concat(key, F.unhex(F.lit("FF"))).alias("key"), F.lit(0).alias("turn"), F.col("outer").alias("stack"))
    return stacks.select(F.inline(F.array(start, end)))


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str, str]], url_col: str = "url", default: str = "allow") -> DataFrame:
    """`pages` with host, path, the deciding rule (null if none fits) and its verdict, or the default one.

    Rules are (host, path, verdict). Columns of the new names are replaced.
    """
    spark = pages.sparkSession
    sweeps = SWEEPS * int(spark.conf.get("spark.sql.shuffle.partitions"))
    events = rule_events(spark.createDataFrame(list(rules), "host string, path string, verdict string"))
    events = events.withColumn("sweep", F.explode(F.sequence(F.lit(0), F.lit(sweeps - 1))))
    urls = pages.select(
        F.struct("*").alias("page"),
        F.pmod(F.xxhash64("*"), F.lit(sweeps)).cast("int").alias("sweep"),
        host_key(url_host(F.col(url_col))).alias("key"),
        F.lit(2).alias("turn"),
    )
    order = Window.partitionBy("sweep").orderBy("key", "turn").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    swept = urls.unionByName(events, allowMissingColumns=True).withColumn("open", F.last("stack", ignorenulls=True).over(order))
    url = F.col("page").getField(url_col)
    judged = swept.where("turn = 2").withColumn("path", url_path(url)).withColumn(
        "best", F.array_max(F.filter("open", lambda rule: F.startswith(F.col("path"), rule["path"])))
    )
    return judged.select(
        *[F.col("page").getField(c).alias(c) for c in pages.columns if c not in ("host", "path", "rule", "verdict")],
        url_host(url).alias("host"),
        "path",
        F.col("best.name").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )
