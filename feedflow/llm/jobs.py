"""Jobs that run the training-data operators over whole tables.

Each takes (spark, tables_dir), where `tables_dir` holds `<table>.parquet`.
Results carry ids and digests, which are small and can be compared anywhere;
the operators themselves return texts, spans and files.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedflow.llm import bpe, exact_dedup, mixing, near_dedup, quality, secrets, top_k, toxicity, url_rules, vector_search, warc, word_runs
from feedflow.sources.tables import read_table
from feedflow.workspace import new_run_dir

#: Rank file in the folder that TOKENIZER_DIR names.
RANKS = "byte_bpe_50k.tiktoken"
#: (host, path, verdict); a rule holds for its host and all subdomains.
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]
#: A document is called toxic from this score on.
TOXIC_FROM = 0.7
#: A document is kept from this quality on.
GOOD_FROM = 0.5
NEIGHBOURS = 20
#: Vectors whose id this number divides are searched for.
QUERY_EVERY = 20


def credential_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document: counts of plain matches, and all spans with the linked weak parts."""

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number_of(kind: str) -> Column:
        return F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    found = secrets.scan_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id", *map(number_of, secrets.KINDS[:3]),
        F.sha2(listed(F.col("base_spans")), 256).alias("base_sha256"),
        listed(F.col("secret_spans")).alias("spans"),
    )


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays of each group of texts that are equal but for white space."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    digest = F.sha2(exact_dedup.content(F.col("text")), 256)
    return exact_dedup.exact_groups(docs.withColumn("text_sha256", digest)).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document; a third of the documents, by a checksum of the id, is held out of training."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = toxicity.fit_toxicity(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"), "toxic_spans",
    )


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, and whether a corpus keeps it."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = quality.score_quality(docs, quality.fit_quality(docs))
    return scored.select("doc_id", "quality", (F.col("quality") >= GOOD_FROM).alias("kept"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_dedup.near_groups(read_table(spark, tables_dir, "documents").select("doc_id", "text"))


def token_ids(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document as token ids and back, as counts and digests."""
    vocabulary = bpe.Vocabulary(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS))
    encoded = bpe.encode_documents(read_table(spark, tables_dir, "documents").select("doc_id", "text"), vocabulary)
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def web_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page written to a new set of WARC files and read back."""
    path = f"{new_run_dir(spark, 'web-archive')}/warc"
    warc.write_archives(read_table(spark, tables_dir, "pages"), path)
    return warc.read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's url is allowed."""
    judged = url_rules.judge_urls(read_table(spark, tables_dir, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest vectors of one vector in twenty."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return vector_search.nearest_vectors(vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0), NEIGHBOURS)


def highest_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five highest inner products of one vector in fifty with all others, exactly."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    found = top_k.top_vectors(vectors, vectors.where(F.col("vec_id") % 50 == 0), 5)
    return found.select("query_id", "rank", "vec_id", "score")


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus with an equal share of text from each source, in random order."""
    return mixing.mix_sources(read_table(spark, tables_dir, "documents"))


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """How often each text repeats with a period: its runs and the text without repeats as digests, and its longest run."""
    found = word_runs.fold_runs(docs.select("doc_id", "text"))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    by_length = F.array_sort(F.transform("runs", lambda r: F.struct((-r["length"]).alias("shortness"), r["start"].alias("start"), r["period"].alias("period"))))
    longest = found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), F.get(by_length, F.lit(0)).alias("run"), lines.alias("lines"), "folded")
    length = -F.col("run.shortness").cast("long")
    return longest.select(
        "doc_id", "n_runs", F.col("run.start").cast("long").alias("start"), length.alias("length"), F.col("run.period").cast("long").alias("period"),
        F.floor(1000 * length / F.col("run.period")).alias("exponent_milli"),
        F.sha2(F.array_join("lines", ""), 256).alias("runs_sha256"), F.sha2("folded", 256).alias("collapsed_sha256"),
    )
