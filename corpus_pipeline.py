"""Turn raw documents into a tokenised training corpus, one stage after another.

Every stage reads what the one before has written, so a lost executor costs at
most one stage. Stages take and return the columns of `documents`, but for
the last, which returns token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedflow.llm import bpe, exact_dedup, mixing, near_dedup, quality
from feedflow.llm.jobs import GOOD_FROM, RANKS
from feedflow.sources.tables import read_table
from feedflow.workspace import new_run_dir


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality scorer rejects."""
    scored = quality.score_quality(docs, quality.fit_quality(docs))
    return scored.where(F.col("quality") >= GOOD_FROM).select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of texts that are equal but for white space."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of near duplicates."""
    return near_dedup.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and shuffle documents until every source holds the same share of the text."""
    return mixing.mix_sources(docs).select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text."""
    vocabulary = bpe.Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], RANKS))
    encoded = bpe.encode_documents(docs, vocabulary)
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    return encoded.select("doc_id", "lang", "source", "token_ids", F.size("token_ids").alias("n_tokens"), (F.col("decoded") == text).alias("exact"))


STAGES = [
    ("quality", keep_good),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("source mixture", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table `documents` of the folder `sf_dir`."""
    path = new_run_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
