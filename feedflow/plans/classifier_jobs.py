"""Jobs that learn the category of an article and re-file general articles."""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedflow.operators import classifier as clf
from feedflow.operators import ingest as ing
from feedflow.plans.ingest_jobs import staged_topic
from feedflow.sources.tables import read_store
from feedflow.workspace import new_run_dir


def labelled_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records kept by the per-batch url dedup whose category is one the poller requests."""
    staged = staged_topic(spark, tables_dir, "labelled_examples").select(
        "partition_no", "offset_no", "arrived_at", "batch_id", "reason", "title", "description", "url",
        "publishedAt", "source", "category", "published_ts",
    )
    kept = ing.dedup_per_batch(ing.accepted(staged).drop("reason"))
    return kept.where(F.col("category").isin(clf.REQUESTED_CATEGORIES)).select(
        "partition_no", "offset_no", "category", "title", "description", "url",
        clf.is_test_example(F.col("url")).alias("is_test"),
    )


def category_classifier(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Train on the training split, save the model, and predict the held-out split.

    Returns one row per test example with its label and the predicted category.
    """
    run_dir = new_run_dir(spark, "category_classifier")
    # Both splits come from one decode and dedup pass, written once.
    labelled_examples(spark, tables_dir).write.parquet(os.path.join(run_dir, "examples"))
    examples = spark.read.parquet(os.path.join(run_dir, "examples"))
    path = model_path or os.path.join(run_dir, "model")
    model = clf.train(examples.where(~F.col("is_test")), path)
    tested = clf.predict(model, examples.where(F.col("is_test")))
    return tested.select("partition_no", "offset_no", "category", "predicted")


def general_only_articles(store: DataFrame) -> DataFrame:
    """Stored rows whose url is filed under `general` and under no other category."""
    per_url = store.where(F.col("url").isNotNull()).groupBy("url").agg(
        F.count_distinct("category").alias("_n"), F.max(F.col("category") == "general").alias("_general")
    )
    only = per_url.where((F.col("_n") == 1) & F.col("_general")).select("url")
    return store.where(F.col("category") == "general").join(only, "url", "left_semi")


def general_article_recategorize(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Assign each stored article filed only under general to one of the six specific categories.

    The classifier is trained on the topic's kept records (all of them, both
    splits) unless a saved model is given.
    """
    if model_path is not None:
        model = PipelineModel.load(model_path)
    else:
        path = os.path.join(new_run_dir(spark, "general_article_recategorize"), "model")
        model = clf.train(labelled_examples(spark, tables_dir), path)
    specific = [c for c in clf.REQUESTED_CATEGORIES if c != "general"]
    rows = general_only_articles(read_store(spark, tables_dir))
    predicted = clf.predict(model, rows, allowed=specific)
    return predicted.select(
        "category", "publishedat", "new_id", "title", "description", "url", "source",
        F.col("predicted").alias("assigned_category"),
    )

