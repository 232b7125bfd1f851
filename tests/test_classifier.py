"""The category classifier on held-out examples, and the re-filing of general articles."""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from feedflow.operators import classifier as clf
from feedflow.plans import classifier_jobs


def test_held_out_accuracy_beats_majority(spark, sf001, tmp_path):
    model_path = str(tmp_path / "model")
    predicted = classifier_jobs.category_classifier(spark, sf001, model_path=model_path).cache()
    n = predicted.count()
    assert n > 100
    assert predicted.where(~F.col("predicted").isin(clf.REQUESTED_CATEGORIES)).count() == 0
    accuracy = predicted.where(F.col("category") == F.col("predicted")).count() / n
    examples = classifier_jobs.labelled_examples(spark, sf001)
    majority = examples.where(~F.col("is_test")).groupBy("category").count().orderBy(F.desc("count")).first()[0]
    baseline = predicted.where(F.col("category") == majority).count() / n
    assert accuracy >= 0.75
    assert accuracy >= baseline + 0.25
    # The saved model reloads and gives the same predictions.
    assert os.path.isdir(model_path)
    reloaded = clf.predict(PipelineModel.load(model_path), examples.where(F.col("is_test")))
    again = {(r.partition_no, r.offset_no): r.predicted for r in reloaded.collect()}
    assert again == {(r.partition_no, r.offset_no): r.predicted for r in predicted.collect()}


def test_general_articles_get_a_specific_category(spark, sf001):
    assigned = classifier_jobs.general_article_recategorize(spark, sf001)
    rows = assigned.collect()
    assert rows
    specific = set(clf.REQUESTED_CATEGORIES) - {"general"}
    assert all(r.category == "general" and r.assigned_category in specific for r in rows)
    expected = classifier_jobs.general_only_articles(
        spark.read.parquet(os.path.join(sf001, "news_articles.parquet"))
    ).count()
    assert len(rows) == expected
