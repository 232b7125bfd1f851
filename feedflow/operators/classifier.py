"""A category classifier over article titles and descriptions (Spark ML).

Features come from the title and description only: tokens split at
non-word characters and lower-cased, and their hashed counts; the model is
multinomial naive Bayes, which trains in one aggregation pass over the
data. Training and prediction are distributed Spark ML stages, and the
fitted pipeline is saved for reuse.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The categories the poller requests.
REQUESTED_CATEGORIES = ["sports", "business", "entertainment", "health", "science", "technology", "general"]


def article_text(title: Column, description: Column) -> Column:
    return F.concat_ws(" ", F.coalesce(title, F.lit("")), F.coalesce(description, F.lit("")))


def is_test_example(url: Column) -> Column:
    """Held-out split: the MD5 of the UTF-8 url starts with 0, 1, 2 or 3 (null urls train)."""
    return F.coalesce(F.substring(F.md5(url.cast("binary")), 1, 1).isin("0", "1", "2", "3"), F.lit(False))


def build_pipeline(num_features: int = 1 << 18, smoothing: float = 1.0) -> Pipeline:
    labels = StringIndexer(inputCol="category", outputCol="label")
    tokens = RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"\W+", toLowercase=True)
    counts = HashingTF(inputCol="tokens", outputCol="features", numFeatures=num_features)
    model = NaiveBayes(featuresCol="features", labelCol="label", smoothing=smoothing, modelType="multinomial")
    return Pipeline(stages=[labels, tokens, counts, model])


def train(examples: DataFrame, path: str | None = None) -> PipelineModel:
    """Fit the pipeline on (title, description, category) rows; save it when `path` is given."""
    labelled = examples.where(F.col("category").isNotNull())
    fitted = build_pipeline().fit(labelled.withColumn("text", article_text(F.col("title"), F.col("description"))))
    if path is not None:
        fitted.write().save(path)
    return fitted


def predict(model: PipelineModel, rows: DataFrame, allowed: list[str] | None = None) -> DataFrame:
    """Add `predicted`, a category name; with `allowed`, the best-scoring allowed category."""
    labels = model.stages[0].labelsArray[0]
    scored = rows.withColumn("text", article_text(F.col("title"), F.col("description")))
    for stage in model.stages[1:]:  # the first indexes known categories, which a row to predict need not have
        scored = stage.transform(scored)
    if allowed is None:
        named = IndexToString(inputCol="prediction", outputCol="predicted", labels=list(labels)).transform(scored)
    else:
        from pyspark.ml.functions import vector_to_array

        probs = vector_to_array(F.col("rawPrediction"))
        options = [(i, name) for i, name in enumerate(labels) if name in allowed]
        best = F.greatest(*[F.struct(probs[i].alias("p"), F.lit(name).alias("name")) for i, name in options])
        named = scored.withColumn("predicted", best.getField("name"))
    return named.drop("text", "tokens", "features", "rawPrediction", "probability", "prediction")
