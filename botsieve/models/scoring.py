"""Helpers to train, save and apply binary classifiers that predict the probability that ``label`` is true."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if

from botsieve.session import cached

_ROWS_PER_PARTITION = 250_000


def build_random_forest(seed: int = 0) -> Estimator:
    """Build a random forest, suited to bot types that occupy different regions of the feature space."""
    return RandomForestClassifier(
        labelCol="target", numTrees=60, maxDepth=6, minInstancesPerNode=3, seed=seed
    )


def build_logistic_regression() -> Estimator:
    """Build a logistic regression, suited to monotonic features. It is robust on small samples and trains quickly."""
    return LogisticRegression(labelCol="target", regParam=0.003, maxIter=25, tol=1e-4)


def train_model(
    examples: DataFrame,
    key_cols: Sequence[str],
    feature_cols: Sequence[str],
    estimator: Estimator,
) -> PipelineModel | None:
    """Fit a model to rows with a boolean ``label``. Returns None unless both classes are present.

    Examples are partitioned and sorted by ``key_cols`` to make training deterministic.
    """
    total_count, positive_count = examples.agg(count("*"), count_if("label")).first()
    if positive_count in (0, total_count):
        return None
    training_data = (
        examples.select(
            *key_cols, *feature_cols, col("label").cast("double").alias("target")
        )
        .repartition(total_count // _ROWS_PER_PARTITION + 1, *key_cols)
        .sortWithinPartitions(*key_cols)
    )
    with cached(training_data):
        assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
        return Pipeline(stages=[assembler, estimator]).fit(training_data)


def with_score(
    df: DataFrame, model: PipelineModel | None, fallback: Column
) -> DataFrame:
    """Add ``score``, from 0 to 1: the predicted probability, or ``fallback`` if ``model`` is None."""
    if model is None:
        return df.withColumn("score", fallback)
    return model.transform(df).select(
        *df.columns, vector_to_array("probability")[1].alias("score")
    )


def save_and_reload_model(
    model: PipelineModel | None, path: str
) -> PipelineModel | None:
    """Save a model to a new directory and reload it, so that scoring uses the same artifact that consumers load."""
    if model is None:
        return None
    model.save(path)
    return PipelineModel.load(path)


def peak_score(threshold: int) -> Column:
    """Return a score based only on ``peak_count``, equal to 0.5 at the rule's threshold."""
    return col("peak_count") / (col("peak_count") + threshold)
