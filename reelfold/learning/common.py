"""Shared utilities for the supervised models."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from reelfold.sources.store import load, store

logger = logging.getLogger(__name__)


def fit_linear(
    estimator: LinearRegression | LogisticRegression,
    training_data: DataFrame,
    feature_columns: Sequence[str],
    path: str,
) -> None:
    """Fit a linear model that predicts ``label``, and save the intercept and one named weight per feature.

    With fewer than two distinct labels, fitting is skipped and the intercept and weights are all zero.
    """
    weights = dict.fromkeys(["intercept", *feature_columns], 0.0)
    if training_data.selectExpr("min(label) < max(label)").first()[0]:
        model = estimator.fit(
            training_data.select(
                "label", array_to_vector(F.array(*feature_columns)).alias("features")
            )
        )
        weights = dict(
            zip(weights, [model.intercept, *model.coefficients.toArray().tolist()])
        )
    single_row = training_data.sparkSession.range(1, numPartitions=1)
    store(
        single_row.select(
            [F.lit(weight).alias(name) for name, weight in weights.items()]
        ),
        path,
    )


def load_linear_score(spark: SparkSession, path: str) -> Column:
    """Load a model saved by ``fit_linear`` and return its score as an expression over the feature columns."""
    weights = load(spark, path).first().asDict()
    intercept = F.lit(weights.pop("intercept"))
    return sum((F.col(name) * weight for name, weight in weights.items()), intercept)


def report_metrics(metrics: DataFrame, model_dir: str) -> Row:
    """Save a single row of evaluation metrics under ``model_dir``, then log and return it."""
    row = store(metrics, f"{model_dir}/quality").first()
    logger.info("Quality of the model in %s: %s", model_dir, row.asDict())
    return row
