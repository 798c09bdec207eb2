"""Shared helpers for building feature vectors, fitting models and reporting holdout metrics."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from tillhouse.sources.literals import create_literal_df
from tillhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

RIDGE_REG_PARAM = 1e-4


def feature_vector(features: Sequence[str]) -> Column:
    """Assemble SQL expressions into an MLlib feature vector."""
    return array_to_vector(expr(f"CAST(array({', '.join(features)}) AS array<double>)"))


def examples(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Build a weighted training set.

    Two synthetic rows with negligible weight are added so that fitting succeeds even with no sales history.
    """
    observed = df.select(feature_vector(features), expr(f"double({label})"), lit(1.0))
    synthetic_labels = df.sparkSession.range(0, 2, numPartitions=1)
    synthetic = synthetic_labels.select(
        feature_vector(["0"] * len(features)), expr("double(id)"), lit(1e-6)
    )
    return observed.union(synthetic).toDF("features", "label", "weight")


def fit_log_amount(
    df: DataFrame, features: Sequence[str], label: str
) -> LinearRegressionModel:
    """Fit a ridge regression on a label of the form ln(1 + amount), in a single pass over the data."""
    return LinearRegression(
        weightCol="weight", regParam=RIDGE_REG_PARAM, solver="normal"
    ).fit(examples(df, features, label))


def predicted_amount() -> Column:
    """Convert a log-scale ``prediction`` back to a finite, non-negative amount."""
    return expr("expm1(least(greatest(prediction, 0), 80))")


def compute_squared_log_errors(
    df: DataFrame, actual_col: str, forecasts: Mapping[str, str]
) -> dict[str, float]:
    """Return the sum of squared differences between ln(1 + forecast) and ln(1 + actual) for each forecast."""
    error_exprs = (
        f"sum(pow(log1p({forecast}) - log1p({actual_col}), 2)) AS {name}"
        for name, forecast in forecasts.items()
    )
    return df.selectExpr(*error_exprs).first().asDict()


def report_model_metrics(
    output: Warehouse, name: str, metrics: Mapping[str, float | None]
) -> None:
    """Log a model's holdout metrics and write them to the ``<name>_qualidade`` table."""
    log.info("%s on held-out data: %s", name, dict(metrics))
    metrics_df = create_literal_df(
        output.spark, {"medida": "string", "valor": "double"}, metrics.items()
    )
    output.table(f"{name}_qualidade").replace(metrics_df)
