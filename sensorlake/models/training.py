"""Shared helpers for supervised models: feature assembly, model persistence and evaluation."""

import logging
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.ml import Estimator, Model
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from sensorlake.config import MAX_PLAUSIBLE_PM25
from sensorlake.functions.numeric import round_half_away
from sensorlake.sources.parquet import write_table

log = logging.getLogger(__name__)


class ScoringResult(NamedTuple):
    """A model's predictions and its metrics on held-out data."""

    predictions: DataFrame
    measures: dict[str, float | None]


def with_features(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Assemble ``columns`` into a ``features`` vector column."""
    return VectorAssembler(inputCols=list(columns), outputCol="features").transform(df)


def build_linear_regression() -> LinearRegression:
    """Build a single-pass linear regression, regularized only enough to handle collinearity."""
    return LinearRegression(solver="normal", regParam=1e-6)


def fit_and_reload(estimator: Estimator, train_df: DataFrame, output_dir: str) -> Model:
    """Fit and save a model, then return the reloaded copy, as a downstream job would see it."""
    model = estimator.fit(train_df)
    model.write().overwrite().save(f"{output_dir}/model")
    return type(model).load(f"{output_dir}/model")


def concentration(log_column: str) -> Column:
    """Convert ln(1 + PM2.5) to PM2.5, clamp it to the plausible range and round off float noise."""
    return round_half_away(
        f"least(greatest(expm1({log_column}), 0D), {MAX_PLAUSIBLE_PM25}D)", 2
    )


def compute_mae(
    scored_df: DataFrame, prediction: Column, baseline: Column
) -> dict[str, float | None]:
    """Compute the model and baseline mean absolute errors over rows with a non-null ``actual``."""
    metrics_df = scored_df.agg(
        count("actual").alias("n_test"),
        avg(F.abs(prediction - col("actual"))).alias("model_mae"),
        avg(F.abs(baseline - col("actual"))).alias("baseline_mae"),
    )
    return metrics_df.first().asDict()


def report(
    predictions: DataFrame, metrics: Mapping[str, float | None], output_dir: str
) -> ScoringResult:
    """Log the test metrics and write them alongside the model."""
    log.info("test measures of %s: %s", output_dir, metrics)
    metric_cols = [
        lit(value).cast("double").alias(name) for name, value in metrics.items()
    ]
    single_row_df = predictions.sparkSession.range(1, numPartitions=1)
    write_table(single_row_df.select(*metric_cols), f"{output_dir}/measures")
    return ScoringResult(predictions, dict(metrics))
