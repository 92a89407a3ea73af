"""Impute missing PM2.5 from the other pollutants measured in the same hour."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    least,
    lit,
    log1p,
    try_divide,
    when,
)

from sensorlake.config import READING_KEY
from sensorlake.functions.clock import time_literal
from sensorlake.functions.quality import passes_quality_checks
from sensorlake.models import training
from sensorlake.operators import silver
from sensorlake.operators.ranking import first_per_group
from sensorlake.sources.parquet import write_table

_PREDICTORS = ("pm10", "co", "no2")

# Shrinks each city's offset toward zero, as if it had this many extra hours with zero residual.
_OFFSET_PRIOR_HOURS = 6

# Fallback PM2.5/PM10 ratio, used when there is no training data.
_TYPICAL_PM25_PM10_RATIO = 0.5


def usable_hours(bronze: DataFrame, now: datetime) -> DataFrame:
    """Return one row per city and hour with valid predictors and valid or missing PM2.5."""
    is_missing = col("pm2_5").isNull()
    order_by = [
        is_missing,
        *map(desc, silver.precedence_columns(["pm2_5", *_PREDICTORS])),
    ]
    hourly_df = first_per_group(
        bronze.filter(col("ts_utc") <= time_literal(now)), READING_KEY, order_by
    )
    for name in _PREDICTORS:
        hourly_df = hourly_df.filter(col(name) >= 0)
    return hourly_df.filter(is_missing | passes_quality_checks()).select(
        *READING_KEY, col("pm2_5").alias("actual"), *_PREDICTORS
    )


def impute(
    bronze: DataFrame, now: datetime, test_from: datetime, output_dir: str
) -> training.ScoringResult:
    """Impute missing PM2.5 and evaluate the model on observed hours from ``test_from`` onward.

    The model is a network-wide log-space regression plus a per-city offset that accounts for local
    emission sources. Estimates are capped at the hour's PM10.
    """
    hourly_df = write_table(usable_hours(bronze, now), f"{output_dir}/examples")
    log_cols = {f"log_{name}": log1p(name) for name in _PREDICTORS}
    examples = training.with_features(
        hourly_df.withColumns({**log_cols, "label": log1p("actual")}), log_cols
    )
    has_label = col("actual").isNotNull()
    is_training = has_label & (col("ts_utc") < time_literal(test_from))
    train_df = examples.filter(is_training)
    inference_df = examples.filter(~is_training)

    n_train, ratio = train_df.agg(
        count("*"), try_divide(F.sum("actual"), F.sum("pm10"))
    ).first()
    if n_train:
        model = training.fit_and_reload(
            training.build_linear_regression(), train_df, output_dir
        )
        residual_sum = F.sum(col("label") - col("prediction"))
        offset = (residual_sum / (count("*") + _OFFSET_PRIOR_HOURS)).alias("offset")
        city_offsets = write_table(
            model.transform(train_df).groupBy("city_slug").agg(offset),
            f"{output_dir}/city_offsets",
        )
        scored_df = model.transform(inference_df).join(
            city_offsets, "city_slug", "left"
        )
        log_estimate = col("prediction") + coalesce("offset", lit(0.0))
    else:
        scored_df = inference_df
        log_estimate = log1p(_TYPICAL_PM25_PM10_RATIO * col("pm10"))

    estimate = least(training.concentration("log_estimate"), "pm10")
    scored_df = scored_df.withColumn("log_estimate", log_estimate).withColumn(
        "estimate", estimate
    )
    metrics = training.compute_mae(scored_df, col("estimate"), col("pm10") * lit(ratio))
    kind = when(has_label, "test").otherwise("missing").alias("kind")
    return training.report(
        scored_df.select(*READING_KEY, kind, "actual", "estimate"), metrics, output_dir
    )
