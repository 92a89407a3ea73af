"""Hourly PM2.5 forecasts: naive baselines, per-city autoregression, and a global model."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    greatest,
    inline,
    lag,
    lead,
    lit,
    log1p,
    sqrt,
    struct,
    when,
)

from sensorlake.config import READING_KEY
from sensorlake.functions.air_index import pm25_category
from sensorlake.functions.clock import from_epoch_hour, time_literal
from sensorlake.functions.numeric import has_multiple_values
from sensorlake.models import training
from sensorlake.operators.timeline import (
    hourly_window,
    time_of_day_window,
    split_into_blocks,
    trailing_mean,
)
from sensorlake.sources.storage import materialize

_HOURS_PER_WEEK = 7 * 24

# Two predictors are treated as collinear when 1 - r^2 is within rounding error of zero.
_MIN_INDEPENDENCE = 1e-12

_DAY_AHEAD_FEATURES = ("level", "last_3h", "last_24h", "same_hour_week", "last_week")


def _pm25_at_offset(hours: int) -> Column:
    """Return PM2.5 exactly one hour or one day earlier (negative) or later, or null if missing."""
    window = hourly_window() if abs(hours) == 1 else time_of_day_window()
    shift_fn = lead if hours > 0 else lag
    has_reading = shift_fn("hour").over(window) == col("hour") + hours
    return when(has_reading, shift_fn("pm2_5").over(window))


def backtest(readings: DataFrame) -> DataFrame:
    """Compute per-city MAE and RMSE for three naive baseline forecasts."""
    forecasts = {
        "last_hour": _pm25_at_offset(-1),
        "yesterday": _pm25_at_offset(-24),
        "week_mean": avg("pm2_5").over(
            time_of_day_window().rangeBetween(-_HOURS_PER_WEEK, -24)
        ),
    }
    metrics = [
        struct(
            lit(method).alias("method"),
            count(method).alias("n_forecasts"),
            avg(F.abs(method)).alias("mae"),
            sqrt(avg(col(method) * col(method))).alias("rmse"),
        )
        for method in forecasts
    ]
    return (
        split_into_blocks(
            readings.select(*READING_KEY, "pm2_5"), before=_HOURS_PER_WEEK
        )
        .withColumns(
            {method: value - col("pm2_5") for method, value in forecasts.items()}
        )
        .filter("own")
        .groupBy("city_slug")
        .agg(array(*metrics).alias("scores"))
        .select("city_slug", inline("scores"))
        .filter(col("n_forecasts") > 0)
    )


def autoregression(readings: DataFrame, min_samples: int = 48) -> DataFrame:
    """Fit a per-city least-squares regression of PM2.5 on its 1-hour and 24-hour lags.

    The normal equations need only per-city means and covariances, and are solved with column
    expressions.
    """
    samples = (
        split_into_blocks(readings.select(*READING_KEY, "pm2_5"), before=24)
        .withColumns(
            {"y": col("pm2_5"), "h": _pm25_at_offset(-1), "d": _pm25_at_offset(-24)}
        )
        .filter("own")
        .dropna(subset=["h", "d"])
    )
    pairs = ("hh", "hd", "dd", "hy", "dy", "yy")
    moments = samples.groupBy("city_slug").agg(
        count("*").alias("n_samples"),
        (has_multiple_values("h") & has_multiple_values("d")).alias("varied"),
        *(avg(name).alias(name) for name in "yhd"),
        *(covar_pop(a, b).alias(a + b) for a, b in pairs),
    )
    hh, hd, dd, hy, dy, yy = map(col, pairs)
    determinant = hh * dd - hd * hd
    coef_1h = (hy * dd - dy * hd) / determinant
    coef_24h = (dy * hh - hy * hd) / determinant
    is_solvable = col("varied") & (determinant > _MIN_INDEPENDENCE * hh * dd)
    return moments.filter((col("n_samples") >= min_samples) & is_solvable).select(
        "city_slug",
        "n_samples",
        (col("y") - coef_1h * col("h") - coef_24h * col("d")).alias("intercept"),
        coef_1h.alias("coef_1h"),
        coef_24h.alias("coef_24h"),
        sqrt(greatest(yy - coef_1h * hy - coef_24h * dy, lit(0.0))).alias("rmse"),
    )


def build_day_ahead_examples(readings: DataFrame) -> DataFrame:
    """Build features from each reading and its trailing week to forecast 24 hours ahead.

    ``ts_utc`` is the target time and ``actual`` is the PM2.5 observed then. ``actual`` is null for
    hours without a reading, including future hours.
    """
    week_window = time_of_day_window().rangeBetween(24 - _HOURS_PER_WEEK, 0)
    return (
        split_into_blocks(
            readings.select(*READING_KEY, "pm2_5"), before=_HOURS_PER_WEEK, after=24
        )
        .withColumn("level", log1p("pm2_5"))
        .withColumns({f"last_{n}h": trailing_mean("level", n) for n in (3, 24)})
        .withColumns(
            {
                "same_hour_week": avg("level").over(week_window),
                "last_week": avg("last_24h").over(week_window),
                "actual": _pm25_at_offset(24),
            }
        )
        .filter("own")
        .select(
            "city_slug",
            from_epoch_hour(col("hour") + 24).alias("ts_utc"),
            "actual",
            col("pm2_5").alias("baseline"),
            *_DAY_AHEAD_FEATURES,
        )
    )


def _fit_and_predict(
    train_df: DataFrame, inference_df: DataFrame, output_dir: str
) -> DataFrame:
    """Fit a model on ``train_df`` and add a ``predicted`` column to ``inference_df``.

    The model is linear in log space, which limits the influence of spikes. Without training rows,
    it falls back to the baseline: the value 24 hours earlier.
    """
    if train_df.isEmpty():
        return inference_df.withColumn("predicted", col("baseline"))
    train_df, inference_df = (
        training.with_features(df, _DAY_AHEAD_FEATURES)
        for df in (train_df, inference_df)
    )
    labelled_df = train_df.withColumn("label", log1p("actual"))
    model = training.fit_and_reload(
        training.build_linear_regression(), labelled_df, output_dir
    )
    return model.transform(inference_df).withColumn(
        "predicted", training.concentration("prediction")
    )


def day_ahead(
    readings: DataFrame, test_from: datetime, output_dir: str
) -> training.ScoringResult:
    """Train a global 24-hour forecast on data before ``test_from`` and evaluate it on the rest."""
    labelled_df = materialize(
        build_day_ahead_examples(readings).dropna(subset="actual")
    )
    is_test = col("ts_utc") >= time_literal(test_from)
    scored_df = _fit_and_predict(
        labelled_df.filter(~is_test), labelled_df.filter(is_test), output_dir
    )
    predictions = scored_df.select(*READING_KEY, "actual", "baseline", "predicted")
    metrics = training.compute_mae(predictions, col("predicted"), col("baseline"))
    return training.report(predictions, metrics, output_dir)


def outlook(readings: DataFrame, now: datetime, output_dir: str) -> DataFrame:
    """Train the day-ahead model on all labelled examples and predict the hours after ``now``."""
    examples = materialize(build_day_ahead_examples(readings))
    future_df = examples.filter(col("ts_utc") > time_literal(now))
    return _fit_and_predict(
        examples.dropna(subset="actual"), future_df, output_dir
    ).select(
        *READING_KEY,
        "baseline",
        "predicted",
        pm25_category("predicted").alias("category"),
    )
