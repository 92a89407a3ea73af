"""Queries that train, evaluate and apply models."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from sensorlake.config import POLLUTANTS
from sensorlake.models import (
    apportionment,
    fixed_effects,
    forecast,
    imputation,
    mixtures,
    profiles,
    warning,
)
from sensorlake.queries.common import AS_OF, LAYERS_SQL, measurements, output, readings
from sensorlake.sources.parquet import write_table

# Train/test split cutoffs: models train on earlier data and are evaluated on the rest.
FIRST_TEST_HOUR = datetime(2025, 11, 6)
FIRST_TEST_DAY = date(2025, 11, 5)


def forecast_backtest(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Backtest three naive forecasts per city as baselines for trained models."""
    return forecast.backtest(readings(spark, data_dir, now))


BACKTEST_SQL = f"""
WITH {LAYERS_SQL},
methods AS (
    SELECT *, unnest(['last_hour', 'yesterday', 'week_mean']) AS method,
        unnest([[1], [24], generate_series(24, 168, 24)]) AS lags
    FROM readings
),
errors AS (
    SELECT r.city_slug, method, avg(e.pm2_5) - r.pm2_5 AS error
    FROM (SELECT *, unnest(lags) AS back FROM methods) r
    JOIN readings e ON e.city_slug = r.city_slug AND e.ts_utc = r.ts_utc - to_hours(back)
    GROUP BY r.city_slug, r.ts_utc, r.pm2_5, method
)
SELECT city_slug, method, count(*) AS n_forecasts, avg(abs(error)) AS mae,
    sqrt(avg(error * error)) AS rmse
FROM errors GROUP BY ALL
"""


def city_autoregression(
    spark: SparkSession,
    data_dir: str,
    now: datetime = AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Fit an autoregressive next-hour PM2.5 model per city and write the coefficients."""
    coefficients_df = forecast.autoregression(readings(spark, data_dir, now))
    return write_table(coefficients_df, output(spark, out_dir).path("autoregression"))


def pm25_day_ahead_forecast(
    spark: SparkSession,
    data_dir: str,
    now: datetime = AS_OF,
    test_from: datetime = FIRST_TEST_HOUR,
    out_dir: str | None = None,
) -> DataFrame:
    """Train and save a single 24-hour-ahead model for all cities, and return test predictions."""
    model_dir = output(spark, out_dir).path("day_ahead")
    return forecast.day_ahead(
        readings(spark, data_dir, now), test_from, model_dir
    ).predictions


def pm25_outlook(
    spark: SparkSession,
    data_dir: str,
    now: datetime = AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Forecast PM2.5 and its category for each future hour with a reading 24 hours earlier."""
    model_dir = output(spark, out_dir).path("outlook")
    return forecast.outlook(readings(spark, data_dir, now), now, model_dir)


def next_day_warning(
    spark: SparkSession,
    data_dir: str,
    now: datetime = AS_OF,
    test_from: date = FIRST_TEST_DAY,
    out_dir: str | None = None,
) -> DataFrame:
    """Train and save a classifier for days worse than Satisfactory, and return test predictions."""
    model_dir = output(spark, out_dir).path("next_day_warning")
    return warning.next_day(
        readings(spark, data_dir, now), test_from, model_dir
    ).predictions


def pm25_imputation(
    spark: SparkSession,
    data_dir: str,
    now: datetime = AS_OF,
    test_from: datetime = FIRST_TEST_HOUR,
    out_dir: str | None = None,
) -> DataFrame:
    """Impute PM2.5 from PM10, CO and NO2 for hours where it is missing and for the test set."""
    model_dir = output(spark, out_dir).path("imputation")
    return imputation.impute(
        measurements(spark, data_dir), now, test_from, model_dir
    ).predictions


def city_profile_clusters(
    spark: SparkSession,
    data_dir: str,
    now: datetime = AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Group cities into four clusters by diurnal profile and write each cluster's mean profile."""
    clustering = profiles.cluster(
        profiles.build_daily_profiles(readings(spark, data_dir, now))
    )
    write_table(clustering.clusters, output(spark, out_dir).path("cluster_profiles"))
    return clustering.cities


def coverage_adjusted_levels(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Estimate comparable city pollution levels, adjusted for differences in seasonal coverage."""
    return fixed_effects.estimate_adjusted_levels(readings(spark, data_dir, now))


def pollutant_components(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Compute the principal components of the six pollutants across all cities."""
    return mixtures.compute_principal_components(
        readings(spark, data_dir, now, POLLUTANTS)
    )


def pollutant_mix_anomalies(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Find hours whose pollutant mix is a multivariate outlier for their city."""
    return mixtures.detect_mix_anomalies(readings(spark, data_dir, now, POLLUTANTS))


def source_apportionment(
    spark: SparkSession,
    data_dir: str,
    now: datetime = AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Apportion each reading's PM2.5 to four learned sources and write their emission profiles."""
    result = apportionment.apportion(readings(spark, data_dir, now, POLLUTANTS))
    write_table(result.profiles, output(spark, out_dir).path("source_profiles"))
    return result.contributions
