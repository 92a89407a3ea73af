"""Gold layer: the three tables that back the dashboard.

Index and category are always computed from unrounded concentrations; rounding is applied last.
"""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, explode, floor, sequence

from sensorlake.config import CITY_ATTRIBUTES, POLLUTANTS, TREND_PERIOD
from sensorlake.functions.air_index import pm25_category, pm25_index, pm25_index_sql
from sensorlake.functions.clock import (
    epoch_hour,
    from_epoch_hour,
    time_literal,
    utc_day,
)
from sensorlake.functions.numeric import round_half_away
from sensorlake.operators.ranking import first_per_group

# Pollutant column order in the latest table. Any additional pollutants are appended.
_POLLUTANT_DISPLAY_ORDER = ("pm2_5", "pm10", "o3", "no2", "so2", "co")


def shown(pollutant: str) -> Column:
    """Round a pollutant concentration to one decimal place for display."""
    return round_half_away(f"`{pollutant}`", 1).alias(pollutant)


def rounded_index() -> Column:
    """Return a reading's PM2.5 index, rounded to a whole number for display."""
    return round_half_away(pm25_index_sql()).alias("naqi_pm25")


def is_in_trend_window(now: datetime) -> Column:
    """Check whether a reading is recent enough to be included in the trend."""
    return col("ts_utc") >= time_literal(now - TREND_PERIOD)


def newest(readings: DataFrame) -> DataFrame:
    """Return each city's latest reading unchanged, regardless of its age."""
    return first_per_group(readings, ["city_slug"], [desc("ts_utc")])


def build_latest_table(
    latest_readings: DataFrame, pollutants: Iterable[str] = POLLUTANTS
) -> DataFrame:
    """Build the latest table from a DataFrame with one reading per city."""
    pollutants = list(pollutants)
    ordered_cols = [
        name
        for name in dict.fromkeys([*_POLLUTANT_DISPLAY_ORDER, *pollutants])
        if name in pollutants
    ]
    return latest_readings.select(
        "city_slug",
        *CITY_ATTRIBUTES,
        "ts_utc",
        *map(shown, ordered_cols),
        rounded_index(),
        pm25_category().alias("category"),
    )


def latest(readings: DataFrame, pollutants: Iterable[str] = POLLUTANTS) -> DataFrame:
    """Return each city's latest reading with its index and category."""
    return build_latest_table(newest(readings), pollutants)


def hourly_trend(readings: DataFrame, now: datetime) -> DataFrame:
    """Return the last seven days of readings with their index and category."""
    return readings.filter(is_in_trend_window(now)).select(
        "city_slug",
        "city_name",
        "ts_utc",
        shown("pm2_5"),
        rounded_index(),
        pm25_category().alias("category"),
    )


def daily_summary(readings: DataFrame) -> DataFrame:
    """Compute the min, mean and max hourly index per city slug, city name and UTC day.

    The scale isn't linear, so the mean index differs from the index of the mean concentration.
    """
    return (
        readings.withColumn("naqi", pm25_index())
        .groupBy("city_slug", "city_name", utc_day().alias("day"))
        .agg(
            round_half_away("min(naqi)").alias("naqi_min"),
            round_half_away("avg(naqi)").alias("naqi_mean"),
            round_half_away("max(naqi)").alias("naqi_max"),
            round_half_away("avg(pm2_5)", 1).alias("pm2_5_mean"),
            count("*").alias("n_readings"),
        )
    )


def daily_pollutants(
    readings: DataFrame, pollutants: Iterable[str] = POLLUTANTS
) -> DataFrame:
    """Compute each pollutant's non-null count and unrounded mean per city and UTC day."""
    aggregates = [count("*").alias("n_readings")]
    for name in pollutants:
        aggregates += [count(name).alias(f"n_{name}"), avg(name).alias(f"{name}_mean")]
    return readings.groupBy("city_slug", utc_day().alias("day")).agg(*aggregates)


def pm25_aggregates() -> list[Column]:
    """Return aggregate expressions for the reading count and the unrounded mean and max PM2.5."""
    return [
        count("*").alias("n_readings"),
        avg("pm2_5").alias("pm2_5_mean"),
        F.max("pm2_5").alias("pm2_5_max"),
    ]


def compute_sliding_means(
    readings: DataFrame, window_hours: int = 24, slide_hours: int = 6
) -> DataFrame:
    """Aggregate PM2.5 per city over sliding windows that start every ``slide_hours`` from midnight.

    Readings are exploded into their windows after the shuffle; ``window()`` would do so before it.
    """
    hour = epoch_hour(col("ts_utc"))
    window_ids = sequence(
        floor((hour - window_hours) / slide_hours) + 1, floor(hour / slide_hours)
    )
    return (
        readings.repartition("city_slug")
        .withColumn("step", explode(window_ids))
        .groupBy(
            "city_slug",
            from_epoch_hour(col("step") * slide_hours).alias("window_start"),
        )
        .agg(*pm25_aggregates())
    )
