"""Compute pollutant sub-indices from a configurable breakpoint table."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lag, lead, least, row_number, when

from sensorlake.config import POLLUTANTS, READING_KEY, TOLERANCE
from sensorlake.functions.clock import utc_day
from sensorlake.functions.numeric import round_half_away
from sensorlake.operators.bronze import unpivot_pollutants
from sensorlake.operators.skew import broadcast_if_small
from sensorlake.operators.timeline import (
    split_into_blocks,
    trailing_aggregate,
    trailing_mean,
)

# Gases indexed by their daily maximum 8-hour mean instead of their daily mean.
PEAK_POLLUTANTS = ("co", "o3")


def _to_contiguous_bands(bands: DataFrame) -> DataFrame:
    """Start each band at the previous upper bound, since the published lower bounds leave gaps."""
    band_window = Window.partitionBy("pollutant").orderBy("conc_high")
    return bands.select(
        "pollutant",
        "category",
        "conc_high",
        "index_high",
        lag("conc_high", 1, 0.0).over(band_window).alias("conc_from"),
        lag("index_high", 1, 0).over(band_window).alias("index_from"),
        (row_number().over(band_window) == 1).alias("is_lowest"),
        lead("conc_high").over(band_window).isNull().alias("is_highest"),
    )


def with_sub_index(df: DataFrame, bands: DataFrame) -> DataFrame:
    """Add ``sub_index`` and ``category`` to rows of ``pollutant`` and ``concentration``.

    Negative values and pollutants without bands are dropped. The index is capped at the top band.
    """
    value = col("concentration")
    lower = col("conc_from")
    upper = col("conc_high")
    in_band = ((value > lower) | col("is_lowest")) & (
        (value <= upper) | col("is_highest")
    )
    index_range = col("index_high") - col("index_from")
    sub_index = col("index_from") + (least(value, upper) - lower) * index_range / (
        upper - lower
    )
    return (
        df.filter(value >= 0)
        .join(broadcast_if_small(_to_contiguous_bands(bands)), "pollutant")
        .filter(in_band)
        .select(*df.columns, sub_index.alias("sub_index"), "category")
    )


def compute_hourly_sub_indices(
    readings: DataFrame, bands: DataFrame, pollutants: Iterable[str] = POLLUTANTS
) -> DataFrame:
    """Compute the sub-index and category of each pollutant in each reading."""
    return with_sub_index(
        unpivot_pollutants(readings.select(*READING_KEY, *pollutants), pollutants),
        bands,
    )


def compute_daily_overall_index(
    readings: DataFrame, bands: DataFrame, pollutants: Iterable[str] = POLLUTANTS
) -> DataFrame:
    """Compute the highest daily-mean sub-index and the dominant pollutant per city and UTC day."""
    daily_means = readings.groupBy("city_slug", utc_day().alias("day")).agg(
        *(avg(when(col(name) >= 0, col(name))).alias(name) for name in pollutants)
    )
    max_sub_index = F.max("sub_index").over(Window.partitionBy("city_slug", "day"))
    is_dominant = col("sub_index") >= col("worst") - TOLERANCE
    return (
        with_sub_index(unpivot_pollutants(daily_means, pollutants), bands)
        .withColumn("worst", max_sub_index)
        .groupBy("city_slug", "day")
        .agg(
            count("*").cast("int").alias("n_pollutants"),
            F.max("sub_index").alias("overall_index"),
            F.min(when(is_dominant, col("pollutant"))).alias("dominant"),
        )
    )


def compute_daily_peak_indices(
    readings: DataFrame,
    bands: DataFrame,
    pollutants: Sequence[str] = PEAK_POLLUTANTS,
    window_hours: int = 8,
    min_hours: int = 6,
) -> DataFrame:
    """Compute the maximum rolling mean and its sub-index per city, UTC day and pollutant.

    Each window spans ``window_hours``, is assigned to the day of its last reading, and requires
    at least ``min_hours`` non-negative values.
    """
    valid_values = [when(col(name) >= 0, col(name)).alias(name) for name in pollutants]
    rolling_means = {
        name: when(
            trailing_aggregate(count(name), window_hours) >= min_hours,
            trailing_mean(name, window_hours),
        )
        for name in pollutants
    }
    daily_peaks = (
        split_into_blocks(
            readings.select(*READING_KEY, *valid_values), before=window_hours - 1
        )
        .withColumns(rolling_means)
        .filter("own")
        .groupBy("city_slug", utc_day().alias("day"))
        .agg(*(round_half_away(f"max(`{name}`)", 1).alias(name) for name in pollutants))
    )
    return with_sub_index(unpivot_pollutants(daily_peaks, pollutants), bands)
