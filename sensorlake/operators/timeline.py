"""Windowing and aggregation helpers for per-city time series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_from_unix_date,
    explode,
    expr,
    floor,
    lit,
    pmod,
    sequence,
    unix_date,
)

from sensorlake.config import MIN_READINGS_PER_DAY
from sensorlake.functions.clock import epoch_hour, utc_day
from sensorlake.sizing import spread_by_hash

BLOCK_HOURS = 120 * 24


def split_into_blocks(
    readings: DataFrame, before: int = 0, after: int = 0
) -> DataFrame:
    """Split each city's history into time blocks to bound the size of window partitions.

    Each block is padded with copies of the rows needed for a lookback of ``before`` hours and a
    lookahead of ``after`` hours. Adds ``hour``, ``block`` and ``own``. Compute over
    :func:`hourly_window` or :func:`time_of_day_window`, then filter on ``own`` to drop the padding.
    """
    hour = col("hour")
    block_ids = sequence(
        floor((hour - after) / BLOCK_HOURS), floor((hour + before) / BLOCK_HOURS)
    )
    return (
        readings.withColumn("hour", epoch_hour(col("ts_utc")))
        .withColumn("block", explode(block_ids))
        .transform(spread_by_hash, "city_slug", "block")
        .withColumn("own", floor(hour / BLOCK_HOURS) == col("block"))
    )


def hourly_window() -> WindowSpec:
    """Return a time-ordered window per city and block. Range frames are in hours."""
    return Window.partitionBy("city_slug", "block").orderBy("hour")


def time_of_day_window() -> WindowSpec:
    """Return a time-ordered window per city, block and hour of day. Range frames are in hours."""
    return Window.partitionBy("city_slug", "block", pmod("hour", lit(24))).orderBy(
        "hour"
    )


def trailing_aggregate(aggregate: Column, hours: int) -> Column:
    """Apply an aggregate over the trailing ``hours`` hours, including the current row.

    Use on the output of :func:`split_into_blocks`.
    """
    return aggregate.over(hourly_window().rangeBetween(1 - hours, 0))


def trailing_mean(column: str, hours: int) -> Column:
    """Compute a rolling mean with :func:`trailing_aggregate`; null if the window has no values."""
    return trailing_aggregate(avg(column), hours)


def with_run_id(df: DataFrame, keys: Sequence[str], sequence_col: str) -> DataFrame:
    """Add a per-key ``run`` ID for consecutive integers in ``sequence_col`` (gaps and islands)."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(sequence_col))
    return df.withColumn("run", col(sequence_col) - row_number)


def compute_daily_means(
    readings: DataFrame, min_readings: int = MIN_READINGS_PER_DAY
) -> DataFrame:
    """Compute mean ``pm2_5`` per city and UTC ``day`` with at least ``min_readings`` readings.

    ``day_no`` is the number of days since the Unix epoch.
    """
    return (
        readings.groupBy("city_slug", utc_day().alias("day"))
        .agg(avg("pm2_5").alias("pm2_5"), count("*").alias("n_readings"))
        .filter(col("n_readings") >= min_readings)
        .withColumn("day_no", unix_date("day"))
    )


def build_daily_curves(readings: DataFrame, pad_hours: int = 0) -> DataFrame:
    """Build a ``curve`` array of hourly PM2.5 per city and UTC ``day``; missing hours are null.

    Each curve extends ``pad_hours`` hours into the days on either side.
    """
    hour = col("hour")
    days = sequence(floor((hour - pad_hours) / 24), floor((hour + pad_hours) / 24))
    slot_exprs = ", ".join(
        f"max(if(slot = {i}, pm2_5, NULL))" for i in range(-pad_hours, 24 + pad_hours)
    )
    return (
        readings.withColumn("hour", epoch_hour(col("ts_utc")))
        .withColumn("day_no", explode(days))
        .select(
            "city_slug",
            date_from_unix_date(col("day_no").cast("int")).alias("day"),
            (hour - 24 * col("day_no")).alias("slot"),
            "pm2_5",
        )
        # A day's rows span many partitions, so map-side partial aggregates would be mostly null.
        .repartition("city_slug", "day")
        .groupBy("city_slug", "day")
        .agg(
            expr(f"array({slot_exprs})").alias("curve"), count("*").alias("n_readings")
        )
    )
