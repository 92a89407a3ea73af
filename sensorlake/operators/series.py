"""Operators on each city's hourly PM2.5 series. All are based on elapsed time, not row count."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_size,
    asc_nulls_first,
    avg,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    inline,
    lead,
    lit,
    min_by,
    sequence,
    session_window,
    shiftright,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from sensorlake.config import MIN_READINGS_PER_DAY, READING_KEY, TOLERANCE
from sensorlake.functions.air_index import PM25_LIMIT, pm25_index
from sensorlake.functions.clock import epoch_hour, from_epoch_hour
from sensorlake.functions.numeric import with_pushdown_barrier
from sensorlake.operators.timeline import (
    hourly_window,
    with_run_id,
    split_into_blocks,
    trailing_aggregate,
)

# Weights within one EWMA block span a factor of at most 2**64, well below overflow.
_HALF_LIVES_PER_BLOCK = 64


def _select_pm25_series(readings: DataFrame) -> DataFrame:
    return readings.select(*READING_KEY, "pm2_5")


def _median_of_sorted(sorted_values: Column) -> Column:
    """Return the median of a sorted, non-empty array."""
    size = array_size(sorted_values)
    return (
        sorted_values[shiftright(size - 1, 1)] + sorted_values[shiftright(size, 1)]
    ) / 2


def compute_rolling_index(readings: DataFrame) -> DataFrame:
    """Compute each reading's trailing 24-hour mean and AQI; both are null with too few readings."""
    mean = when(col("n_hours") >= MIN_READINGS_PER_DAY, col("total") / col("n_hours"))
    return (
        split_into_blocks(_select_pm25_series(readings), before=23)
        .withColumns(
            {
                "n_hours": trailing_aggregate(count("*"), 24),
                "total": trailing_aggregate(F.sum("pm2_5"), 24),
            }
        )
        .filter("own")
        .select(*READING_KEY, "n_hours", mean.alias("pm2_5_24h"))
        .withColumn("naqi_24h", pm25_index("pm2_5_24h"))
    )


def detect_spikes(
    readings: DataFrame,
    half_window_hours: int = 12,
    min_readings: int = 12,
    mad_threshold: float = 6.0,
) -> DataFrame:
    """Return readings that deviate from the median of a centred window (a Hampel filter).

    The threshold is a multiple of the median absolute deviation (MAD). The MAD is floored at
    1 microgram per cubic metre so that minor noise in a low-variance series isn't flagged.
    """
    centred_window = hourly_window().rangeBetween(-half_window_hours, half_window_hours)
    median = col("window_median")
    deviation = F.abs(col("pm2_5") - median)
    window_deviations = sort_array(
        transform("window", lambda value: F.abs(value - median))
    )
    return (
        split_into_blocks(
            _select_pm25_series(readings),
            before=half_window_hours,
            after=half_window_hours,
        )
        .withColumn("window", collect_list("pm2_5").over(centred_window))
        .filter(col("own") & (array_size("window") >= min_readings))
        .withColumn("window", with_pushdown_barrier(sort_array("window")))
        .withColumn("window_median", _median_of_sorted(col("window")))
        .filter(deviation > mad_threshold)
        .withColumn("offsets", with_pushdown_barrier(window_deviations))
        .withColumn("window_mad", _median_of_sorted(col("offsets")))
        .filter(
            deviation > mad_threshold * greatest("window_mad", lit(1.0)) + TOLERANCE
        )
        .select(
            *READING_KEY,
            "pm2_5",
            "window_median",
            "window_mad",
            array_size("window").cast("long").alias("n_window"),
        )
    )


def detect_stuck_runs(readings: DataFrame, min_hours: int = 6) -> DataFrame:
    """Return runs of consecutive hours in which a city's PM2.5 is exactly constant."""
    series = _select_pm25_series(readings).withColumn("hour", epoch_hour(col("ts_utc")))
    return (
        with_run_id(series, ["city_slug", "pm2_5"], "hour")
        .groupBy("city_slug", "pm2_5", "run")
        .agg(
            F.min("ts_utc").alias("start_ts"),
            F.max("ts_utc").alias("end_ts"),
            count("*").alias("n_hours"),
        )
        .filter(col("n_hours") >= min_hours)
        .select("city_slug", "start_ts", "end_ts", "n_hours", "pm2_5")
    )


def detect_episodes(
    readings: DataFrame,
    threshold: float = PM25_LIMIT["Moderate"],
    max_gap_hours: int = 3,
    min_readings: int = 3,
) -> DataFrame:
    """Group readings above ``threshold`` into pollution episodes using session windows."""
    episode_window = session_window("ts_utc", f"{max_gap_hours} hours")
    return (
        readings.filter(col("pm2_5") > threshold)
        .groupBy("city_slug", episode_window)
        .agg(
            F.min("ts_utc").alias("start_ts"),
            F.max("ts_utc").alias("end_ts"),
            count("*").alias("n_bad"),
            F.max("pm2_5").alias("peak_pm2_5"),
            min_by("ts_utc", struct(-col("pm2_5"), "ts_utc")).alias("peak_ts"),
            avg("pm2_5").alias("mean_pm2_5"),
        )
        .filter(col("n_bad") >= min_readings)
        .drop("session_window")
    )


def fill_gaps(readings: DataFrame, max_missing: int = 6) -> DataFrame:
    """Fill short gaps by linear interpolation, marking the added rows as ``filled``."""
    hours_to_next = lead("hour").over(hourly_window()) - col("hour")
    step, value = col("step"), col("pm2_5")
    interpolated = value + (col("next_value") - value) * step / col("stride")
    return (
        split_into_blocks(_select_pm25_series(readings), after=max_missing + 1)
        .withColumns(
            {
                "stride": when(
                    hours_to_next <= max_missing + 1, hours_to_next
                ).otherwise(1),
                "next_value": lead("pm2_5").over(hourly_window()),
            }
        )
        .filter("own")
        .withColumn("step", explode(sequence(lit(0), col("stride") - 1)))
        .select(
            "city_slug",
            from_epoch_hour(col("hour") + step).alias("ts_utc"),
            when(step > 0, interpolated).otherwise(value).alias("pm2_5"),
            (step > 0).alias("filled"),
        )
    )


def downsample(readings: DataFrame, buckets: int = 50) -> DataFrame:
    """Keep the first, last, minimum and maximum reading per city and time bucket (M4)."""
    city_window = Window.partitionBy("city_slug")
    hour, value = col("hour"), col("pm2_5")
    first_hour = F.min(hour).over(city_window)
    last_hour = F.max(hour).over(city_window)
    point = struct("ts_utc", "pm2_5")
    m4_points = array(
        F.min(point),
        F.max(point),
        min_by(point, struct(value, hour)),
        min_by(point, struct(-value, hour)),
    )
    return (
        _select_pm25_series(readings)
        .withColumn("hour", epoch_hour(col("ts_utc")).cast("long"))
        .withColumn(
            "bucket",
            floor(buckets * (hour - first_hour) / (last_hour - first_hour + 1)).cast(
                "int"
            ),
        )
        .groupBy("city_slug", "bucket")
        .agg(m4_points.alias("kept"))
        .select("city_slug", "bucket", inline(array_distinct("kept")))
        .select(*READING_KEY, "bucket", "pm2_5")
    )


def compute_ewma(readings: DataFrame, half_life_hours: float = 12.0) -> DataFrame:
    """Compute the exponentially weighted moving average (EWMA) over each city's full history.

    Uses a two-level prefix sum. Running sums within a time block are weighted relative to the
    block's start, which keeps the weights finite for any length of history. The totals of all
    earlier blocks are decayed to that start and prepended as a seed row with a null timestamp.
    """
    epoch_half_lives = epoch_hour(col("ts_utc")) / half_life_hours
    weighted = (
        _select_pm25_series(readings)
        .withColumn("block", floor(epoch_half_lives / _HALF_LIVES_PER_BLOCK))
        .withColumn(
            "weight",
            F.pow(2.0, epoch_half_lives - col("block") * _HALF_LIVES_PER_BLOCK),
        )
        .withColumn("mass", col("weight") * col("pm2_5"))
    )
    sum_columns = ("mass", "weight")
    prior_blocks_window = Window.partitionBy("city_slug").orderBy("block")
    prior_blocks_window = prior_blocks_window.rowsBetween(Window.unboundedPreceding, -1)

    def sum_prior_blocks(name: str) -> Column:
        def add_decayed(acc: Column, prior_block: Column) -> Column:
            half_lives = (col("block") - prior_block["block"]) * _HALF_LIVES_PER_BLOCK
            return acc + prior_block[name] * F.pow(0.5, half_lives)

        return aggregate("past", lit(0.0), add_decayed).alias(name)

    seed_rows = (
        weighted.groupBy("city_slug", "block")
        .agg(*(F.sum(name).alias(name) for name in sum_columns))
        .withColumn(
            "past",
            collect_list(struct("block", *sum_columns)).over(prior_blocks_window),
        )
        .select("city_slug", "block", *map(sum_prior_blocks, sum_columns))
    )
    running_window = Window.partitionBy("city_slug", "block").orderBy(
        asc_nulls_first("ts_utc")
    )
    weighted_sum, total_weight = (
        F.sum(name).over(running_window) for name in sum_columns
    )
    return (
        weighted.unionByName(seed_rows, allowMissingColumns=True)
        .select(
            *READING_KEY,
            "pm2_5",
            try_divide(weighted_sum, total_weight).alias("smoothed"),
        )
        .filter(col("ts_utc").isNotNull())
    )
