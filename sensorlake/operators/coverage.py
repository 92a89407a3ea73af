"""Gap detection and coverage metrics that avoid a cross join of all cities and hours."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    expr,
    lag,
    lead,
    lit,
    sequence,
)

from sensorlake.config import FETCH_WINDOW_DAYS
from sensorlake.functions.clock import (
    as_utc,
    epoch_hour,
    from_epoch_hour,
    time_literal,
    utc_day,
)
from sensorlake.operators import silver
from sensorlake.sources.storage import materialize


def find_gaps(
    readings: DataFrame, cities: DataFrame, now: datetime, days: int = 30
) -> DataFrame:
    """Find gaps in each listed city's readings over the ``days`` full UTC days before ``now``."""
    midnight = datetime.combine(as_utc(now).date(), datetime.min.time())
    start = time_literal(midnight - timedelta(days=days))
    end = time_literal(midnight)
    period_readings = readings.filter((col("ts_utc") >= start) & (col("ts_utc") < end))
    # A sentinel row just past the period closes each city's last gap, even if it has no readings.
    city_hours = period_readings.select(
        "city_slug", epoch_hour(col("ts_utc")).alias("hour")
    ).union(cities.select("city_slug", epoch_hour(end)))
    prev_hour = lag("hour").over(Window.partitionBy("city_slug").orderBy("hour"))
    first_missing = col("first_missing")
    hour = col("hour")
    return (
        city_hours.withColumn(
            "first_missing", coalesce(prev_hour + 1, epoch_hour(start))
        )
        .filter(first_missing < hour)
        .join(cities, "city_slug", "left_semi")
        .select(
            "city_slug",
            from_epoch_hour(first_missing).alias("gap_start"),
            from_epoch_hour(hour - 1).alias("gap_end"),
            (hour - first_missing).cast("long").alias("n_hours"),
        )
    )


def compute_state_coverage(readings: DataFrame, cities: DataFrame) -> DataFrame:
    """Compute daily coverage per listed state across the archive, including days with no data."""
    daily_counts = materialize(
        readings.groupBy("city_slug", utc_day().alias("day"))
        .agg(count("*").alias("hours"))
        .join(cities.select("city_slug", "state"), "city_slug")
        .groupBy("state", "day")
        .agg(
            count("*").alias("n_reporting"),
            count_if(col("hours") == 24).alias("n_complete"),
            F.sum("hours").alias("n_readings"),
        )
    )
    date_spine = daily_counts.agg(sequence(F.min("day"), F.max("day"))).scalar()
    count_cols = ["n_reporting", "n_complete", "n_readings"]
    return (
        cities.groupBy("state")
        .agg(count("*").alias("n_cities"))
        .withColumn("calendar", date_spine)
        .select("state", explode("calendar").alias("day"), "n_cities")
        .join(daily_counts, ["state", "day"], "left")
        .fillna(0, count_cols)
        .withColumn("coverage", col("n_readings") / (24 * col("n_cities")))
    )


def find_missed_fetches(bronze: DataFrame) -> DataFrame:
    """Find each city's missed fetch days and count the recovered and lost hours in their windows."""
    # Encode each day's hours as a bitmask so that duplicates are merged before the shuffle.
    daily_hour_counts = (
        bronze.filter(silver.is_dedup_candidate())
        .groupBy("city_slug", utc_day().alias("day"))
        .agg(expr("bit_count(bit_or(shiftleft(1, hour(ts_utc))))").alias("hours"))
    )
    next_day = lead("day").over(Window.partitionBy("city_slug").orderBy("day"))
    missed_days = sequence(date_add("day", 1), date_sub("next_day", 1))
    fetch_window = sequence(
        date_sub("missed_day", FETCH_WINDOW_DAYS), date_sub("missed_day", 1)
    )
    return (
        bronze.select("city_slug", utc_day("fetched_at_utc").alias("day"))
        .distinct()
        .withColumn("next_day", next_day)
        .filter(datediff("next_day", "day") > 1)
        .select("city_slug", explode(missed_days).alias("missed_day"))
        .withColumn("day", explode(fetch_window))
        .join(daily_hour_counts, ["city_slug", "day"], "left")
        .groupBy("city_slug", "missed_day")
        .agg(coalesce(F.sum("hours"), lit(0)).alias("n_healed"))
        .withColumn("n_lost", 24 * FETCH_WINDOW_DAYS - col("n_healed"))
    )


def build_backfill_requests(gaps: DataFrame, max_days_between: int = 1) -> DataFrame:
    """Merge :func:`find_gaps` output into requests for whole UTC days, the provider's granularity.

    Gaps separated by at most ``max_days_between`` complete days share a request, since
    refetching a day is safe.
    """
    city_window = Window.partitionBy("city_slug").orderBy("gap_start")
    first_day = utc_day("gap_start")
    last_day = utc_day("gap_end")
    days_between = datediff(first_day, lag(last_day).over(city_window)) - 1
    return (
        gaps.withColumn("apart", days_between > max_days_between)
        .withColumn("request", count_if("apart").over(city_window))
        .groupBy("city_slug", "request")
        .agg(
            F.min(first_day).alias("first_day"),
            F.max(last_day).alias("last_day"),
            count("*").alias("n_gaps"),
            F.sum("n_hours").alias("n_missing"),
        )
        .drop("request")
    )
