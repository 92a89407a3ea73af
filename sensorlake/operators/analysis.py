"""Historical analytics over the air quality archive."""

from collections.abc import Iterable
from datetime import date, datetime, timedelta
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    desc,
    grouping_id,
    hour,
    lit,
    max_by,
    percentile,
    stddev_samp,
    struct,
    trunc,
    try_divide,
    weekday,
    when,
)

from sensorlake.config import LOCAL_OFFSET, MIN_READINGS_PER_DAY, POLLUTANTS, TOLERANCE
from sensorlake.functions.air_index import (
    CATEGORIES,
    PM25_LIMIT,
    pm25_category,
    pm25_index,
)
from sensorlake.functions.clock import (
    interval_literal,
    format_month,
    time_literal,
    utc_day,
)
from sensorlake.functions.numeric import pearson, round_half_away, has_multiple_values
from sensorlake.functions.quality import OK
from sensorlake.operators.attempts import with_listed_state
from sensorlake.operators.ranking import top_n_per_group, with_global_rank
from sensorlake.operators.timeline import with_run_id, compute_daily_means
from sensorlake.sizing import spread_by_hash
from sensorlake.sources.storage import materialize

PERCENTILES = {"p50": 0.5, "p90": 0.9, "p98": 0.98}
ALL = "ALL"


def rank_city_names_by_mean(silver: DataFrame, since: datetime) -> DataFrame:
    """Rank city names by mean PM2.5 from ``since`` onward. Cities sharing a name are combined."""
    means = (
        silver.filter(col("ts_utc") >= time_literal(since))
        .groupBy("city_name")
        .agg(avg("pm2_5").alias("avg_pm25"))
    )
    return with_global_rank(means, [round_half_away("avg_pm25", 6).desc(), "city_name"])


def compare_to_baseline(
    readings: DataFrame, start_date: date, days: int = 7, baseline_days: int = 14
) -> DataFrame:
    """Compare each city's mean PM2.5 over a period of UTC days with the preceding baseline period."""
    start = datetime.combine(start_date, datetime.min.time())
    ts = col("ts_utc")
    baseline_pm25 = when(ts < time_literal(start), col("pm2_5"))
    period_pm25 = when(ts >= time_literal(start), col("pm2_5"))
    return (
        readings.filter(ts >= time_literal(start - timedelta(days=baseline_days)))
        .filter(ts < time_literal(start + timedelta(days=days)))
        .groupBy("city_slug")
        .agg(
            count(baseline_pm25).alias("n_before"),
            count(period_pm25).alias("n_during"),
            avg(baseline_pm25).alias("mean_before"),
            avg(period_pm25).alias("mean_during"),
            (avg(period_pm25) - avg(baseline_pm25)).alias("difference"),
            try_divide(avg(period_pm25), avg(baseline_pm25)).alias("ratio"),
        )
    )


def rank_by_stability(readings: DataFrame, since: datetime) -> DataFrame:
    """Rank cities by the coefficient of variation of their PM2.5, lowest first."""
    stddev = when(has_multiple_values("pm2_5"), stddev_samp("pm2_5")).otherwise(0.0)
    city_stats = (
        readings.filter(col("ts_utc") >= time_literal(since))
        .groupBy("city_slug")
        .agg(
            count("*").alias("n_readings"),
            avg("pm2_5").alias("mean_pm2_5"),
            stddev.alias("stddev_pm2_5"),
        )
        .filter((col("n_readings") >= 2) & (col("mean_pm2_5") > 0))
        .withColumn("cv", col("stddev_pm2_5") / col("mean_pm2_5"))
    )
    return with_global_rank(city_stats, [F.round("cv", 9), "city_slug"])


def correlations(
    readings: DataFrame, pollutants: Iterable[str] = POLLUTANTS
) -> DataFrame:
    """Compute the per-city correlation of each pollutant pair over hours where both are non-null.

    Readings are expanded into pairs after the shuffle. A city's rows are spread across tasks, so
    partial aggregates for every pair would be many times larger than the readings themselves.
    """
    pairs = list(combinations(pollutants, 2))
    stack_args = ", ".join(
        f"{pair_id}, if(`{b}` IS NULL, NULL, `{a}`), if(`{a}` IS NULL, NULL, `{b}`)"
        for pair_id, (a, b) in enumerate(pairs)
    )
    names_a, names_b = (lit(list(names))[col("pair")] for names in zip(*pairs))
    return (
        spread_by_hash(readings, "city_slug")
        .selectExpr("city_slug", f"stack({len(pairs)}, {stack_args}) AS (pair, a, b)")
        .groupBy("city_slug", "pair")
        .agg(count("a").alias("n_pairs"), pearson("a", "b").alias("correlation"))
        .select(
            "city_slug",
            names_a.alias("pollutant_a"),
            names_b.alias("pollutant_b"),
            "n_pairs",
            "correlation",
        )
    )


def build_archive_report(
    silver: DataFrame, now: datetime, festival_start: date
) -> DataFrame:
    """Compute four metrics per city in a single pass over silver. Undefined metrics are null.

    ``mean_30d`` is the mean PM2.5 of the last 30 days, including flagged rows. ``festival_ratio``
    compares the week from ``festival_start`` with the previous two weeks, ``cv`` is the coefficient
    of variation over the last 365 days, and ``o3_correlation`` covers the full history.
    """

    def in_last_days(days: int) -> Column:
        return col("ts_utc") >= time_literal(now - timedelta(days=days))

    day_offset = datediff(utc_day(), lit(festival_start))
    valid_pm25 = when(col("quality_flag") == OK, col("pm2_5"))
    metric_inputs = {
        "recent": when(in_last_days(30), col("pm2_5")),
        "before": when(day_offset.between(-14, -1), valid_pm25),
        "during": when(day_offset.between(0, 6), valid_pm25),
        "of_year": when(in_last_days(365), valid_pm25),
        "with_ozone": when(col("o3").isNotNull(), valid_pm25),
        "ozone": when(valid_pm25.isNotNull(), col("o3")),
    }
    stddev = stddev_samp("of_year") * has_multiple_values("of_year").cast("int")
    return (
        silver.withColumns(metric_inputs)
        .groupBy("city_slug")
        .agg(
            avg("recent").alias("mean_30d"),
            try_divide(avg("during"), avg("before")).alias("festival_ratio"),
            try_divide(stddev, avg("of_year")).alias("cv"),
            pearson("with_ozone", "ozone").alias("o3_correlation"),
        )
    )


def compute_local_hour_profile(
    readings: DataFrame, offset: timedelta = LOCAL_OFFSET
) -> DataFrame:
    """Compare each city's mean PM2.5 by local hour and weekday/weekend with its overall mean."""
    city_window = Window.partitionBy("city_slug")
    hourly_mean = col("total") / col("n_readings")
    overall_mean = F.sum("total").over(city_window) / F.sum("n_readings").over(
        city_window
    )
    return (
        readings.withColumn("local", col("ts_utc") + interval_literal(offset))
        .groupBy(
            "city_slug",
            (weekday(col("local").cast("date")) >= 5).alias("weekend"),
            hour("local").alias("local_hour"),
        )
        .agg(count("*").alias("n_readings"), F.sum("pm2_5").alias("total"))
        .withColumns(
            {
                "mean_pm2_5": hourly_mean,
                "relative_level": try_divide(hourly_mean, overall_mean),
            }
        )
        .drop("total")
    )


def aggregate_by_state_and_month(readings: DataFrame, cities: DataFrame) -> DataFrame:
    """Aggregate air quality by state and month, with subtotals for each and a grand total.

    Readings are pre-aggregated by city and month to reduce the input to the join and the cube.
    """
    monthly_df = (
        readings.withColumn("naqi", pm25_index())
        .groupBy("city_slug", trunc(utc_day(), "month").alias("month"))
        .agg(
            count("*").alias("hours"),
            F.sum("pm2_5").alias("pm2_5_sum"),
            F.sum("naqi").alias("naqi_sum"),
            F.max("naqi").alias("naqi_max"),
        )
    )
    level = lit(["state_month", "state", "month", "total"])[grouping_id()]
    metrics = {
        "n_cities": count_distinct("city_slug"),
        "n_readings": F.sum("hours"),
        "pm2_5_mean": F.sum("pm2_5_sum") / F.sum("hours"),
        "naqi_mean": F.sum("naqi_sum") / F.sum("hours"),
        "naqi_max": F.max("naqi_max"),
    }
    return (
        with_listed_state(monthly_df, cities)
        .cube("state", "month")
        .agg(
            level.alias("level"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
        .select("level", "state", format_month(col("month")).alias("month"), *metrics)
        .fillna(ALL, ["state", "month"])
    )


def rank_most_polluted_cities(readings: DataFrame, places: int = 5) -> DataFrame:
    """Return each day's most polluted cities, with their rank on the previous day.

    To avoid ranking every city, the previous rank is computed only for the top cities, as one plus
    the number of cities ranked ahead of them.
    """
    daily_df = materialize(
        readings.withColumn("naqi", pm25_index())
        .groupBy("city_slug", utc_day().alias("day"))
        .agg(round_half_away("avg(naqi)").alias("naqi_mean"), count("*").alias("hours"))
        .filter(col("hours") >= MIN_READINGS_PER_DAY)
        .drop("hours")
    )
    sort_key = struct(-col("naqi_mean"), "city_slug")
    next_day = date_add("day", 1).alias("day")
    previous_city_keys = daily_df.select(next_day, "city_slug", sort_key.alias("own"))
    all_previous_keys = daily_df.select(next_day, sort_key.alias("other"))
    top_cities = top_n_per_group(
        daily_df, ["day"], [desc("naqi_mean"), "city_slug"], places
    )
    # Safe to broadcast: at most ``places`` rows per day, regardless of the number of cities.
    previous_top_keys = previous_city_keys.join(
        broadcast(top_cities), ["day", "city_slug"], "left_semi"
    )
    previous_ranks = (
        all_previous_keys.join(broadcast(previous_top_keys), "day")
        .groupBy("day", "city_slug")
        .agg(count_if(col("other") <= col("own")).alias("previous_place"))
    )
    return top_cities.join(previous_ranks, ["day", "city_slug"], "left").select(
        "day", col("place").cast("long"), "city_slug", "naqi_mean", "previous_place"
    )


def count_hours_by_category(readings: DataFrame) -> DataFrame:
    """Count the hours in each air quality category per city and UTC month."""
    counts = [
        count_if(col("category") == name).alias(name.lower().replace(" ", "_"))
        for name in CATEGORIES
    ]
    return (
        readings.withColumn("category", pm25_category())
        .groupBy("city_slug", trunc(utc_day(), "month").alias("month"))
        .agg(*counts, count("*").alias("n_readings"))
    )


def count_exceedance_days(
    readings: DataFrame, limit: float = PM25_LIMIT["Satisfactory"]
) -> DataFrame:
    """Count each city's days with mean PM2.5 above ``limit`` and find the longest streak."""
    daily_df = compute_daily_means(readings).withColumn(
        "exceeds", col("pm2_5") > limit + TOLERANCE
    )
    streak_length = when(col("exceeds"), col("length")).otherwise(0)
    streak_sort_key = when(col("exceeds"), struct(-col("length"), "start"))
    return (
        with_run_id(
            daily_df.repartition("city_slug"), ["city_slug", "exceeds"], "day_no"
        )
        .groupBy("city_slug", "exceeds", "run")
        .agg(count("*").alias("length"), F.min("day").alias("start"))
        .groupBy("city_slug")
        .agg(
            F.sum("length").alias("n_valid_days"),
            F.sum(streak_length).alias("n_exceeding"),
            F.max(streak_length).alias("longest_streak"),
            F.min(streak_sort_key)["start"].alias("streak_start"),
        )
    )


def compute_city_percentiles(readings: DataFrame) -> DataFrame:
    """Compute each city's exact PM2.5 percentiles and the percentile rank of its latest reading."""
    latest_pm25 = max_by("pm2_5", "last_seen").over(Window.partitionBy("city_slug"))
    percentiles = percentile("pm2_5", list(PERCENTILES.values()), col("hours"))
    n_at_or_below_latest = F.sum(when(col("pm2_5") <= col("newest"), col("hours")))
    return (
        readings.groupBy("city_slug", "pm2_5")
        .agg(count("*").alias("hours"), F.max("ts_utc").alias("last_seen"))
        .withColumn("newest", latest_pm25)
        .groupBy("city_slug")
        .agg(
            F.sum("hours").alias("n_readings"),
            *(percentiles[i].alias(name) for i, name in enumerate(PERCENTILES)),
            (n_at_or_below_latest / F.sum("hours")).alias("latest_share"),
        )
    )
