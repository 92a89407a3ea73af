"""Analytical queries over historical readings."""

from datetime import date, datetime, timedelta
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from sensorlake.config import POLLUTANTS
from sensorlake.operators import analysis, trends
from sensorlake.plans import views
from sensorlake.queries.common import (
    AS_OF,
    LAYERS_SQL,
    NOW_SQL,
    cities,
    index_sql,
    is_output_folder,
    measurements,
    output,
    readings,
    rounded_sql,
)

FESTIVAL_START = date(2025, 10, 30)


def archive_mean_30d(
    spark: SparkSession,
    data_dir: str,
    now: datetime = AS_OF,
    days: int = 30,
    out_dir: str | None = None,
) -> DataFrame:
    """Rank city names by recent mean PM2.5 in silver, publishing silver first if needed."""
    since = now - timedelta(days=days)
    if not is_output_folder(spark, data_dir):
        lake = output(spark, out_dir)
        lake.write_silver(measurements(spark, data_dir), now)
        data_dir = lake.root
    return analysis.rank_city_names_by_mean(
        views.read_published_silver(spark, data_dir, now, since), since
    )


MEAN_BY_NAME_SQL = f"""
WITH {LAYERS_SQL}
SELECT city_name, avg(pm2_5) AS avg_pm25,
    row_number() OVER (ORDER BY {rounded_sql("avg_pm25", 6)} DESC, city_name) AS place
FROM silver WHERE ts_utc + INTERVAL 30 DAY >= {NOW_SQL} GROUP BY city_name
"""


def festival_week_change(
    spark: SparkSession,
    data_dir: str,
    now: datetime = AS_OF,
    first_day: date = FESTIVAL_START,
) -> DataFrame:
    """Compare each city's mean PM2.5 in the week from ``first_day`` with the prior two weeks."""
    return analysis.compare_to_baseline(readings(spark, data_dir, now), first_day)


WEEK_CHANGE_SQL = f"""
WITH {LAYERS_SQL}
SELECT city_slug, count(*) FILTER (nth < 0) AS n_before, count(*) FILTER (nth >= 0) AS n_during,
    avg(pm2_5) FILTER (nth < 0) AS mean_before, avg(pm2_5) FILTER (nth >= 0) AS mean_during,
    mean_during - mean_before AS difference, mean_during / nullif(mean_before, 0) AS ratio
FROM (SELECT *, day - DATE '{FESTIVAL_START}' AS nth FROM readings)
WHERE nth BETWEEN -14 AND 6 GROUP BY city_slug
"""


def city_stability_rank(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF, days: int = 365
) -> DataFrame:
    """Rank cities by the coefficient of variation of PM2.5, lowest first."""
    since = now - timedelta(days=days)
    return analysis.rank_by_stability(
        readings(spark, data_dir, now, since=since), since
    )


STABILITY_SQL = f"""
WITH {LAYERS_SQL}
SELECT city_slug, count(*) AS n_readings, avg(pm2_5) AS mean_pm2_5,
    stddev_samp(pm2_5) AS stddev_pm2_5, stddev_pm2_5 / mean_pm2_5 AS cv,
    row_number() OVER (ORDER BY round(cv, 9), city_slug) AS place
FROM readings WHERE ts_utc + INTERVAL 365 DAY >= {NOW_SQL}
GROUP BY city_slug HAVING n_readings >= 2 AND mean_pm2_5 > 0
"""


def pollutant_correlations(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Compute pairwise pollutant correlations for each city."""
    return analysis.correlations(readings(spark, data_dir, now, POLLUTANTS))


CORRELATIONS_SQL = f"WITH {LAYERS_SQL}" + " UNION ALL ".join(f"""
    SELECT city_slug, '{a}' AS pollutant_a, '{b}' AS pollutant_b, count({a} + {b}) AS n_pairs,
        nullif(corr({a}, {b}), 'NaN'::DOUBLE) AS correlation
    FROM readings GROUP BY city_slug""" for a, b in combinations(POLLUTANTS, 2))


def local_hour_profile(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Compute each city's mean PM2.5 by local hour, separately for weekdays and weekends."""
    return analysis.compute_local_hour_profile(readings(spark, data_dir, now))


LOCAL_HOURS_SQL = f"""
WITH {LAYERS_SQL}
SELECT city_slug, isodow(local_time) > 5 AS weekend, hour(local_time)::INTEGER AS local_hour,
    count(*) AS n_readings, avg(pm2_5) AS mean_pm2_5,
    avg(pm2_5 / nullif(overall, 0)) AS relative_level
FROM (
    SELECT *, ts_utc + INTERVAL 330 MINUTE AS local_time,
        avg(pm2_5) OVER (PARTITION BY city_slug) AS overall
    FROM readings
)
GROUP BY ALL
"""


def state_month_rollup(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Aggregate air quality by state and month, with subtotals for each and a grand total."""
    return analysis.aggregate_by_state_and_month(
        readings(spark, data_dir, now), cities(spark, data_dir)
    )


STATE_MONTHS_SQL = f"""
WITH {LAYERS_SQL},
placed AS (
    SELECT city_slug, coalesce(c.state, 'Unlisted') AS s, strftime(day, '%Y-%m') AS m, pm2_5,
        {index_sql()} AS naqi
    FROM readings LEFT JOIN cities c USING (city_slug)
)
SELECT ['state_month', 'state', 'month', 'total'][1 + grouping(s, m)] AS level,
    coalesce(s, 'ALL') AS state, coalesce(m, 'ALL') AS month,
    count(DISTINCT city_slug) AS n_cities, count(*) AS n_readings, avg(pm2_5) AS pm2_5_mean,
    avg(naqi) AS naqi_mean, max(naqi) AS naqi_max
FROM placed GROUP BY CUBE (s, m) HAVING n_readings > 0
"""


def daily_worst_cities(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return the five most polluted cities per day, with their ranks on the previous day."""
    return analysis.rank_most_polluted_cities(readings(spark, data_dir, now))


WORST_CITIES_SQL = f"""
WITH {LAYERS_SQL},
places AS (
    SELECT day, city_slug, {rounded_sql(f"avg({index_sql()})")} AS naqi_mean,
        row_number() OVER (PARTITION BY day ORDER BY naqi_mean DESC, city_slug) AS place
    FROM readings GROUP BY day, city_slug HAVING count(*) >= 16
)
SELECT p.day, p.place, p.city_slug, p.naqi_mean, b.place AS previous_place
FROM places p LEFT JOIN places b ON b.city_slug = p.city_slug AND b.day = p.day - 1
WHERE p.place <= 5
"""


def category_hours_monthly(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Count the hours in each air quality category per city and month."""
    return analysis.count_hours_by_category(readings(spark, data_dir, now))


CATEGORY_HOURS_SQL = f"""
WITH {LAYERS_SQL}
SELECT city_slug, date_trunc('month', day)::DATE AS month,
    count(*) FILTER (pm2_5 <= 30) AS good,
    count(*) FILTER (pm2_5 > 30 AND pm2_5 <= 60) AS satisfactory,
    count(*) FILTER (pm2_5 > 60 AND pm2_5 <= 90) AS moderate,
    count(*) FILTER (pm2_5 > 90 AND pm2_5 <= 120) AS poor,
    count(*) FILTER (pm2_5 > 120 AND pm2_5 <= 250) AS very_poor,
    count(*) FILTER (pm2_5 > 250) AS severe,
    count(*) AS n_readings
FROM readings GROUP BY ALL
"""


def exceedance_days(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Count each city's days averaging above the Satisfactory limit and find the longest streak."""
    return analysis.count_exceedance_days(readings(spark, data_dir, now))


EXCEEDANCE_SQL = f"""
WITH {LAYERS_SQL},
streaks AS (
    SELECT city_slug, min(day) AS start, count(*) AS length
    FROM (
        SELECT *, day - (row_number() OVER (PARTITION BY city_slug ORDER BY day))::INTEGER AS island
        FROM valid_days WHERE mean > 60 + 1e-9
    )
    GROUP BY city_slug, island
),
longest AS (SELECT DISTINCT ON (city_slug) * FROM streaks ORDER BY length DESC, start)
SELECT city_slug, count(*) AS n_valid_days, count(*) FILTER (mean > 60 + 1e-9) AS n_exceeding,
    coalesce(length, 0) AS longest_streak, start AS streak_start
FROM valid_days LEFT JOIN longest USING (city_slug) GROUP BY ALL
"""


def city_percentiles(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Compute each city's exact PM2.5 percentiles and the percentile rank of its latest reading."""
    return analysis.compute_city_percentiles(readings(spark, data_dir, now))


CITY_PERCENTILES_SQL = f"""
WITH {LAYERS_SQL}
SELECT city_slug, count(*) AS n_readings, quantile_cont(r.pm2_5, 0.5) AS p50,
    quantile_cont(r.pm2_5, 0.9) AS p90, quantile_cont(r.pm2_5, 0.98) AS p98,
    avg((r.pm2_5 <= n.pm2_5)::INTEGER) AS latest_share
FROM readings r JOIN newest n USING (city_slug) GROUP BY ALL
"""


def city_trend_slope(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Estimate each city's PM2.5 trend using the outlier-robust Theil-Sen slope."""
    return trends.compute_trend_slopes(readings(spark, data_dir, now))


TREND_SLOPES_SQL = f"""
WITH {LAYERS_SQL}
SELECT city_slug, count(DISTINCT later) + 1 AS n_days, median(slope) AS slope_per_day,
    count(*) FILTER (slope > 1e-9) AS n_rising, count(*) FILTER (slope < -1e-9) AS n_falling
FROM (
    SELECT a.city_slug, b.day AS later, (b.mean - a.mean) / (b.day - a.day) AS slope
    FROM valid_days a JOIN valid_days b ON a.city_slug = b.city_slug AND a.day < b.day
)
GROUP BY city_slug HAVING n_days >= 3
"""


def level_shift_detection(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Find each city's strongest change point in daily mean PM2.5, e.g. from a relocated sensor."""
    return trends.detect_level_shifts(readings(spark, data_dir, now))


LEVEL_SHIFTS_SQL = f"""
WITH {LAYERS_SQL},
parts AS (
    SELECT s.city_slug, s.day, d.day < s.day AS is_before, count(*) AS n, avg(d.mean) AS mean,
        var_pop(d.mean) * count(*) AS error
    FROM valid_days s JOIN valid_days d USING (city_slug) GROUP BY ALL
),
splits AS (
    SELECT city_slug, sum(n)::BIGINT AS n_days, day AS shift_day,
        max(mean) FILTER (is_before) AS mean_before, max(mean) FILTER (NOT is_before) AS mean_after
    FROM parts GROUP BY city_slug, day HAVING count(*) = 2 AND min(n) >= 3
    QUALIFY sum(error) <= min(sum(error)) OVER (PARTITION BY city_slug) + 1e-6
)
SELECT DISTINCT ON (city_slug) * FROM splits ORDER BY shift_day
"""
