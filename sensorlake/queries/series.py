"""Per-city hourly PM2.5 queries: gap filling, downsampling, smoothing and episode detection."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from sensorlake.operators import series
from sensorlake.queries.common import AS_OF, LAYERS_SQL, readings


def gap_fill_interpolation(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return the readings with gaps of up to six hours filled by linear interpolation."""
    return series.fill_gaps(readings(spark, data_dir, now))


FILLED_SERIES_SQL = f"""
WITH {LAYERS_SQL},
steps AS (
    SELECT *, date_diff('hour', ts_utc, lead(ts_utc) OVER in_time) AS apart,
        (lead(pm2_5) OVER in_time - pm2_5) / apart AS per_hour
    FROM readings WINDOW in_time AS (PARTITION BY city_slug ORDER BY ts_utc)
)
SELECT city_slug, ts_utc, pm2_5, false AS filled FROM readings
UNION ALL
SELECT city_slug, ts_utc + to_hours(k), pm2_5 + k * per_hour, true
FROM (SELECT *, unnest(range(1, apart)) AS k FROM steps WHERE apart <= 7)
"""


def chart_downsample(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Downsample each city's history to at most 200 readings, preserving its shape in a chart."""
    return series.downsample(readings(spark, data_dir, now))


CHART_POINTS_SQL = f"""
WITH {LAYERS_SQL},
timed AS (
    SELECT *, date_diff('hour', min(ts_utc) OVER (PARTITION BY city_slug), ts_utc) AS h
    FROM readings
),
bucketed AS (
    SELECT *, (50 * h // (max(h) OVER (PARTITION BY city_slug) + 1))::INTEGER AS bucket FROM timed
)
SELECT city_slug, ts_utc, bucket, pm2_5 FROM bucketed
WINDOW slice AS (PARTITION BY city_slug, bucket)
QUALIFY 1 IN (
    row_number() OVER (slice ORDER BY ts_utc), row_number() OVER (slice ORDER BY ts_utc DESC),
    row_number() OVER (slice ORDER BY pm2_5, ts_utc),
    row_number() OVER (slice ORDER BY pm2_5 DESC, ts_utc)
)
"""


def smoothed_level(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Compute each city's exponentially weighted moving average with a 12-hour half-life."""
    return series.compute_ewma(readings(spark, data_dir, now))


SMOOTHED_LEVEL_SQL = f"""
WITH {LAYERS_SQL}
SELECT city_slug, ts_utc, pm2_5, sum(weight * earlier) / sum(weight) AS smoothed
FROM (
    SELECT r.city_slug, r.ts_utc, r.pm2_5, e.pm2_5 AS earlier,
        pow(0.5, (epoch(r.ts_utc) - epoch(e.ts_utc)) / 3600 / 12) AS weight
    FROM readings r JOIN readings e ON e.city_slug = r.city_slug AND e.ts_utc <= r.ts_utc
)
GROUP BY ALL
"""


def pollution_episodes(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return each city's episodes of Poor or worse air quality, with duration, peak and mean."""
    return series.detect_episodes(readings(spark, data_dir, now))


EPISODES_SQL = f"""
WITH {LAYERS_SQL},
bad AS (
    SELECT *, coalesce(
        ts_utc > lag(ts_utc) OVER (PARTITION BY city_slug ORDER BY ts_utc) + INTERVAL 3 HOUR, true
    ) AS starts
    FROM readings WHERE pm2_5 > 90
)
SELECT city_slug, start_ts, max(ts_utc) AS end_ts, count(*) AS n_bad, max(pm2_5) AS peak_pm2_5,
    first(ts_utc ORDER BY pm2_5 DESC, ts_utc) AS peak_ts, avg(pm2_5) AS mean_pm2_5
FROM (
    SELECT *, max(ts_utc) FILTER (starts) OVER (PARTITION BY city_slug ORDER BY ts_utc) AS start_ts
    FROM bad
)
GROUP BY ALL HAVING n_bad >= 3
"""
