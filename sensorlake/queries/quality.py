"""Data quality and reconciliation queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sensorlake.config import PARTICULATES, READING_KEY
from sensorlake.functions.quality import OK
from sensorlake.operators import audit, series, silver
from sensorlake.plans import views
from sensorlake.queries.common import (
    AS_OF,
    IN_TREND_SQL,
    LAYERS_SQL,
    NOW_SQL,
    POLLUTANTS_SQL,
    PRECEDENCE_SQL,
    cities,
    index_sql,
    measurements,
    output,
    readings,
)
from sensorlake.session import cached, run_concurrently
from sensorlake.sources.parquet import write_table

_FLAG_SQL = """
    if(pm2_5 BETWEEN 0 AND 1000, if(pm2_5 > pm10, 'PM25_EXCEEDS_PM10', 'OK'),
        if(pm2_5 < 0, 'NEGATIVE_VALUE', 'IMPLAUSIBLE_HIGH'))
"""


def silver_quarantine(
    spark: SparkSession,
    data_dir: str,
    now: datetime = AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Split deduplicated rows into accepted and quarantined tables.

    Return the quarantined rows, which are excluded from gold, with their quality flags.
    """
    lake = output(spark, out_dir)
    is_ok = col("quality_flag") == OK
    with cached(
        silver.build_audit_trail(measurements(spark, data_dir), now)
    ) as deduplicated_df:
        _, quarantined_df = run_concurrently(
            spark,
            lambda: write_table(
                deduplicated_df.filter(is_ok), lake.path("accepted_readings")
            ),
            lambda: write_table(
                deduplicated_df.filter(~is_ok), lake.path("quarantined_readings")
            ),
        )
    return quarantined_df.select(
        *READING_KEY,
        *PARTICULATES,
        "fetched_at_utc",
        "filename",
        "quality_flag",
        "in_silver",
    )


QUARANTINED_READINGS_SQL = f"""
WITH {LAYERS_SQL}
SELECT city_slug, ts_utc, pm2_5, pm10, fetched_at_utc, filename, {_FLAG_SQL} AS quality_flag,
    quality_flag = 'PM25_EXCEEDS_PM10' AS in_silver
FROM winners ANTI JOIN readings USING (city_slug, ts_utc)
"""


def silver_flag_summary(
    spark: SparkSession,
    data_dir: str,
    now: datetime = AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish silver and aggregate its SQL view by quality flag as a post-run check."""
    lake = output(spark, out_dir)
    lake.write_silver(measurements(spark, data_dir), now)
    query = """
        SELECT quality_flag, count(*) AS n_rows, count(DISTINCT city_slug) AS n_cities,
            count_if(ts_utc >= :now - INTERVAL 7 DAYS) AS n_last_week,
            max(ts_utc) AS last_hour, naqi_pm25(max(pm2_5)) AS worst_naqi
        FROM silver GROUP BY quality_flag
    """
    return views.run_sql(spark, lake.root, query, now)


FLAG_SUMMARY_SQL = f"""
WITH {LAYERS_SQL}
SELECT quality_flag, count(*) AS n_rows, count(DISTINCT city_slug) AS n_cities,
    count(*) FILTER ({IN_TREND_SQL}) AS n_last_week, max(ts_utc) AS last_hour,
    max({index_sql()}) AS worst_naqi
FROM silver GROUP BY ALL
"""


def quality_report_daily(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Count rows by city, fetch day and outcome; the counts sum to the bronze row count."""
    return audit.count_row_outcomes(measurements(spark, data_dir), now)


ROW_OUTCOMES_SQL = f"""
SELECT city_slug, fetched_at_utc::DATE AS fetch_day,
    CASE WHEN pm2_5 IS NULL THEN 'NULL_PM25' WHEN ts_utc IS NULL THEN 'NULL_TIME'
        WHEN ts_utc > {NOW_SQL} THEN 'FUTURE' WHEN nth > 1 THEN 'SUPERSEDED'
        ELSE {_FLAG_SQL} END AS outcome,
    count(*) AS n_rows
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY city_slug, ts_utc, pm2_5 IS NULL ORDER BY {PRECEDENCE_SQL}
    ) AS nth
    FROM measurements
)
GROUP BY ALL
"""


def city_list_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cities that were never fetched, are no longer listed, or have mismatched attributes."""
    return audit.reconcile_cities(
        measurements(spark, data_dir), cities(spark, data_dir)
    )


CITY_RECONCILIATION_SQL = """
SELECT city_slug,
    CASE WHEN NOT listed THEN 'unlisted' WHEN n_rows = 0 THEN 'never_fetched'
        WHEN n_differing > 0 THEN 'changed' ELSE 'ok' END AS status,
    n_rows, n_differing, last_fetch
FROM (
    SELECT city_slug, count(c.state) > 0 AS listed, count(filename) AS n_rows,
        count(*) FILTER (m.city_name <> c.city_name OR m.state <> c.state
            OR m.latitude <> c.latitude OR m.longitude <> c.longitude) AS n_differing,
        max(fetched_at_utc) AS last_fetch
    FROM measurements m FULL JOIN cities c USING (city_slug) GROUP BY ALL
)
"""


def pollutant_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each pollutant per fetch day to detect feed changes.

    Report null, negative and distinct counts, plus the minimum, mean and maximum.
    """
    return audit.profile_pollutants(measurements(spark, data_dir))


POLLUTANT_PROFILE_SQL = f"""
SELECT fetched_at_utc::DATE AS fetch_day, pollutant, count(*) AS n_rows,
    count(*) - count(value) AS n_null, count(*) FILTER (value < 0) AS n_negative,
    count(DISTINCT value) AS n_distinct,
    min(value) AS min_value, avg(value) AS mean_value, max(value) AS max_value
FROM measurements UNPIVOT INCLUDE NULLS (value FOR pollutant IN ({POLLUTANTS_SQL}))
GROUP BY ALL
"""


def forecast_leak_audit(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Find files containing forecasts and count those that leaked into silver as measurements."""
    return audit.find_forecast_leaks(measurements(spark, data_dir), now)


FORECAST_LEAKS_SQL = f"""
WITH {LAYERS_SQL}
SELECT city_slug, filename, count(DISTINCT ts_utc) AS n_forecast,
    count(DISTINCT ts_utc) FILTER (ts_utc > {NOW_SQL}) AS n_future,
    (SELECT count(*) FROM silver s WHERE s.city_slug = m.city_slug AND s.filename = m.filename
        AND s.ts_utc > s.fetched_at_utc) AS n_in_silver,
    max(ts_utc) AS last_hour
FROM measurements m WHERE ts_utc > fetched_at_utc GROUP BY city_slug, filename
"""


def stuck_value_runs(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Find six or more consecutive hours with identical PM2.5, which indicates a stuck sensor."""
    return series.detect_stuck_runs(readings(spark, data_dir, now))


STUCK_RUNS_SQL = f"""
WITH {LAYERS_SQL},
marked AS (
    SELECT *, lag((ts_utc + INTERVAL 1 HOUR, pm2_5)) OVER (PARTITION BY city_slug ORDER BY ts_utc)
        IS DISTINCT FROM (ts_utc, pm2_5) AS starts
    FROM readings
)
SELECT city_slug, start_ts, max(ts_utc) AS end_ts, count(*) AS n_hours, pm2_5
FROM (
    SELECT *, max(ts_utc) FILTER (starts) OVER (PARTITION BY city_slug ORDER BY ts_utc) AS start_ts
    FROM marked
)
GROUP BY ALL HAVING n_hours >= 6
"""


def spike_outliers(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Find readings that are outliers within a rolling window of 12 hours on either side."""
    return series.detect_spikes(readings(spark, data_dir, now))


SPIKES_SQL = f"""
WITH {LAYERS_SQL}
SELECT city_slug, ts_utc, pm2_5, list_median(around) AS window_median,
    list_aggregate(around, 'mad') AS window_mad, len(around) AS n_window
FROM (
    SELECT *, list(pm2_5) OVER (
        PARTITION BY city_slug ORDER BY ts_utc
        RANGE BETWEEN INTERVAL 12 HOUR PRECEDING AND INTERVAL 12 HOUR FOLLOWING
    ) AS around
    FROM readings
)
WHERE n_window >= 12 AND abs(pm2_5 - window_median) > 6 * greatest(window_mad, 1) + 1e-9
"""
