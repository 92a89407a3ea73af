"""Queries that land provider responses and report on fetch outcomes."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from sensorlake.config import CITY_ATTRIBUTES, POLLUTANTS
from sensorlake.operators import attempts, snapshots
from sensorlake.plans import fetch
from sensorlake.queries.common import (
    AS_OF,
    DISPLAY_INDEX_SQL,
    DISPLAY_PM25_SQL,
    SNAPSHOTS_SQL,
    cities,
    layers_sql,
    output,
    restore_raw_folder,
)
from sensorlake.sources.dataset import read_table
from sensorlake.sources.parquet import write_table
from sensorlake.sources.raw_folder import RawFolder

# Provider name recorded in each snapshot.
SOURCE = "skyfeed"

_RESPONSES_SQL = """
answers AS (
    SELECT DISTINCT ON (filename) *,
        strftime(run_started_at, 'raw/%Y-%m-%d/') || city_slug
            || strftime(run_started_at, '_%Y%m%dT%H%M%SZ.json') AS filename
    FROM fetch_attempts JOIN cities USING (city_slug)
    WHERE error_text IS NULL AND payload IS NOT NULL
    ORDER BY attempt_id DESC
)"""

_OUTCOMES_SQL = """
outcomes AS (
    SELECT run_started_at, city_slug,
        bool_and(error_text IS NOT NULL OR payload IS NULL) AS failed,
        first(error_text ORDER BY attempt_id DESC) AS error_text
    FROM fetch_attempts GROUP BY ALL
)"""


def _read_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fetch_attempts")


def fetch_land_snapshots(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Land each configured city's responses as raw snapshots and read them back."""
    lake = output(spark, out_dir)
    raw = RawFolder(spark, lake.path("raw"))
    attempts_df = _read_attempts(spark, data_dir)
    cities_df = cities(spark, data_dir)
    fetch.land_responses(attempts_df, cities_df, raw.path, lake.root, SOURCE)
    return snapshots.parse(raw.snapshots(), {"pm2_5": "pm2_5"}).select(
        "filename",
        *(f"snapshot.{name}" for name in ("city_slug", *CITY_ATTRIBUTES)),
        "fetched_at_utc",
        "snapshot.source",
        snapshots.hourly_array("time").alias("hour_list"),
        snapshots.hourly_array("pm2_5").alias("pm2_5_list"),
    )


LANDED_SNAPSHOTS_SQL = f"""
WITH {_RESPONSES_SQL}
SELECT filename, city_slug, city_name, state, latitude, longitude, fetched_at_utc,
    '{SOURCE}' AS source, payload.hourly.time AS hour_list, payload.hourly.pm2_5 AS pm2_5_list
FROM answers
"""


def fetch_run_status(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each run's exit code, and write its failed cities and their errors to a table."""
    outcomes_df = attempts.summarize_city_outcomes(_read_attempts(spark, data_dir))
    failures_df = outcomes_df.filter("failed").drop("failed")
    write_table(failures_df, output(spark, out_dir).path("failed_cities"))
    return attempts.summarize_run_status(outcomes_df)


RUN_STATUS_SQL = f"""
WITH {_OUTCOMES_SQL}
SELECT run_started_at, count(*) AS n_cities, count(*) FILTER (failed) AS n_failed,
    (n_failed = n_cities)::INTEGER AS exit_code
FROM outcomes GROUP BY run_started_at
"""


def fetch_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cities that failed in consecutive runs, ignoring runs in which every city failed."""
    return attempts.find_failure_streaks(
        attempts.summarize_city_outcomes(_read_attempts(spark, data_dir))
    )


FAILURE_STREAKS_SQL = f"""
WITH {_OUTCOMES_SQL},
failures AS (
    SELECT *, (
        SELECT min(run_started_at) FROM outcomes
        WHERE city_slug = o.city_slug AND run_started_at > o.run_started_at AND NOT failed
    ) AS next_success
    FROM outcomes o
    WHERE failed AND run_started_at IN (SELECT run_started_at FROM outcomes WHERE NOT failed)
)
SELECT city_slug, min(run_started_at) AS first_run, max(run_started_at) AS last_run,
    count(*) AS n_runs, first(error_text ORDER BY run_started_at DESC) AS last_error,
    next_success IS NULL AS ongoing
FROM failures GROUP BY city_slug, next_success HAVING n_runs >= 2
"""


def fetch_and_transform_run(
    spark: SparkSession,
    data_dir: str,
    now: datetime = AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Add responses to the existing raw files, rebuild all layers and return latest readings."""
    lake = output(spark, out_dir)
    raw = restore_raw_folder(lake, data_dir)
    attempts_df = _read_attempts(spark, data_dir)
    cities_df = cities(spark, data_dir)
    _, layers = fetch.fetch_and_transform(
        attempts_df, cities_df, raw.path, lake.root, now, SOURCE
    )
    return layers.latest.select(
        "city_slug", "city_name", "ts_utc", "pm2_5", "naqi_pm25"
    )


LATEST_AFTER_FETCH_SQL = f"""
WITH {SNAPSHOTS_SQL}, {_RESPONSES_SQL},
all_rows AS (
    SELECT * FROM bronze
    UNION ALL BY NAME
    SELECT city_slug, city_name, fetched_at_utc, filename,
        try_strptime(payload.hourly.time[i], '%Y-%m-%dT%H:%M') AS ts_utc,
        {", ".join(f"payload.hourly.{name}[i] AS {column}" for column, name in POLLUTANTS.items())}
    FROM (SELECT *, generate_subscripts(payload.hourly.time, 1) AS i FROM answers)
    WHERE filename NOT IN (SELECT filename FROM raw_files)
),
{layers_sql("all_rows")}
SELECT city_slug, city_name, ts_utc, {DISPLAY_PM25_SQL} AS pm2_5, {DISPLAY_INDEX_SQL} AS naqi_pm25
FROM newest
"""
