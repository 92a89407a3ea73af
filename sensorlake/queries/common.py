"""Shared query inputs, as DataFrames and SQL fragments."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sensorlake.config import PARTICULATES, POLLUTANTS, TREND_PERIOD
from sensorlake.functions.clock import time_literal
from sensorlake.operators import gold, silver
from sensorlake.plans import update, views
from sensorlake.plans.lake import Lake
from sensorlake.sizing import read_sized_by_rows
from sensorlake.sources.dataset import read_table
from sensorlake.sources.raw_folder import RawFolder
from sensorlake.sources.storage import Location, new_work_folder

# Default as-of timestamp for queries. It is fixed to keep results reproducible; the CLI commands
# use the wall clock.
AS_OF = datetime(2025, 11, 10, 12)


def is_output_folder(spark: SparkSession, data_dir: str) -> bool:
    """Return whether ``data_dir`` contains published layers rather than plain input tables."""
    return Location(spark, f"{data_dir}/silver").exists()


def measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bronze table from ``data_dir``."""
    if is_output_folder(spark, data_dir):
        return read_sized_by_rows(views.open_published_layers(spark, data_dir).bronze)
    return read_table(spark, data_dir, "measurements")


def cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cities table from ``data_dir``."""
    return read_table(spark, data_dir, "cities")


def raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw snapshots from ``data_dir``, one row per file."""
    return read_table(spark, data_dir, "raw_files")


def readings(
    spark: SparkSession,
    data_dir: str,
    now: datetime,
    pollutants: Iterable[str] = PARTICULATES,
    since: datetime | None = None,
) -> DataFrame:
    """Return valid readings as of ``now``, from silver if published and otherwise from bronze.

    ``since`` is a partition pruning hint for silver; callers must still filter out earlier rows.
    """
    if is_output_folder(spark, data_dir):
        silver_df = views.read_published_silver(spark, data_dir, now, since)
        return silver.filter_valid_readings(silver_df).select(
            *silver.columns(pollutants)
        )
    return silver.readings(measurements(spark, data_dir), now, pollutants)


def read_trend(spark: SparkSession, data_dir: str, now: datetime) -> DataFrame:
    """Return the readings in the trend period, with NAQI and category."""
    return gold.hourly_trend(
        readings(spark, data_dir, now, since=now - TREND_PERIOD), now
    )


def output(spark: SparkSession, out_dir: str | None) -> Lake:
    """Return the output lake at ``out_dir``, defaulting to a new work folder."""
    return Lake(spark, out_dir or new_work_folder(spark, "output"))


def restore_raw_folder(lake: Lake, data_dir: str) -> RawFolder:
    """Restore the ``raw_files`` table as individual files in the lake's raw folder."""
    raw = RawFolder(lake.spark, lake.path("raw"))
    raw.restore(raw_files(lake.spark, data_dir))
    return raw


def run_two_updates(
    lake: Lake, data_dir: str, first_run_at: datetime, now: datetime
) -> update.IncrementalLayers:
    """Run the incremental job at ``first_run_at`` and ``now``, splitting files by landing time."""
    files_df = raw_files(lake.spark, data_dir)
    raw = RawFolder(lake.spark, lake.path("raw"))
    in_first_batch = col("landed_at") < time_literal(first_run_at)
    for run_at, batch_filter in (
        (first_run_at, in_first_batch),
        (now, ~in_first_batch),
    ):
        raw.restore(files_df.filter(batch_filter))
        layers = update.update(lake.spark, raw.path, lake.root, run_at)
    return layers


NOW_SQL = f"TIMESTAMP '{AS_OF}'"
IN_TREND_SQL = f"ts_utc >= {NOW_SQL} - INTERVAL 7 DAY"
POLLUTANTS_SQL = ", ".join(POLLUTANTS)
PRECEDENCE_SQL = ", ".join(
    f"{name} DESC NULLS LAST" for name in silver.precedence_columns()
)


def index_sql(expr: str = "pm2_5") -> str:
    """Return SQL for the NAQI of a non-negative concentration, summing three linear segments."""
    return (
        f"(least({expr}, 60) / 0.6 + (least(greatest({expr}, 60), 120) - 60) / 0.3"
        f" + (least(greatest({expr}, 120), 500) - 120) / 1.3)"
    )


def rounded_sql(expr: str, decimals: int = 0) -> str:
    """Return SQL that rounds half away from zero, treating values within 1e-9 of a half as ties."""
    return f"round({expr} + sign({expr}) * 1e-9, {decimals})"


DISPLAY_INDEX_SQL = rounded_sql(index_sql())
DISPLAY_PM25_SQL = rounded_sql("pm2_5", 1)
CATEGORY_SQL = """
    ['Good', 'Satisfactory', 'Moderate', 'Poor', 'Very Poor', 'Severe']
    [1 + len([edge FOR edge IN [30, 60, 90, 120, 250] IF pm2_5 > edge])]
"""


def layers_sql(bronze_relation: str = "measurements") -> str:
    """Return CTEs deriving silver, valid and latest readings, and valid days from bronze."""
    return f"""
winners AS (
    SELECT DISTINCT ON (city_slug, ts_utc) *, ts_utc::DATE AS day
    FROM {bronze_relation}
    WHERE ts_utc <= {NOW_SQL} AND pm2_5 IS NOT NULL
    ORDER BY {PRECEDENCE_SQL}
),
silver AS (
    SELECT *, if(pm2_5 > pm10, 'PM25_EXCEEDS_PM10', 'OK') AS quality_flag
    FROM winners WHERE pm2_5 BETWEEN 0 AND 1000
),
readings AS (SELECT * FROM silver WHERE quality_flag = 'OK'),
newest AS (SELECT DISTINCT ON (city_slug) * FROM readings ORDER BY ts_utc DESC),
valid_days AS (
    SELECT city_slug, day, avg(pm2_5) AS mean FROM readings GROUP BY ALL HAVING count(*) >= 16
)"""


LAYERS_SQL = layers_sql()

_HOURLY_VARIABLES = {**POLLUTANTS, "nh3": "ammonia"}
_HOURLY_ARRAYS_SQL = ", ".join(
    f"(doc -> '$.payload.hourly.{name}')::DOUBLE[] AS {column}"
    for column, name in _HOURLY_VARIABLES.items()
)

# CTEs that parse raw_files, filter to usable snapshots and explode them into bronze rows.
SNAPSHOTS_SQL = rf"""
documents AS (
    SELECT *, if(json_type(try_cast(body AS JSON)) = 'OBJECT', try_cast(body AS JSON), NULL) AS doc
    FROM raw_files
),
parsed AS (
    SELECT filename, landed_at, doc,
        doc ->> 'city_slug' AS city_slug, doc ->> 'city_name' AS city_name,
        doc ->> 'state' AS state, doc ->> 'source' AS source,
        (doc ->> 'latitude')::DOUBLE AS latitude, (doc ->> 'longitude')::DOUBLE AS longitude,
        try_cast(regexp_extract(doc ->> 'fetched_at_utc',
            '^(\d{{4}}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{{6}})?)\+00:00$', 1) AS TIMESTAMP
        ) AS fetched_at_utc,
        (doc -> '$.payload.hourly.time')::VARCHAR[] AS times,
        [if(t ~ '\d{{4}}-\d\d-\d\dT\d\d:\d\d', try_strptime(t, '%Y-%m-%dT%H:%M'), NULL)
            FOR t IN times] AS hours,
        {_HOURLY_ARRAYS_SQL},
        [len(times), {", ".join(f"len({column})" for column in POLLUTANTS)}] AS lengths
    FROM documents
),
usable AS (SELECT * FROM parsed WHERE city_slug IS NOT NULL AND fetched_at_utc IS NOT NULL),
bronze AS (
    SELECT city_slug, city_name, state, latitude, longitude, hours[i] AS ts_utc,
        {", ".join(f"{column}[i] AS {column}" for column in _HOURLY_VARIABLES)},
        fetched_at_utc, source, filename, landed_at
    FROM (SELECT * EXCLUDE (doc), unnest(generate_series(1, list_max(lengths))) AS i FROM usable)
)"""
