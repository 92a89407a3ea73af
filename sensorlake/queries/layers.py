"""Queries that build the bronze, silver and gold layers, individually or end to end."""

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from sensorlake.config import POLLUTANTS, READING_KEY
from sensorlake.operators import bronze, gold
from sensorlake.plans import transform
from sensorlake.queries.common import (
    AS_OF,
    CATEGORY_SQL,
    IN_TREND_SQL,
    LAYERS_SQL,
    POLLUTANTS_SQL,
    DISPLAY_INDEX_SQL,
    DISPLAY_PM25_SQL,
    SNAPSHOTS_SQL,
    index_sql,
    layers_sql,
    measurements,
    output,
    readings,
    restore_raw_folder,
    rounded_sql,
    read_trend,
)
from sensorlake.session import cached, run_concurrently
from sensorlake.sources.parquet import write_table


def bronze_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read raw files from their daily directories and flatten the hourly arrays into bronze."""
    lake = output(spark, out_dir)
    return lake.write_bronze(restore_raw_folder(lake, data_dir).snapshots())


BRONZE_SQL = f"WITH {SNAPSHOTS_SQL} SELECT * EXCLUDE (nh3, landed_at) FROM bronze"


def bronze_long_format(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish bronze in long format (one row per pollutant value) for plotting tools."""
    df = measurements(spark, data_dir).select(
        *READING_KEY, "fetched_at_utc", "filename", *POLLUTANTS
    )
    return write_table(
        bronze.unpivot_pollutants(df), output(spark, out_dir).path("bronze_long")
    )


LONG_BRONZE_SQL = f"""
SELECT city_slug, ts_utc, fetched_at_utc, filename, pollutant, concentration
FROM measurements UNPIVOT (concentration FOR pollutant IN ({POLLUTANTS_SQL}))
"""


def silver_build(
    spark: SparkSession,
    data_dir: str,
    now: datetime = AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Deduplicate to the latest fetch per city and hour, and publish rows with plausible PM2.5."""
    return output(spark, out_dir).write_silver(measurements(spark, data_dir), now)


SILVER_SQL = f"WITH {LAYERS_SQL} SELECT * EXCLUDE (source, filename, day) FROM silver"


def gold_latest(
    spark: SparkSession,
    data_dir: str,
    now: datetime = AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish each city's latest valid reading with its index and category."""
    latest_df = gold.latest(readings(spark, data_dir, now, POLLUTANTS))
    return output(spark, out_dir).write_gold("latest", latest_df)


_DISPLAY_POLLUTANTS_SQL = ", ".join(
    f"{rounded_sql(name, 1)} AS {name}"
    for name in ("pm2_5", "pm10", "o3", "no2", "so2", "co")
)
LATEST_SQL = f"""
WITH {LAYERS_SQL}
SELECT city_slug, city_name, state, latitude, longitude, ts_utc, {_DISPLAY_POLLUTANTS_SQL},
    {DISPLAY_INDEX_SQL} AS naqi_pm25, {CATEGORY_SQL} AS category
FROM newest
"""


def gold_hourly_trend(
    spark: SparkSession,
    data_dir: str,
    now: datetime = AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish valid readings from the seven days up to ``now`` with their index and category."""
    return output(spark, out_dir).write_gold(
        "hourly_trend", read_trend(spark, data_dir, now)
    )


HOURLY_TREND_SQL = f"""
WITH {LAYERS_SQL}
SELECT city_slug, city_name, ts_utc, {DISPLAY_PM25_SQL} AS pm2_5, {DISPLAY_INDEX_SQL} AS naqi_pm25,
    {CATEGORY_SQL} AS category
FROM readings WHERE {IN_TREND_SQL}
"""


def gold_daily_summary(
    spark: SparkSession,
    data_dir: str,
    now: datetime = AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish the minimum, mean and maximum index for every city and day in the archive."""
    summary_df = gold.daily_summary(readings(spark, data_dir, now))
    return output(spark, out_dir).write_gold("daily_summary", summary_df)


SUMMARY_OF_READINGS_SQL = f"""
SELECT city_slug, city_name, day,
    {rounded_sql("min(naqi)")} AS naqi_min, {rounded_sql("avg(naqi)")} AS naqi_mean,
    {rounded_sql("max(naqi)")} AS naqi_max, {rounded_sql("avg(pm2_5)", 1)} AS pm2_5_mean,
    count(*) AS n_readings
FROM (SELECT *, {index_sql()} AS naqi FROM readings)
GROUP BY ALL
"""
DAILY_SUMMARY_SQL = f"WITH {LAYERS_SQL} {SUMMARY_OF_READINGS_SQL}"


def dashboard_json_export(
    spark: SparkSession,
    data_dir: str,
    now: datetime = AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Export the gold tables as ordered JSON and return the records read back from the files."""
    lake = output(spark, out_dir)

    def export(name: str, gold_df: DataFrame) -> DataFrame:
        lake.export(name, lake.write_gold(name, gold_df))
        time_col, index_col = (
            ("day", "naqi_mean")
            if "day" in gold_df.columns
            else ("ts_utc", "naqi_pm25")
        )
        return lake.payload(name, like=gold_df).select(
            lit(name).alias("payload"),
            "seq",
            "city_slug",
            "city_name",
            col(time_col).alias("time_text"),
            col(index_col).alias("naqi"),
        )

    with cached(readings(spark, data_dir, now, POLLUTANTS)) as valid_df:
        jobs = [
            partial(export, *table)
            for table in transform.build_gold_tables(valid_df, now).items()
        ]
        return reduce(DataFrame.union, run_concurrently(spark, *jobs))


EXPORTED_RECORDS_SQL = f"""
SELECT 'latest' AS payload, row_number() OVER (ORDER BY naqi_pm25 DESC, city_slug) AS seq,
    city_slug, city_name, ts_utc::VARCHAR AS time_text, naqi_pm25 AS naqi
FROM ({LATEST_SQL})
UNION ALL
SELECT 'hourly_trend', row_number() OVER (ORDER BY city_slug, ts_utc),
    city_slug, city_name, ts_utc::VARCHAR, naqi_pm25
FROM ({HOURLY_TREND_SQL})
UNION ALL
SELECT 'daily_summary', row_number() OVER (ORDER BY city_slug, day, city_name),
    city_slug, city_name, day::VARCHAR, naqi_mean
FROM ({DAILY_SUMMARY_SQL})
"""


def transform_full_run(
    spark: SparkSession,
    data_dir: str,
    now: datetime = AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Rebuild every layer from the raw files and return output row counts per city."""
    lake = output(spark, out_dir)
    raw = restore_raw_folder(lake, data_dir)
    return transform.counts_by_city(
        transform.transform(spark, raw.path, lake.root, now)
    )


COUNTS_BY_CITY_SQL = f"""
WITH {SNAPSHOTS_SQL}, {layers_sql("bronze")}
SELECT c.city_slug, n_bronze,
    (SELECT count(*) FROM silver WHERE city_slug = c.city_slug) AS n_silver,
    (SELECT count(*) FROM readings WHERE city_slug = c.city_slug AND {IN_TREND_SQL}) AS n_trend,
    (SELECT count(DISTINCT (city_name, day)) FROM readings WHERE city_slug = c.city_slug)
        AS n_daily,
    ts_utc AS latest_ts, if(ts_utc IS NULL, NULL, {DISPLAY_INDEX_SQL}) AS latest_naqi
FROM (SELECT city_slug, count(*) AS n_bronze FROM bronze GROUP BY ALL) c
LEFT JOIN newest USING (city_slug)
"""
