"""Queries that update stored layers incrementally, in arrival order, without a full rebuild."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from sensorlake import schemas
from sensorlake.config import PARTICULATES, POLLUTANTS, READING_KEY
from sensorlake.functions.clock import time_literal, utc_day
from sensorlake.operators import bronze, gold, silver, snapshots
from sensorlake.plans import refresh
from sensorlake.plans.incremental import BronzeLoader, SilverStore
from sensorlake.plans.lake import Lake, parse_and_cache
from sensorlake.queries.common import (
    AS_OF,
    POLLUTANTS_SQL,
    SNAPSHOTS_SQL,
    layers_sql,
    measurements,
    output,
    raw_files,
    run_two_updates,
)
from sensorlake.queries.layers import DAILY_SUMMARY_SQL, SUMMARY_OF_READINGS_SQL
from sensorlake.session import cached
from sensorlake.sources.packed import CompactableTable
from sensorlake.sources.versioned import VersionedTable

# Run times of the loads that precede the final load.
EARLIER_LOADS = (datetime(2025, 11, 6), datetime(2025, 11, 9))

# Time of the daily table's initial build, before the incremental refresh.
DAILY_BUILT_AT = datetime(2025, 11, 8)

_LOAD_NO_SQL = " + ".join(
    ["1", *(f"(landed_at >= '{ts}')::INTEGER" for ts in EARLIER_LOADS)]
)


def bronze_incremental_append(
    spark: SparkSession,
    data_dir: str,
    earlier_loads: Sequence[datetime] = EARLIER_LOADS,
    out_dir: str | None = None,
) -> DataFrame:
    """Run successive bronze loads, each over all files landed so far, and report status by file."""
    files_df = raw_files(spark, data_dir)
    loader = BronzeLoader(spark, output(spark, out_dir).root)
    for load_time in earlier_loads:
        loader.load(files_df.filter(col("landed_at") < time_literal(load_time)))
    loader.load(files_df)
    return loader.report()


LOADED_FILES_SQL = f"""
WITH {SNAPSHOTS_SQL}
SELECT filename, {_LOAD_NO_SQL} AS load_no,
    if(filename IN (SELECT filename FROM usable), 'loaded', 'rejected') AS status,
    (SELECT count(*) FROM bronze WHERE filename = f.filename) AS n_rows,
    (SELECT count(pm2_5) FROM bronze WHERE filename = f.filename) AS n_pm2_5
FROM raw_files f
"""


def silver_incremental_upsert(
    spark: SparkSession,
    data_dir: str,
    now: datetime = AS_OF,
    earlier_loads: Sequence[datetime] = EARLIER_LOADS,
    out_dir: str | None = None,
) -> DataFrame:
    """Upsert the files into silver one load at a time; the result matches a full rebuild."""
    landed_after = [
        (col("landed_at") >= time_literal(ts)).cast("int") for ts in earlier_loads
    ]
    files_df = raw_files(spark, data_dir).withColumn(
        "load_no", sum(landed_after, lit(1))
    )
    store = SilverStore(spark, output(spark, out_dir).path("silver"))
    for load_no in range(1, len(earlier_loads) + 2):
        batch_df = bronze.flatten(
            snapshots.parse(files_df.filter(col("load_no") == load_no))
        )
        with cached(batch_df.withColumn("load_no", lit(load_no))) as cached_df:
            store.merge(cached_df)
    return store.read(now).select(
        *READING_KEY, *POLLUTANTS, "fetched_at_utc", "quality_flag", "load_no"
    )


MERGED_SILVER_SQL = f"""
WITH {SNAPSHOTS_SQL}, {layers_sql("bronze")}
SELECT city_slug, ts_utc, {POLLUTANTS_SQL}, fetched_at_utc, quality_flag, {_LOAD_NO_SQL} AS load_no
FROM silver
"""


def gold_daily_refresh(
    spark: SparkSession,
    data_dir: str,
    now: datetime = AS_OF,
    built_at: datetime = DAILY_BUILT_AT,
    out_dir: str | None = None,
) -> DataFrame:
    """Build the daily table from older fetches, then recompute only days affected by newer ones."""
    lake = output(spark, out_dir)
    store = SilverStore(spark, lake.path("silver"), PARTICULATES)
    daily_table = VersionedTable(spark, lake.path("gold", "daily_summary"))
    bronze_df = measurements(spark, data_dir).select(
        *READING_KEY, "city_name", *silver.precedence_columns(PARTICULATES)
    )
    is_new = col("fetched_at_utc") >= time_literal(built_at)
    for batch_df in (bronze_df.filter(~is_new), bronze_df.filter(is_new)):
        store.merge(batch_df)
        refresh.refresh_daily(store, daily_table, now)
    affected_days_df = bronze_df.filter(is_new).select(
        "city_slug", utc_day().alias("day"), lit(True).alias("touched")
    )
    flagged_df = daily_table.read().join(
        affected_days_df.distinct(), ["city_slug", "day"], "left"
    )
    return flagged_df.fillna({"touched": False}).select(
        *daily_table.read().columns, "touched"
    )


REFRESHED_DAILY_SQL = f"""
SELECT *, EXISTS (
    SELECT 1 FROM measurements
    WHERE fetched_at_utc >= '{DAILY_BUILT_AT}' AND city_slug = d.city_slug AND ts_utc::DATE = d.day
) AS touched
FROM ({DAILY_SUMMARY_SQL}) d
"""


def hourly_update_run(
    spark: SparkSession,
    data_dir: str,
    now: datetime = AS_OF,
    earlier_run: datetime = EARLIER_LOADS[-1],
    out_dir: str | None = None,
) -> DataFrame:
    """Run the incremental job at ``earlier_run`` and at ``now``, and return the daily summary."""
    return run_two_updates(output(spark, out_dir), data_dir, earlier_run, now).gold(
        "daily_summary"
    )


UPDATED_DAILY_SQL = (
    f"WITH {SNAPSHOTS_SQL}, {layers_sql('bronze')} {SUMMARY_OF_READINGS_SQL}"
)


def add_pollutant_end_to_end(
    spark: SparkSession,
    data_dir: str,
    now: datetime = AS_OF,
    column: str = "nh3",
    list_name: str = "ammonia",
    out_dir: str | None = None,
) -> DataFrame:
    """Evolve the schema to carry a new pollutant through bronze and silver into a daily table.

    Files without the new hourly array go to a bronze partition that lacks the column, like all
    bronze data written before the schema change. No rewrite is needed: the missing column reads
    as null.
    """
    pollutants = {**POLLUTANTS, column: list_name}
    lake = Lake(spark, output(spark, out_dir).root, pollutants)
    table = CompactableTable(
        spark, lake.path("bronze"), "layout", schemas.bronze(pollutants)
    )
    is_array_missing = snapshots.hourly_array(list_name).isNull()
    with parse_and_cache(raw_files(spark, data_dir), pollutants) as parsed_df:
        table.write(bronze.flatten(parsed_df.filter(is_array_missing), POLLUTANTS), 1)
        table.write(bronze.flatten(parsed_df.filter(~is_array_missing), pollutants), 2)
    valid_df = silver.filter_valid_readings(lake.write_silver(table.read(), now))
    daily_df = lake.write_gold(
        "daily_pollutants", gold.daily_pollutants(valid_df, pollutants)
    )
    return daily_df.select(
        "city_slug", "day", "n_readings", f"n_{column}", f"{column}_mean", "pm2_5_mean"
    )


DAILY_AMMONIA_SQL = f"""
WITH {SNAPSHOTS_SQL},
greatest_nh3 AS (SELECT * EXCLUDE (nh3), max(nh3) AS nh3 FROM bronze GROUP BY ALL),
{layers_sql("greatest_nh3")}
SELECT city_slug, day, count(*) AS n_readings, count(nh3) AS n_nh3, avg(nh3) AS nh3_mean,
    avg(pm2_5) AS pm2_5_mean
FROM readings GROUP BY ALL
"""
