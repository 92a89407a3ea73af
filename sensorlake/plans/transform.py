"""Full rebuild of bronze, silver, gold and the dashboard payloads from raw files.

Each step reads the files written by the previous step and overwrites its own output, so an
interrupted run can be recovered by rerunning it.
"""

import logging
from collections.abc import Mapping
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from sensorlake.config import POLLUTANTS
from sensorlake.functions.clock import utc_day
from sensorlake.functions.quality import OK
from sensorlake.operators import gold, silver
from sensorlake.plans.lake import Lake
from sensorlake.plans.retention import Archive
from sensorlake.session import run_concurrently
from sensorlake.sources.raw_folder import RawFolder, unbundle
from sensorlake.sources.storage import temporary_steps

log = logging.getLogger(__name__)


class Layers(NamedTuple):
    """Output tables of a completed run, read back from storage."""

    bronze: DataFrame
    silver: DataFrame
    latest: DataFrame
    hourly_trend: DataFrame
    daily_summary: DataFrame
    silver_rows: int


def build_gold_tables(
    readings_df: DataFrame, now: datetime, pollutants: Mapping[str, str] = POLLUTANTS
) -> dict[str, DataFrame]:
    """Build the three gold tables, keyed by table name."""
    return {
        "latest": gold.latest(readings_df, pollutants),
        "hourly_trend": gold.hourly_trend(readings_df, now),
        "daily_summary": gold.daily_summary(readings_df),
    }


@temporary_steps()
def transform(
    spark: SparkSession,
    raw_dir: str,
    out_dir: str,
    now: datetime,
    pollutants: Mapping[str, str] = POLLUTANTS,
    archive_dir: str | None = None,
) -> Layers:
    """Rebuild all layers from the raw folder and optional archive, without modifying either."""
    raw = RawFolder(spark, raw_dir)
    files_df = (
        Archive(spark, archive_dir).together_with(raw) if archive_dir else raw.files()
    )
    lake = Lake(spark, out_dir, pollutants)
    return rebuild(lake, lake.write_bronze(unbundle(files_df)), now)


def rebuild(lake: Lake, bronze_df: DataFrame, now: datetime) -> Layers:
    """Rebuild silver, gold and the payloads from bronze, overwriting any partial output."""
    silver_df = lake.write_silver(bronze_df, now)

    def publish(name: str, df: DataFrame) -> DataFrame:
        written_df = lake.write_gold(name, df)
        lake.export(name, written_df)
        return written_df

    tables = build_gold_tables(
        silver.filter_valid_readings(silver_df), now, lake.pollutants
    )
    jobs = [partial(publish, name, df) for name, df in tables.items()]
    *gold_dfs, silver_count = run_concurrently(lake.spark, *jobs, silver_df.count)
    log.info("silver holds %s rows", f"{silver_count:,}")
    return Layers(
        bronze_df, silver_df, silver_rows=silver_count, **dict(zip(tables, gold_dfs))
    )


def counts_by_city(layers: Layers) -> DataFrame:
    """Return each city's row count per output table, with its latest timestamp and NAQI."""
    report_df = layers.latest.select(
        "city_slug",
        col("ts_utc").alias("latest_ts"),
        col("naqi_pm25").alias("latest_naqi"),
    )
    tables_by_metric = {
        "n_bronze": layers.bronze,
        "n_silver": layers.silver,
        "n_trend": layers.hourly_trend,
        "n_daily": layers.daily_summary,
    }
    for name, df in tables_by_metric.items():
        tagged_df = df.select("city_slug", lit(True).alias(name))
        report_df = report_df.unionByName(tagged_df, allowMissingColumns=True)
    return report_df.groupBy("city_slug").agg(
        *(count(name).alias(name) for name in tables_by_metric),
        *(F.max(name).alias(name) for name in ("latest_ts", "latest_naqi")),
    )


def counts_by_day(layers: Layers) -> DataFrame:
    """Return control totals per UTC day for reconciling two runs."""
    summary_counts_df = layers.daily_summary.groupBy("day").agg(
        count("*").alias("n_daily")
    )
    return (
        layers.silver.groupBy(utc_day().alias("day"))
        .agg(
            count("*").alias("n_silver"),
            count_if(col("quality_flag") != OK).alias("n_flagged"),
            F.sum("pm2_5").alias("pm2_5_sum"),
        )
        .join(summary_counts_df, "day", "left")
        .fillna({"n_daily": 0})
    )
