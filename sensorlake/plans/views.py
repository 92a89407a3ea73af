"""Read-only access to the tables published by either the full rebuild or the incremental jobs."""

from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from sensorlake.config import POLLUTANTS
from sensorlake.functions.air_index import register_sql_functions
from sensorlake.functions.clock import time_literal, utc_now
from sensorlake.operators import analysis
from sensorlake.plans.lake import Lake
from sensorlake.plans.update import IncrementalLayers


def open_published_layers(
    spark: SparkSession, out_dir: str, pollutants: Mapping[str, str] = POLLUTANTS
) -> Lake | IncrementalLayers:
    """Open ``out_dir`` with the incremental layout if present, otherwise the full-rebuild one."""
    incremental_layers = IncrementalLayers(spark, out_dir, pollutants)
    return (
        incremental_layers
        if incremental_layers.exist
        else Lake(spark, out_dir, pollutants)
    )


def read_published_silver(
    spark: SparkSession, out_dir: str, now: datetime, since: datetime | None = None
) -> DataFrame:
    """Read silver up to ``now``, pruning partitions before ``since`` if given."""
    return open_published_layers(spark, out_dir).silver(since, now)


def read_published_tables(
    spark: SparkSession,
    out_dir: str,
    now: datetime,
    pollutants: Mapping[str, str] = POLLUTANTS,
) -> dict[str, DataFrame]:
    """Return the fully written bronze, silver and gold tables, keyed by name."""
    return open_published_layers(spark, out_dir, pollutants).tables(now)


def run_sql(
    spark: SparkSession,
    out_dir: str,
    query: str,
    now: datetime,
    pollutants: Mapping[str, str] = POLLUTANTS,
) -> DataFrame:
    """Run SQL with access to the published tables, NAQI functions and the ``:now`` parameter."""
    register_sql_functions(spark)
    for name, df in read_published_tables(spark, out_dir, now, pollutants).items():
        df.createOrReplaceTempView(name)
    return spark.sql(query, args={"now": time_literal(now)})


def archive_report(
    spark: SparkSession, out_dir: str, festival_start: date, now: datetime | None = None
) -> DataFrame:
    """Build the standard archive report from silver only. ``now`` defaults to the current time."""
    now = now or utc_now()
    return analysis.build_archive_report(
        read_published_silver(spark, out_dir, now), now, festival_start
    )


# Silver has no filename column. A reading's source is the max filename matching its value and
# fetch time.
_LINEAGE_SQL = """
WITH hours AS (
    SELECT city_slug, ts_utc, s.city_name, count(*) AS n_bronze,
        count_if(b.pm2_5 <> s.pm2_5) AS n_conflicting,
        max(filename) FILTER (WHERE b.fetched_at_utc = s.fetched_at_utc AND b.pm2_5 = s.pm2_5)
            AS source_file
    FROM silver s JOIN bronze b USING (city_slug, ts_utc)
    WHERE quality_flag = 'OK'
    GROUP BY ALL
),
days AS (
    SELECT city_slug, city_name, CAST(ts_utc AS DATE) AS day, sum(n_bronze) AS n_bronze,
        sum(n_conflicting) AS n_conflicting, sort_array(collect_set(source_file)) AS source_files
    FROM hours GROUP BY ALL
)
SELECT g.city_slug, g.city_name, g.day, n_readings, n_bronze, n_conflicting, source_files
FROM gold_daily_summary g
LEFT JOIN days d ON g.city_slug = d.city_slug AND g.city_name <=> d.city_name AND g.day = d.day
"""


def lineage(
    spark: SparkSession, out_dir: str, now: datetime | None = None
) -> DataFrame:
    """Return the bronze row count, conflict count and source files for each daily summary."""
    return run_sql(spark, out_dir, _LINEAGE_SQL, now or utc_now())
