"""Point-in-time, change feed and version history queries."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sensorlake.config import POLLUTANTS, READING_KEY
from sensorlake.operators import history
from sensorlake.queries.common import (
    AS_OF,
    NOW_SQL,
    PRECEDENCE_SQL,
    measurements,
    output,
)
from sensorlake.sources.parquet import write_table


def _silver_as_of_sql(days_ago: int) -> str:
    return f"""(
    SELECT * FROM (
        SELECT DISTINCT ON (city_slug, ts_utc) *, {NOW_SQL} - INTERVAL {days_ago} DAY AS as_of
        FROM measurements WHERE pm2_5 IS NOT NULL AND ts_utc <= as_of AND fetched_at_utc <= as_of
        ORDER BY {PRECEDENCE_SQL}
    ) WHERE pm2_5 BETWEEN 0 AND 1000
)"""


_DEDUPLICATED_FETCHES_SQL = """
deliveries AS (
    SELECT DISTINCT ON (city_slug, ts_utc, fetched_at_utc) * FROM measurements
    WHERE ts_utc IS NOT NULL AND pm2_5 IS NOT NULL ORDER BY filename DESC, pm2_5 DESC
)"""


def silver_change_feed(
    spark: SparkSession,
    data_dir: str,
    now: datetime = AS_OF,
    period: timedelta = timedelta(days=3),
    out_dir: str | None = None,
) -> DataFrame:
    """Write silver's inserts, updates and deletes over ``period`` and return old and new PM2.5."""
    changes_df = history.build_change_feed(
        measurements(spark, data_dir), now - period, now
    )
    written_df = write_table(changes_df, output(spark, out_dir).path("silver_changes"))
    return written_df.select(
        *READING_KEY, "change", "old_pm2_5", col("pm2_5").alias("new_pm2_5")
    )


SILVER_CHANGES_SQL = f"""
SELECT city_slug, ts_utc,
    CASE WHEN o.pm2_5 IS NULL THEN 'insert' WHEN n.pm2_5 IS NULL THEN 'delete' ELSE 'update' END
        AS change,
    o.pm2_5 AS old_pm2_5, n.pm2_5 AS new_pm2_5
FROM {_silver_as_of_sql(3)} o FULL JOIN {_silver_as_of_sql(0)} n USING (city_slug, ts_utc)
WHERE {" OR ".join(f"o.{name} IS DISTINCT FROM n.{name}" for name in POLLUTANTS)}
"""


def latest_as_known_daily(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF, days: int = 7
) -> DataFrame:
    """Return each city's latest dashboard reading as known at daily intervals back from ``now``."""
    as_of_times = [now - timedelta(days=days_ago) for days_ago in range(days)]
    return history.get_latest_as_of(measurements(spark, data_dir), as_of_times)


LATEST_AS_KNOWN_SQL = f"""
SELECT DISTINCT ON (as_of, city_slug) as_of, city_slug, ts_utc, pm2_5, fetched_at_utc
FROM ({" UNION ALL ".join(map(_silver_as_of_sql, range(7)))})
WHERE pm10 IS NULL OR pm2_5 <= pm10
ORDER BY ts_utc DESC
"""


def reading_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each hourly PM2.5 reading with its validity interval."""
    return history.build_reading_versions(measurements(spark, data_dir))


READING_VERSIONS_SQL = f"""
WITH {_DEDUPLICATED_FETCHES_SQL},
versions AS (
    SELECT city_slug, ts_utc, pm2_5, min(fetched_at_utc) AS valid_from, count(*) AS n_fetches
    FROM (
        SELECT *, row_number() OVER (PARTITION BY city_slug, ts_utc ORDER BY fetched_at_utc)
            - row_number() OVER (PARTITION BY city_slug, ts_utc, pm2_5 ORDER BY fetched_at_utc)
            AS island
        FROM deliveries
    )
    GROUP BY city_slug, ts_utc, pm2_5, island
)
SELECT city_slug, ts_utc, (row_number() OVER in_order)::INTEGER AS version, pm2_5, valid_from,
    lead(valid_from) OVER in_order AS valid_to, n_fetches
FROM versions WINDOW in_order AS (PARTITION BY city_slug, ts_utc ORDER BY valid_from)
"""


def city_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each city's name, state and coordinates from its fetches."""
    return history.build_city_versions(measurements(spark, data_dir))


CITY_VERSIONS_SQL = """
WITH fetches AS (
    SELECT city_slug, fetched_at_utc,
        max(struct_pack(city_name, state, latitude, longitude)) AS details
    FROM measurements GROUP BY ALL
),
changes AS (
    SELECT * FROM fetches
    QUALIFY details IS DISTINCT FROM
        lag(details) OVER (PARTITION BY city_slug ORDER BY fetched_at_utc)
)
SELECT city_slug, (row_number() OVER in_order)::INTEGER AS version, details.*,
    fetched_at_utc AS valid_from, lead(fetched_at_utc) OVER in_order AS valid_to
FROM changes WINDOW in_order AS (PARTITION BY city_slug ORDER BY fetched_at_utc)
"""


def refetch_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize refetches, revisions and first-arrival latency of hourly readings per city."""
    return history.summarise_refetch_revisions(measurements(spark, data_dir))


REVISIONS_SQL = f"""
WITH {_DEDUPLICATED_FETCHES_SQL},
hours AS (
    SELECT city_slug, ts_utc, count(*) AS n,
        nullif(abs(arg_max(pm2_5, fetched_at_utc) - arg_min(pm2_5, fetched_at_utc)), 0) AS revision,
        min(date_diff('microsecond', ts_utc, fetched_at_utc)) / 3600e6 AS delay
    FROM deliveries WHERE ts_utc <= fetched_at_utc GROUP BY ALL
)
SELECT city_slug, count(*) AS n_hours, sum(n)::BIGINT AS n_deliveries, max(n) AS max_deliveries,
    count(revision) AS n_revised, avg(revision) AS mean_abs_revision, avg(delay) AS mean_delay_hours
FROM hours GROUP BY ALL
"""
