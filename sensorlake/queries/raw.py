"""Queries for raw file validation, monitoring and retention."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length, when

from sensorlake.config import POLLUTANTS
from sensorlake.functions.quality import OK
from sensorlake.operators import snapshots
from sensorlake.plans import retention
from sensorlake.queries.common import (
    AS_OF,
    NOW_SQL,
    POLLUTANTS_SQL,
    SNAPSHOTS_SQL,
    output,
    raw_files,
)
from sensorlake.sources.parquet import write_table
from sensorlake.sources.storage import materialize


def raw_file_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate the structure of each raw file and copy invalid files to the quarantine table."""
    is_invalid = col("verdict") != OK
    verdicts = snapshots.validate(raw_files(spark, data_dir))
    validated = materialize(verdicts.withColumn("body", when(is_invalid, col("body"))))
    write_table(validated.filter(is_invalid), output(spark, out_dir).path("quarantine"))
    return validated.drop("body")


FILE_VERDICTS_SQL = f"""
WITH {SNAPSHOTS_SQL}
SELECT filename,
    CASE WHEN doc IS NULL THEN 'NOT_JSON'
        WHEN city_slug IS NULL THEN 'NO_SLUG'
        WHEN fetched_at_utc IS NULL THEN 'BAD_FETCH_TIME'
        WHEN (doc ->> '$.payload.hourly') IS NULL THEN 'NO_HOURLY'
        WHEN list_count(lengths) < 7 THEN 'MISSING_LIST'
        WHEN list_unique(lengths) > 1 THEN 'UNEQUAL_LISTS'
        WHEN len(times) = 0 THEN 'EMPTY_LISTS'
        WHEN list_count(hours) < len(times) THEN 'BAD_TIME'
        WHEN list_unique(hours) < len(times) THEN 'REPEATED_TIME'
        WHEN list_max(hours) > fetched_at_utc THEN 'FUTURE_TIME'
        ELSE 'OK' END AS verdict,
    len(times)::INTEGER AS n_hours
FROM parsed
"""


def raw_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each hourly variable and unit, when it was seen, and if the variable is expected."""
    return snapshots.detect_schema_drift(raw_files(spark, data_dir))


SCHEMA_DRIFT_SQL = f"""
WITH {SNAPSHOTS_SQL},
entries AS (SELECT *, unnest(json_keys(doc, '$.payload.hourly')) AS variable FROM usable)
SELECT variable, coalesce(doc -> '$.payload.hourly_units' ->> variable, 'unknown') AS unit,
    count(*) AS n_files, count(DISTINCT city_slug) AS n_cities,
    min(fetched_at_utc) AS first_seen, max(fetched_at_utc) AS last_seen,
    variable IN {("time", *POLLUTANTS.values())} AS expected
FROM entries WHERE json_type(doc -> '$.payload.hourly' -> variable) = 'ARRAY'
GROUP BY ALL
"""


def redundant_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw files whose readings duplicate an earlier file for the same city."""
    return snapshots.find_duplicate_files(
        materialize(snapshots.compute_fingerprints(raw_files(spark, data_dir)))
    )


REDUNDANT_FILES_SQL = f"""
WITH {SNAPSHOTS_SQL}
SELECT filename, city_slug,
    first(filename) OVER (alike ORDER BY fetched_at_utc, filename) AS original_filename,
    count(*) OVER alike AS group_size
FROM usable WHERE len(times) > 0
WINDOW alike AS (PARTITION BY city_slug, times, [coalesce(list, []) FOR list IN [{POLLUTANTS_SQL}]])
QUALIFY filename <> original_filename
"""


def raw_storage_growth(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Report the raw folder's monthly growth and the bytes eligible for archiving."""
    files = raw_files(spark, data_dir).withColumn(
        "size", octet_length("body").cast("long")
    )
    return retention.summarise_monthly_growth(files, now)


STORAGE_GROWTH_SQL = f"""
SELECT date_trunc('month', day)::DATE AS month, count(*) AS n_files, sum(size)::BIGINT AS n_bytes,
    max(size) AS largest_file, sum(if(day < {NOW_SQL}::DATE - 90, size, 0))::BIGINT AS n_bytes_due
FROM (SELECT filename[5:14]::DATE AS day, strlen(body) AS size FROM raw_files)
GROUP BY ALL
"""


def raw_retention_compaction(
    spark: SparkSession,
    data_dir: str,
    now: datetime = AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Archive old files from a copy of the raw folder and return each file's location."""
    lake = output(spark, out_dir)
    raw_copy = retention.RawCopy(raw_files(spark, data_dir), lake.root)
    archive = retention.Archive(spark, lake.path("archive"))
    raw_copy.rotate(archive, now)
    return retention.build_inventory(raw_copy.raw, archive)


FILE_INVENTORY_SQL = f"""
SELECT filename, if(day < {NOW_SQL}::DATE - 90, 'archive', 'raw') AS location, day,
    strlen(body) AS n_bytes, sha256(body) AS body_sha256
FROM (SELECT *, split_part(filename, '/', 2)::DATE AS day FROM raw_files)
"""
