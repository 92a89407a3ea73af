"""Parse and validate raw snapshots, given as rows of ``filename`` and ``body``."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    exists,
    explode,
    isnull,
    lit,
    sha2,
    struct,
    to_json,
    transform,
    try_element_at,
    unhex,
    when,
)
from pyspark.sql.types import DataType, MapType, StringType, VariantType

from sensorlake import schemas
from sensorlake.config import POLLUTANTS
from sensorlake.functions.clock import parse_fetch_time, parse_hour
from sensorlake.functions.json_text import parse_json_object
from sensorlake.functions.quality import OK, first_matching_rule
from sensorlake.operators.skew import join_group_totals


def _parse(files: DataFrame, **payload_fields: DataType) -> DataFrame:
    parsed = files.withColumn(
        "snapshot", parse_json_object(col("body"), schemas.snapshot(**payload_fields))
    ).withColumn("fetched_at_utc", parse_fetch_time(col("snapshot.fetched_at_utc")))
    error_rules = {
        "NOT_JSON": col("snapshot").isNull(),
        "NO_SLUG": col("snapshot.city_slug").isNull(),
        "BAD_FETCH_TIME": col("fetched_at_utc").isNull(),
    }
    return parsed.withColumn("verdict", first_matching_rule(error_rules, OK))


def parse(files: DataFrame, pollutants: Mapping[str, str] = POLLUTANTS) -> DataFrame:
    """Add the parsed ``snapshot``, its ``fetched_at_utc``, and a ``verdict`` (OK if usable)."""
    return _parse(files, hourly=schemas.hourly(pollutants))


def is_usable() -> Column:
    """Return whether a parsed file has a city slug and fetch time, the minimum bronze requires."""
    return col("verdict") == OK


def hourly_array(name: str) -> Column:
    """Return one of a parsed snapshot's parallel hourly arrays."""
    return col(f"snapshot.payload.hourly.{name}")


def hourly_array_or_empty(name: str) -> Column:
    """Return :func:`hourly_array`, defaulting to an empty array if it is missing."""
    return coalesce(hourly_array(name), array())


def get_unusable_files(parsed: DataFrame) -> DataFrame:
    """Return the files that cannot be loaded into bronze, with the reason and their raw body."""
    return parsed.filter(~is_usable()).select("filename", "verdict", "body")


def validate(files: DataFrame, pollutants: Mapping[str, str] = POLLUTANTS) -> DataFrame:
    """Report the first structural error in each file. Pollutant values aren't validated here."""
    lengths = array(
        *(array_size(hourly_array(name)) for name in ("time", *pollutants.values()))
    )
    parsed = parse(files, pollutants).withColumns(
        {"lengths": lengths, "hours": transform(hourly_array("time"), parse_hour)}
    )
    n_hours = col("lengths")[0]
    error_rules = {
        "NO_HOURLY": col("snapshot.payload.hourly").isNull(),
        "MISSING_LIST": exists("lengths", isnull),
        "UNEQUAL_LISTS": array_min("lengths") != array_max("lengths"),
        "EMPTY_LISTS": n_hours == 0,
        "BAD_TIME": exists("hours", isnull),
        "REPEATED_TIME": array_size(array_distinct("hours")) < n_hours,
        "FUTURE_TIME": array_max("hours") > col("fetched_at_utc"),
    }
    status = when(is_usable(), first_matching_rule(error_rules, OK)).otherwise(
        col("verdict")
    )
    return parsed.select(
        "filename", status.alias("verdict"), n_hours.alias("n_hours"), "body"
    )


def detect_schema_drift(
    files: DataFrame, pollutants: Mapping[str, str] = POLLUTANTS
) -> DataFrame:
    """List every hourly variable and unit received, and whether the variable is in the schema."""
    parsed = _parse(
        files,
        hourly=MapType(StringType(), VariantType()),
        hourly_units=MapType(StringType(), StringType()),
    ).filter(is_usable())
    entries = parsed.select(
        "snapshot.city_slug",
        "snapshot.payload.hourly_units",
        "fetched_at_utc",
        explode("snapshot.payload.hourly").alias("variable", "value"),
    )
    unit = coalesce(try_element_at("hourly_units", "variable"), lit("unknown"))
    return (
        entries.filter(col("value").try_cast("array<variant>").isNotNull())
        .groupBy("variable", unit.alias("unit"))
        .agg(
            count("*").alias("n_files"),
            count_distinct("city_slug").alias("n_cities"),
            F.min("fetched_at_utc").alias("first_seen"),
            F.max("fetched_at_utc").alias("last_seen"),
        )
        .withColumn("expected", col("variable").isin("time", *pollutants.values()))
    )


def compute_fingerprints(
    files: DataFrame, pollutants: Mapping[str, str] = POLLUTANTS
) -> DataFrame:
    """Compute a SHA-256 ``digest`` of each usable file's hourly arrays, ignoring JSON formatting."""
    # Adding zero normalises -0.0 to 0.0.
    values = [
        transform(hourly_array_or_empty(name), lambda value: value + 0.0).alias(name)
        for name in pollutants.values()
    ]
    digest = unhex(sha2(to_json(struct(hourly_array("time"), *values)), 256))
    return (
        parse(files, pollutants)
        .filter(is_usable() & (array_size(hourly_array("time")) > 0))
        .select(
            "filename", "snapshot.city_slug", "fetched_at_utc", digest.alias("digest")
        )
    )


def find_duplicate_files(fingerprints: DataFrame) -> DataFrame:
    """Find duplicates of a city's earlier files in the output of :func:`compute_fingerprints`."""
    duplicate_groups = (
        fingerprints.groupBy("city_slug", "digest")
        .agg(
            F.min(struct("fetched_at_utc", "filename"))["filename"].alias(
                "original_filename"
            ),
            count("*").alias("group_size"),
        )
        .filter(col("group_size") > 1)
    )
    return (
        join_group_totals(fingerprints, duplicate_groups, ["city_slug", "digest"])
        .filter(col("filename") != col("original_filename"))
        .select("filename", "city_slug", "original_filename", "group_size")
    )
