"""Audit and reconciliation reports for bronze records and their downstream outcomes."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    size,
    struct,
    try_divide,
    when,
)

from sensorlake.config import CITY_ATTRIBUTES, PARTICULATES, POLLUTANTS, READING_KEY
from sensorlake.functions.clock import time_literal, utc_day
from sensorlake.functions.quality import first_matching_rule, is_plausible
from sensorlake.operators import silver
from sensorlake.operators.bronze import unpivot_pollutants
from sensorlake.sizing import spread_by_hash


def _fetch_day() -> Column:
    return utc_day("fetched_at_utc").alias("fetch_day")


def _count_rows_where(condition: Column) -> Column:
    """Sum ``n_rows`` over the pre-aggregated rows that match ``condition``."""
    return F.sum(when(condition, col("n_rows")).otherwise(0))


def count_row_outcomes(bronze: DataFrame, now: datetime) -> DataFrame:
    """Count bronze rows by city, fetch day and processing outcome.

    Ranking every duplicate of an hour would shuffle them all. Instead, every eligible row is
    counted as superseded, and each deduplicated record moves one count to its quality flag.
    """
    drop_rules = {
        "NULL_PM25": col("pm2_5").isNull(),
        "NULL_TIME": col("ts_utc").isNull(),
        "FUTURE": col("ts_utc") > time_literal(now),
    }
    base_counts = bronze.select(
        "city_slug",
        _fetch_day(),
        first_matching_rule(drop_rules, "SUPERSEDED").alias("outcome"),
        lit(1).alias("n_rows"),
    )
    adjustments = silver.flag_due_records(
        silver.winners(bronze, PARTICULATES), now
    ).select(
        "city_slug",
        _fetch_day(),
        expr("stack(2, 'SUPERSEDED', -1, quality_flag, 1) AS (outcome, n_rows)"),
    )
    return (
        base_counts.unionByName(adjustments)
        .groupBy("city_slug", "fetch_day", "outcome")
        .agg(F.sum("n_rows").alias("n_rows"))
        .filter(col("n_rows") > 0)
    )


def reconcile_cities(bronze: DataFrame, cities: DataFrame) -> DataFrame:
    """Reconcile the city list against the city attributes stored in bronze."""
    bronze_cities = (
        bronze.groupBy("city_slug", *CITY_ATTRIBUTES)
        .agg(count("*").alias("n_rows"), F.max("fetched_at_utc").alias("last_fetch"))
        .select(
            "city_slug",
            struct(*CITY_ATTRIBUTES).alias("stored"),
            "n_rows",
            "last_fetch",
        )
    )
    listed_cities = cities.select("city_slug", struct(*CITY_ATTRIBUTES).alias("listed"))
    totals = (
        bronze_cities.join(listed_cities, "city_slug", "full")
        .groupBy("city_slug")
        .agg(
            bool_or(col("listed").isNotNull()).alias("is_listed"),
            _count_rows_where(col("stored").isNotNull()).alias("n_rows"),
            _count_rows_where(col("stored") != col("listed")).alias("n_differing"),
            F.max("last_fetch").alias("last_fetch"),
        )
    )
    status_rules = {
        "unlisted": ~col("is_listed"),
        "never_fetched": col("n_rows") == 0,
        "changed": col("n_differing") > 0,
    }
    status = first_matching_rule(status_rules, "ok").alias("status")
    return totals.select("city_slug", status, "n_rows", "n_differing", "last_fetch")


def profile_pollutants(
    bronze: DataFrame, pollutants: Iterable[str] = POLLUTANTS
) -> DataFrame:
    """Profile each pollutant's completeness and range per fetch day, using a value histogram."""
    unpivoted = unpivot_pollutants(
        bronze.select(_fetch_day(), *pollutants), pollutants, keep_nulls=True
    )
    value = col("concentration")
    mean = try_divide(
        F.sum(value * col("n_rows")), _count_rows_where(value.isNotNull())
    )
    return (
        unpivoted.groupBy("fetch_day", "pollutant", "concentration")
        .agg(count("*").alias("n_rows"))
        .groupBy("fetch_day", "pollutant")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            _count_rows_where(value.isNull()).alias("n_null"),
            _count_rows_where(value < 0).alias("n_negative"),
            count(value).alias("n_distinct"),
            F.min(value).alias("min_value"),
            mean.alias("mean_value"),
            F.max(value).alias("max_value"),
        )
    )


def find_forecast_leaks(bronze: DataFrame, now: datetime) -> DataFrame:
    """Count forecast hours per file, and how many are still in the future or leaked into silver.

    A forecast is a row timestamped after its fetch. Silver only filters out future hours, so once
    its hour has passed, a forecast that no later fetch superseded is treated as a measurement.
    """
    is_forecast = col("ts_utc") > col("fetched_at_utc")
    keys = ["city_slug", "filename", "ts_utc"]
    forecast_keys = bronze.filter(is_forecast).select(*READING_KEY).distinct()
    candidates = bronze.join(forecast_keys, list(READING_KEY), "left_semi")
    silver_records = silver.filter_silver_records(
        silver.winners(candidates, PARTICULATES), now
    )
    forecasts = bronze.filter(is_forecast).select(*keys, lit(False).alias("in_silver"))
    leaked = silver_records.filter(is_forecast).select(
        *keys, lit(True).alias("in_silver")
    )
    return (
        forecasts.unionByName(leaked)
        .groupBy(*keys)
        .agg(bool_or("in_silver").alias("in_silver"))
        .groupBy("city_slug", "filename")
        .agg(
            count("*").alias("n_forecast"),
            count_if(col("ts_utc") > time_literal(now)).alias("n_future"),
            count_if("in_silver").alias("n_in_silver"),
            F.max("ts_utc").alias("last_hour"),
        )
    )


def compute_withdrawal_impact(
    deduped_before: DataFrame,
    withdrawn: DataFrame,
    silver_after: DataFrame,
    daily: DataFrame,
) -> DataFrame:
    """Compute the impact of withdrawing files on silver and the daily summary, per city and day.

    ``deduped_before`` holds the deduplicated, non-future records with their ``filename``, including
    implausible ones. An hour is *restored* if its previous record came from a withdrawn file and
    the hour is present in silver after the withdrawal.
    """
    removed = deduped_before.join(
        withdrawn.select("filename").distinct(), "filename", "left_semi"
    )
    records_by_metric = {
        "n_before": deduped_before.filter(is_plausible()),
        "n_after": silver_after,
        "n_restored": removed.join(silver_after, list(READING_KEY), "left_semi"),
    }
    combined = silver_after.select(*READING_KEY, "pm2_5")
    for name, records in records_by_metric.items():
        flags = records.select(*READING_KEY, lit(True).alias(name))
        combined = combined.unionByName(flags, allowMissingColumns=True)
    gold_counts = daily.groupBy("city_slug", "day").agg(
        F.sum("n_readings").alias("n_gold")
    )
    return (
        combined.groupBy("city_slug", utc_day().alias("day"))
        .agg(
            *(count(name).alias(name) for name in records_by_metric),
            avg("pm2_5").alias("pm2_5_mean")
        )
        .join(gold_counts, ["city_slug", "day"], "left")
        .fillna({"n_gold": 0})
    )


def compute_control_totals(
    bronze: DataFrame, pollutants: Iterable[str] = POLLUTANTS
) -> DataFrame:
    """Compute control totals per city and fetch day for reconciling two copies of bronze."""
    n_values = sum(col(name).isNotNull().cast("long") for name in pollutants)
    abs_sum = sum(coalesce(F.abs(name), lit(0.0)) for name in pollutants)
    keys = ("city_slug", "fetch_day")
    # Avoid distinct counts on two columns in one aggregation, which would triple the rows.
    grouped = spread_by_hash(
        bronze.withColumn("fetch_day", _fetch_day()), *keys
    ).groupBy(*keys)
    return grouped.agg(
        count("*").alias("n_rows"),
        size(collect_set("filename")).cast("long").alias("n_snapshots"),
        size(collect_set("ts_utc")).cast("long").alias("n_hours"),
        F.sum(n_values).alias("n_values"),
        F.sum(abs_sum).alias("abs_sum"),
        F.max("fetched_at_utc").alias("last_fetch"),
    )


def count_by_route(routed: DataFrame) -> DataFrame:
    """Count rows and cities per fetch day and ``route`` for bronze rows routed by timeliness."""
    return routed.groupBy(_fetch_day(), "route").agg(
        count("*").alias("n_rows"), count_distinct("city_slug").alias("n_cities")
    )
