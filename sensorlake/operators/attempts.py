"""Transform fetch attempts into snapshots, run outcomes and failure reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    format_string,
    lit,
    max_by,
    to_json,
    when,
)

from sensorlake.functions.clock import (
    format_file_timestamp,
    format_iso_timestamp,
    utc_day,
)
from sensorlake.functions.quality import attempt_succeeded
from sensorlake.operators import answers
from sensorlake.operators.ranking import first_per_group

UNLISTED = "Unlisted"


def with_listed_state(df: DataFrame, cities: DataFrame) -> DataFrame:
    """Look up each row's ``state`` in the city list, defaulting to ``Unlisted``."""
    joined_df = df.join(cities.select("city_slug", "state"), "city_slug", "left")
    return joined_df.fillna({"state": UNLISTED})


def _snapshot_filename() -> Column:
    return format_string(
        "raw/%s/%s_%s.json",
        utc_day("run_started_at").cast("string"),
        "city_slug",
        format_file_timestamp(col("run_started_at")),
    )


def to_snapshots(attempts: DataFrame, cities: DataFrame, source: str) -> DataFrame:
    """Build one snapshot per listed city and run from the latest successful attempt.

    Each holds the raw ``answer`` text, or the serialized ``payload`` if that column is absent. City
    attributes are embedded so that later edits to the city list don't affect historical data.
    """
    if "answer" not in attempts.columns:
        payload_json = to_json("payload", {"ignoreNullFields": "false"})
        attempts = attempts.withColumn("answer", payload_json)
    successful_attempts = attempts.filter(attempt_succeeded()).withColumn(
        "filename", _snapshot_filename()
    )
    requests = (
        first_per_group(successful_attempts, ["filename"], [desc("attempt_id")])
        .join(cities, "city_slug")
        .withColumns(
            {
                "fetched_at_utc": format_iso_timestamp(col("fetched_at_utc")),
                "source": lit(source),
            }
        )
    )
    return answers.serialize_snapshots(requests).select("filename", "city_slug", "body")


def not_landed(attempts: DataFrame, cities: DataFrame) -> DataFrame:
    """Return attempts that produce no snapshot, with a ``reason``: ``failed`` or ``unlisted``."""
    outcomes = (
        attempts.withColumn("succeeded", attempt_succeeded()).drop("payload").distinct()
    )
    listed_cities = cities.select("city_slug", lit(True).alias("listed"))
    reason = when(~col("succeeded"), "failed").when(col("listed").isNull(), "unlisted")
    return (
        outcomes.join(listed_cities, "city_slug", "left")
        .withColumn("reason", reason)
        .filter(col("reason").isNotNull())
        .drop("succeeded", "listed")
    )


def summarize_city_outcomes(attempts: DataFrame) -> DataFrame:
    """Return whether all attempts ``failed`` and the last one's ``error_text``, per run and city."""
    return attempts.groupBy("run_started_at", "city_slug").agg(
        (~bool_or(attempt_succeeded())).alias("failed"),
        max_by("error_text", "attempt_id").alias("error_text"),
    )


def summarize_run_status(outcomes: DataFrame) -> DataFrame:
    """Aggregate :func:`summarize_city_outcomes` by run. ``exit_code`` is 1 only if all cities failed."""
    return outcomes.groupBy("run_started_at").agg(
        count("*").alias("n_cities"),
        count_if("failed").alias("n_failed"),
        bool_and("failed").cast("int").alias("exit_code"),
    )


def find_failure_streaks(outcomes: DataFrame, min_runs: int = 2) -> DataFrame:
    """Find each city's streaks of consecutive failed runs, ignoring runs where all cities failed.

    Expects the output of :func:`summarize_city_outcomes`.
    """
    successful_runs = (
        outcomes.filter(~col("failed")).select("run_started_at").distinct()
    )
    city_window = Window.partitionBy("city_slug").orderBy("run_started_at")
    n_successes = count_if(~col("failed"))
    full_window = city_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        outcomes.join(successful_runs, "run_started_at", "left_semi")
        .withColumns(
            {
                "so_far": n_successes.over(city_window),
                "in_all": n_successes.over(full_window),
            }
        )
        .filter("failed")
        .groupBy("city_slug", "so_far")
        .agg(
            F.min("run_started_at").alias("first_run"),
            F.max("run_started_at").alias("last_run"),
            count("*").alias("n_runs"),
            max_by("error_text", "run_started_at").alias("last_error"),
            bool_and(col("so_far") == col("in_all")).alias("ongoing"),
        )
        .filter(col("n_runs") >= min_runs)
        .drop("so_far")
    )


def extract_health_markers(attempts: DataFrame) -> DataFrame:
    """Project each attempt to the boolean markers that :func:`aggregate_health_metrics` counts."""
    is_failed = ~attempt_succeeded()
    is_empty = coalesce(array_size("payload.hourly.time"), lit(0)) == 0
    return attempts.select(
        "attempt_id",
        "run_started_at",
        "city_slug",
        is_failed.alias("failed"),
        (is_failed & col("http_status").isNull()).alias("no_answer"),
        (~is_failed & is_empty).alias("empty"),
    )


def aggregate_health_metrics(markers: DataFrame, cities: DataFrame) -> DataFrame:
    """Count markers by run and state. Expects deduplicated :func:`extract_health_markers` output."""
    counts = [
        count_if(marker).alias(f"n_{marker}")
        for marker in ("failed", "no_answer", "empty")
    ]
    return (
        with_listed_state(markers, cities)
        .groupBy("run_started_at", "state")
        .agg(count("*").alias("n_attempts"), *counts)
    )
