"""Point-in-time queries. Bronze retains every fetch, so any past state can be reconstructed."""

from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    desc,
    explode,
    greatest,
    isnull,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from sensorlake.config import (
    CITY_ATTRIBUTES,
    MAX_PLAUSIBLE_PM25,
    PARTICULATES,
    POLLUTANTS,
    READING_KEY,
)
from sensorlake.functions.clock import (
    MICROS_PER_HOUR,
    epoch_micros,
    time_literal,
    utc_day,
)
from sensorlake.functions.quality import (
    first_matching_rule,
    passes_quality_checks,
    quality_flag,
)
from sensorlake.operators import silver
from sensorlake.operators.ranking import first_per_group


def _effective_from() -> Column:
    """Return the time a row takes effect: the later of its event time and fetch time."""
    return greatest("ts_utc", "fetched_at_utc")


def _filter_changed_rows(df: DataFrame, window: WindowSpec, value: Column) -> DataFrame:
    """Keep rows whose non-null ``value`` differs from that of the previous row in ``window``."""
    is_changed = ~value.eqNullSafe(lag(value).over(window))
    return df.withColumn("changed", is_changed).filter("changed").drop("changed")


def _version_columns(
    window: WindowSpec, value_cols: Sequence[str]
) -> list[Column | str]:
    return [
        row_number().over(window).alias("version"),
        *value_cols,
        col("fetched_at_utc").alias("valid_from"),
        lead("fetched_at_utc").over(window).alias("valid_to"),
    ]


def _deduplicate_per_fetch(bronze: DataFrame) -> DataFrame:
    """Deduplicate to one PM2.5 value per city, hour and fetch."""
    return first_per_group(
        bronze.filter(silver.is_dedup_candidate()),
        [*READING_KEY, "fetched_at_utc"],
        [desc("filename"), desc("pm2_5")],
    )


def build_change_feed(
    bronze: DataFrame,
    since: datetime,
    now: datetime,
    pollutants: Iterable[str] = POLLUTANTS,
) -> DataFrame:
    """Build the change feed between silver as of ``since`` and silver as of ``now``.

    Each row holds the full new silver record (null except for the key on deletes), the ``change``
    type and ``old_pm2_5``. Both states are computed in one shuffle, starting from the earliest hour
    with new data; older history is pruned from the scan.
    """
    new_records = bronze.filter(
        _effective_from().between(time_literal(since), time_literal(now))
    )
    record = struct(*silver.precedence_columns(pollutants), *CITY_ATTRIBUTES)
    cutoffs = {"old": since, "new": now}
    deduped = (
        bronze.filter(
            silver.is_dedup_candidate()
            & (col("ts_utc") >= new_records.agg(F.min("ts_utc")).scalar())
        )
        .groupBy(*READING_KEY)
        .agg(
            *(
                F.max(when(_effective_from() <= time_literal(cutoff), record)).alias(
                    state
                )
                for state, cutoff in cutoffs.items()
            )
        )
    )
    validated = deduped.withColumns(
        {
            state: when(
                col(state)["pm2_5"].between(0.0, MAX_PLAUSIBLE_PM25), col(state)
            )
            for state in cutoffs
        }
    )
    old_values, new_values = (
        array(*(col(state)[name] for name in pollutants)) for state in cutoffs
    )
    change_type = first_matching_rule(
        {"insert": isnull("old"), "delete": isnull("new")}, "update"
    )
    return (
        validated.filter(old_values != new_values)
        .withColumns({"change": change_type, "old_pm2_5": col("old.pm2_5")})
        .select(*READING_KEY, "new.*", "change", "old_pm2_5")
        .withColumn("quality_flag", when(col("change") != "delete", quality_flag()))
        .select(*silver.columns(pollutants), "change", "old_pm2_5")
    )


def get_latest_as_of(bronze: DataFrame, as_of_times: Iterable[datetime]) -> DataFrame:
    """Return each city's latest valid reading as of each timestamp in ``as_of_times``.

    To avoid a cross join with the timestamps, each bronze row is assigned to the first cutoff at
    which it is visible. After deduplication, a record applies until the next one for the same hour.
    """
    cutoffs = [time_literal(as_of) for as_of in sorted(set(as_of_times))]
    first_idx = sum((_effective_from() > cutoff).cast("int") for cutoff in cutoffs)
    visible = bronze.filter(
        silver.is_dedup_candidate() & (_effective_from() <= cutoffs[-1])
    ).withColumn("first", first_idx)
    precedence = [desc(name) for name in silver.precedence_columns(PARTICULATES)]
    next_idx = lead("first", 1, len(cutoffs)).over(
        Window.partitionBy(*READING_KEY).orderBy("first")
    )
    intervals = (
        first_per_group(visible, [*READING_KEY, "first"], precedence)
        .withColumn("last", next_idx - 1)
        .filter(passes_quality_checks())
    )
    latest_first = [desc("ts_utc")]
    active_cutoffs = F.slice(
        array(*cutoffs), col("first") + 1, col("last") - col("first") + 1
    )
    candidates = first_per_group(
        intervals, ["city_slug", "first", "last"], latest_first
    ).select(
        explode(active_cutoffs).alias("as_of"),
        "city_slug",
        "ts_utc",
        "pm2_5",
        "fetched_at_utc",
    )
    return first_per_group(candidates, ["city_slug", "as_of"], latest_first)


def build_reading_versions(bronze: DataFrame) -> DataFrame:
    """Build the PM2.5 version history for each city and hour, with validity intervals."""
    reading_window = Window.partitionBy(*READING_KEY).orderBy("fetched_at_utc")
    full_window = reading_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    fetches_left = count("*").over(full_window) - row_number().over(reading_window) + 1
    fetches = _deduplicate_per_fetch(bronze).withColumn("fetches_left", fetches_left)
    return _filter_changed_rows(fetches, reading_window, col("pm2_5")).select(
        *READING_KEY,
        *_version_columns(reading_window, ["pm2_5"]),
        (col("fetches_left") - lead("fetches_left", 1, 0).over(reading_window)).alias(
            "n_fetches"
        ),
    )


def build_city_versions(bronze: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each city's name, state and coordinates.

    The number of fetches per city is unbounded, so changes are first detected within each day.
    Only each day's first fetch and its changes are passed to the per-city window.
    """
    attributes = struct(*CITY_ATTRIBUTES)
    city_snapshots = bronze.select(
        "city_slug", "fetched_at_utc", *CITY_ATTRIBUTES
    ).distinct()
    day_window = Window.partitionBy("city_slug", "day").orderBy(
        "fetched_at_utc", *map(desc, CITY_ATTRIBUTES)
    )
    city_window = Window.partitionBy("city_slug").orderBy("fetched_at_utc")
    dated_snapshots = city_snapshots.withColumn("day", utc_day("fetched_at_utc"))
    fetches = _filter_changed_rows(dated_snapshots, day_window, col("fetched_at_utc"))
    changes = _filter_changed_rows(
        _filter_changed_rows(fetches, day_window, attributes), city_window, attributes
    )
    return changes.select("city_slug", *_version_columns(city_window, CITY_ATTRIBUTES))


def summarise_refetch_revisions(bronze: DataFrame) -> DataFrame:
    """Summarise fetch overlap, PM2.5 revisions and first-arrival delay per city."""
    measurements = bronze.filter(col("ts_utc") <= col("fetched_at_utc"))
    first_value = min_by("pm2_5", "fetched_at_utc")
    last_value = max_by("pm2_5", "fetched_at_utc")
    delay_micros = epoch_micros(F.min("fetched_at_utc")) - epoch_micros(col("ts_utc"))
    hourly_stats = (
        _deduplicate_per_fetch(measurements)
        .groupBy(*READING_KEY)
        .agg(
            count("*").alias("deliveries"),
            when(last_value != first_value, F.abs(last_value - first_value)).alias(
                "revision"
            ),
            (delay_micros / MICROS_PER_HOUR).alias("delay_hours"),
        )
    )
    return hourly_stats.groupBy("city_slug").agg(
        count("*").alias("n_hours"),
        F.sum("deliveries").alias("n_deliveries"),
        F.max("deliveries").alias("max_deliveries"),
        count("revision").alias("n_revised"),
        avg("revision").alias("mean_abs_revision"),
        avg("delay_hours").alias("mean_delay_hours"),
    )
