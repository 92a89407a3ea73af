"""Incrementally refresh gold tables from silver.

Each table's metadata records the silver version and timestamp of its last refresh. Slices that have
changed since then are recomputed from silver rather than patched with deltas. Updates, deletes and
interrupted runs therefore need no special handling, and every refresh is idempotent.
"""

from collections.abc import Iterator
from datetime import datetime, timedelta
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from sensorlake.config import TREND_PERIOD
from sensorlake.functions.clock import as_utc, utc_day
from sensorlake.operators import gold
from sensorlake.operators.skew import broadcast_if_small
from sensorlake.plans.incremental import SilverStore
from sensorlake.session import cached
from sensorlake.sources.storage import materialize, temporary_steps
from sensorlake.sources.versioned import (
    Slices,
    VersionedTable,
    as_slices,
    union_slices,
    filter_by_slices,
)

# Number of recent days to search first when a city's latest reading has been invalidated.
_FALLBACK_DAYS = 7


def refresh_daily(store: SilverStore, table: VersionedTable, now: datetime) -> None:
    """Recompute stale daily summaries, removing those that no longer have readings."""
    stale = _find_stale_slices(store, table, now)
    table.replace_days(
        gold.daily_summary(store.readings(now, stale)),
        stale,
        **_build_refresh_metadata(store, now)
    )


def refresh_sliding_means(
    store: SilverStore, table: VersionedTable, now: datetime
) -> None:
    """Recompute the windows that overlap a stale day. Windows are partitioned by start day."""
    affected = _expand_slices(_find_stale_slices(store, table, now), -1)
    windows = gold.compute_sliding_means(
        store.readings(now, _expand_slices(affected, 1))
    )
    complete_windows = filter_by_slices(
        windows.withColumn("day", utc_day("window_start")), affected
    )
    table.replace_days(
        complete_windows, affected, **_build_refresh_metadata(store, now)
    )


def refresh_trend(store: SilverStore, table: VersionedTable, now: datetime) -> None:
    """Recompute the trend's first day and any stale or missing slices, and drop earlier days."""
    start_day = (as_utc(now) - TREND_PERIOD).date()
    missing_days = set(store.table.days) - set(table.days)
    changed = union_slices(
        _find_stale_slices(store, table, now), as_slices({start_day, *missing_days})
    )
    affected = {day: mask for day, mask in changed.items() if day >= start_day}
    trend = gold.hourly_trend(store.readings(now, affected), now).withColumn(
        "day", utc_day()
    )
    table.replace_days(
        trend, affected, drop_before=start_day, **_build_refresh_metadata(store, now)
    )


@temporary_steps()
def refresh_newest(store: SilverStore, table: VersionedTable, now: datetime) -> None:
    """Refresh the latest reading for each city, without rounding.

    Unchanged days are read only for cities whose latest reading was on a stale day and that have no
    remaining reading on or after that day. Tables that scale with the number of cities use shuffle
    joins.
    """
    stale = _find_stale_slices(store, table, now)
    with cached(gold.newest(store.readings(now, stale))) as recomputed:
        candidates = recomputed
        if table.exists:
            stored = table.read()
            latest_days = recomputed.select("city_slug", col("day").alias("reached"))
            invalidated = (
                filter_by_slices(stored, stale)
                .join(latest_days.hint("merge"), "city_slug", "left")
                .filter("reached IS NULL OR reached < day")
                .select("city_slug")
            )
            for df in (
                filter_by_slices(stored, stale, "left_anti"),
                *_iter_fallback_readings(store, invalidated, now),
            ):
                candidates = candidates.unionByName(df, allowMissingColumns=True)
        table.replace_all(
            gold.newest(candidates), **_build_refresh_metadata(store, now)
        )


def _iter_fallback_readings(
    store: SilverStore, cities: DataFrame, now: datetime
) -> Iterator[DataFrame]:
    """Yield the latest readings for ``cities``, scanning older days only when necessary."""
    days_desc = store.table.days[::-1]
    for day_batch in (days_desc[:_FALLBACK_DAYS], days_desc[_FALLBACK_DAYS:]):
        if not day_batch or cities.isEmpty():
            return
        city_keys = broadcast_if_small(cities)
        city_readings = store.readings(now, day_batch).join(
            city_keys, "city_slug", "left_semi"
        )
        latest_readings = materialize(gold.newest(city_readings))
        yield latest_readings
        cities = cities.join(latest_readings.hint("merge"), "city_slug", "left_anti")


def _build_refresh_metadata(store: SilverStore, now: datetime) -> dict[str, Any]:
    return {"silver_version": store.table.version, "now": as_utc(now).isoformat()}


def _find_stale_slices(
    store: SilverStore, table: VersionedTable, now: datetime
) -> Slices:
    """Return silver slices changed since the last refresh, plus the days from then to ``now``.

    Those days are included because their hours may have become visible in the meantime.
    """
    if not table.exists:
        return as_slices(store.table.days)
    start, end = sorted([datetime.fromisoformat(table.notes["now"]), as_utc(now)])
    elapsed_days = (
        day
        for day in store.table.days
        if start < end and start.date() <= day <= end.date()
    )
    return union_slices(
        store.table.changed_since(table.notes["silver_version"]),
        as_slices(elapsed_days),
    )


def _expand_slices(slices: Slices, offset_days: int) -> Slices:
    return union_slices(
        slices,
        {day + timedelta(days=offset_days): mask for day, mask in slices.items()},
    )
