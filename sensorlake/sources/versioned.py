"""A Parquet table that supports atomic overwrites of whole days or of city buckets within a day.

Spark's dynamic partition overwrite deletes a day before moving the new files in, so a failure in
between loses data, and it cannot truncate a day. Here cities are hashed into buckets, and one
bucket's rows for one day form a *slice*. An update writes its slices to a new folder, then commits
a small manifest that maps slices to folders::

    table/folder=rows-<id>/part-*.parquet
    table/_manifests/0000000007.json

Readers see the previous version until the commit. Files of other slices are not touched.
A table supports one writer at a time; a concurrent writer fails on commit.
"""

from collections.abc import Iterable, Mapping
from datetime import date
from itertools import groupby
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    endswith,
    getbit,
    lit,
    pmod,
    unix_date,
    xxhash64,
)
from pyspark.sql.types import StructType

from sensorlake.session import create_small_dataframe
from sensorlake.sizing import read_in_small_tasks, repartition_by_range
from sensorlake.sources.storage import Location, Manifests, ManagedFolder

N_BUCKETS = 32
ALL_BUCKETS_MASK = 2**N_BUCKETS - 1

# Sort order on disk, so that readers can skip unneeded slices using Parquet statistics.
SLICE_ORDER = ("day", "bucket")

# Day -> bitmask of the selected buckets.
Slices = dict[date, int]

_LABEL = "folder=rows"
_LISTING_SCHEMA = pa.schema(
    {"listed_day": pa.date32(), "mask": pa.int64(), "listed_folder": pa.string()}
)


def as_slices(days: Iterable[date]) -> Slices:
    """Convert days to slices covering all buckets. Existing slices are copied unchanged."""
    return (
        dict(days)
        if isinstance(days, Mapping)
        else dict.fromkeys(days, ALL_BUCKETS_MASK)
    )


def union_slices(*slice_sets: Slices) -> Slices:
    result = {}
    for slices in slice_sets:
        result |= {day: result.get(day, 0) | mask for day, mask in slices.items()}
    return result


def collect_slices(rows: DataFrame) -> Slices:
    """Collect the slices containing these rows. The result is small: one entry per day."""
    bucket_bit = call_function("shiftleft", lit(1).cast("long"), _bucket(rows))
    return dict(rows.groupBy("day").agg(bit_or(bucket_bit)).collect())


def filter_by_slices(
    rows: DataFrame, slices: Slices, how: str = "left_semi"
) -> DataFrame:
    """Keep the rows in the given slices, or exclude them with ``left_anti``."""
    slices_df = create_small_dataframe(
        rows.sparkSession, slices.items(), _LISTING_SCHEMA
    )
    return rows.join(broadcast(slices_df), _matches_slice(_bucket(rows)), how)


def repartition_for_write(rows: DataFrame) -> DataFrame:
    """Add ``bucket`` and range-partition in storage order, keeping each city's day together."""
    return repartition_by_range(with_bucket(rows), *SLICE_ORDER, "city_slug")


def with_bucket(rows: DataFrame) -> DataFrame:
    return rows.withColumn("bucket", _bucket(rows))


def _bucket(rows: DataFrame) -> Column:
    if "city_slug" not in rows.columns:
        return lit(0)
    return pmod(xxhash64("city_slug"), N_BUCKETS).cast("int")


def _matches_slice(bucket: Column) -> Column:
    """Build the join condition that matches rows to slices.

    Days are compared as integers, as a broadcast on any other key allocates a page of up to 64 MB.
    """
    return (unix_date("day") == unix_date("listed_day")) & (getbit("mask", bucket) == 1)


class _FolderMetadata(NamedTuple):
    """The version that last changed a folder's rows, and the folder's active slices."""

    changed_in: int
    slices: Slices


class VersionedTable:
    """A snapshot of the table at the time it was opened, plus this instance's own updates.

    A table is updated either by its ``day`` column with :meth:`replace_days`, or in full with
    :meth:`replace_all`. Every ``days`` parameter also accepts slices.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._own_folders: list[ManagedFolder] = []
        self._manifests = Manifests(spark, f"{path}/_manifests")

    @property
    def version(self) -> int:
        return self._manifests.version

    @property
    def exists(self) -> bool:
        return self.version > 0

    @property
    def notes(self) -> dict[str, Any]:
        """Metadata stored with the latest commit, such as its source batch."""
        return self._manifests.current.get("notes", {})

    @property
    def days(self) -> list[date]:
        """The stored days in ascending order. Some may be empty."""
        return sorted(self.changed_since(0))

    def changed_since(self, version: int) -> Slices:
        """Return the slices overwritten after ``version``."""
        return union_slices(
            *(f.slices for f in self._folders().values() if f.changed_in > version)
        )

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read the given days (default all) in a single scan of only the relevant folders."""
        if not self.exists:
            raise FileNotFoundError(f"nothing has been stored in {self.path}")
        schema = StructType.fromJson(self._manifests.current["schema"])
        folders = self._folders()
        requested_slices = as_slices(self.days if days is None else days)
        active_slices = [
            (day, overlap_mask, name)
            for name, folder in folders.items()
            for day, mask in folder.slices.items()
            if (overlap_mask := mask & requested_slices.get(day, 0))
        ]
        if active_slices:
            return self._read_slices(active_slices, schema)
        full_table_paths = (
            f"{self.path}/{name}"
            for name, folder in folders.items()
            if not folder.slices
        )
        return self.spark.read.schema(schema).parquet(*full_table_paths)

    def replace_days(
        self,
        rows: DataFrame,
        days: Iterable[date],
        drop_before: date = date.min,
        **notes: Any,
    ) -> None:
        """Overwrite ``days`` with ``rows``. Any of those days with no rows is truncated.

        Rows with a ``bucket`` column are assumed to come from :func:`repartition_for_write` and
        aren't shuffled again.
        """
        self._replace(
            rows, _FolderMetadata(self.version + 1, as_slices(days)), drop_before, notes
        )

    def replace_all(self, rows: DataFrame, **notes: Any) -> None:
        """Overwrite the whole table with ``rows``, which may be derived from the table itself."""
        self._publish(
            rows.schema,
            {self._write(rows): _FolderMetadata(self.version + 1, {})},
            notes,
        )

    def compact(self) -> None:
        """Rewrite each month that spans several folders into a single new folder.

        Updates leave about one folder per day, each also holding stale rows for adjacent days.
        Periodic compaction keeps full scans fast and is not reported as a data change.
        """
        for _, month_days in groupby(self.days, key=lambda day: day.replace(day=1)):
            days = as_slices(month_days)
            versions = [
                f.changed_in for f in self._folders().values() if f.slices.keys() & days
            ]
            if len(versions) > 1:
                self._replace(
                    self.read(days),
                    _FolderMetadata(max(versions), days),
                    date.min,
                    self.notes,
                )

    def unused_folders(self) -> list[str]:
        """List data folders missing from the current manifest, e.g. from earlier or failed runs."""
        unused = (
            set(Location(self.spark, self.path).children()) - self._folders().keys()
        )
        return [
            f"{self.path}/{name}" for name in sorted(unused) if name.startswith(_LABEL)
        ]

    def _folders(self) -> dict[str, _FolderMetadata]:
        return {
            name: _FolderMetadata(
                changed_in, {date.fromisoformat(day): mask for day, mask in slices}
            )
            for name, changed_in, slices in self._manifests.current.get("folders", [])
        }

    def _read_slices(
        self, active_slices: list[tuple[date, int, str]], schema: StructType
    ) -> DataFrame:
        days, masks, folder_names = (
            sorted(set(values)) for values in zip(*active_slices)
        )
        storage_schema = (
            StructType(list(schema)).add("bucket", "integer").add("folder", "string")
        )
        paths = (f"{self.path}/{name}" for name in folder_names)
        rows = read_in_small_tasks(
            self.spark, storage_schema, *paths, basePath=self.path
        )
        # Both filters are pushed down to the scan. The join then drops superseded rows.
        buckets = [
            str(n) for n in range(N_BUCKETS) if any(mask >> n & 1 for mask in masks)
        ]
        dates = [f"DATE '{day}'" for day in days]
        rows = rows.filter(
            f"day IN ({', '.join(dates)}) AND bucket IN ({', '.join(buckets)})"
        )
        slices_df = broadcast(
            create_small_dataframe(self.spark, active_slices, _LISTING_SCHEMA)
        )
        # Avoid an equality predicate so that the day remains the only join key.
        in_folder = endswith("listed_folder", "folder")
        rows = rows.join(
            slices_df, in_folder & _matches_slice(col("bucket")), "left_semi"
        )
        return rows.drop("bucket", "folder")

    def _replace(
        self,
        rows: DataFrame,
        new_folder: _FolderMetadata,
        drop_before: date,
        notes: dict[str, Any],
    ) -> None:
        folders = {}
        for name, folder in self._folders().items():
            remaining = {
                day: mask & ~new_folder.slices.get(day, 0)
                for day, mask in folder.slices.items()
            }
            if remaining := {
                day: mask
                for day, mask in remaining.items()
                if mask and day >= drop_before
            }:
                folders[name] = folder._replace(slices=remaining)
        if new_folder.slices:
            if "bucket" not in rows.columns:
                rows = with_bucket(rows).hint("rebalance", "day")
            folders[self._write(rows.sortWithinPartitions(*SLICE_ORDER))] = new_folder
        self._publish(rows.drop("bucket").schema, folders, notes)

    def _write(self, rows: DataFrame) -> str:
        folder = ManagedFolder(self.spark, self.path, _LABEL)
        self._own_folders.append(folder)
        rows.write.mode("append").parquet(folder.path, compression="zstd")
        return folder.name

    def _publish(
        self, schema: StructType, folders: dict[str, _FolderMetadata], notes: dict
    ) -> None:
        # Keep the previous version readable for in-flight queries.
        in_use = folders.keys() | self._folders().keys()
        entries = [
            (
                name,
                changed_in,
                [(day.isoformat(), mask) for day, mask in sorted(slices.items())],
            )
            for name, (changed_in, slices) in folders.items()
        ]
        self._manifests.publish(
            {"schema": schema.jsonValue(), "folders": entries, "notes": notes}
        )
        for folder in self._own_folders:
            if folder.name not in in_use:
                folder.remove()
        self._own_folders = [
            folder for folder in self._own_folders if folder.name in in_use
        ]
