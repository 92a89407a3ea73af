"""Move old raw files into a compact archive.

The archive is append-only. A day folder is safe to delete once all of its files have been read back
from the archive with matching checksums. The library only deletes from raw folders that it created
(:class:`RawCopy`); cleaning up any other raw folder is the owner's responsibility.
"""

import re
from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, sha2, trunc, when

from sensorlake.functions.clock import as_utc
from sensorlake.sources.raw_folder import RawFolder, file_day
from sensorlake.sources.storage import Location, ManagedFolder

RETENTION = timedelta(days=90)


class ArchiveMismatchError(RuntimeError):
    """Raised when a raw file is missing from the archive or its checksum does not match."""


def _retention_cutoff(now: datetime, retention: timedelta) -> date:
    return (as_utc(now) - retention).date()


def _checksum() -> Column:
    return sha2("body", 256).alias("body_sha256")


class Archive:
    """Raw files stored as ``filename`` and ``body`` rows in large ZSTD-compressed Parquet files."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def files(self, days: Sequence[str] = ()) -> DataFrame:
        """Return archived files, optionally filtered to the date range spanned by ``days``."""
        paths = [self.path] if Location(self.spark, self.path).exists() else []
        df = self.spark.read.schema("filename string, body string, day date").parquet(
            *paths
        )
        if days:
            df = df.filter(col("day").between(min(days), max(days)))
        return df.drop("day")

    def together_with(self, raw: RawFolder) -> DataFrame:
        """Return the union of archived files and raw files that are not yet archived."""
        unarchived_df = raw.listing().join(self.files(), "filename", "left_anti")
        return self.files().unionByName(raw.files(unarchived_df))

    def take_in(
        self, raw: RawFolder, now: datetime, retention: timedelta = RETENTION
    ) -> list[str]:
        """Archive and verify the day folders older than ``retention``, and return their names.

        Files already archived by a previous or interrupted run are skipped.
        """
        cutoff_day = _retention_cutoff(now, retention).isoformat()
        days = [
            name for name in raw.day_folders() if re.fullmatch(r"\d{4}-\d\d-\d\d", name)
        ]
        expired_days = [day for day in days if day < cutoff_day]
        if not expired_days:
            return []
        listing_df = raw.listing(expired_days)
        new_df = raw.files(
            listing_df.join(self.files(expired_days), "filename", "left_anti")
        )
        # Sorting by filename colocates a city's overlapping snapshots, which improves compression.
        batch_df = new_df.withColumn("day", file_day()).hint("rebalance", "day")
        batch_df.sortWithinPartitions("filename").write.parquet(
            self.path, "append", None, "zstd"
        )
        self._verify(raw.files(listing_df), expired_days)
        return expired_days

    def _verify(self, source_df: DataFrame, days: Sequence[str]) -> None:
        archived_df = self.files(days).select("filename", _checksum())
        unmatched_df = source_df.select("filename", _checksum()).join(
            archived_df, archived_df.columns, "left_anti"
        )
        count, example = unmatched_df.agg(F.count("*"), F.min("filename")).first()
        if count:
            raise ArchiveMismatchError(
                f"{count} files differ in {self.path}, such as {example}"
            )


class RawCopy:
    """A raw folder restored from ``files``. The job owns it and may delete expired days from it."""

    def __init__(self, files: DataFrame, parent: str):
        spark = files.sparkSession
        self._folder = ManagedFolder(spark, parent, "raw")
        self.raw = RawFolder(spark, self._folder.path)
        self.raw.restore(files)

    def rotate(
        self, archive: Archive, now: datetime, retention: timedelta = RETENTION
    ) -> None:
        """Archive expired day folders, deleting them only after verification."""
        for day in archive.take_in(self.raw, now, retention):
            self._folder.remove_child(day)


def summarise_monthly_growth(
    listing_df: DataFrame, now: datetime, retention: timedelta = RETENTION
) -> DataFrame:
    """Aggregate ``filename`` and ``size`` rows into monthly counts, sizes and expired bytes."""
    is_expired = file_day() < lit(_retention_cutoff(now, retention))
    by_month = listing_df.groupBy(trunc(file_day(), "month").alias("month"))
    return by_month.agg(
        F.count("*").alias("n_files"),
        F.sum("size").alias("n_bytes"),
        F.max("size").alias("largest_file"),
        F.sum(when(is_expired, col("size")).otherwise(0)).alias("n_bytes_due"),
    )


def build_inventory(raw: RawFolder, archive: Archive) -> DataFrame:
    """List each raw and archived file with its location and the size and checksum of that copy."""
    files_df = (
        raw.files()
        .withColumn("location", lit("raw"))
        .unionByName(archive.files().withColumn("location", lit("archive")))
    )
    size = octet_length("body").cast("long").alias("n_bytes")
    return files_df.select(
        "filename", "location", file_day().alias("day"), size, _checksum()
    )
