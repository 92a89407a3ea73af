"""Incremental updates to the bronze and silver layers.

Each fetch covers two days, and the cost of an update scales with the affected days rather than the
size of the archive. Every step is safe to retry after an interruption.
"""

import logging
from collections.abc import Iterable, Mapping
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit, when

from sensorlake import schemas
from sensorlake.config import POLLUTANTS
from sensorlake.functions.clock import utc_day
from sensorlake.operators import bronze, silver, snapshots
from sensorlake.plans.lake import parse_and_cache
from sensorlake.session import cached, run_concurrently
from sensorlake.sources.packed import TARGET_BYTES, CompactionResult, CompactableTable
from sensorlake.sources.raw_folder import FILENAME_PREFIX, RawFolder, unbundle
from sensorlake.sources.storage import materialize, temporary_steps
from sensorlake.sources.versioned import (
    SLICE_ORDER,
    Slices,
    VersionedTable,
    repartition_for_write,
    collect_slices,
    with_bucket,
    filter_by_slices,
)

log = logging.getLogger(__name__)


class _IngestTarget(NamedTuple):
    """The destination tables for either batch loads or streaming micro-batches."""

    bronze: CompactableTable
    quarantine: CompactableTable


class BronzeLoader:
    """Append to a bronze table through numbered loads or streaming micro-batches.

    Loads track ingested files in a ledger. A load is committed once its ledger partition, which is
    written last, is complete. After an interruption, the next load reuses the same number and
    overwrites any partial output. Streams rely on their checkpoint instead.
    """

    def __init__(
        self, spark: SparkSession, root: str, pollutants: Mapping[str, str] = POLLUTANTS
    ):
        self.spark = spark
        self.pollutants = pollutants
        self._ledger = CompactableTable(
            spark, f"{root}/ledger", "load_no", schemas.LEDGER
        )
        self._loads, self._batches = (
            _IngestTarget(
                CompactableTable(
                    spark, f"{root}/bronze", partition_col, schemas.bronze(pollutants)
                ),
                CompactableTable(
                    spark, f"{root}/quarantine", partition_col, schemas.QUARANTINE
                ),
            )
            for partition_col in ("load_no", "batch")
        )

    @property
    def last_load(self) -> int:
        """The number of the last committed load, or 0 if there is none."""
        return max(self._ledger.parts(), default=0)

    def load(self, files: DataFrame) -> int:
        """Ingest new files from rows of ``filename`` and ``body``, and return the load number."""
        return self._load(unbundle(self._untaken(files)))

    @temporary_steps()
    def load_folder(self, raw: RawFolder, file_filter: Column | None = None) -> None:
        """Ingest any new files in a raw folder without opening the others.

        ``file_filter`` is an optional predicate on ``filename`` and ``size``.
        """
        days = raw.day_folders()
        listing = (
            raw.listing(days)
            if file_filter is None
            else raw.listing(days).filter(file_filter)
        )
        with cached(
            self._untaken(listing, FILENAME_PREFIX + min(days, default=""))
        ) as new_files:
            if not new_files.isEmpty():
                self._load(raw.snapshots(new_files))

    def load_rows(self, bronze_rows: DataFrame, packed: bool = False) -> int:
        """Ingest pre-flattened bronze rows, skipping those from files already ingested.

        Use ``packed`` when loading a full archive, to write compacted files directly instead of one
        file per task and fetch day.
        """
        new_rows = self._untaken(bronze_rows, known_as="filename")
        load_no = self.last_load + 1
        if packed:
            written = self._loads.bronze.write_packed(new_rows, load_no)
        else:
            written = self._write_bronze(self._loads, new_rows, load_no)
        files = written.select("filename").distinct()
        ledger_rows = files.selectExpr(
            "filename", "filename AS stored_in", "'loaded' AS status"
        )
        self._ledger.write(ledger_rows, load_no)
        return load_no

    def write_batch(self, files: DataFrame, batch_id: int) -> DataFrame:
        """Write a micro-batch of snapshots, replacing any earlier attempt, and return its rows."""
        with parse_and_cache(files, self.pollutants) as parsed:
            return self._write(self._batches, parsed, batch_id)

    def loaded_after(self, load_no: int) -> DataFrame:
        """Return rows from loads after ``load_no``. Pollutants added since a load are null in it."""
        return self._loads.bronze.between(load_no + 1, self.last_load).drop("load_no")

    def bronze(self) -> DataFrame:
        return self.loaded_after(0).union(self._batches.bronze.read().drop("batch"))

    def quarantine(self) -> DataFrame:
        load_quarantine = self._loads.quarantine.between(1, self.last_load).drop(
            "load_no"
        )
        return load_quarantine.union(self._batches.quarantine.read().drop("batch"))

    def report(self) -> DataFrame:
        """Return the load number, status and bronze row counts for each file in the ledger."""
        row_counts = (
            self.loaded_after(0)
            .groupBy("filename")
            .agg(count("*").alias("n_rows"), count("pm2_5").alias("n_pm2_5"))
        )
        ingested = self._ledger.read().select("filename", "load_no", "status")
        return ingested.join(row_counts, "filename", "left").fillna(
            0, ["n_rows", "n_pm2_5"]
        )

    def compact(self, target_bytes: int = TARGET_BYTES) -> CompactionResult:
        """Compact small files and return bronze file counts before and after. Run between loads."""
        last_load = self.last_load
        last_batch = max(self._batches.bronze.parts(), default=0)
        file_counts = []
        for target, last_partition in (
            (self._loads, last_load),
            (self._batches, last_batch),
        ):
            file_counts.append(
                target.bronze.compact(last_partition, "filename", target_bytes)
            )
            target.quarantine.compact(last_partition, "filename", target_bytes)
        self._ledger.compact(last_load, "stored_in", target_bytes)
        total = CompactionResult(*map(sum, zip(*file_counts)))
        log.info("bronze had %d files, and now has %d", *total)
        return total

    def unused_folders(self) -> list[str]:
        tables = (*self._loads, *self._batches, self._ledger)
        return [folder for table in tables for folder in table.unused_folders()]

    def _untaken(
        self, files: DataFrame, min_filename: str = "", known_as: str = "stored_in"
    ) -> DataFrame:
        """Filter out files already recorded in the ledger.

        The ledger is read only from ``min_filename`` onwards, which skips old, archived days.
        """
        ingested = self._ledger.read().select(col(known_as).alias("taken"))
        ingested = ingested.filter(col("taken") >= min_filename)
        is_ingested = col("filename") == col("taken")
        return (
            files.join(ingested, is_ingested, "left_anti") if self.last_load else files
        )

    def _load(self, files: DataFrame) -> int:
        load_no = self.last_load + 1
        status = (
            when(snapshots.is_usable(), "loaded").otherwise("rejected").alias("status")
        )
        with parse_and_cache(files, self.pollutants) as parsed:
            self._write(self._loads, parsed, load_no)
            self._ledger.write(parsed.select("filename", "stored_in", status), load_no)
        return load_no

    def _write(
        self, target: _IngestTarget, parsed: DataFrame, partition_no: int
    ) -> DataFrame:
        written, _ = run_concurrently(
            self.spark,
            lambda: self._write_bronze(
                target, bronze.flatten(parsed, self.pollutants), partition_no
            ),
            lambda: target.quarantine.write(
                snapshots.get_unusable_files(parsed), partition_no
            ),
        )
        return written

    @staticmethod
    def _write_bronze(
        target: _IngestTarget, bronze_rows: DataFrame, partition_no: int
    ) -> DataFrame:
        with_fetch_day = bronze_rows.withColumn("fetch_day", utc_day("fetched_at_utc"))
        return target.bronze.write(with_fetch_day, partition_no, ["fetch_day"]).drop(
            "fetch_day"
        )


class SilverStore:
    """A silver table with idempotent, order-independent merges of bronze rows.

    Stores one deduplicated record per city and hour. If that record is implausible, it is retained
    as a tombstone: hidden from readers, but preventing an older, late-arriving fetch from restoring
    the hour. Future hours are also stored, and stay hidden until their timestamp is reached.
    """

    def __init__(
        self, spark: SparkSession, path: str, pollutants: Iterable[str] = POLLUTANTS
    ):
        self.table = VersionedTable(spark, path)
        self.pollutants = list(pollutants)

    def merge(self, bronze_rows: DataFrame) -> Slices:
        """Upsert or tombstone hourly records and return the rewritten slices.

        Only slices where an incoming row is new or supersedes the stored record are rewritten, so
        backfilling one city leaves other buckets untouched and replaying a load writes nothing.
        """
        candidates = self._contenders(bronze_rows)
        affected = collect_slices(candidates)
        if not self.table.exists:
            self.table.replace_days(self._winners(candidates), affected)
            return affected
        stored = self.table.read(affected).withColumn("is_stored", lit(True))
        candidates = stored.unionByName(candidates, allowMissingColumns=True)
        with cached(self._winners(candidates, then_by=["is_stored"])) as deduped:
            changed = collect_slices(deduped.filter(col("is_stored").isNull()))
            self.table.replace_days(
                filter_by_slices(deduped, changed).drop("is_stored"), changed
            )
        return changed

    @temporary_steps()
    def retract(self, files: DataFrame, remaining_bronze: DataFrame) -> Slices:
        """Recompute the city-days with records from ``files``, using the remaining bronze rows.

        Returns the affected slices. Other cities in those slices are copied unchanged.
        """
        retracted_rows = self.table.read().join(files, "filename", "left_semi")
        city_days = materialize(retracted_rows.select("city_slug", "day").distinct())
        affected = collect_slices(city_days)
        retracted_keys = city_days.toDF("lost_city", "lost_day")
        keys_match = expr("city_slug <=> lost_city AND day = lost_day")
        unchanged = with_bucket(
            self.table.read(affected).join(retracted_keys, keys_match, "left_anti")
        )
        recomputed = self._winners(
            self._contenders(remaining_bronze).join(
                retracted_keys, keys_match, "left_semi"
            )
        )
        self.table.replace_days(
            recomputed.unionByName(unchanged, allowMissingColumns=True), affected
        )
        return affected

    def read(self, now: datetime, days: Iterable[date] | None = None) -> DataFrame:
        """Read the silver records visible at ``now``, optionally limited to given days or slices."""
        return silver.filter_silver_records(self.table.read(days), now)

    def readings(self, now: datetime, days: Iterable[date] | None = None) -> DataFrame:
        """Return the unflagged rows from :meth:`read`."""
        return silver.filter_valid_readings(self.read(now, days))

    def _winners(self, df: DataFrame, then_by: Iterable[str] = ()) -> DataFrame:
        """Deduplicate rows and arrange them for writing with a single shuffle and sort."""
        return silver.winners(
            repartition_for_write(df), self.pollutants, then_by, SLICE_ORDER
        )

    @staticmethod
    def _contenders(bronze_rows: DataFrame) -> DataFrame:
        return bronze_rows.filter(silver.is_dedup_candidate()).withColumn(
            "day", utc_day()
        )
