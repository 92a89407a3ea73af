"""An append-only table that supports small-file compaction.

A pack is a folder holding the rows of several parts, each row tagged with its part number. Once
verified, the pack atomically replaces those parts through a manifest commit, so a failure at any
point cannot lose or duplicate rows.
"""

from collections.abc import Collection, Sequence
from functools import reduce
from math import ceil
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, regexp_extract, xxhash64
from pyspark.sql.types import StructType

from sensorlake import sizing
from sensorlake.session import limit_listing_tasks
from sensorlake.sources.parquet import MultipartTable, write_table
from sensorlake.sources.storage import Location, Manifests, ManagedFolder

TARGET_BYTES = 256 * 2**20


class CompactionMismatchError(RuntimeError):
    """The rows in a new pack do not match those in the files it should replace."""


class CompactionResult(NamedTuple):
    files_before: int
    files_after: int


class CompactableTable(MultipartTable):
    """A multipart table with an explicit schema. Columns missing from older parts read as null."""

    def __init__(
        self, spark: SparkSession, path: str, part_column: str, schema: StructType
    ):
        super().__init__(spark, path, part_column)
        self._schema = StructType(list(schema)).add(part_column, "integer")
        self._pack_label = f"pack-{part_column}"
        self._own_folders: list[ManagedFolder] = []

    def write(
        self, rows: DataFrame, part_id: int, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        self._replace_pack_of(part_id, {})
        if not Location(self.spark, self.part_path(part_id)).exists():
            name = f"{self.part_column}={part_id}"
            self._own_folders.append(
                ManagedFolder(self.spark, self.path, name, add_id=False)
            )
        return super().write(rows, part_id, partition_by)

    def write_packed(self, rows: DataFrame, part_id: int) -> DataFrame:
        """Write a part like :meth:`write`, but as its own pack to avoid a sort by partition."""
        pack = ManagedFolder(self.spark, self.path, self._pack_label)
        self._own_folders.append(pack)
        written_df = write_table(
            rows.withColumn(self.part_column, lit(part_id)), pack.path
        )
        self._replace_pack_of(part_id, {pack.name: [part_id]})
        return written_df.drop(self.part_column)

    def parts(self) -> list[int]:
        return sorted(part_id for ids in self._folders().values() for part_id in ids)

    def between(self, first: int, last: int) -> DataFrame:
        """Read parts ``first`` to ``last`` (inclusive), including the part column."""
        folders = self._folders()
        names = [
            name for name in folders if any(first <= n <= last for n in folders[name])
        ]
        return self._read(names, self._schema).filter(
            col(self.part_column).between(first, last)
        )

    def read(self) -> DataFrame:
        return self._read(self._folders(), self._schema)

    def compact(
        self, last: int, sort_key: str, target_bytes: int = TARGET_BYTES
    ) -> CompactionResult:
        """Compact parts up to ``last`` into files of about ``target_bytes``.

        Each output file consists of runs sorted by ``sort_key``. Folders that already have a file
        of at least half the target size are skipped. Replaced folders are deleted if this instance
        created them, and otherwise left as unused.
        """
        folders = self._folders()
        folder_stats = self._sizes(folders)
        files_before = sum(stats.n_files for stats in folder_stats)
        to_skip = {
            stats.folder for stats in folder_stats if stats.largest >= target_bytes / 2
        }
        to_compact = {
            name for name, ids in folders.items() if max(ids) <= last
        } - to_skip
        folder_stats = [stats for stats in folder_stats if stats.folder in to_compact]
        n_input_files = sum(stats.n_files for stats in folder_stats)
        n_bytes = sum(stats.n_bytes for stats in folder_stats)
        n_output_files = ceil(n_bytes / target_bytes)
        if n_output_files >= n_input_files:
            return CompactionResult(files_before, files_before)

        # Merge the parts' schemas instead of using the declared one, so no column is dropped.
        source_df = self._read([stats.folder for stats in folder_stats], None)
        pack = ManagedFolder(self.spark, self.path, self._pack_label)
        self._own_folders.append(pack)
        # A whole output file is too large to sort in memory, so concatenate short sorted runs.
        n_runs = max(n_output_files, ceil(n_bytes / sizing.TASK_BYTES))
        sorted_runs = source_df.repartitionByRange(
            n_runs, sort_key
        ).sortWithinPartitions(sort_key)
        written_df = write_table(sorted_runs.coalesce(n_output_files), pack.path)
        if _checksum(written_df) != _checksum(source_df):
            raise CompactionMismatchError(pack.path)
        manifests = self._manifests()
        packs = {
            name: ids
            for name, ids in manifests.current.items()
            if name not in to_compact
        }
        manifests.publish(
            packs | {pack.name: sorted(n for name in to_compact for n in folders[name])}
        )

        for folder in self._own_folders:
            if folder.name in to_compact:
                folder.remove()
        self._own_folders = [
            folder for folder in self._own_folders if folder.name not in to_compact
        ]
        return CompactionResult(
            files_before, files_before - n_input_files + len(written_df.inputFiles())
        )

    def unused_folders(self) -> list[str]:
        """List folders superseded by a pack, and uncommitted packs left by interrupted runs."""
        names = Location(self.spark, self.path).children()
        packs = [name for name in names if name.startswith(self._pack_label)]
        parts = [f"{self.part_column}={part_id}" for part_id in super().parts()]
        return [
            f"{self.path}/{name}"
            for name in sorted({*packs, *parts} - self._folders().keys())
        ]

    def _manifests(self) -> Manifests:
        return Manifests(self.spark, f"{self.path}/_{self._pack_label}")

    def _replace_pack_of(self, part_id: int, new: dict[str, list[int]]) -> None:
        """Add ``new`` to the manifest, dropping any pack from a previous attempt at this part."""
        manifests = self._manifests()
        packs = {
            name: ids for name, ids in manifests.current.items() if ids != [part_id]
        } | new
        if packs != manifests.current:
            manifests.publish(packs)

    def _folders(self) -> dict[str, list[int]]:
        """Map each active folder to the part numbers it contains."""
        packs = self._manifests().current
        uncompacted = set(super().parts()).difference(*packs.values())
        return packs | {f"{self.part_column}={n}": [n] for n in sorted(uncompacted)}

    def _read(self, names: Collection[str], schema: StructType | None) -> DataFrame:
        if not names:
            return self.spark.read.schema(schema).parquet()
        packs = [
            f"{self.path}/{name}" for name in names if name.startswith(self._pack_label)
        ]
        parts = [
            f"{self.path}/{name}"
            for name in names
            if not name.startswith(self._pack_label)
        ]
        scans = [
            sizing.read_in_small_tasks(
                self.spark, schema, *paths, mergeSchema=True, **options
            )
            for paths, options in ((packs, {}), (parts, {"basePath": self.path}))
            if paths
        ]
        df = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), scans)
        return df.select(*schema.names) if schema else df

    def _sizes(self, names: Collection[str]) -> list[Row]:
        """Return file count and size statistics per non-empty folder, without opening any files."""
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        with limit_listing_tasks(self.spark):
            files = reader.load([f"{self.path}/{name}" for name in names])
        pattern = rf".*/({self.part_column}=\d+|{self._pack_label}-\w+)/"
        folder_stats = files.groupBy(
            regexp_extract("path", pattern, 1).alias("folder")
        ).agg(
            count("*").alias("n_files"),
            F.sum("length").alias("n_bytes"),
            F.max("length").alias("largest"),
        )
        return folder_stats.collect()


def _checksum(rows: DataFrame) -> Row:
    """Return the row count and sum of row hashes. XOR would let duplicate rows cancel out."""
    row_hash = xxhash64(*rows.columns, *map(isnull, rows.columns)).cast("decimal(20,0)")
    return rows.agg(count("*"), F.sum(row_hash)).first()
