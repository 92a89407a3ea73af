"""The raw layer: immutable JSON snapshots in one folder per day.

A day folder holds two kinds of file::

    2025-11-10/pune_20251110T090640Z.json    a single snapshot, possibly multiline
    2025-11-10/hour=09/part-*.json           a bundle: one snapshot per line (JSON Lines)

The fetch job writes bundles, because one file per city and hour would create too many small files
at scale. A bundled snapshot stores the name it would have had as a standalone file, and every
reader here returns both kinds as ``filename`` (``raw/YYYY-MM-DD/NAME.json``) and ``body``.

A city's snapshots for one day have similar file names, so they are read together and stay
co-located in bronze. Nearly all duplicate hourly readings are then dropped before any shuffle.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    floor,
    format_string,
    get_json_object,
    lit,
    lpad,
    md5,
    pmod,
    regexp_extract,
    regexp_replace,
    row_number,
    sort_array,
    split,
    split_part,
    when,
    xxhash64,
)

from sensorlake.session import cached, limit_listing_tasks
from sensorlake.sources.file_tree import FileTree
from sensorlake.sources.storage import Location, materialize, temporary_steps

FILENAME_PREFIX = "raw/"
SNAPSHOTS_PER_BUNDLE = 2000

# Schema of the arrivals journal, and the approximate maximum number of names per manifest file.
_ARRIVALS_SCHEMA = "filename string, size long"
_FILENAMES_PER_MANIFEST = 2000


def file_day() -> Column:
    """Parse the day folder in ``filename`` as a date."""
    return split_part("filename", lit("/"), lit(2)).try_cast("date")


def unbundle(files_df: DataFrame) -> DataFrame:
    """Explode files into one row per snapshot, with the source file in ``stored_in``."""
    is_bundle = col("stored_in").rlike(r"/hour=\d\d/")
    lines = array_remove(split("body", "\n"), "")
    snapshots_df = files_df.withColumnRenamed("filename", "stored_in").withColumn(
        "body", explode(when(is_bundle, lines).otherwise(array("body")))
    )
    embedded_filename = when(is_bundle, get_json_object("body", "$.filename"))
    return snapshots_df.withColumn("filename", coalesce(embedded_filename, "stored_in"))


def is_ignored_by_stream() -> Column:
    """Check whether Spark's file stream skips a listed file: empty, or named ``_x`` or ``.x``."""
    return (col("size") == 0) | col("filename").rlike(r"/(\.[^/]*|_[^/=]*)$")


def _relative_path() -> Column:
    return regexp_replace("filename", f"^{FILENAME_PREFIX}", "").alias("path")


def _filename(path: Column) -> Column:
    return concat(lit(FILENAME_PREFIX), path).alias("filename")


def _as_files(binary_df: DataFrame, path: Column) -> DataFrame:
    return binary_df.select(
        _filename(path), col("content").cast("string").alias("body")
    )


def _as_stream_snapshots(binary_df: DataFrame) -> DataFrame:
    return unbundle(
        _as_files(binary_df, regexp_extract("path", r"[^/]+/(hour=\d\d/)?[^/]+$", 0))
    )


def _hour_folder() -> Column:
    """Derive ``YYYY-MM-DD/hour=HH`` from a snapshot or bundle ``filename``; HH defaults to 00."""
    hour = regexp_extract("filename", r"(?:_\d{8}T|/hour=)(\d\d)(?:\d{4}Z\.json$|/)", 1)
    return concat(file_day().cast("string"), lit("/hour="), lpad(hour, 2, "0"))


class RawFolder:
    """The root folder of the raw layer, with one subfolder per day."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._tree = FileTree(spark, path)

    def day_folders(self) -> list[str]:
        return self._tree.folders()

    def listing(self, day_folders: Sequence[str] | None = None) -> DataFrame:
        """List ``filename`` and ``size`` for the given days (default all), even for empty files."""
        folders = self.day_folders() if day_folders is None else day_folders
        return self._tree.listing(folders, ".json").select(
            _filename(col("path")), "size"
        )

    def files(self, listing_df: DataFrame | None = None) -> DataFrame:
        """Read the listed files (default all) byte for byte, as ``filename`` and ``body``."""
        listing_df = self.listing() if listing_df is None else listing_df
        return _as_files(
            self._tree.read(listing_df.select(_relative_path(), "size")), col("path")
        )

    def snapshots(self, listing_df: DataFrame | None = None) -> DataFrame:
        """Like :meth:`files`, but with bundles exploded into one row per snapshot."""
        return unbundle(self.files(listing_df))

    def watch(self, max_files_per_batch: int = 100_000) -> DataFrame:
        """Stream the snapshots, reading each file once regardless of its day or modification time.

        Spark keeps the whole listing on the driver, so use :meth:`watch_noted` for large folders.
        """
        Location(self.spark, self.path).make_folder()
        reader = (
            self.spark.readStream.format("binaryFile")
            .schema(
                "path string, modificationTime timestamp, length long, content binary"
            )
            .options(
                recursiveFileLookup=True, pathGlobFilter="*.json", maxFileAge="36500d"
            )
            .option("maxFilesPerTrigger", max_files_per_batch)
        )
        with limit_listing_tasks(self.spark):
            binary_df = reader.load(self.path)
        return _as_stream_snapshots(binary_df)

    @temporary_steps()
    def note_arrivals(self, journal_path: str) -> None:
        """Append new file names to the arrivals journal without collecting them to the driver."""
        new_files_df = self.listing().filter(~is_ignored_by_stream())
        if Location(self.spark, journal_path).children():
            journal_df = self.spark.read.schema(_ARRIVALS_SCHEMA).parquet(journal_path)
            new_files_df = new_files_df.join(
                journal_df.hint("merge"), "filename", "left_anti"
            )
        # Materialize first, as files keep arriving. Sorting lets one task read a city's whole day.
        new_files_df = materialize(new_files_df)
        if num_files := new_files_df.count():
            num_partitions = max(
                self.spark.sparkContext.defaultParallelism,
                ceil(num_files / _FILENAMES_PER_MANIFEST),
            )
            sorted_df = new_files_df.repartitionByRange(
                num_partitions, "filename"
            ).sortWithinPartitions("filename")
            sorted_df.write.parquet(journal_path, mode="append", compression="zstd")

    def watch_noted(
        self, journal_path: str, max_files_per_batch: int = 100_000
    ) -> DataFrame:
        """Like :meth:`watch`, but for the files recorded by :meth:`note_arrivals`."""
        Location(self.spark, journal_path).make_folder()
        parallelism = self.spark.sparkContext.defaultParallelism
        max_manifests = max(parallelism, max_files_per_batch // _FILENAMES_PER_MANIFEST)
        reader = self.spark.readStream.schema(_ARRIVALS_SCHEMA).option(
            "maxFilesPerTrigger", max_manifests
        )
        listing_df = reader.parquet(journal_path).select(_relative_path(), "size")
        return _as_stream_snapshots(self._tree.read_as_dealt(listing_df))

    def restore(self, files_df: DataFrame) -> int:
        """Restore files from ``filename`` and ``body`` rows, such as those in an archive."""
        content = col("body").cast("binary").alias("content")
        return self._tree.add(files_df.select(_relative_path(), content))

    @temporary_steps()
    def land(self, snapshots_df: DataFrame) -> None:
        """Write rows of ``filename``, ``city_slug`` and single-line ``body`` as bundles.

        Existing snapshots are skipped. Only files for the same day and hour can contain duplicates,
        so only those are read.
        """
        with cached(snapshots_df.select("filename", "city_slug", "body")) as new_df:
            folder_counts = dict(new_df.groupBy(_hour_folder()).count().collect())
            if days := {folder.partition("/")[0] for folder in folder_counts} & set(
                self.day_folders()
            ):
                existing_files_df = self.listing(sorted(days)).filter(
                    _hour_folder().isin(*folder_counts)
                )
                new_df = new_df.join(
                    self.snapshots(existing_files_df), "filename", "left_anti"
                )
            num_bundles = ceil(
                max(folder_counts.values(), default=1) / SNAPSHOTS_PER_BUNDLE
            )
            # A city fetched far more often than hourly overflows into additional bundles.
            row_num = row_number().over(
                Window.partitionBy("folder", "number").orderBy("filename")
            )
            lines = array_join(sort_array(collect_list("body")), "\n")
            bundles_df = (
                new_df.withColumn("folder", _hour_folder())
                .withColumn("number", pmod(xxhash64("city_slug"), num_bundles))
                .withColumn("overflow", floor(row_num / (2 * SNAPSHOTS_PER_BUNDLE)))
                .groupBy("folder", "number", "overflow")
                .agg(lines.cast("binary").alias("content"))
            )
            path = format_string(
                "%s/part-%05d-%s.json", "folder", "number", md5("content")
            )
            self._tree.add(bundles_df.withColumn("path", path))
