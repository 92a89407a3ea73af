"""List, read and write a tree of many small files on the executors.

Spark's file sources hold the whole listing on the driver, skip empty files, and cannot write to a
specific filename. Here the listing is a DataFrame, so it can also be joined with a ledger before
any file is opened. Paths are relative to the root of the tree.
"""

import posixpath
import re
from collections.abc import Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from itertools import groupby
from math import ceil
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    avg,
    col,
    count,
    explode,
    substring_index,
)

from sensorlake.session import default_setting
from sensorlake.sources.storage import Location, materialize

# Approximate per-task read limits. Opening a small file costs far more than reading it.
TASK_BYTES = 2**28
TASK_FILES = 10_000

# Concurrent open files per task, and approximate size of Arrow batches exchanged with the JVM.
_MAX_OPEN_FILES = 8
_BATCH_BYTES = 8 * 2**20

Batches = Iterator[pa.RecordBatch]


class FileTree:
    """A folder tree on local disk, HDFS, S3, GCS or Azure storage."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.uri = Location(spark, root).uri
        self._tasks = spark.sparkContext.defaultParallelism

    def folders(self) -> list[str]:
        """Return the sorted names of the non-hidden folders directly under the root."""
        system, root = _resolve_filesystem(self.uri)
        entries = system.get_file_info(fs.FileSelector(root, allow_not_found=True))
        return sorted(entry.base_name for entry in entries if _is_visible_folder(entry))

    def listing(self, folders: Sequence[str], suffix: str) -> DataFrame:
        """Recursively list ``path`` and ``size`` for files in ``folders`` ending in ``suffix``."""
        indices = self.spark.range(
            len(folders), numPartitions=min(len(folders) + 1, self._tasks)
        )
        list_files = partial(_list_folders, self.uri, list(folders), suffix)
        return indices.mapInArrow(list_files, "path string, size long")

    def read(self, listing: DataFrame) -> DataFrame:
        """Read the listed files into ``path`` and binary ``content`` columns.

        The listing is materialized first, so a retried task reads the same files even if new ones
        have landed. Partitions are balanced by bytes, and each holds a contiguous range of files
        ordered by top-level folder and filename.
        """
        size_stats = Observation()
        materialized = materialize(
            listing.observe(
                size_stats, count("size").alias("count"), avg("size").alias("mean")
            )
        )
        n_files = size_stats.get["count"]
        mean_size = size_stats.get["mean"] or 1
        n_tasks = max(
            self._tasks,
            ceil(n_files * mean_size / TASK_BYTES),
            ceil(n_files / TASK_FILES),
        )
        # Range partitioning balances row counts, so repeat each path in proportion to file size.
        n_repeats = (1 + 4 * col("size") / mean_size).cast("int")
        sort_keys = [
            *(substring_index("path", "/", index) for index in (1, -1)),
            "path",
        ]
        return (
            materialized.select(
                explode(array_repeat("path", n_repeats)).alias("path"), "size"
            )
            .repartitionByRange(n_tasks, *sort_keys)
            .sortWithinPartitions(*sort_keys)
            .transform(self.read_as_dealt)
        )

    def read_as_dealt(self, listing: DataFrame) -> DataFrame:
        """Read a materialized or streaming listing like :meth:`read`, without repartitioning."""
        return listing.mapInArrow(
            partial(_read_files, self.uri), "path string, content binary"
        )

    def add(self, files: DataFrame) -> int:
        """Write each ``content`` to its ``path`` and return the number of new files.

        Each write is atomic and existing files are skipped, so tasks and whole jobs are safe to
        retry.
        """
        partitioned = files.select("path", "content").repartition(self._tasks, "path")
        counts = partitioned.mapInArrow(partial(_add_files, self.uri), "added long")
        batch_limit_key = "spark.sql.execution.arrow.maxBytesPerBatch"
        with default_setting(self.spark, batch_limit_key, str(_BATCH_BYTES)):
            return counts.agg(F.sum("added")).first()[0] or 0


def write_file(uri: str, path: str, content: bytes) -> None:
    """Atomically create or replace the file at ``path`` under ``uri``."""
    system, root = _resolve_filesystem(uri)
    _write_atomically(system, f"{root}/{path}", content)


def iter_rows(batches: Batches) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _write_atomically(system: fs.FileSystem, target_path: str, content: bytes) -> None:
    folder = posixpath.dirname(target_path)
    system.create_dir(folder)
    temp_path = f"{folder}/.{uuid4().hex}"
    with system.open_output_stream(temp_path) as file:
        file.write(content)
    system.move(temp_path, target_path)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    system, root = fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
    return system, root.rstrip("/")


def _is_visible_folder(entry: fs.FileInfo) -> bool:
    return entry.type == fs.FileType.Directory and not entry.base_name.startswith(
        ("_", ".")
    )


def _walk(system: fs.FileSystem, folder: str) -> Iterator[list[fs.FileInfo]]:
    entries = system.get_file_info(fs.FileSelector(folder, allow_not_found=True))
    yield [entry for entry in entries if entry.is_file]
    for entry in filter(_is_visible_folder, entries):
        yield from _walk(system, entry.path)


def _to_record_batch(
    rows: Iterable[tuple], **field_types: pa.DataType
) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(field_types)))


def _list_folders(
    uri: str, folders: list[str], suffix: str, numbers: Batches
) -> Batches:
    system, root = _resolve_filesystem(uri)
    for (folder_index,) in iter_rows(numbers):
        for files in _walk(system, f"{root}/{folders[folder_index]}"):
            matching_files = [
                (file.path[len(root) + 1 :], file.size)
                for file in files
                if file.path.endswith(suffix)
            ]
            yield _to_record_batch(matching_files, path=pa.string(), size=pa.int64())


def _batch_unique_paths(listed: Batches) -> Iterator[list[str]]:
    """Deduplicate a sorted listing and yield its paths in batches of about ``_BATCH_BYTES``."""
    paths, batch_bytes = [], 0
    for (path, size), _ in groupby(iter_rows(listed)):
        paths.append(path)
        batch_bytes += len(path) + size
        if batch_bytes >= _BATCH_BYTES:
            yield paths
            paths, batch_bytes = [], 0
    yield paths


def _read_files(uri: str, listed: Batches) -> Batches:
    system, root = _resolve_filesystem(uri)

    def read_file(path: str) -> tuple[str, bytes]:
        with system.open_input_file(f"{root}/{path}") as file:
            return path, file.read()

    with ThreadPoolExecutor(_MAX_OPEN_FILES) as pool:
        for paths in _batch_unique_paths(listed):
            yield _to_record_batch(
                list(pool.map(read_file, paths)), path=pa.string(), content=pa.binary()
            )


def _add_files(uri: str, files: Batches) -> Batches:
    system, root = _resolve_filesystem(uri)
    n_added = 0
    for path, content in iter_rows(files):
        if ".." in path.split("/"):
            raise ValueError(f"{path!r} leads out of the folder")
        target_path = f"{root}/{path}"
        if system.get_file_info(target_path).is_file:
            continue
        _write_atomically(system, target_path, content)
        n_added += 1
    yield _to_record_batch([(n_added,)], added=pa.int64())
