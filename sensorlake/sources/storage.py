"""Shared storage for intermediate data, and small metadata operations on any Hadoop file system."""

import atexit
import json
import os
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out. It then works in the folder that the variable
    ``SENSORLAKE_WORK_DIR`` names, or else in its warehouse.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = os.environ.get("SENSORLAKE_WORK_DIR") or spark.conf.get(
            "spark.sql.warehouse.dir"
        )
    return folder.rstrip("/")


def new_work_folder(spark: SparkSession, job_name: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/sensorlake/{job_name}-{uuid4().hex}"


class Location:
    """A path bound to the Hadoop file system that Spark resolves for it."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = path

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves the same way on every node."""
        return self._system.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def children(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a small text file."""
        temp_file = Location(
            self._spark, f"{self._path.getParent().toString()}/.{uuid4().hex}"
        )
        stream = self._system.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self.path)

    def move_to(self, path: str) -> None:
        """Rename to a path that must not exist yet."""
        target = Location(self._spark, path)
        if target.exists():
            raise FileExistsError(path)
        if not self._system.rename(self._path, target._path):
            raise OSError(f"could not move {self.path} to {path}")


class ManagedFolder(Location):
    """A folder created and owned by this object. The library only deletes from managed folders."""

    def __init__(
        self, spark: SparkSession, parent: str, label: str, add_id: bool = True
    ):
        self.name = f"{label}-{uuid4().hex}" if add_id else label
        super().__init__(spark, f"{parent}/{self.name}")
        if self.exists():
            raise FileExistsError(self.path)
        self.make_folder()

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._system.delete(self._path, True)

    def remove_child(self, name: str) -> None:
        """Delete a direct child of the folder."""
        if name in ("", ".", "..") or "/" in name:
            raise ValueError(f"{name!r} is not an entry of {self.path}")
        self._system.delete(self._path.suffix(f"/{name}"), True)


class Manifests:
    """A folder of versioned JSON manifests. ``current`` is the latest, or empty if none exist."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path
        names = (
            name for name in Location(spark, path).children() if name.endswith(".json")
        )
        self.version = max(
            (int(name.removesuffix(".json")) for name in names), default=0
        )
        self.current = (
            json.loads(self._file(self.version).read_text()) if self.version else {}
        )

    def publish(self, manifest: dict) -> None:
        """Atomically commit the next version. Fails if a concurrent writer committed it first."""
        self._file(self.version + 1).create_text(json.dumps(manifest))
        self.version, self.current = self.version + 1, manifest

    def _file(self, version: int) -> Location:
        return Location(self._spark, f"{self._path}/{version:010d}.json")


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Create a temporary folder under the shared folder and delete it on exit."""
    folder = ManagedFolder(spark, f"{get_shared_folder(spark)}/sensorlake", label)
    try:
        yield folder.path
    finally:
        folder.remove()


class _IntermediateTables:
    """The intermediate tables of one job, each with the folder that holds it."""

    def __init__(self):
        self.folders: dict[DataFrame, ManagedFolder] = {}

    def remove_all(self) -> None:
        while self.folders:
            self.folders.popitem()[1].remove()


_PROCESS_INTERMEDIATES = _IntermediateTables()
_CURRENT_INTERMEDIATES = ContextVar("steps", default=_PROCESS_INTERMEDIATES)
atexit.register(_PROCESS_INTERMEDIATES.remove_all)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage. The result survives executor loss.

    Unlike a checkpoint, a Parquet table in the shared folder gives Spark accurate size statistics
    for join planning and allows column pruning downstream. The table is kept until it is discarded,
    the enclosing :func:`temporary_steps` block exits, or the process ends.
    """
    spark = rows.sparkSession
    folder = ManagedFolder(spark, f"{get_shared_folder(spark)}/sensorlake", "step")
    try:
        rows.write.parquet(folder.path, mode="append", compression="zstd")
    except Exception:
        folder.remove()
        raise
    materialized_df = spark.read.schema(rows.schema).parquet(folder.path)
    _CURRENT_INTERMEDIATES.get().folders[materialized_df] = folder
    return materialized_df


def discard(materialized_df: DataFrame) -> None:
    """Delete a result of :func:`materialize` that is no longer needed."""
    _CURRENT_INTERMEDIATES.get().folders.pop(materialized_df).remove()


@contextmanager
def temporary_steps() -> Iterator[None]:
    """Delete the tables materialized within a decorated job or ``with`` block when it exits."""
    intermediates = _IntermediateTables()
    token = _CURRENT_INTERMEDIATES.set(intermediates)
    try:
        yield
    finally:
        _CURRENT_INTERMEDIATES.reset(token)
        intermediates.remove_all()
