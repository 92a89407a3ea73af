"""Partition sizing for data that is much larger in memory than on disk.

A reading takes about 7 bytes in Parquet and 300 in a sort. Spark sizes tasks by compressed bytes,
so by default a task can receive gigabytes of readings and spill to disk.
"""

from collections.abc import Callable
from contextvars import ContextVar
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, spark_partition_id
from pyspark.sql.types import StructType

from sensorlake.session import limit_listing_tasks

# Target on-disk bytes per task, equivalent to about a million readings.
TASK_BYTES = 8 * 2**20

# Target rows per task when sizing by row count.
USUAL_ROWS = 1_000_000

# Target rows per task in multi-pass reads. Sorting this many readings takes about 800 MB.
TASK_ROWS = 3_000_000

# Maximum number of small files per task, matching Spark's defaults.
_FILES_PER_TASK = 32

# Threshold for ignoring size estimates: Spark reports exabytes when the size is unknown.
_UNKNOWN_SIZE = 2**50

_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

# Number of tasks per ``TASK_BYTES`` for the table currently being read.
_DENSITY = ContextVar("density", default=1)


def read_in_small_tasks(
    spark: SparkSession, schema: StructType | None, *paths: str, **options: str | bool
) -> DataFrame:
    """Read Parquet with at most ``TASK_BYTES`` per task, or the session's limit if it is lower.

    Input splits are planned at execution time using the config of the session that created the
    scan, so a cloned session is used to avoid affecting the caller's other tables. The caller's
    shuffle partition count is raised if needed to keep downstream tasks small too.
    """
    scan_session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    sql_conf = scan_session._jsparkSession.sessionState().conf()
    if sql_conf.filesMaxPartitionBytes() > _task_bytes():
        scan_session.conf.set("spark.sql.files.maxPartitionBytes", _task_bytes())
        scan_session.conf.set(
            "spark.sql.files.openCostInBytes", _task_bytes() // _FILES_PER_TASK
        )
    reader = scan_session.read.options(**options)
    with limit_listing_tasks(scan_session):
        scan = (reader.schema(schema) if schema else reader).parquet(*paths)
    relation = scan._jdf.queryExecution().analyzed().relation()
    df = DataFrame(spark._jsparkSession.baseRelationToDataFrame(relation), spark)
    _raise_shuffle_partitions(df)
    return df


def read_sized_by_rows(read_fn: Callable[[], DataFrame]) -> DataFrame:
    """Read a table with about ``USUAL_ROWS`` rows per task, regardless of compression ratio.

    ``read_fn`` must use :func:`read_in_small_tasks`. If the table has at least twice the expected
    rows per byte, it is read again with proportionally fewer bytes per task.
    """
    df = read_fn()
    density = (
        estimate_tasks_by_rows(df) * TASK_BYTES // max(_stored_bytes(df), TASK_BYTES)
    )
    if density < 2:
        return df
    token = _DENSITY.set(density)
    try:
        return read_fn()
    finally:
        _DENSITY.reset(token)


def read_in_passes(spark: SparkSession, schema: StructType, path: str) -> DataFrame:
    """Read a table like :func:`read_sized_by_rows`, but support row groups of any size.

    Row groups cannot be split across tasks, and a typical 128 MB one holds 18 million readings.
    Such tables are scanned in several parallel passes, each filtered to about ``TASK_ROWS`` rows
    per task. This repeats the decoding but none of the downstream work.
    """
    df = read_sized_by_rows(lambda: read_in_small_tasks(spark, schema, path))
    if (
        _stored_bytes(df) <= TASK_BYTES
        or _largest_file_bytes(spark, path) <= TASK_BYTES
    ):
        return df
    (max_partition_rows,) = (
        df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()
    )
    n_passes = ceil((max_partition_rows or 0) / TASK_ROWS)
    if n_passes < 2:
        return df
    # Assign contiguous chunks to each pass so adjacent duplicates of an hour stay in one task.
    chunk_id = floor(col("_metadata.row_index") / ceil(TASK_ROWS / _FILES_PER_TASK))
    return reduce(
        DataFrame.union, (df.filter(chunk_id % n_passes == i) for i in range(n_passes))
    )


def spread_by_hash(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Hash-partition by ``keys``, scaling the partition count with the input size."""
    return rows.repartition(*_partition_count_args(rows), *keys)


def repartition_by_range(
    rows: DataFrame, *keys: Column | str, at_least: int = 1
) -> DataFrame:
    """Range-partition by ``keys``, scaling the partition count with the input size."""
    return rows.repartitionByRange(*_partition_count_args(rows, at_least), *keys)


def estimate_tasks_by_rows(df: DataFrame) -> int:
    """Estimate a stored table's task count from its row count. Small tables skip the count.

    On-disk size can mislead: frequent fetches repeat values and compress to under a byte per row.
    """
    return ceil(df.count() / USUAL_ROWS) if _stored_bytes(df) > TASK_BYTES else 1


def _raise_shuffle_partitions(rows: DataFrame) -> None:
    """Raise AQE's initial shuffle partition count if it is too low for the input size.

    Unlike ``repartition``, this preserves map-side aggregation and coalescing of small partitions.
    The config stays set on the session because DataFrames are evaluated lazily.
    """
    conf = rows.sparkSession.conf
    current = conf.get(_INITIAL_PARTITIONS_KEY, None) or conf.get(
        "spark.sql.shuffle.partitions"
    )
    if (n_partitions := max(_partition_count_args(rows), default=0)) > int(current):
        conf.set(_INITIAL_PARTITIONS_KEY, n_partitions)


def _partition_count_args(rows: DataFrame, at_least: int = 1) -> list[int]:
    """Return ``[partition count]`` based on source size, or ``[]`` if one per core is enough."""
    n_tasks = max(ceil(_stored_bytes(rows) / _task_bytes()), at_least)
    return (
        [n_tasks] if n_tasks > rows.sparkSession.sparkContext.defaultParallelism else []
    )


def _task_bytes() -> int:
    return ceil(TASK_BYTES / _DENSITY.get())


def _stored_bytes(rows: DataFrame) -> int:
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))
    return sum(size for size in sizes if size < _UNKNOWN_SIZE)


def _largest_file_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a table's largest file, without opening any files."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    with limit_listing_tasks(spark):
        return reader.load(path).agg(F.max("length")).first()[0]
