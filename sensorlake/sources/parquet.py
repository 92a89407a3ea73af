"""Parquet tables that are either fully overwritten or appended to one part at a time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sensorlake import sizing
from sensorlake.session import limit_listing_tasks
from sensorlake.sources.storage import Location

_WRITE_OPTIONS = {
    "compression": "zstd",
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}


class IncompleteTableError(RuntimeError):
    """The table is missing or was only partially written."""


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at ``path`` with ZSTD Parquet and read it back.

    The result uses small partitions because the next step may sort or shuffle each one in full.
    Row groups are kept small even in large files because they cannot be split across read tasks.
    """
    writer = df.write.options(**_WRITE_OPTIONS).option(
        "parquet.block.size", sizing.TASK_BYTES
    )
    writer.mode("overwrite").partitionBy(*partition_by).parquet(path)
    return sizing.read_in_small_tasks(df.sparkSession, df.schema, path).select(
        *df.columns
    )


def append_new(df: DataFrame, path: str, key: str) -> DataFrame:
    """Idempotently append rows whose ``key`` is not in the table, and return the full table."""
    spark = df.sparkSession
    reader = df.sparkSession.read.schema(df.schema)
    if Location(spark, path).exists():
        df = df.join(reader.parquet(path), key, "left_anti")
    df.write.mode("append").options(**_WRITE_OPTIONS).parquet(path)
    return reader.parquet(path)


def is_committed(spark: SparkSession, path: str) -> bool:
    """Check for the ``_SUCCESS`` marker, which an overwrite deletes first and recreates last."""
    return Location(spark, f"{path}/_SUCCESS").exists()


def read_committed(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a table, raising if it is uncommitted. Declared columns that are missing read as null.

    Partitions stay small regardless of table size because most callers sort them before a shuffle.
    """
    if not is_committed(spark, path):
        raise IncompleteTableError(f"{path} is missing or was only partly written")
    return sizing.read_in_small_tasks(spark, schema, path)


class MultipartTable:
    """An append-only table of numbered parts, such as ``batch=7``.

    Rewriting a part overwrites it, so batch retries are idempotent. Parts are written in order, so
    only the last can be uncommitted, in which case readers skip it.
    """

    def __init__(self, spark: SparkSession, path: str, part_column: str = "batch"):
        self.spark = spark
        self.path = path
        self.part_column = part_column

    def part_path(self, part_id: int) -> str:
        return f"{self.path}/{self.part_column}={part_id}"

    def write(
        self, rows: DataFrame, part_id: int, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write one part and read it back."""
        return write_table(rows, self.part_path(part_id), partition_by)

    def parts(self) -> list[int]:
        """Return the committed part numbers in ascending order."""
        split_names = (
            name.partition("=") for name in Location(self.spark, self.path).children()
        )
        part_ids = sorted(
            int(n) for column, _, n in split_names if column == self.part_column
        )
        if part_ids and not is_committed(self.spark, self.part_path(part_ids[-1])):
            part_ids.pop()
        return part_ids

    def read(self) -> DataFrame:
        """Read all committed parts, including the part column."""
        part_ids = self.parts()
        if not part_ids:
            raise IncompleteTableError(f"{self.path} has no finished part")
        with limit_listing_tasks(self.spark):
            reader = self.spark.read.option("basePath", self.path)
            return reader.parquet(*map(self.part_path, part_ids))
