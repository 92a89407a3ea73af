"""Base classes for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from sensorlake.session import (
    default_setting,
    limit_listing_tasks,
    get_fixed_partition_count,
)
from sensorlake.sources.storage import Location

# On a mounted disk, Spark's default manager spawns a process for every checkpoint file it renames.
_CHECKPOINT_FILE_MANAGER_CONF = (
    "spark.sql.streaming.checkpointFileManagerClass",
    "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager",
)


class StreamJob(ABC):
    """A job that can be stopped at any time and resumed from the checkpoint in its folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.checkpoint = Location(spark, f"{folder}/checkpoint")

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations to the input stream and configure its sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the output written so far."""

    def run(self, stream: DataFrame, trigger_interval: str = "1 minute") -> None:
        """Process a micro-batch at each trigger interval until the query fails or is stopped."""
        with self.running(stream, processingTime=trigger_interval) as query:
            query.awaitTermination()

    def drain(self, stream: DataFrame) -> None:
        """Process all available data, then stop. Use this for scheduled runs."""
        with self.running(stream, availableNow=True) as query:
            query.awaitTermination()

    @contextmanager
    def running(self, stream: DataFrame, **trigger: Any) -> Iterator[StreamingQuery]:
        """Run the query in the background for the duration of a ``with`` block."""
        writer = self.writer(stream).trigger(**trigger)
        num_partitions = str(get_fixed_partition_count(self.spark))
        with ExitStack() as stack:
            stack.enter_context(limit_listing_tasks(self.spark))
            if self.checkpoint.uri.startswith("file:"):
                stack.enter_context(
                    default_setting(self.spark, *_CHECKPOINT_FILE_MANAGER_CONF)
                )
            with default_setting(
                self.spark, "spark.sql.shuffle.partitions", num_partitions
            ):
                query = writer.start(checkpointLocation=self.checkpoint.path)
            stack.callback(query.stop)
            yield query


class MicroBatchJob(StreamJob):
    """A job that updates tables from each micro-batch."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Transform the stream before ``foreachBatch``.

        Only filters and projections applied here are pushed down to the scan.
        """
        return stream

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Process one prepared batch. Must be idempotent, as Spark may replay it on restart."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return self.prepare(stream).writeStream.foreachBatch(self.process)
