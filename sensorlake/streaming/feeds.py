"""Append-only outputs derived from the bronze stream.

Emitted rows are never updated, so these outputs differ from the batch tables when a backfill
arrives too late. In exchange, a watermark bounds their state.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    expr,
    make_interval,
    session_window,
    when,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from sensorlake import schemas
from sensorlake.config import MAX_DELIVERY_DELAY, PARTICULATES, READING_KEY
from sensorlake.functions.clock import (
    epoch_micros,
    event_time,
    interval_literal,
    utc_day,
)
from sensorlake.functions.quality import (
    ON_TIME,
    passes_quality_checks,
    classify_timeliness,
)
from sensorlake.operators import gold, silver
from sensorlake.sizing import spread_by_hash
from sensorlake.sources.parquet import MultipartTable
from sensorlake.sources.versioned import VersionedTable
from sensorlake.streaming.job import MicroBatchJob, StreamJob


def _shift_for_watermark(ts: Column) -> Column:
    """Add 2,000 years to a timestamp, as the watermark starts at 1970 and drops earlier rows."""
    return event_time(ts + interval_literal(timedelta(days=2000 * 365)))


def _parquet_sink(df: DataFrame, path: str) -> DataStreamWriter:
    """Build a Parquet file sink, whose metadata log guarantees exactly-once output."""
    return df.writeStream.format("parquet").options(path=path, compression="zstd")


class TimelinessRouter(StreamJob):
    """Write all bronze rows partitioned by timeliness route, so late and early rows are kept."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        routed_df = stream.withColumn("route", classify_timeliness())
        return _parquet_sink(routed_df, f"{self.folder}/rows").partitionBy("route")

    def result(self) -> DataFrame:
        schema = schemas.bronze().add("route", "string")
        return self.spark.read.schema(schema).parquet(f"{self.folder}/rows")


class FirstSeenDeduplicator(StreamJob):
    """Emit the first on-time reading for each city and hour. Rows must arrive in fetch order."""

    @classmethod
    def input_columns(cls) -> list[str]:
        return [*READING_KEY, "pm2_5", "fetched_at_utc"]

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        # An on-time reading precedes its fetch, so hours more than the maximum delay older than it
        # cannot be on time in any later fetch. Evicting their state therefore loses no rows.
        watermark_delay = MAX_DELIVERY_DELAY + timedelta(seconds=1)
        deduplicated_df = (
            stream.select(*self.input_columns())
            .filter(col("pm2_5").isNotNull() & (classify_timeliness() == ON_TIME))
            .withColumn("hour", _shift_for_watermark(col("ts_utc")))
            .withWatermark("hour", f"{watermark_delay.total_seconds():.0f} seconds")
            .dropDuplicates(["city_slug", "hour"])
            .drop("hour")
        )
        return _parquet_sink(deduplicated_df, f"{self.folder}/rows")

    def result(self) -> DataFrame:
        schema = StructType([schemas.bronze()[name] for name in self.input_columns()])
        return self.spark.read.schema(schema).parquet(f"{self.folder}/rows")


class ClosedDayAggregator(MicroBatchJob):
    """Emit each city's daily aggregate once, after the day closes. Rows must arrive in fetch order.

    The watermark uses fetch time, since forecast hours would advance it too far. Each row opens a
    session window from its fetch time to its day's close. A day's rows thus merge into one session,
    which Spark emits and evicts when the watermark passes the close. The state store holds only
    these sessions; the deduplicated hourly readings are too many for it and are staged in a table.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._days = MultipartTable(spark, f"{folder}/days")
        self.open_hours = VersionedTable(spark, f"{folder}/open_hours")

    @classmethod
    def input_columns(cls) -> list[str]:
        return [*READING_KEY, *silver.precedence_columns(PARTICULATES)]

    def prepare(self, stream: DataFrame) -> DataFrame:
        # Spark closes a session when the watermark reaches its end; here it must be strictly past.
        session_start = col("fetched_at_utc") - interval_literal(
            timedelta(microseconds=1)
        )
        close_time = utc_day().cast("timestamp_ntz") + interval_literal(
            timedelta(days=1) + MAX_DELIVERY_DELAY
        )
        # Ineligible rows get an empty session, not a filter, so they still advance the watermark.
        is_eligible = silver.is_dedup_candidate() & (col("fetched_at_utc") < close_time)
        gap_micros = when(
            is_eligible, epoch_micros(close_time) - epoch_micros(session_start)
        ).otherwise(0)
        gap_duration = make_interval(
            secs=col("micros").cast("decimal(18,0)") * expr("0.000001")
        )
        readings_df = stream.select(*self.input_columns(), utc_day().alias("day"))
        closed_days_df = (
            readings_df.withColumns(
                {"clock": _shift_for_watermark(session_start), "micros": gap_micros}
            )
            .select("day", "clock", "micros")
            .withWatermark("clock", "0 seconds")
            .groupBy("day", session_window("clock", gap_duration))
            .count()
            .select(col("day").alias("closed_day"))
        )
        return readings_df.filter(is_eligible).unionByName(
            closed_days_df, allowMissingColumns=True
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        is_reading = col("closed_day").isNull()
        num_readings, closed_days = batch.agg(
            count_if(is_reading), collect_set("closed_day")
        ).first()
        if num_readings or not self.open_hours.exists:
            self._merge(batch.filter(is_reading).drop("closed_day"))
        # On replay, the hourly readings behind this batch's output may already have been deleted.
        if batch_id not in self._days.parts():
            hourly_df = self.open_hours.read().filter(
                col("day").isin(closed_days) & passes_quality_checks()
            )
            self._days.write(
                hourly_df.groupBy("city_slug", "day").agg(*gold.pm25_aggregates()),
                batch_id,
            )
        if closed_days:
            self.open_hours.replace_all(
                self.open_hours.read().filter(col("day") > max(closed_days))
            )

    def _merge(self, readings_df: DataFrame) -> None:
        if self.open_hours.exists:
            readings_df = self.open_hours.read().unionByName(readings_df)
        partitioned_df = spread_by_hash(readings_df, "day", "city_slug")
        self.open_hours.replace_all(
            silver.winners(partitioned_df, PARTICULATES, sorted_by=["day"])
        )

    def result(self) -> DataFrame:
        return self._days.read().drop("batch")
