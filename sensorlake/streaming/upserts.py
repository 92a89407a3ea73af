"""Streaming upserts that match their batch equivalents, even with late or out-of-order data.

There is no watermark, because a backfill may revise any hour. A state store would therefore grow
without bound, so state is stored in tables partitioned by day, and each batch rewrites only the
slices it changes.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from sensorlake.config import CITY_ATTRIBUTES, PARTICULATES, POLLUTANTS, READING_KEY
from sensorlake.functions.air_index import pm25_index
from sensorlake.functions.clock import utc_day, utc_now
from sensorlake.operators import attempts, silver
from sensorlake.plans import refresh
from sensorlake.plans.incremental import SilverStore
from sensorlake.sources.versioned import VersionedTable, collect_slices
from sensorlake.streaming.job import MicroBatchJob


class SilverUpsert(MicroBatchJob):
    """Merge a stream of bronze rows into silver."""

    pollutants = tuple(POLLUTANTS)
    details = CITY_ATTRIBUTES

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        clock: Callable[[], datetime] = utc_now,
    ):
        super().__init__(spark, base_dir)
        self.clock = clock
        self.silver = SilverStore(spark, f"{base_dir}/silver", self.pollutants)

    @classmethod
    def input_columns(cls) -> list[str]:
        return [*READING_KEY, *cls.details, *silver.precedence_columns(cls.pollutants)]

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(*self.input_columns())

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.silver.merge(batch_df)

    def result(self) -> DataFrame:
        return self.silver.read(self.clock()).select(*silver.columns())


class _SilverView(SilverUpsert):
    """Maintain a materialized view of silver, storing only the silver columns it needs."""

    pollutants = PARTICULATES
    details = ("city_name",)
    refresh_table: Callable[..., None]

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        clock: Callable[[], datetime] = utc_now,
    ):
        super().__init__(spark, base_dir, clock)
        self.table = VersionedTable(spark, f"{base_dir}/table")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.silver.merge(batch_df)
        self.refresh_table(self.silver, self.table, self.clock())


class DailySummary(_SilverView):
    """Maintain the daily summary, recomputing past days when revisions arrive."""

    refresh_table = staticmethod(refresh.refresh_daily)

    def result(self) -> DataFrame:
        return self.table.read()


class LatestPerCity(_SilverView):
    """Maintain each city's latest valid reading, falling back when a refetch invalidates it."""

    refresh_table = staticmethod(refresh.refresh_newest)

    def result(self) -> DataFrame:
        return self.table.read().select(
            "city_slug", "city_name", "ts_utc", "pm2_5", pm25_index().alias("naqi")
        )


class SlidingMeans(_SilverView):
    """Maintain 24-hour PM2.5 means with a six-hour slide, deduplicating refetched hours."""

    details = ()
    refresh_table = staticmethod(refresh.refresh_sliding_means)

    def result(self) -> DataFrame:
        return self.table.read().drop("day")


class FetchHealth(MicroBatchJob):
    """Deduplicate a stream of fetch attempts and count them by run and state."""

    def __init__(self, spark: SparkSession, base_dir: str, cities: DataFrame):
        super().__init__(spark, base_dir)
        self.cities = cities
        self._seen = VersionedTable(spark, f"{base_dir}/attempts")
        self._health = VersionedTable(spark, f"{base_dir}/health")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return attempts.extract_health_markers(stream_df).withColumn(
            "day", utc_day("run_started_at")
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        days = list(collect_slices(batch_df))
        markers_df = (
            self._seen.read(days).unionByName(batch_df)
            if self._seen.exists
            else batch_df
        )
        self._seen.replace_days(markers_df.distinct(), days)
        metrics_df = attempts.aggregate_health_metrics(
            self._seen.read(days), self.cities
        )
        self._health.replace_days(
            metrics_df.withColumn("day", utc_day("run_started_at")), days
        )

    def result(self) -> DataFrame:
        return self._health.read().drop("day")
