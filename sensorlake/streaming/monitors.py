"""Stateful jobs that store one row per city and emit events. Rows must arrive in fetch order.

A per-key state function would send all rows of a skewed city through one Python task. Instead, each
batch is pre-aggregated on the map side, then combined with the stored state using window functions.
"""

from abc import abstractmethod
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, last, lead, lit, when

from sensorlake.config import PARTICULATES, READING_KEY
from sensorlake.functions.air_index import PM25_LIMIT
from sensorlake.functions.clock import interval_literal, utc_day
from sensorlake.functions.quality import passes_quality_checks
from sensorlake.operators.ranking import first_per_group
from sensorlake.session import cached
from sensorlake.sources.parquet import MultipartTable
from sensorlake.sources.versioned import VersionedTable
from sensorlake.streaming.job import MicroBatchJob

ALERT_RAISE_THRESHOLD = PM25_LIMIT["Poor"]
ALERT_CLEAR_THRESHOLD = PM25_LIMIT["Satisfactory"]
MAX_FETCH_GAP = timedelta(hours=48)


class _Monitor(MicroBatchJob):
    """Write a batch's events, then the new state with its batch ID so that replays are skipped."""

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(spark, base_dir)
        self.state = VersionedTable(spark, f"{base_dir}/state")
        self.events = MultipartTable(spark, f"{base_dir}/events")

    @abstractmethod
    def _timeline(self, batch_df: DataFrame) -> DataFrame:
        """Union the stored state with the pre-aggregated batch and add per-city window columns."""

    @abstractmethod
    def _events(self, timeline_df: DataFrame) -> DataFrame:
        """Return the events to append for this batch."""

    @abstractmethod
    def _next_state(self, timeline_df: DataFrame) -> DataFrame:
        """Return the updated state, with one row per city."""

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= self.state.notes.get("batch_id", -1):
            return
        with cached(self._timeline(batch_df)) as timeline_df:
            self.events.write(self._events(timeline_df), batch_id)
            self.state.replace_all(self._next_state(timeline_df), batch_id=batch_id)


class AirQualityMonitor(_Monitor):
    """Raise an alert above one threshold and clear it at a lower one to prevent flapping.

    Only readings newer than the city's latest hour are evaluated, so revisions never alert.
    """

    @classmethod
    def input_columns(cls) -> list[str]:
        return [*READING_KEY, *PARTICULATES, "fetched_at_utc"]

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        is_measured = col("ts_utc") <= col("fetched_at_utc")
        return stream_df.filter(is_measured & passes_quality_checks()).select(
            *READING_KEY, "pm2_5", "fetched_at_utc"
        )

    def _timeline(self, batch_df: DataFrame) -> DataFrame:
        pm2_5 = col("pm2_5")
        level = when(pm2_5 > ALERT_RAISE_THRESHOLD, "raised").when(
            pm2_5 <= ALERT_CLEAR_THRESHOLD, "cleared"
        )
        deduplicated_df = first_per_group(
            batch_df, READING_KEY, ["fetched_at_utc", pm2_5.desc()]
        )
        levels_df = deduplicated_df.withColumn("level", level)
        if self.state.exists:
            # State rows have a null fetch time, so they sort first.
            levels_df = self.state.read().unionByName(
                levels_df, allowMissingColumns=True
            )
        city_window = Window.partitionBy("city_slug").orderBy(
            "fetched_at_utc", "ts_utc"
        )
        preceding_window = city_window.rowsBetween(Window.unboundedPreceding, -1)
        level_before = coalesce(
            last("level", True).over(preceding_window), lit("cleared")
        )
        return (
            levels_df.withColumn(
                "newest_before", F.max("ts_utc").over(preceding_window)
            )
            .filter(isnull("newest_before") | (col("ts_utc") > col("newest_before")))
            .withColumns(
                {
                    "level_before": level_before,
                    "is_last": isnull(lead("ts_utc").over(city_window)),
                }
            )
        )

    def _events(self, timeline_df: DataFrame) -> DataFrame:
        is_new = col("fetched_at_utc").isNotNull()
        return timeline_df.filter(
            is_new & (col("level") != col("level_before"))
        ).select(*READING_KEY, col("level").alias("event"), "pm2_5", "fetched_at_utc")

    def _next_state(self, timeline_df: DataFrame) -> DataFrame:
        level = coalesce("level", "level_before").alias("level")
        return timeline_df.filter("is_last").select(*READING_KEY, level)

    def result(self) -> DataFrame:
        return self.events.read().drop("batch")


class FetchGapMonitor(_Monitor):
    """Report gaps between fetches. Ongoing gaps are measured up to the latest fetch of any city."""

    @classmethod
    def input_columns(cls) -> list[str]:
        return ["city_slug", "fetched_at_utc"]

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(*self.input_columns())

    def _timeline(self, batch_df: DataFrame) -> DataFrame:
        # The gap threshold exceeds one day, so only each day's first and last fetch are needed.
        spans_df = (
            batch_df.groupBy("city_slug", utc_day("fetched_at_utc"))
            .agg(
                F.min("fetched_at_utc").alias("first_seen"),
                F.max("fetched_at_utc").alias("last_seen"),
            )
            .select("city_slug", "first_seen", "last_seen")
        )
        if self.state.exists:
            state_df = self.state.read().withColumn("first_seen", col("last_seen"))
            spans_df = state_df.select(*spans_df.columns).union(spans_df)
        city_window = Window.partitionBy("city_slug").orderBy("first_seen", "last_seen")
        resumed_at = lead("first_seen").over(city_window).alias("resumed_at")
        return spans_df.select("city_slug", "last_seen", resumed_at)

    def _events(self, timeline_df: DataFrame) -> DataFrame:
        return timeline_df.filter(
            col("resumed_at") > col("last_seen") + interval_literal(MAX_FETCH_GAP)
        )

    def _next_state(self, timeline_df: DataFrame) -> DataFrame:
        latest_fetch_time = timeline_df.agg(F.max("last_seen")).scalar()
        is_stale = latest_fetch_time > col("last_seen") + interval_literal(
            MAX_FETCH_GAP
        )
        return timeline_df.filter(isnull("resumed_at")).withColumn("silent", is_stale)

    def result(self) -> DataFrame:
        ongoing_gaps_df = self.state.read().filter("silent").drop("silent")
        return self.events.read().drop("batch").unionByName(ongoing_gaps_df)
