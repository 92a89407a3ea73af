"""Read and write the data lake layers under one output folder.

::

    bronze/fetch_month=.../  every fetched value
    quarantine/              raw files that could not be loaded into bronze
    withdrawn/               raw files whose rows are excluded downstream
    silver/month=.../        one row per city and hour
    gold/<table>/            latest, hourly_trend and daily_summary
    dashboard/<table>/       the gold tables exported as JSON payloads
"""

from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, field
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, trunc, when

from sensorlake import schemas
from sensorlake.config import POLLUTANTS, READING_KEY
from sensorlake.functions.clock import as_utc, time_literal, utc_day
from sensorlake.operators import bronze, silver, snapshots
from sensorlake.session import cached, run_concurrently
from sensorlake.sizing import repartition_by_range, estimate_tasks_by_rows
from sensorlake.sources import payloads
from sensorlake.sources.parquet import (
    append_new,
    is_committed,
    read_committed,
    write_table,
)
from sensorlake.sources.storage import Location

GOLD_TABLES = ("latest", "hourly_trend", "daily_summary")


def parse_and_cache(
    files: DataFrame, pollutants: Mapping[str, str]
) -> AbstractContextManager:
    """Parse and cache files for multiple writes, retaining ``body`` only for quarantined files."""
    quarantine_body = when(~snapshots.is_usable(), col("body"))
    return cached(
        snapshots.parse(files, pollutants).withColumn("body", quarantine_body)
    )


def payload_order(name: str) -> list[Column | str]:
    """Return the sort keys for a gold table's payload."""
    return {
        "latest": [(-col("naqi_pm25")).alias("rank"), "city_slug"],
        "hourly_trend": ["city_slug", "ts_utc"],
        "daily_summary": ["city_slug", "day", "city_name"],
    }[name]


@dataclass(frozen=True)
class Lake:
    """A data lake folder. Each write overwrites its table and returns it read back from storage."""

    spark: SparkSession
    root: str
    pollutants: Mapping[str, str] = field(default_factory=lambda: POLLUTANTS)

    def path(self, *path_parts: str) -> str:
        return "/".join([self.root, *path_parts])

    def write(
        self, df: DataFrame, *path_parts: str, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a table and return it without its layout-only partition columns."""
        return write_table(df, self.path(*path_parts), partition_by).drop(*partition_by)

    def write_bronze(self, files: DataFrame) -> DataFrame:
        """Flatten snapshots into bronze, quarantining unusable files without failing the job."""
        month = trunc(utc_day("fetched_at_utc"), "month")
        with parse_and_cache(files, self.pollutants) as parsed:
            bronze_rows = bronze.flatten(parsed, self.pollutants).withColumn(
                "fetch_month", month
            )
            written, _ = run_concurrently(
                self.spark,
                lambda: self.write(bronze_rows, "bronze", partition_by=["fetch_month"]),
                lambda: self.write(snapshots.get_unusable_files(parsed), "quarantine"),
            )
        return written

    def bronze(self, since: datetime | None = None) -> DataFrame:
        """Read bronze, including withdrawn rows, optionally limited to fetches from ``since`` on."""
        schema = schemas.bronze(self.pollutants).add("fetch_month", "date")
        bronze_rows = read_committed(self.spark, self.path("bronze"), schema)
        return _filter_since(bronze_rows, since, "fetched_at_utc", "fetch_month")

    def record_withdrawal(self, files: DataFrame) -> DataFrame:
        """Mark each ``filename`` as permanently withdrawn and return all withdrawn filenames."""
        return append_new(
            files.select("filename").distinct(), self.path("withdrawn"), "filename"
        )

    def without_withdrawn(self, bronze_rows: DataFrame) -> DataFrame:
        if not Location(self.spark, self.path("withdrawn")).exists():
            return bronze_rows
        withdrawn = self.spark.read.schema("filename string").parquet(
            self.path("withdrawn")
        )
        return bronze_rows.join(withdrawn, "filename", "left_anti")

    def quarantine(self) -> DataFrame:
        return read_committed(self.spark, self.path("quarantine"))

    def write_silver(self, bronze_rows: DataFrame, now: datetime) -> DataFrame:
        """Build silver, clustered by time so that queries on recent days scan little data.

        Range partitioning splits high-volume days across files, down to the hours of a frequently
        fetched city, while low-volume days share a file. Deduplication and this layout share a
        single shuffle and sort.
        """
        date_cols = {"month": trunc(utc_day(), "month"), "day": utc_day()}
        with_dates = self.without_withdrawn(bronze_rows).withColumns(date_cols)
        by_day = repartition_by_range(
            with_dates,
            "day",
            *READING_KEY,
            at_least=estimate_tasks_by_rows(bronze_rows),
        )
        df = silver.filter_silver_records(
            silver.winners(by_day, self.pollutants, sorted_by=date_cols), now
        )
        df = df.select(*silver.columns(self.pollutants), "month")
        self.write(df, "silver", partition_by=["month"])
        return self.silver()

    def silver(
        self, since: datetime | None = None, now: datetime | None = None
    ) -> DataFrame:
        """Read the published silver table, optionally from ``since`` through ``now``."""
        df = read_committed(
            self.spark, self.path("silver"), schemas.silver(self.pollutants)
        )
        if now is not None:
            df = df.filter(col("ts_utc") <= time_literal(now))
        return _filter_since(df, since, "ts_utc", "month")

    def write_gold(self, name: str, df: DataFrame) -> DataFrame:
        return self.write(df, "gold", name)

    def gold(self, name: str) -> DataFrame:
        return read_committed(self.spark, self.path("gold", name))

    def tables(self, now: datetime) -> dict[str, DataFrame]:
        """Return the committed tables, keyed by their SQL names."""
        readers = {"bronze": self.bronze, "silver": partial(self.silver, now=now)}
        readers |= {f"gold/{name}": partial(self.gold, name) for name in GOLD_TABLES}
        committed = (
            name for name in readers if is_committed(self.spark, self.path(name))
        )
        return {name.replace("/", "_"): readers[name]() for name in committed}

    def export(self, name: str, df: DataFrame) -> None:
        """Export a gold table to its JSON payload."""
        payloads.write_payload(df, payload_order(name), self.path("dashboard", name))

    def payload(self, name: str, like: DataFrame) -> DataFrame:
        """Read a payload, deriving its schema from ``like``, which has the exported columns."""
        schema = payloads.as_records(like).schema
        return payloads.read_payload(self.spark, self.path("dashboard", name), schema)


def _filter_since(
    df: DataFrame, since: datetime | None, time_col: str, month_col: str
) -> DataFrame:
    """Filter to rows at or after ``since``, pruning earlier partitions, and drop ``month_col``."""
    if since is not None:
        first_month = lit(as_utc(since).date().replace(day=1))
        df = df.filter(
            (col(month_col) >= first_month) & (col(time_col) >= time_literal(since))
        )
    return df.drop(month_col)
