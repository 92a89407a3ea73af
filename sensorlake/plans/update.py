"""Incremental job that ingests new raw files and updates only the affected data.

It produces the same tables as the full rebuild, but its cost scales with the new files rather than
the full history.
"""

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sensorlake.config import POLLUTANTS
from sensorlake.functions.clock import as_utc, time_literal
from sensorlake.operators import gold, silver
from sensorlake.plans import refresh
from sensorlake.plans.incremental import BronzeLoader, SilverStore
from sensorlake.plans.lake import Lake
from sensorlake.session import run_concurrently
from sensorlake.sources.packed import TARGET_BYTES
from sensorlake.sources.raw_folder import RawFolder
from sensorlake.sources.storage import Manifests
from sensorlake.sources.versioned import VersionedTable

_REFRESH_FUNCTIONS = {
    "latest": refresh.refresh_newest,
    "hourly_trend": refresh.refresh_trend,
    "daily_summary": refresh.refresh_daily,
}


class IncrementalLayers:
    """Silver, gold and the payloads under one root, updated incrementally from bronze batches."""

    def __init__(
        self, spark: SparkSession, root: str, pollutants: Mapping[str, str] = POLLUTANTS
    ):
        self._lake = Lake(spark, root, pollutants)
        self.loader = BronzeLoader(spark, root, pollutants)
        self.store = SilverStore(spark, self._lake.path("silver"), pollutants)
        self._gold = {
            name: VersionedTable(spark, self._lake.path("gold", name))
            for name in _REFRESH_FUNCTIONS
        }
        self._applied = Manifests(spark, self._lake.path("applied_loads"))

    @property
    def exist(self) -> bool:
        return self.store.table.exists

    @property
    def last_applied(self) -> int:
        """The number of the last load applied to all layers, or 0 if there is none."""
        return self._applied.current.get("load_no", 0)

    def apply(self, bronze_df: DataFrame, now: datetime) -> None:
        """Idempotently merge bronze rows into silver and refresh downstream outputs."""
        self.store.merge(self._lake.without_withdrawn(bronze_df))
        self._refresh(now)

    def apply_new_loads(self, now: datetime) -> None:
        """Apply all pending loads, including any left by an interrupted run."""
        latest_load_no = self.loader.last_load
        self.apply(self.loader.loaded_after(self.last_applied), now)
        if latest_load_no > self.last_applied:
            self._applied.publish({"load_no": latest_load_no})

    def withdraw(self, files_df: DataFrame, now: datetime) -> None:
        """Retract rows with the given ``filename`` values, falling back to older fetches.

        The rows remain in bronze. Only slices where deduplication selected one of them are
        rewritten. If interrupted, repeat the call to complete the withdrawal.
        """
        withdrawn_df = self._lake.record_withdrawal(files_df)
        self.store.retract(withdrawn_df, self._lake.without_withdrawn(self.bronze()))
        self._refresh(now)

    def bronze(self) -> DataFrame:
        return self.loader.bronze()

    def silver(self, since: datetime | None, now: datetime) -> DataFrame:
        """Return silver rows up to ``now``, starting at ``since`` if given."""
        if since is None:
            df = self.store.read(now)
        else:
            days = [day for day in self.store.table.days if day >= as_utc(since).date()]
            df = self.store.read(now, days).filter(col("ts_utc") >= time_literal(since))
        return df.select(*silver.columns(self._lake.pollutants))

    def gold(self, name: str) -> DataFrame:
        """Return a gold table with the same schema as the full rebuild produces."""
        stored_df = self._gold[name].read()
        if name == "latest":
            return gold.build_latest_table(stored_df, self._lake.pollutants)
        return stored_df.drop("day") if name == "hourly_trend" else stored_df

    def payload(self, name: str) -> DataFrame:
        """Read an exported payload's records, including the ``seq`` column."""
        return self._lake.payload(name, like=self.gold(name))

    def tables(self, now: datetime) -> dict[str, DataFrame]:
        """Return the stored tables, keyed by SQL view name."""
        gold_dfs = {
            f"gold_{name}": self.gold(name)
            for name in self._gold
            if self._gold[name].exists
        }
        return {"bronze": self.bronze(), "silver": self.silver(None, now)} | gold_dfs

    def compact(self, target_bytes: int = TARGET_BYTES) -> list[str]:
        """Compact the tables that grow without bound, and return folders safe to delete."""
        self.loader.compact(target_bytes)
        for table in (self.store.table, self._gold["daily_summary"]):
            table.compact()
        tables = (self.loader, self.store.table, *self._gold.values())
        return [folder for table in tables for folder in table.unused_folders()]

    def _refresh(self, now: datetime) -> None:
        def publish(name: str) -> None:
            _REFRESH_FUNCTIONS[name](self.store, self._gold[name], now)
            self._lake.export(name, self.gold(name))

        run_concurrently(
            self._lake.spark, *(partial(publish, name) for name in _REFRESH_FUNCTIONS)
        )


def update(
    spark: SparkSession,
    raw_dir: str,
    out_dir: str,
    now: datetime,
    pollutants: Mapping[str, str] = POLLUTANTS,
) -> IncrementalLayers:
    """Ingest new raw files and apply all pending loads, including any from an interrupted run."""
    layers = IncrementalLayers(spark, out_dir, pollutants)
    layers.loader.load_folder(RawFolder(spark, raw_dir))
    layers.apply_new_loads(now)
    return layers
