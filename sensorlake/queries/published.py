"""Queries that publish the layers, then report on, audit or correct the stored tables."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sensorlake.config import READING_KEY
from sensorlake.operators import audit, silver
from sensorlake.plans import transform, views
from sensorlake.plans.update import IncrementalLayers
from sensorlake.queries.analysis import FESTIVAL_START
from sensorlake.queries.common import (
    AS_OF,
    LAYERS_SQL,
    NOW_SQL,
    SNAPSHOTS_SQL,
    layers_sql,
    measurements,
    output,
    restore_raw_folder,
    run_two_updates,
)
from sensorlake.sources.storage import materialize

EARLIER_UPDATE = datetime(2025, 11, 8)


def published_archive_report(
    spark: SparkSession,
    data_dir: str,
    now: datetime = AS_OF,
    festival_start: date = FESTIVAL_START,
    out_dir: str | None = None,
) -> DataFrame:
    """Run the transform and build the standard archive report from the published silver table."""
    lake = output(spark, out_dir)
    transform.transform(spark, restore_raw_folder(lake, data_dir).path, lake.root, now)
    return views.archive_report(spark, lake.root, festival_start, now)


ARCHIVE_REPORT_SQL = f"""
WITH {SNAPSHOTS_SQL}, {layers_sql("bronze")}
SELECT city_slug, avg(pm2_5) FILTER (ts_utc + INTERVAL 30 DAY >= {NOW_SQL}) AS mean_30d,
    avg(good) FILTER (nth BETWEEN 0 AND 6) / nullif(avg(good) FILTER (nth BETWEEN -14 AND -1), 0)
        AS festival_ratio,
    stddev_samp(good) FILTER (in_year) / nullif(avg(good) FILTER (in_year), 0) AS cv,
    nullif(corr(good, o3), 'NaN'::DOUBLE) AS o3_correlation
FROM (
    SELECT *, if(quality_flag = 'OK', pm2_5, NULL) AS good, day - DATE '{FESTIVAL_START}' AS nth,
        ts_utc + INTERVAL 365 DAY >= {NOW_SQL} AS in_year
    FROM silver
)
GROUP BY city_slug
"""


def gold_lineage_trace(
    spark: SparkSession,
    data_dir: str,
    now: datetime = AS_OF,
    earlier_run: datetime = EARLIER_UPDATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Run two updates, and trace each stored daily summary to its bronze rows and raw files."""
    lake = output(spark, out_dir)
    run_two_updates(lake, data_dir, earlier_run, now)
    return views.lineage(spark, lake.root, now)


LINEAGE_SQL = f"""
WITH {SNAPSHOTS_SQL}, {layers_sql("bronze")}
SELECT city_slug, r.city_name, day, count(DISTINCT ts_utc) AS n_readings, count(*) AS n_bronze,
    count(*) FILTER (b.pm2_5 <> r.pm2_5) AS n_conflicting,
    list_sort(list(DISTINCT r.filename)) AS source_files
FROM readings r JOIN bronze b USING (city_slug, ts_utc) GROUP BY ALL
"""


def snapshot_withdrawal(
    spark: SparkSession,
    data_dir: str,
    now: datetime = AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish all layers, withdraw the files that contain forecasts, and report the impact."""
    bronze_df = measurements(spark, data_dir)
    layers = IncrementalLayers(spark, output(spark, out_dir).root)
    layers.loader.load_rows(bronze_df, packed=True)
    layers.apply_new_loads(now)
    deduplicated_df = silver.flag_due_records(layers.store.table.read(), now)
    before_df = materialize(deduplicated_df.select(*READING_KEY, "pm2_5", "filename"))

    forecast_df = bronze_df.filter(col("ts_utc") > col("fetched_at_utc"))
    layers.withdraw(forecast_df, now)
    after_df = layers.silver(None, now)
    daily_df = layers.gold("daily_summary")
    return audit.compute_withdrawal_impact(before_df, forecast_df, after_df, daily_df)


WITHDRAWAL_EFFECTS_SQL = f"""
WITH faulty AS (SELECT filename FROM measurements WHERE ts_utc > fetched_at_utc),
rest AS (SELECT * FROM measurements ANTI JOIN faulty USING (filename)),
earlier AS (
    WITH {LAYERS_SQL}
    SELECT city_slug, ts_utc, pm2_5 BETWEEN 0 AND 1000 AS counted,
        filename IN (FROM faulty) AS withdrawn
    FROM winners
),
later AS (WITH {layers_sql("rest")} FROM silver)
SELECT city_slug, ts_utc::DATE AS day, count(*) FILTER (counted) AS n_before,
    count(pm2_5) AS n_after, count(pm2_5) FILTER (withdrawn) AS n_restored,
    avg(pm2_5) AS pm2_5_mean, count(*) FILTER (quality_flag = 'OK') AS n_gold
FROM earlier LEFT JOIN later USING (city_slug, ts_utc)
GROUP BY 1, 2 HAVING n_before + n_after > 0
"""
