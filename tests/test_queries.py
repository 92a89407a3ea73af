"""Test that each built-in query expressible in SQL returns the same rows as its reference SQL."""

import pytest

from sensorlake.queries import (
    analysis,
    coverage,
    dashboard,
    estimates,
    fetching,
    history,
    incremental,
    indices,
    layers,
    models,
    published,
    quality,
    raw,
    regional,
    series,
)
from sensorlake.queries.catalog import all_queries
from tests.compare import assert_matches_sql, physical_plan

SQL_BY_QUERY = {
    analysis.archive_mean_30d: analysis.MEAN_BY_NAME_SQL,
    analysis.category_hours_monthly: analysis.CATEGORY_HOURS_SQL,
    analysis.city_percentiles: analysis.CITY_PERCENTILES_SQL,
    analysis.city_stability_rank: analysis.STABILITY_SQL,
    analysis.city_trend_slope: analysis.TREND_SLOPES_SQL,
    analysis.daily_worst_cities: analysis.WORST_CITIES_SQL,
    analysis.exceedance_days: analysis.EXCEEDANCE_SQL,
    analysis.festival_week_change: analysis.WEEK_CHANGE_SQL,
    analysis.level_shift_detection: analysis.LEVEL_SHIFTS_SQL,
    analysis.local_hour_profile: analysis.LOCAL_HOURS_SQL,
    analysis.pollutant_correlations: analysis.CORRELATIONS_SQL,
    analysis.state_month_rollup: analysis.STATE_MONTHS_SQL,
    coverage.backfill_requests: coverage.BACKFILL_REQUESTS_SQL,
    coverage.coverage_gaps: coverage.GAPS_SQL,
    coverage.missed_fetch_healing: coverage.MISSED_FETCHES_SQL,
    coverage.state_daily_coverage: coverage.STATE_COVERAGE_SQL,
    dashboard.city_freshness: dashboard.FRESHNESS_SQL,
    dashboard.dashboard_city_cards: dashboard.CITY_CARDS_SQL,
    dashboard.dashboard_headline: dashboard.HEADLINE_SQL,
    dashboard.dashboard_sparklines: dashboard.SPARKLINES_SQL,
    dashboard.dashboard_trend_series: dashboard.TREND_SERIES_SQL,
    estimates.approx_heavy_cities: estimates.HEAVY_CITIES_SQL,
    fetching.fetch_and_transform_run: fetching.LATEST_AFTER_FETCH_SQL,
    fetching.fetch_failure_streaks: fetching.FAILURE_STREAKS_SQL,
    fetching.fetch_land_snapshots: fetching.LANDED_SNAPSHOTS_SQL,
    fetching.fetch_run_status: fetching.RUN_STATUS_SQL,
    history.city_attribute_history: history.CITY_VERSIONS_SQL,
    history.latest_as_known_daily: history.LATEST_AS_KNOWN_SQL,
    history.reading_version_history: history.READING_VERSIONS_SQL,
    history.refetch_revisions: history.REVISIONS_SQL,
    history.silver_change_feed: history.SILVER_CHANGES_SQL,
    incremental.add_pollutant_end_to_end: incremental.DAILY_AMMONIA_SQL,
    incremental.bronze_incremental_append: incremental.LOADED_FILES_SQL,
    incremental.gold_daily_refresh: incremental.REFRESHED_DAILY_SQL,
    incremental.hourly_update_run: incremental.UPDATED_DAILY_SQL,
    incremental.silver_incremental_upsert: incremental.MERGED_SILVER_SQL,
    indices.air_index_functions: indices.INDEX_BY_VALUE_SQL,
    indices.band_table_index: indices.SUB_INDICES_SQL,
    indices.multi_pollutant_index: indices.OVERALL_INDEX_SQL,
    indices.peak_8h_index: indices.PEAK_INDICES_SQL,
    indices.rolling_24h_index: indices.ROLLING_INDEX_SQL,
    layers.bronze_build: layers.BRONZE_SQL,
    layers.bronze_long_format: layers.LONG_BRONZE_SQL,
    layers.dashboard_json_export: layers.EXPORTED_RECORDS_SQL,
    layers.gold_daily_summary: layers.DAILY_SUMMARY_SQL,
    layers.gold_hourly_trend: layers.HOURLY_TREND_SQL,
    layers.gold_latest: layers.LATEST_SQL,
    layers.silver_build: layers.SILVER_SQL,
    layers.transform_full_run: layers.COUNTS_BY_CITY_SQL,
    models.forecast_backtest: models.BACKTEST_SQL,
    published.gold_lineage_trace: published.LINEAGE_SQL,
    published.published_archive_report: published.ARCHIVE_REPORT_SQL,
    published.snapshot_withdrawal: published.WITHDRAWAL_EFFECTS_SQL,
    quality.city_list_reconciliation: quality.CITY_RECONCILIATION_SQL,
    quality.forecast_leak_audit: quality.FORECAST_LEAKS_SQL,
    quality.pollutant_profile: quality.POLLUTANT_PROFILE_SQL,
    quality.quality_report_daily: quality.ROW_OUTCOMES_SQL,
    quality.silver_flag_summary: quality.FLAG_SUMMARY_SQL,
    quality.silver_quarantine: quality.QUARANTINED_READINGS_SQL,
    quality.spike_outliers: quality.SPIKES_SQL,
    quality.stuck_value_runs: quality.STUCK_RUNS_SQL,
    raw.raw_file_validation: raw.FILE_VERDICTS_SQL,
    raw.raw_retention_compaction: raw.FILE_INVENTORY_SQL,
    raw.raw_schema_drift: raw.SCHEMA_DRIFT_SQL,
    raw.raw_storage_growth: raw.STORAGE_GROWTH_SQL,
    raw.redundant_snapshots: raw.REDUNDANT_FILES_SQL,
    regional.airshed_regions: regional.AIRSHEDS_SQL,
    regional.grid_map_daily: regional.GRID_MAP_SQL,
    regional.nearest_cities: regional.NEAREST_CITIES_SQL,
    regional.neighbour_consistency: regional.DISAGREEMENTS_SQL,
    regional.neighbour_lead_lag: regional.LEAD_LAG_SQL,
    regional.smog_events: regional.SMOG_EVENTS_SQL,
    series.chart_downsample: series.CHART_POINTS_SQL,
    series.gap_fill_interpolation: series.FILLED_SERIES_SQL,
    series.pollution_episodes: series.EPISODES_SQL,
    series.smoothed_level: series.SMOOTHED_LEVEL_SQL,
}

# Physical operators that scale poorly on a large cluster.
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.fixture
def written_plans(spark, monkeypatch):
    """Capture the physical plan of every DataFrame written during the test."""
    plans, df_class = [], type(spark.range(0))
    get_writer = df_class.write.fget

    def capture_plan(df):
        plans.append(df._jdf.queryExecution().sparkPlan().toString())
        return get_writer(df)

    monkeypatch.setattr(df_class, "write", property(capture_plan))
    return plans


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, written_plans, query):
    result_df = query(spark, data_dir)
    assert_matches_sql(result_df, SQL_BY_QUERY[query], data_dir)
    plan = "".join([*written_plans, physical_plan(result_df)])
    assert [operator for operator in UNSCALABLE_OPERATORS if operator in plan] == []


def test_all_queries_are_in_catalog_and_have_docstrings():
    catalog_queries = all_queries().values()
    assert set(SQL_BY_QUERY) <= set(catalog_queries)
    assert [query.__name__ for query in catalog_queries if not query.__doc__] == []
