"""Every job whose result SQL can state is compared with its reference SQL,
run by DuckDB over the same stored tables."""

import pytest

from harvestry import jobs
from harvestry.operators import reference_sql as R
from tests import oracle

CASES = {
    "sample_scan": (jobs.sample_scan, R.SAMPLE_SCAN_SQL),
    "guarded_scan": (jobs.guarded_scan, R.READINGS_SQL),
    "layer_scan": (jobs.layer_scan, R.READINGS_SQL),
    "expand_samples": (jobs.expand_samples, R.EXPAND_SAMPLES_SQL),
    "dedupe_readings": (jobs.dedupe_readings, R.DEDUPE_READINGS_SQL),
    "clean_readings": (jobs.clean_readings, R.CLEAN_READINGS_SQL),
    "reading_quarantine": (jobs.reading_quarantine, R.READING_QUARANTINE_SQL),
    "silver_enrich": (jobs.silver_enrich, R.SILVER_SQL),
    "daily_stats": (jobs.daily_stats, R.DAILY_STATS_SQL),
    "latest_status": (jobs.latest_status, R.LATEST_STATUS_SQL),
    "gold_build": (jobs.gold_build, R.GOLD_BUILD_SQL),
    "full_refresh": (jobs.full_refresh, R.FULL_REFRESH_SQL),
    "row_count": (jobs.row_count, R.ROW_COUNT_SQL),
    "crop_counts": (jobs.crop_counts, R.CROP_COUNTS_SQL),
    "top_crops": (jobs.top_crops, R.TOP_CROPS_SQL),
    "distinct_crops": (jobs.distinct_crops, R.DISTINCT_CROPS_SQL),
    "label_variants": (jobs.label_variants, R.LABEL_VARIANTS_SQL),
    "region_counts": (jobs.region_counts, R.REGION_COUNTS_SQL),
    "distinct_regions": (jobs.distinct_regions, R.DISTINCT_REGIONS_SQL),
    "distinct_crop_regions": (jobs.distinct_crop_regions, R.DISTINCT_CROP_REGIONS_SQL),
    "distinct_locations": (jobs.distinct_locations, R.DISTINCT_LOCATIONS_SQL),
    "first_row": (jobs.first_row, R.FIRST_ROW_SQL),
    "crop_options": (jobs.crop_options, R.CROP_OPTIONS_SQL),
    "day_crop_selection": (jobs.day_crop_selection, R.DAY_CROP_SELECTION_SQL),
    "view_mode": (jobs.view_mode, R.VIEW_MODE_SQL),
    "centroid": (jobs.centroid, R.CENTROID_SQL),
    "historical_weather": (jobs.historical_weather, R.HISTORICAL_WEATHER_SQL),
    "nutrient_series": (jobs.nutrient_series, R.NUTRIENT_SERIES_SQL),
    "ph_series": (jobs.ph_series, R.PH_SERIES_SQL),
    "crop_color": (jobs.crop_color, R.CROP_COLOR_SQL),
    "map_points": (jobs.map_points, R.MAP_POINTS_SQL),
    "regional_summary": (jobs.regional_summary, R.REGIONAL_SUMMARY_SQL),
    "dashboard_refresh": (jobs.dashboard_refresh, R.DASHBOARD_REFRESH_SQL),
    "weather_fields": (jobs.weather_fields, R.WEATHER_FIELDS_SQL),
    "weather_status_counts": (jobs.weather_status_counts, R.WEATHER_STATUS_COUNTS_SQL),
    "weather_metrics": (jobs.weather_metrics, R.WEATHER_METRICS_SQL),
    "cell_weather_asof": (jobs.cell_weather_asof, R.CELL_WEATHER_ASOF_SQL),
    "attach_weather": (jobs.attach_weather, R.ATTACH_WEATHER_SQL),
    "weather_request": (jobs.weather_request, R.WEATHER_REQUEST_SQL),
    "fetch_weather": (jobs.fetch_weather, R.FETCH_WEATHER_SQL),
    "advisory_context": (jobs.advisory_context, R.ADVISORY_CONTEXT_SQL),
    "advisory_prompt": (jobs.advisory_prompt, R.ADVISORY_PROMPT_SQL),
    "farm_lookup": (jobs.farm_lookup, R.FARM_LOOKUP_SQL),
    "request_match_report": (jobs.request_match_report, R.REQUEST_MATCH_REPORT_SQL),
    "stream_bronze_append": (jobs.stream_bronze_append, R.DEDUPE_READINGS_SQL),
    "late_reading_quarantine": (jobs.late_reading_quarantine, R.LATE_READING_QUARANTINE_SQL),
    "stream_silver_enrich": (jobs.stream_silver_enrich, R.SILVER_SQL),
    "stream_current_status": (jobs.stream_current_status, R.LATEST_STATUS_SQL),
    "stream_daily_stats": (jobs.stream_daily_stats, R.DAILY_STATS_SQL),
    "stream_weather_latest": (jobs.stream_weather_latest, R.STREAM_WEATHER_LATEST_SQL),
    "layer_report": (jobs.layer_report, R.LAYER_REPORT_SQL),
    "historical_averages": (jobs.historical_averages, R.HISTORICAL_AVERAGES_SQL),
    "status_staleness": (jobs.status_staleness, R.STATUS_STALENESS_SQL),
    "request_backlog": (jobs.request_backlog, R.REQUEST_BACKLOG_SQL),
    "incremental_refresh": (jobs.incremental_refresh, R.INCREMENTAL_REFRESH_SQL),
    "request_replay": (jobs.request_replay, R.REQUEST_REPLAY_SQL),
    "nutrient_levels": (jobs.nutrient_levels, R.NUTRIENT_LEVELS_SQL),
    "crop_history": (jobs.crop_history, R.CROP_HISTORY_SQL),
    "device_outages": (jobs.device_outages, R.DEVICE_OUTAGES_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, name):
    job, sql = CASES[name]
    oracle.assert_same(job(spark, sf001), sf001, sql)
