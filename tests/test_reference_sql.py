"""Each job equals its reference SQL run by DuckDB over the same tables."""

import os

import pytest

from airshed.plans import analysis as A
from airshed.plans import model as M
from airshed.plans import reports as R
from airshed.plans import trends as T
from tests.compare import assert_same_rows, duck

CASES = {
    "merge_readings_upsert": (M.merge_readings_upsert, M.MERGE_READINGS_UPSERT_SQL),
    "merge_readings_insert_only": (M.merge_readings_insert_only, M.MERGE_READINGS_INSERT_ONLY_SQL),
    "correction_log": (M.correction_log, M.CORRECTION_LOG_SQL),
    "exact_duplicate_rows": (M.exact_duplicate_rows, M.EXACT_DUPLICATE_ROWS_SQL),
    "late_arrivals": (M.late_arrivals, M.LATE_ARRIVALS_SQL),
    "ordered_batch_replay": (M.ordered_batch_replay, M.ORDERED_BATCH_REPLAY_SQL),
    "clean_psi": (M.clean_psi, M.CLEAN_PSI_SQL),
    "clean_pm25": (M.clean_pm25, M.CLEAN_PM25_SQL),
    "join_feeds": (M.join_feeds, M.JOIN_FEEDS_SQL),
    "unmatched_feed_rows": (M.unmatched_feed_rows, M.UNMATCHED_FEED_ROWS_SQL),
    "wide_table": (M.wide_table, M.WIDE_TABLE_SQL),
    "date_dim": (M.date_dim, M.DATE_DIM_SQL),
    "location_dim": (M.location_dim, M.LOCATION_DIM_SQL),
    "fact_table": (M.fact_table, M.FACT_TABLE_SQL),
    "star_join": (M.star_join, M.STAR_JOIN_SQL),
    "coordinate_conflicts": (M.coordinate_conflicts, M.COORDINATE_CONFLICTS_SQL),
    "region_coverage": (M.region_coverage, M.REGION_COVERAGE_SQL),
    "has_min_pollutants": (M.has_min_pollutants, M.HAS_MIN_POLLUTANTS_SQL),
    "prominent_pollutant": (M.prominent_pollutant_per_reading, M.PROMINENT_POLLUTANT_SQL),
    "conditional_aqi": (M.conditional_aqi_per_reading, M.CONDITIONAL_AQI_SQL),
    "register_sql_functions": (M.register_sql_functions, M.REGISTER_SQL_FUNCTIONS_SQL),
    "time_key": (M.time_keys, M.TIME_KEY_SQL),
    "location_key": (M.location_keys, M.LOCATION_KEY_SQL),
    "calendar_parts": (M.calendar_parts, M.CALENDAR_PARTS_SQL),
    "hourly_by_region": (R.hourly_by_region, R.HOURLY_BY_REGION_SQL),
    "daily_by_region": (R.daily_by_region, R.DAILY_BY_REGION_SQL),
    "available_dates": (R.available_dates, R.AVAILABLE_DATES_SQL),
    "date_bounds": (R.date_bounds, R.DATE_BOUNDS_SQL),
    "available_regions": (R.available_regions, R.AVAILABLE_REGIONS_SQL),
    "slice_readings": (R.slice_readings, R.SLICE_READINGS_SQL),
    "peak_by_location": (R.peak_by_location, R.PEAK_BY_LOCATION_SQL),
    "peak_by_location_all_dates": (R.peak_by_location_all_dates, R.PEAK_BY_LOCATION_ALL_DATES_SQL),
    "most_polluted": (R.most_polluted, R.MOST_POLLUTED_SQL),
    "least_polluted": (R.least_polluted, R.LEAST_POLLUTED_SQL),
    "least_polluted_valid_only": (R.least_polluted_valid_only, R.LEAST_POLLUTED_VALID_ONLY_SQL),
    "most_polluted_by_date": (R.most_polluted_by_date, R.MOST_POLLUTED_BY_DATE_SQL),
    "least_polluted_by_date": (R.least_polluted_by_date, R.LEAST_POLLUTED_BY_DATE_SQL),
    "most_polluted_top_k": (R.most_polluted_top_k, R.MOST_POLLUTED_TOP_K_SQL),
    "hourly_aqi_series": (R.hourly_aqi_series, R.HOURLY_AQI_SERIES_SQL),
    "hourly_subindex_series": (R.hourly_subindex_series, R.HOURLY_SUBINDEX_SERIES_SQL),
    "hourly_subindex_long": (R.hourly_subindex_long, R.HOURLY_SUBINDEX_LONG_SQL),
    "most_polluted_breakdown": (R.most_polluted_breakdown, R.MOST_POLLUTED_BREAKDOWN_SQL),
    "least_polluted_breakdown": (R.least_polluted_breakdown, R.LEAST_POLLUTED_BREAKDOWN_SQL),
    "pollutant_share": (R.pollutant_share, R.POLLUTANT_SHARE_SQL),
    "prominent_pollutant_hours": (R.prominent_pollutant_hours, R.PROMINENT_POLLUTANT_HOURS_SQL),
    "gate_failure_rate": (R.gate_failure_rate, R.GATE_FAILURE_RATE_SQL),
    "hour_of_day_profile": (R.hour_of_day_profile, R.HOUR_OF_DAY_PROFILE_SQL),
    "day_of_week_profile": (R.day_of_week_profile, R.DAY_OF_WEEK_PROFILE_SQL),
    "monthly_aqi_by_region": (R.monthly_aqi_by_region, R.MONTHLY_AQI_BY_REGION_SQL),
    "aqi_band_hours": (R.aqi_band_hours, R.AQI_BAND_HOURS_SQL),
    "pollution_episodes": (T.pollution_episodes, T.POLLUTION_EPISODES_SQL),
    "pollutant_trends": (T.pollutant_trends, T.POLLUTANT_TRENDS_SQL),
    "sensor_outages": (T.sensor_outages, T.SENSOR_OUTAGES_SQL),
    "late_correction_impact": (T.late_correction_impact, T.LATE_CORRECTION_IMPACT_SQL),
    "load_reconciliation": (A.load_reconciliation, A.LOAD_RECONCILIATION_SQL),
    "area_report": (A.area_report, A.AREA_REPORT_SQL),
    "gap_filled_hourly": (A.gap_filled_hourly, A.GAP_FILLED_HOURLY_SQL),
}

ORDERED = {"available_dates", "available_regions", "hourly_aqi_series", "hourly_subindex_series"}
FOLDERS = ("sf0.001", "odd")


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, folder, name):
    job, sql = CASES[name]
    got = job(spark, folder)
    con = duck(folder)
    expected = con.execute(sql).fetchall()
    cols = [d[0] for d in con.description]
    assert got.columns == cols, f"columns differ: {got.columns} vs {cols}"
    assert_same_rows(got.collect(), expected, ordered=name in ORDERED)
