"""Coverage, registry and download checks on small inputs with answers worked out by hand.

All readings, sites and download attempts are made up for the tests.
"""

import datetime as dt

import pytest

from airshed.operators.analysis import gap_filled_hourly
from airshed.operators.clean import unified_readings
from airshed.operators.downloads import fetch_retry_list
from airshed.operators.profiles import gate_failure_rate
from airshed.operators.rollups import hourly_by_region, region_coverage
from airshed.sources.history import history_coordinate_fill, standardize_psi_history_filled
from tests.builders import edge_case_tables, frames, psi_row

DAY = dt.date(2025, 5, 9)
SITES = "region string, area string, latitude double, longitude double, opened_on date, closed_on date"


def test_coverage_counts_hours_and_readings(spark):
    rows = region_coverage(unified_readings(*edge_case_tables(spark))).collect()
    assert {r.region: tuple(r)[2:] for r in rows} == {
        "east": (2, 22, 3, 2),  # 00:00 and 00:30 share an hour
        "west": (2, 22, 2, 0),
        "north": (1, 23, 1, 0),
        "south": (1, 23, 1, 1),
    }


def test_a_day_can_pass_although_every_hour_fails(spark):
    rows = gate_failure_rate(hourly_by_region(unified_readings(*edge_case_tables(spark)))).collect()
    assert {r.region: tuple(r)[2:] for r in rows} == {
        "east": (2, 0, 0.0, True),
        "west": (2, 2, 1.0, True),  # two pollutants in one hour, a third in the other
        "north": (1, 1, 1.0, False),
        "south": (1, 0, 0.0, True),
    }


def test_retry_list_keeps_the_last_outcome(spark):
    t = [dt.datetime(2025, 5, 10, h) for h in range(3)]
    log = [
        (1, "b1", "psi", DAY, t[0], 500, "server error"),
        (2, "b1", "psi", DAY, t[1], 200, None),  # recovered
        (3, "b1", "pm2.5", DAY, t[0], 404, "not found"),
        (4, "b1", "pm2.5", DAY, t[1], None, "timeout"),
        (5, "b2", "psi", DAY, t[2], 429, "slow down"),
        (6, "b2", "psi", DAY, t[2], 200, "no JSON"),  # the same moment: the later attempt counts
    ]
    schema = "attempt_id long, batch string, feed string, request_date date, attempted_at timestamp, http_status int, error string"
    got = fetch_retry_list(spark.createDataFrame(log, schema)).collect()
    assert sorted(tuple(r)[:6] for r in got) == [("b1", "pm2.5", DAY, 2, None, "timeout"), ("b2", "psi", DAY, 2, 200, "no JSON")]


def test_registry_supplies_missing_coordinates_once_per_line(spark):
    names = ("timestamp", "region", "latitude", "longitude", "psi", "pm10", "pm25", "o3", "co", "so2", "no2")
    schema = "source_file string, line_number int, " + ", ".join(f"`{n}` string" for n in names)
    measures = ("1",) * 7
    lines = [
        ("a.csv", 2, "2024-01-01 00:00:00", " East ", "", None, *measures),
        ("a.csv", 3, "2024-01-01 00:00:00", "east", "1.5", "103.5", *measures),
        ("a.csv", 4, "2024-01-01 00:00:00", "nowhere", "", "", *measures),
        ("a.csv", 4, "2024-01-01 00:00:00", "nowhere", "", "", *measures),
        ("a.csv", 5, "2024-01-01 00:00:00", "east", "x", "103.5", *measures),
    ]
    staged = spark.createDataFrame(lines, schema)
    sites = spark.createDataFrame([("east", "east", 1.35, 103.94, DAY, None)], SITES)
    filled = sorted((r.line_number, r.latitude, r.coordinate_source) for r in history_coordinate_fill(staged, sites).collect() if r.region == "east")
    assert filled == [(2, 1.35, "registry"), (3, 1.5, "file"), (5, 1.35, "registry")]
    typed = standardize_psi_history_filled(staged, sites).select("line_number", "reject_reason").collect()
    assert sorted(map(tuple, typed), key=str) == [
        (2, None), (3, None), (4, "missing_coordinates"), (4, "missing_coordinates"), (5, "bad_coordinate")]


def test_short_gaps_lie_on_a_straight_line(spark):
    day = dt.date(2025, 5, 9)
    hours = {0: 10.0, 3: 40.0, 4: None, 12: 7.0}
    psi, _ = frames(spark, [psi_row(day, hour, 20, "east", value, None, None, None, None) for hour, value in hours.items()], [])
    rows = sorted(gap_filled_hourly(psi).collect(), key=lambda r: r.measurement_time)
    assert [(r.measurement_time.hour, r.pm10, r.filled, r.prominent_pollutant, r.aqi) for r in rows] == [
        (0, 10.0, 0, "PM10", 0.0), (1, 20.0, 1, "PM10", 0.0), (2, 30.0, 1, "PM10", 0.0), (3, 40.0, 0, "PM10", 0.0), (12, 7.0, 0, "PM10", 0.0)]
    assert gap_filled_hourly(psi, max_gap=8).count() == 13
