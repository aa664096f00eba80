"""Episodes, outages and correction effects with known answers (values made up for the tests)."""

import datetime as dt

from airshed.operators import trends as T
from airshed.operators.clean import unified_readings
from airshed.operators.rollups import daily_by_region, hourly_by_region
from airshed.schemas import DAILY, HOURLY
from tests.builders import frames, pm25_row, psi_row

DAY = dt.date(2025, 5, 8)


def test_episode_runs_over_midnight_and_ends_at_a_gap(spark):
    def hour(n, aqi, pollutant="PM10"):
        at = dt.datetime(2025, 5, 8, 22) + dt.timedelta(hours=n)
        return (at.date(), at, "east", 0.0, 0.0, 0.0, 0.0, 0.0, pollutant, aqi)

    rows = [hour(0, 90.0), hour(1, 120.0), hour(2, 150.0, "O3"), hour(3, 150.0), hour(4, 100.0), hour(6, 101.0), hour(8, 102.0)]
    found = sorted(tuple(r) for r in T.pollution_episodes(spark.createDataFrame(rows, HOURLY)).collect())
    at = [r[1] for r in rows]
    assert found == [
        ("east", at[1], at[3], 3, 150.0, at[2], "O3"),
        ("east", at[5], at[5], 1, 101.0, at[5], "PM10"),
        ("east", at[6], at[6], 1, 102.0, at[6], "PM10"),
    ]


def test_trend_compares_calendar_months_only(spark):
    days = [(dt.date(2024, 1, 5), 1.0), (dt.date(2024, 12, 5), 2.0), (dt.date(2025, 1, 5), 4.0), (dt.date(2025, 1, 6), 6.0), (dt.date(2025, 3, 1), 9.0)]
    daily = spark.createDataFrame([(d, "east", v, 0.0, 0.0, 0.0, 0.0, None, 0.0) for d, v in days], DAILY)
    found = {(r.year, r.month): (r.days, r.mean_sub_index, r.month_change, r.year_change) for r in T.pollutant_trends(daily).where("pollutant = 'PM10'").collect()}
    assert found == {(2024, 1): (1, 1.0, None, None), (2024, 12): (1, 2.0, None, None), (2025, 1): (2, 5.0, 3.0, 4.0), (2025, 3): (1, 9.0, None, None)}


def test_outage_needs_rows_and_no_value(spark):
    days = [DAY + dt.timedelta(days=n) for n in (0, 1, 3)]
    psi = [psi_row(d, h, 0, "east", 1.0, -1.0, None, 0.0, 1.0, psi=1.0) for d in days for h in (0, 1)]
    psi.append(psi_row(DAY, 2, 0, "national", None, None, None, None, None))
    found = sorted(tuple(r) for r in T.sensor_outages(frames(spark, psi, [])[0]).collect())
    assert found == [("east", "o3", days[0], days[1], 2, 4), ("east", "o3", days[2], days[2], 1, 2)]


def test_correction_counts_hours_and_days_that_moved(spark):
    later = dt.datetime(2025, 5, 20)
    psi = [psi_row(DAY, h, 0, "east", 10.0, 5.0, 5.0, 5.0, 5.0) for h in (0, 1)]
    psi += [psi_row(DAY, 0, 0, "east", 30.0, 5.0, 5.0, 5.0, 5.0, updated=later, load=later)]
    raw = frames(spark, psi, [pm25_row(DAY, h, 0, "east", 1.0) for h in (0, 1)])
    layers = []
    for mode in ("insert_only", "upsert"):
        hours = hourly_by_region(unified_readings(*raw, mode))
        layers += [hours, daily_by_region(hours)]
    assert [tuple(r) for r in T.correction_impact(*layers).collect()] == [(DAY, 1, 20.0, 20.0, 1, 10.0, 10.0)]
