"""Scoring and rollups on hand-made readings with known answers."""

import datetime as dt

import pytest

from airshed.operators import reports as R
from airshed.operators.clean import unified_by_join, unified_readings, unmatched_feed_rows
from airshed.operators.model import wide_table
from airshed.operators.rollups import daily_by_region, hourly_by_region
from tests.builders import edge_case_tables

DAY = dt.date(2025, 5, 9)


@pytest.fixture(scope="module")
def layers(spark):
    psi, pm25 = edge_case_tables(spark)
    unified = unified_readings(psi, pm25)
    hourly = hourly_by_region(unified)
    return psi, pm25, unified, hourly, daily_by_region(hourly)


def test_reading_level_scores(layers):
    _, _, unified, _, _ = layers
    got = {(r.region, r.ts.strftime("%H:%M")): (r.aqi, r.prominent_pollutant) for r in wide_table(unified).collect()}
    assert got == {
        ("east", "00:00"): (55.0, "PM2.5"),
        ("east", "00:30"): (45.0, "PM2.5"),
        ("east", "01:00"): (40.0, "PM10"),
        ("west", "00:00"): (0.0, "PM10"),
        ("west", "01:00"): (0.0, "O3"),
        ("north", "00:00"): (0.0, None),
        ("south", "00:00"): (45.0, "PM2.5"),
    }


def test_national_and_unpartnered_rows_are_dropped(layers):
    psi, pm25, unified, _, _ = layers
    regions = {r.region for r in unified.select("region").distinct().collect()}
    assert "national" not in regions and "central" not in regions
    unmatched = {(r.side, r.region, r.ts.hour) for r in unmatched_feed_rows(psi, pm25).collect()}
    assert unmatched == {("psi_only", "central", 0), ("pm25_only", "east", 2), ("pm25_only", "national", 0)}


def test_single_shuffle_unified_equals_stepwise_join(layers):
    psi, pm25, unified, _, _ = layers
    assert sorted(unified.collect()) == sorted(unified_by_join(psi, pm25).collect())


def test_hourly_scores_averages(layers):
    _, _, _, hourly, _ = layers
    east = {r.measurement_time.hour: r.aqi for r in hourly.where("region = 'east'").collect()}
    assert east == {0: 50.0, 1: 40.0}
    west = {r.measurement_time.hour: r.aqi for r in hourly.where("region = 'west'").collect()}
    assert west == {0: 0.0, 1: 0.0}


def test_daily_is_average_of_hourly_averages(layers):
    _, _, _, _, daily = layers
    got = {r.region: r for r in daily.collect()}
    east = got["east"]
    assert (east.pm10_avg, east.pm25_avg, east.o3_avg, east.co_avg, east.so2_avg) == (30.0, 45.0, 12.5, 2.5, 1.5)
    assert (east.aqi, east.prominent_pollutant) == (45.0, "PM2.5")
    assert (got["north"].aqi, got["north"].prominent_pollutant) == (0.0, None)
    assert (got["south"].aqi, got["south"].co_avg) == (45.0, -1.0)
    assert (got["west"].pm10_avg, got["west"].pm25_avg, got["west"].o3_avg) == (40.0, 10.0, 6.0)
    assert (got["west"].aqi, got["west"].prominent_pollutant) == (40.0, "PM10")


def test_extremes_and_tie_breaks(layers):
    _, _, _, _, daily = layers
    assert [tuple(r) for r in R.most_polluted(daily, DAY).collect()] == [(DAY, "east", 45.0)]
    assert [tuple(r) for r in R.most_polluted(daily).collect()] == [(DAY, "east", 45.0)]
    assert [tuple(r) for r in R.least_polluted(daily, DAY).collect()] == [(DAY, "north", 0.0)]
    assert [tuple(r) for r in R.least_polluted(daily, DAY, valid_only=True).collect()] == [(DAY, "west", 40.0)]
    assert R.most_polluted(daily, "2025-05-08").collect() == []
    top = [(r["rank"], r.region) for r in R.most_polluted_top_k(daily, 3).orderBy("rank").collect()]
    assert top == [(1, "east"), (2, "south"), (3, "west")]


def test_breakdowns_and_shares(layers):
    _, _, _, _, daily = layers
    rows = R.most_polluted_breakdown(daily, DAY).collect()
    assert [(r.pollutant, r.sub_index) for r in rows] == [
        ("PM10", 30.0), ("PM2.5", 45.0), ("O3", 12.5), ("CO", 2.5), ("SO2", 1.5)
    ]
    assert {r.region for r in rows} == {"east"}
    shares = {(r.region, r.pollutant): r.share for r in R.pollutant_share(daily).collect()}
    assert shares[("east", "PM2.5")] == pytest.approx(45 / 91.5)
    assert shares[("north", "PM10")] is None
    total = sum(v for (reg, _), v in shares.items() if reg == "east")
    assert total == pytest.approx(1.0)


def test_peak_by_location_uses_single_readings(layers):
    _, _, unified, _, _ = layers
    peaks = {r.region: r.max_aqi for r in R.peak_by_location(wide_table(unified), DAY).collect()}
    assert peaks["east"] == 55.0


def test_series_are_ordered_and_empty_when_unknown(layers):
    _, _, _, hourly, _ = layers
    assert [(r.hour, r.aqi) for r in R.hourly_aqi_series(hourly, DAY, "east").collect()] == [(0, 50.0), (1, 40.0)]
    assert R.hourly_aqi_series(hourly, DAY, "East").collect() == []
    long = R.hourly_subindex_long(hourly, DAY, "east").collect()
    assert len(long) == 10 and [r.hour for r in long] == sorted(r.hour for r in long)


def test_results_do_not_depend_on_session_time_zone(spark, layers):
    psi, pm25, _, _, _ = layers
    before = sorted(daily_by_region(hourly_by_region(unified_readings(psi, pm25))).collect())
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        after = sorted(daily_by_region(hourly_by_region(unified_readings(psi, pm25))).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert before == after


def test_scoring_functions_in_sql_match_columns(spark, layers):
    from airshed.functions import has_min_pollutants, prominent_pollutant, register_functions

    _, _, unified, _, _ = layers
    register_functions(spark)
    unified.createOrReplaceTempView("edge_unified")
    via_sql = spark.sql(
        "SELECT ts, region, three_sub_index_met(pm10, pm25, o3, co, so2) AS p, "
        "get_prominent_pollutant(pm10, pm25, o3, co, so2) AS l FROM edge_unified"
    )
    via_cols = unified.select("ts", "region", has_min_pollutants().alias("p"), prominent_pollutant().alias("l"))
    assert sorted(via_sql.collect()) == sorted(via_cols.collect())
    plan = via_sql._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_aqi_bands_use_inclusive_upper_bounds(spark):
    from airshed.operators.profiles import aqi_band

    values = [0.0, 50.0, 50.5, 100.0, 150.0, 200.1, 300.0, 301.0, None]
    df = spark.createDataFrame([(v,) for v in values], "aqi double")
    got = [r.band for r in df.select(aqi_band("aqi").alias("band")).collect()]
    assert got == ["good", "good", "moderate", "moderate", "unhealthy", "very_unhealthy", "very_unhealthy",
                   "hazardous", None]


def test_least_polluted_by_date_without_any_valid_region(spark):
    from airshed.operators.reports import least_polluted_by_date
    from tests.builders import frames, pm25_row, psi_row

    day = dt.date(2025, 5, 8)
    psi, pm25 = frames(
        spark,
        [psi_row(day, 0, 0, "east", 10.0, 0.0, 0.0, 0.0, 0.0), psi_row(day, 0, 0, "west", 0.0, 5.0, 5.0, 0.0, 0.0)],
        [pm25_row(day, 0, 0, "east", 1.0), pm25_row(day, 0, 0, "west", 1.0)],
    )
    daily = daily_by_region(hourly_by_region(unified_readings(psi, pm25)))
    rows = [tuple(r) for r in least_polluted_by_date(daily).collect()]
    assert rows == [(day, "east", 0.0, None, None)]


def test_top_k_returns_fewer_rows_when_a_date_has_fewer_regions(layers):
    _, _, _, _, daily = layers
    ranked = [(r["rank"], r.region, r.aqi) for r in R.most_polluted_top_k(daily, 10).orderBy("rank").collect()]
    assert ranked == [(1, "east", 45.0), (2, "south", 45.0), (3, "west", 40.0), (4, "north", 0.0)]
    with pytest.raises(ValueError):
        R.most_polluted_top_k(daily, 0)


def test_date_bounds_of_an_empty_layer_is_one_null_row(spark):
    from airshed.schemas import HOURLY

    empty = spark.createDataFrame([], HOURLY)
    assert [tuple(r) for r in R.date_bounds(empty).collect()] == [(None, None)]
    assert R.most_polluted(empty.select("measurement_date", "region", "aqi")).collect() == []
