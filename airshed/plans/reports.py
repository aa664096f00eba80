"""Jobs for the rollups, dashboard reports and profiles.

Parameters default to what the dashboard shows first: the latest date of the
layer and the first region in ascending order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airshed.operators import profiles as P
from airshed.operators import quality as Q
from airshed.operators import reports as R
from airshed.operators.dashboard import dashboard_frame
from airshed.operators.forecast import daily_aqi_forecast as _forecast
from airshed.operators.merge import merge_readings
from airshed.operators.model import wide_table
from airshed.operators.rollups import daily_by_region as _daily
from airshed.operators.rollups import hourly_by_region as _hourly
from airshed.plans.common import (
    DAILY_WITH,
    GATE_AVG_SQL,
    HOURLY_WITH,
    WIDE_WITH,
    daily,
    first_region,
    gate_sql,
    hourly,
    raw_pm25,
    raw_psi,
    unified_day,
    wide,
)
from airshed.plans.common import unified as _unified
from airshed.schemas import PM25_MEASURES, PSI_MEASURES
from airshed.storage import stored


def dashboard_render(spark: SparkSession, data_dir: str, date=None, region: str | None = None) -> DataFrame:
    """Every panel of one dashboard refresh, stacked in one long table."""
    u = _unified(spark, data_dir)
    h = _hourly(u)
    return dashboard_frame(h, _daily(h), wide_table(u), date, region)


def _daily_on(spark: SparkSession, data_dir: str, date) -> tuple[DataFrame, object]:
    readings, day = unified_day(spark, data_dir, date)
    return _daily(_hourly(readings)), day


def _series_on(spark: SparkSession, data_dir: str, date, region: str | None) -> tuple[DataFrame, object, str | None]:
    region = region or first_region(spark, data_dir)
    readings, day = unified_day(spark, data_dir, date, region)
    return _hourly(readings), day, region


def daily_aqi_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-day AQI forecast per region with held-out errors of the model and of persistence."""
    h = stored(hourly(spark, data_dir), "hourly-layer")
    return _forecast(_daily(h), h)


def hourly_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly(spark, data_dir)


def daily_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily(spark, data_dir)


def available_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.available_dates(hourly(spark, data_dir))


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.date_bounds(hourly(spark, data_dir))


def available_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.available_regions(hourly(spark, data_dir))


def slice_readings(spark: SparkSession, data_dir: str, date=None, region: str | None = None) -> DataFrame:
    readings, day = unified_day(spark, data_dir, date, region)
    return R.slice_readings(wide_table(readings), day, region)


def peak_by_location(spark: SparkSession, data_dir: str, date=None) -> DataFrame:
    readings, day = unified_day(spark, data_dir, date)
    return R.peak_by_location(wide_table(readings), day)


def peak_by_location_all_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.peak_by_location_all_dates(wide(spark, data_dir))


def most_polluted(spark: SparkSession, data_dir: str, date=None) -> DataFrame:
    return R.most_polluted(*_daily_on(spark, data_dir, date))


def least_polluted(spark: SparkSession, data_dir: str, date=None) -> DataFrame:
    return R.least_polluted(*_daily_on(spark, data_dir, date))


def least_polluted_valid_only(spark: SparkSession, data_dir: str, date=None) -> DataFrame:
    return R.least_polluted(*_daily_on(spark, data_dir, date), valid_only=True)


def most_polluted_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.most_polluted_by_date(daily(spark, data_dir))


def least_polluted_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.least_polluted_by_date(daily(spark, data_dir))


def most_polluted_top_k(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    return R.most_polluted_top_k(daily(spark, data_dir), k)


def hourly_aqi_series(spark: SparkSession, data_dir: str, date=None, region: str | None = None) -> DataFrame:
    return R.hourly_aqi_series(*_series_on(spark, data_dir, date, region))


def hourly_subindex_series(spark: SparkSession, data_dir: str, date=None, region: str | None = None) -> DataFrame:
    return R.hourly_subindex_series(*_series_on(spark, data_dir, date, region))


def hourly_subindex_long(spark: SparkSession, data_dir: str, date=None, region: str | None = None) -> DataFrame:
    return R.hourly_subindex_long(*_series_on(spark, data_dir, date, region))


def most_polluted_breakdown(spark: SparkSession, data_dir: str, date=None) -> DataFrame:
    return R.most_polluted_breakdown(*_daily_on(spark, data_dir, date))


def least_polluted_breakdown(spark: SparkSession, data_dir: str, date=None) -> DataFrame:
    return R.least_polluted_breakdown(*_daily_on(spark, data_dir, date))


def pollutant_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.pollutant_share(daily(spark, data_dir))


def prominent_pollutant_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.prominent_pollutant_hours(hourly(spark, data_dir))


def gate_failure_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.gate_failure_rate(hourly(spark, data_dir))


def hour_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.hour_of_day_profile(hourly(spark, data_dir))


def day_of_week_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.day_of_week_profile(daily(spark, data_dir))


def monthly_aqi_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.monthly_aqi_by_region(daily(spark, data_dir))


def aqi_band_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours per date, region and AQI health band, from the hourly layer."""
    return P.aqi_band_hours(hourly(spark, data_dir))


def approx_distinct_regions_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.approx_distinct_regions_per_day(raw_psi(spark, data_dir))


def approx_aqi_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.approx_aqi_percentiles(wide(spark, data_dir))


# Reference SQL (DuckDB) for the jobs above; shared fragments live in airshed.plans.common.
_LATEST = "(SELECT max(measurement_date) FROM hourly)"
_FIRST_REGION = "(SELECT min(region) FROM hourly)"
_LABELLED = (
    "('PM10', pm10_avg), ('PM2.5', pm25_avg), ('O3', o3_avg), ('CO', co_avg), ('SO2', so2_avg)"
)

HOURLY_BY_REGION_SQL = HOURLY_WITH + " SELECT * FROM hourly"
DAILY_BY_REGION_SQL = DAILY_WITH + " SELECT * FROM daily"
AVAILABLE_DATES_SQL = HOURLY_WITH + " SELECT DISTINCT measurement_date FROM hourly ORDER BY measurement_date DESC"
DATE_BOUNDS_SQL = HOURLY_WITH + " SELECT min(measurement_date) AS min_date, max(measurement_date) AS max_date FROM hourly"
AVAILABLE_REGIONS_SQL = HOURLY_WITH + " SELECT DISTINCT region FROM hourly ORDER BY region"
SLICE_READINGS_SQL = (
    WIDE_WITH + ", hourly_dates AS (SELECT max(reading_date) AS d FROM wide) "
    "SELECT * FROM wide WHERE reading_date = (SELECT d FROM hourly_dates)"
)
PEAK_BY_LOCATION_ALL_DATES_SQL = (
    WIDE_WITH + " SELECT reading_date AS measurement_date, region, latitude, longitude, max(aqi) AS max_aqi "
    "FROM wide GROUP BY reading_date, region, latitude, longitude"
)
PEAK_BY_LOCATION_SQL = (
    PEAK_BY_LOCATION_ALL_DATES_SQL + " HAVING reading_date = (SELECT max(reading_date) FROM wide)"
)
_MOST_BY_DATE = (
    "SELECT measurement_date, region, aqi AS max_aqi FROM daily "
    "QUALIFY row_number() OVER (PARTITION BY measurement_date ORDER BY aqi DESC, region ASC) = 1"
)
_LEAST_BY_DATE = (
    "SELECT measurement_date, region, aqi AS min_aqi FROM daily "
    "QUALIFY row_number() OVER (PARTITION BY measurement_date ORDER BY aqi ASC, region ASC) = 1"
)
_LEAST_VALID_BY_DATE = (
    f"SELECT measurement_date, region, aqi AS min_aqi FROM daily WHERE {GATE_AVG_SQL} "
    "QUALIFY row_number() OVER (PARTITION BY measurement_date ORDER BY aqi ASC, region ASC) = 1"
)
MOST_POLLUTED_BY_DATE_SQL = DAILY_WITH + " " + _MOST_BY_DATE
MOST_POLLUTED_SQL = DAILY_WITH + f" SELECT * FROM ({_MOST_BY_DATE}) WHERE measurement_date = {_LATEST}"
LEAST_POLLUTED_SQL = DAILY_WITH + f" SELECT * FROM ({_LEAST_BY_DATE}) WHERE measurement_date = {_LATEST}"
LEAST_POLLUTED_VALID_ONLY_SQL = (
    DAILY_WITH + f" SELECT * FROM ({_LEAST_VALID_BY_DATE}) WHERE measurement_date = {_LATEST}"
)
LEAST_POLLUTED_BY_DATE_SQL = DAILY_WITH + f"""
SELECT a.measurement_date, a.region, a.min_aqi, v.region AS valid_region, v.min_aqi AS valid_min_aqi
FROM ({_LEAST_BY_DATE}) a LEFT JOIN ({_LEAST_VALID_BY_DATE}) v ON a.measurement_date = v.measurement_date
"""
MOST_POLLUTED_TOP_K_SQL = DAILY_WITH + """
SELECT measurement_date, CAST(rank AS INTEGER) AS rank, region, aqi FROM (
  SELECT measurement_date, region, aqi,
         row_number() OVER (PARTITION BY measurement_date ORDER BY aqi DESC, region ASC) AS rank FROM daily)
WHERE rank <= 1
"""
HOURLY_AQI_SERIES_SQL = HOURLY_WITH + f"""
SELECT CAST(hour(measurement_time) AS INTEGER) AS hour, aqi FROM hourly
WHERE measurement_date = {_LATEST} AND region = {_FIRST_REGION} ORDER BY hour
"""
HOURLY_SUBINDEX_SERIES_SQL = HOURLY_WITH + f"""
SELECT CAST(hour(measurement_time) AS INTEGER) AS hour, pm10_avg, pm25_avg, o3_avg, co_avg, so2_avg FROM hourly
WHERE measurement_date = {_LATEST} AND region = {_FIRST_REGION} ORDER BY measurement_time
"""
HOURLY_SUBINDEX_LONG_SQL = HOURLY_WITH + f"""
SELECT CAST(hour(measurement_time) AS INTEGER) AS hour, t.pollutant, t.sub_index
FROM hourly, LATERAL (VALUES {_LABELLED}) AS t(pollutant, sub_index)
WHERE measurement_date = {_LATEST} AND region = {_FIRST_REGION} ORDER BY hour
"""
_BREAKDOWN = """
SELECT d.measurement_date, d.region, t.pollutant, t.sub_index
FROM daily d JOIN ({winner}) w ON d.measurement_date = w.measurement_date AND d.region = w.region,
     LATERAL (VALUES ('PM10', d.pm10_avg), ('PM2.5', d.pm25_avg), ('O3', d.o3_avg), ('CO', d.co_avg), ('SO2', d.so2_avg)) AS t(pollutant, sub_index)
WHERE d.measurement_date = {latest}
"""
MOST_POLLUTED_BREAKDOWN_SQL = DAILY_WITH + _BREAKDOWN.format(winner=_MOST_BY_DATE, latest=_LATEST)
LEAST_POLLUTED_BREAKDOWN_SQL = DAILY_WITH + _BREAKDOWN.format(winner=_LEAST_BY_DATE, latest=_LATEST)
POLLUTANT_SHARE_SQL = DAILY_WITH + """
SELECT measurement_date, region, t.pollutant, t.sub_index,
       CASE WHEN (pm10_avg + pm25_avg + o3_avg + co_avg + so2_avg) <> 0
            THEN t.sub_index / (pm10_avg + pm25_avg + o3_avg + co_avg + so2_avg) END AS share
FROM daily, LATERAL (VALUES ('PM10', pm10_avg), ('PM2.5', pm25_avg), ('O3', o3_avg), ('CO', co_avg), ('SO2', so2_avg)) AS t(pollutant, sub_index)
"""
PROMINENT_POLLUTANT_HOURS_SQL = HOURLY_WITH + """
SELECT measurement_date, region, prominent_pollutant AS pollutant, count(*) AS hours,
       count(*) / sum(count(*)) OVER (PARTITION BY measurement_date, region) AS share
FROM hourly GROUP BY measurement_date, region, prominent_pollutant
"""
GATE_FAILURE_RATE_SQL = DAILY_WITH + f"""
SELECT h.measurement_date, h.region, count(*) AS hours,
       count(*) FILTER (WHERE NOT ({gate_sql('h.')})) AS failing_hours,
       count(*) FILTER (WHERE NOT ({gate_sql('h.')})) / count(*) AS failure_share,
       any_value(({gate_sql('d.')})) AS daily_passes
FROM hourly h LEFT JOIN daily d ON h.measurement_date = d.measurement_date AND h.region = d.region
GROUP BY h.measurement_date, h.region
"""
HOUR_OF_DAY_PROFILE_SQL = HOURLY_WITH + """
SELECT region, CAST(hour(measurement_time) AS INTEGER) AS hour, count(*) AS days, avg(aqi) AS mean_aqi, max(aqi) AS max_aqi
FROM hourly GROUP BY region, hour(measurement_time)
"""
DAY_OF_WEEK_PROFILE_SQL = DAILY_WITH + """
SELECT region, CAST(isodow(measurement_date) AS INTEGER) AS day_of_week, count(*) AS days, avg(aqi) AS mean_aqi,
       max(aqi) AS max_aqi
FROM daily GROUP BY region, isodow(measurement_date)
"""
MONTHLY_AQI_BY_REGION_SQL = DAILY_WITH + f"""
SELECT region, CAST(year(measurement_date) AS INTEGER) AS year, CAST(month(measurement_date) AS INTEGER) AS month,
       count(*) AS days, avg(aqi) AS mean_aqi, max(aqi) AS max_aqi,
       count(*) FILTER (WHERE {GATE_AVG_SQL}) AS passing_days
FROM daily GROUP BY region, year(measurement_date), month(measurement_date)
"""
AQI_BAND_HOURS_SQL = HOURLY_WITH + """
, b AS (SELECT measurement_date, region,
               CASE WHEN aqi <= 50 THEN 'good' WHEN aqi <= 100 THEN 'moderate' WHEN aqi <= 200 THEN 'unhealthy'
                    WHEN aqi <= 300 THEN 'very_unhealthy' WHEN aqi IS NOT NULL THEN 'hazardous' END AS band
        FROM hourly)
SELECT measurement_date, region, band, count(*) AS hours,
       count(*) / sum(count(*)) OVER (PARTITION BY measurement_date, region) AS share
FROM b GROUP BY measurement_date, region, band
"""


def feed_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation and mean gap of the two feeds' PM2.5 per site and month, to spot miscalibrated monitors."""
    psi = merge_readings(raw_psi(spark, data_dir), PSI_MEASURES)
    return Q.feed_consistency(psi, merge_readings(raw_pm25(spark, data_dir), PM25_MEASURES))
