"""Jobs for episodes, outages, trends and the effect of corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airshed.operators import trends as T
from airshed.operators.clean import unified_readings
from airshed.operators.merge import merge_readings
from airshed.operators.rollups import daily_by_region, hourly_by_region
from airshed.plans.common import CLEAN_CTE, CURRENT_PSI_CTE, DAILY_CTE, DAILY_WITH, HOURLY_CTE, HOURLY_WITH, UNIFIED_CTE, daily, hourly, raw_pm25, raw_psi


def pollution_episodes(spark: SparkSession, data_dir: str, threshold: float = 100.0) -> DataFrame:
    """Every stretch of hours in which a region's AQI stayed above ``threshold``."""
    return T.pollution_episodes(hourly(spark, data_dir), threshold)


def pollutant_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly level of each pollutant per region, with its change on the month and the year before."""
    return T.pollutant_trends(daily(spark, data_dir))


def sensor_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of days on which a reporting site delivered no value for a measure."""
    return T.sensor_outages(merge_readings(raw_psi(spark, data_dir)))


def late_correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date, how far corrections moved the hourly and daily AQI from the first reports."""
    layers = []
    for mode in ("insert_only", "upsert"):
        hours = hourly_by_region(unified_readings(raw_psi(spark, data_dir), raw_pm25(spark, data_dir), mode))
        layers += [hours, daily_by_region(hours)]
    return T.correction_impact(*layers)


# Reference SQL (DuckDB) for the jobs above.
POLLUTION_EPISODES_SQL = HOURLY_WITH + """
, high AS (SELECT *, measurement_time - to_hours(row_number() OVER (PARTITION BY region ORDER BY measurement_time)) AS run
           FROM hourly WHERE aqi > 100)
SELECT region, min(measurement_time) AS started_at, max(measurement_time) AS ended_at, count(*) AS hours, max(aqi) AS peak_aqi,
       first(measurement_time ORDER BY aqi DESC, measurement_time) AS peak_at,
       first(prominent_pollutant ORDER BY aqi DESC, measurement_time) AS prominent_pollutant
FROM high GROUP BY region, run
"""
POLLUTANT_TRENDS_SQL = DAILY_WITH + """
, m AS (SELECT region, t.pollutant, date_trunc('month', measurement_date)::DATE AS d, count(*) AS days, avg(t.v) AS v
        FROM daily, LATERAL (VALUES ('PM10', pm10_avg), ('PM2.5', pm25_avg), ('O3', o3_avg), ('CO', co_avg), ('SO2', so2_avg)) AS t(pollutant, v)
        GROUP BY ALL)
SELECT m.region, m.pollutant, CAST(year(m.d) AS INTEGER) AS year, CAST(month(m.d) AS INTEGER) AS month, m.days,
       m.v AS mean_sub_index, m.v - p.v AS month_change, m.v - y.v AS year_change
FROM m LEFT JOIN m p ON p.region = m.region AND p.pollutant = m.pollutant AND p.d = m.d - INTERVAL 1 MONTH
       LEFT JOIN m y ON y.region = m.region AND y.pollutant = m.pollutant AND y.d = m.d - INTERVAL 1 YEAR
"""
SENSOR_OUTAGES_SQL = f"WITH {CURRENT_PSI_CTE}" + """
, long AS (SELECT region, reading_date, t.measure, count(*) AS n, count(t.v) AS filled
           FROM current_psi, LATERAL (VALUES ('psi', psi), ('pm10', pm10), ('pm25', pm25), ('o3', o3), ('co', co), ('so2', so2), ('no2', no2)) AS t(measure, v)
           WHERE region <> 'national' GROUP BY ALL),
silent AS (SELECT *, reading_date - CAST(row_number() OVER (PARTITION BY region, measure ORDER BY reading_date) AS INTEGER) AS run
           FROM long WHERE filled = 0)
SELECT region, measure, min(reading_date) AS first_date, max(reading_date) AS last_date, count(*) AS days, CAST(sum(n) AS BIGINT) AS readings
FROM silent GROUP BY region, measure, run
"""


def _first_report(table: str, measures: str, name: str) -> str:
    order = f"load_ts, source_file, updated_at, {measures}, latitude, longitude, source_md5, reading_date".replace(",", " NULLS FIRST,")
    return f"{name} AS (SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY ts, region ORDER BY {order} NULLS FIRST) = 1)"


_BEFORE_WITH = "WITH " + ", ".join(
    [
        _first_report("psi_readings", "psi, pm10, pm25, o3, co, so2, no2", "current_psi"),
        _first_report("pm25_readings", "pm25_hourly", "current_pm25"),
        CLEAN_CTE, UNIFIED_CTE, HOURLY_CTE, DAILY_CTE,
    ]
)
LATE_CORRECTION_IMPACT_SQL = f"""
WITH hb AS ({_BEFORE_WITH} SELECT * FROM hourly), db AS ({_BEFORE_WITH} SELECT * FROM daily),
ha AS ({DAILY_WITH} SELECT * FROM hourly), da AS ({DAILY_WITH} SELECT * FROM daily),
h AS (SELECT measurement_date AS d, abs(coalesce(ha.aqi, 0) - coalesce(hb.aqi, 0)) AS c
      FROM ha FULL JOIN hb USING (measurement_date, measurement_time, region)),
x AS (SELECT measurement_date AS d, abs(coalesce(da.aqi, 0) - coalesce(db.aqi, 0)) AS c
      FROM da FULL JOIN db USING (measurement_date, region)),
hs AS (SELECT d, count(*) FILTER (c > 1e-6) AS n, coalesce(avg(c) FILTER (c > 1e-6), 0) AS m, coalesce(max(c) FILTER (c > 1e-6), 0) AS g FROM h GROUP BY d),
xs AS (SELECT d, count(*) FILTER (c > 1e-6) AS n, coalesce(avg(c) FILTER (c > 1e-6), 0) AS m, coalesce(max(c) FILTER (c > 1e-6), 0) AS g FROM x GROUP BY d)
SELECT hs.d AS measurement_date, hs.n AS hourly_changed, hs.m AS hourly_mean_change, hs.g AS hourly_max_change,
       xs.n AS daily_changed, xs.m AS daily_mean_change, xs.g AS daily_max_change
FROM hs JOIN xs USING (d)
"""
