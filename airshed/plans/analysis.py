"""Audit and report jobs over the source tables, each with reference SQL (DuckDB) that states its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airshed.operators import analysis as A
from airshed.operators.merge import merge_readings
from airshed.plans.common import AQI_AVG_SQL, CURRENT_PM25_CTE, CURRENT_PSI_CTE, DAILY_WITH, PROMINENT_AVG_SQL, daily, raw_pm25, raw_psi, score_sql
from airshed.sources.tables import read_table


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """What became of every raw row of both feeds, per reading date."""
    return A.load_reconciliation(raw_psi(spark, data_dir), raw_pm25(spark, data_dir))


def area_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Air quality per area and for the whole network by month, quarter and year."""
    return A.area_report(daily(spark, data_dir), read_table(spark, data_dir, "sites"))


def gap_filled_hourly(spark: SparkSession, data_dir: str, max_gap: int = 6) -> DataFrame:
    """Hourly sub-indices and AQI per site with short gaps filled in."""
    return A.gap_filled_hourly(merge_readings(raw_psi(spark, data_dir)), max_gap)


LOAD_RECONCILIATION_SQL = f"""
WITH {CURRENT_PSI_CTE}, {CURRENT_PM25_CTE},
raw AS (SELECT 'psi' AS feed, reading_date, count(*) AS n FROM psi_readings GROUP BY ALL
        UNION ALL SELECT 'pm2.5', reading_date, count(*) FROM pm25_readings GROUP BY ALL),
distinct_rows AS (SELECT 'psi' AS feed, reading_date, count(*) AS n FROM (SELECT DISTINCT * FROM psi_readings) GROUP BY ALL
        UNION ALL SELECT 'pm2.5', reading_date, count(*) FROM (SELECT DISTINCT * FROM pm25_readings) GROUP BY ALL),
pairs AS (SELECT p.reading_date AS pd, m.reading_date AS md, p.region = 'national' AS national,
                 coalesce(p.reading_date = m.reading_date AND p.region <> 'national', false) AS matched
          FROM current_psi p FULL JOIN current_pm25 m ON p.ts = m.ts AND p.region = m.region),
kept AS (SELECT 'psi' AS feed, pd AS reading_date, CASE WHEN national THEN 'national' WHEN matched THEN 'unified' ELSE 'unmatched' END AS fate FROM pairs WHERE pd IS NOT NULL
         UNION ALL SELECT 'pm2.5', md, CASE WHEN matched THEN 'unified' ELSE 'unmatched' END FROM pairs WHERE md IS NOT NULL),
fates AS (SELECT feed, reading_date, count(*) AS n, count(*) FILTER (fate = 'national') AS national,
                 count(*) FILTER (fate = 'unmatched') AS unmatched, count(*) FILTER (fate = 'unified') AS unified FROM kept GROUP BY ALL)
SELECT feed, reading_date, raw.n AS raw_rows, raw.n - d.n AS repeated, d.n - coalesce(f.n, 0) AS superseded,
       coalesce(national, 0) AS national, coalesce(unmatched, 0) AS unmatched, coalesce(unified, 0) AS unified
FROM raw JOIN distinct_rows d USING (feed, reading_date) LEFT JOIN fates f USING (feed, reading_date)
"""

AREA_REPORT_SQL = f"""
{DAILY_WITH},
scoped AS (SELECT NULL AS area, * FROM daily UNION ALL SELECT s.area, d.* FROM daily d JOIN sites s USING (region) WHERE s.area IS NOT NULL),
dated AS (SELECT *, p.period, CAST(date_trunc(p.period, measurement_date) AS DATE) AS period_start FROM scoped, (VALUES ('month'), ('quarter'), ('year')) p(period)),
means AS (SELECT area, period, period_start, count(DISTINCT region) AS regions, count(*) AS region_days,
                 avg(pm10_avg) AS pm10_avg, avg(pm25_avg) AS pm25_avg, avg(o3_avg) AS o3_avg, avg(co_avg) AS co_avg, avg(so2_avg) AS so2_avg
          FROM dated GROUP BY ALL),
worst AS (SELECT area, period, period_start, measurement_date, region, aqi AS worst_aqi FROM dated
          QUALIFY row_number() OVER (PARTITION BY area, period, period_start ORDER BY aqi DESC, measurement_date, region) = 1)
SELECT m.*, {PROMINENT_AVG_SQL} AS prominent_pollutant, {AQI_AVG_SQL} AS aqi, w.measurement_date AS worst_date, w.region AS worst_region, w.worst_aqi
FROM means m JOIN worst w ON m.area IS NOT DISTINCT FROM w.area AND m.period = w.period AND m.period_start = w.period_start
"""

_, _PROMINENT, _AQI = score_sql(tuple(f"round(coalesce({c}, 0), 9)" for c in ("pm10", "pm25", "o3", "co", "so2")))
GAP_FILLED_HOURLY_SQL = f"""
WITH {CURRENT_PSI_CTE},
measured AS (SELECT region, date_trunc('hour', ts) AS h, t.measure, avg(t.v) AS v
             FROM current_psi, LATERAL (VALUES ('pm10', pm10), ('pm25', pm25), ('o3', o3), ('co', co), ('so2', so2)) AS t(measure, v)
             WHERE region <> 'national' AND t.v IS NOT NULL GROUP BY ALL),
steps AS (SELECT *, lead(h) OVER w AS next_h, lead(v) OVER w AS next_v FROM measured WINDOW w AS (PARTITION BY region, measure ORDER BY h)),
every AS (SELECT region, measure, h, v, 0 AS is_filled FROM measured
          UNION ALL SELECT region, measure, h + to_hours(k), v + (next_v - v) * k / date_diff('hour', h, next_h), 1
          FROM steps, range(1, 7) r(k) WHERE date_diff('hour', h, next_h) - 1 <= 6 AND k < date_diff('hour', h, next_h)),
hours AS (SELECT region, CAST(h AS TIMESTAMP) AS measurement_time, max(v) FILTER (measure = 'pm10') AS pm10, max(v) FILTER (measure = 'pm25') AS pm25,
                 max(v) FILTER (measure = 'o3') AS o3, max(v) FILTER (measure = 'co') AS co, max(v) FILTER (measure = 'so2') AS so2,
                 CAST(sum(is_filled) AS INTEGER) AS filled FROM every GROUP BY ALL)
SELECT *, {_PROMINENT} AS prominent_pollutant, {_AQI} AS aqi FROM hours
"""
