"""Jobs for the raw-table merges, cleaned feeds, unified readings, scoring and star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.functions import active_count, conditional_aqi, location_key, prominent_pollutant, register_functions, time_key
from airshed.functions.calendar import calendar_columns, iso_weekday
from airshed.operators import clean as C
from airshed.operators import merge as M
from airshed.operators import model as MD
from airshed.operators.rollups import region_coverage as _region_coverage
from airshed.plans.common import (
    AQI_SQL,
    PROMINENT_SQL,
    CURRENT_PSI_CTE,
    TIME_TEXT_SQL,
    UNIFIED_WITH,
    WIDE_WITH,
    location_key_sql,
    raw_pm25,
    raw_psi,
    score_sql,
    unified,
)
from airshed.schemas import PM25_MEASURES, PSI_MEASURES


def merge_readings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current PSI rows: one per reading, the latest revision winning."""
    return M.merge_readings(raw_psi(spark, data_dir), PSI_MEASURES, "upsert")


def merge_readings_insert_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSI rows resolved keeping the first-loaded row of each reading."""
    return M.merge_readings(raw_psi(spark, data_dir), PSI_MEASURES, "insert_only")


def correction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSI readings that arrived in several versions, and whether the last one was stale."""
    return M.correction_log(raw_psi(spark, data_dir), PSI_MEASURES)


def exact_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSI rows loaded more than once verbatim."""
    return M.exact_duplicate_rows(raw_psi(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str, lag_hours: float = 24.0) -> DataFrame:
    """Per reading date, PSI rows loaded more than ``lag_hours`` after the local day ended."""
    return M.late_arrivals(raw_psi(spark, data_dir), lag_hours)


def ordered_batch_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each PSI load batch changed when batches are applied in load order."""
    return M.ordered_batch_replay(raw_psi(spark, data_dir), PSI_MEASURES)


def clean_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned current PSI rows."""
    return C.clean_psi(M.merge_readings(raw_psi(spark, data_dir), PSI_MEASURES))


def clean_pm25(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned current PM2.5 rows."""
    return C.clean_pm25(M.merge_readings(raw_pm25(spark, data_dir), PM25_MEASURES))


def join_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unified readings: cleaned PSI joined with cleaned PM2.5."""
    return unified(spark, data_dir)


def unmatched_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current readings present in only one feed."""
    return C.unmatched_feed_rows(raw_psi(spark, data_dir), raw_pm25(spark, data_dir))


def wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat reading-level table with calendar parts, prominent pollutant and AQI."""
    return MD.wide_table(unified(spark, data_dir))


def date_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return MD.date_dim(unified(spark, data_dir))


def location_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return MD.location_dim(unified(spark, data_dir))


def fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return MD.fact_table(unified(spark, data_dir))


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows with time and region restored through both dimensions."""
    u = unified(spark, data_dir)
    return MD.star_join(MD.fact_table(u), MD.date_dim(u), MD.location_dim(u))


def coordinate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return MD.coordinate_conflicts(unified(spark, data_dir))


def region_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return _region_coverage(unified(spark, data_dir))


def has_min_pollutants(spark: SparkSession, data_dir: str, minimum: int = 3) -> DataFrame:
    """Per unified reading: number of active sub-indices and whether the gate holds."""
    u = unified(spark, data_dir)
    return u.select("ts", "region", active_count().alias("active"), (active_count() >= minimum).alias("passes"))


def prominent_pollutant_per_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per unified reading: label of the greatest sub-index."""
    return unified(spark, data_dir).select("ts", "region", prominent_pollutant().alias("prominent_pollutant"))


def conditional_aqi_per_reading(spark: SparkSession, data_dir: str, insufficient: float | None = 0.0) -> DataFrame:
    """Per unified reading: the AQI, or ``insufficient`` when fewer than three sub-indices are active."""
    return unified(spark, data_dir).select("ts", "region", conditional_aqi(insufficient=insufficient).alias("aqi"))


def time_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surrogate time key of every distinct raw PSI reading time."""
    return raw_psi(spark, data_dir).select("ts").distinct().select("ts", time_key("ts").alias("date_key"))


def location_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surrogate location key of every distinct non-null raw PSI coordinate pair."""
    pairs = (
        raw_psi(spark, data_dir)
        .where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
        .select("latitude", "longitude")
        .distinct()
    )
    return pairs.select("latitude", "longitude", location_key("latitude", "longitude").alias("location_key"))


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar parts of every distinct raw PSI reading time (local wall clock)."""
    times = raw_psi(spark, data_dir).select("ts").distinct()
    parts = calendar_columns("ts")
    return times.select(
        "ts",
        F.to_date("ts").alias("reading_date"),
        *[c.alias(n) for n, c in parts.items()],
        iso_weekday("ts").alias("day_of_week"),
    )


def register_sql_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the gate and prominent-pollutant SQL functions and call them from SQL over unified rows."""
    register_functions(spark)
    view = "airshed_unified_readings"
    unified(spark, data_dir).createOrReplaceTempView(view)
    return spark.sql(
        f"SELECT ts, region, three_sub_index_met(pm10, pm25, o3, co, so2) AS passes, "
        f"get_prominent_pollutant(pm10, pm25, o3, co, so2) AS prominent_pollutant FROM {view}"
    )


# Reference SQL (DuckDB) for the jobs above; shared fragments live in airshed.plans.common.

_PSI_COLS = (
    "reading_date, ts, region, latitude, longitude, updated_at, psi, pm10, pm25, o3, co, so2, no2, "
    "source_file, source_md5, load_ts"
)
_ASC_INSERT = ", ".join(
    f"{c} ASC NULLS FIRST"
    for c in ("load_ts", "source_file", "updated_at", "psi", "pm10", "pm25", "o3", "co", "so2", "no2",
              "latitude", "longitude", "source_md5", "reading_date")
)
_UPSERT_DESC = ", ".join(
    f"{c} DESC NULLS LAST"
    for c in ("updated_at", "load_ts", "source_file", "psi", "pm10", "pm25", "o3", "co", "so2", "no2",
              "latitude", "longitude", "source_md5", "reading_date")
)
_LAST_DESC = ", ".join(
    f"{c} DESC NULLS LAST"
    for c in ("load_ts", "source_file", "updated_at", "psi", "pm10", "pm25", "o3", "co", "so2", "no2",
              "latitude", "longitude", "source_md5", "reading_date")
)

MERGE_READINGS_UPSERT_SQL = f"WITH {CURRENT_PSI_CTE} SELECT {_PSI_COLS} FROM current_psi"
MERGE_READINGS_INSERT_ONLY_SQL = (
    f"SELECT {_PSI_COLS} FROM psi_readings "
    f"QUALIFY row_number() OVER (PARTITION BY ts, region ORDER BY {_ASC_INSERT}) = 1"
)
CORRECTION_LOG_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM psi_readings),
k AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY ts, region ORDER BY {_UPSERT_DESC}) = 1),
l AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY ts, region ORDER BY {_LAST_DESC}) = 1),
g AS (SELECT ts, region, count(*) AS versions, min(load_ts) AS first_load_ts, max(load_ts) AS last_load_ts
      FROM d GROUP BY ts, region HAVING count(*) >= 2)
SELECT g.ts, g.region, CAST(g.versions AS BIGINT) AS versions, g.first_load_ts, g.last_load_ts,
       k.updated_at AS kept_updated_at, k.source_file AS kept_source_file,
       NOT (k.reading_date IS NOT DISTINCT FROM l.reading_date AND k.latitude IS NOT DISTINCT FROM l.latitude
            AND k.longitude IS NOT DISTINCT FROM l.longitude AND k.updated_at IS NOT DISTINCT FROM l.updated_at
            AND k.psi IS NOT DISTINCT FROM l.psi AND k.pm10 IS NOT DISTINCT FROM l.pm10
            AND k.pm25 IS NOT DISTINCT FROM l.pm25 AND k.o3 IS NOT DISTINCT FROM l.o3
            AND k.co IS NOT DISTINCT FROM l.co AND k.so2 IS NOT DISTINCT FROM l.so2
            AND k.no2 IS NOT DISTINCT FROM l.no2 AND k.source_file IS NOT DISTINCT FROM l.source_file
            AND k.source_md5 IS NOT DISTINCT FROM l.source_md5 AND k.load_ts IS NOT DISTINCT FROM l.load_ts)
         AS stale_last
FROM g JOIN k ON g.ts = k.ts AND g.region = k.region JOIN l ON g.ts = l.ts AND g.region = l.region
"""
EXACT_DUPLICATE_ROWS_SQL = (
    f"SELECT {_PSI_COLS}, count(*) AS copies FROM psi_readings GROUP BY ALL HAVING count(*) >= 2"
)
LATE_ARRIVALS_SQL = """
SELECT reading_date, count(*) AS rows,
       count(*) FILTER (WHERE epoch_us(load_ts) - ((CAST(epoch(CAST(reading_date AS TIMESTAMP)) AS BIGINT) + 86400) * 1000000 - 8 * 3600000000) > 86400000000) AS late_rows,
       max((epoch_us(load_ts) - ((CAST(epoch(CAST(reading_date AS TIMESTAMP)) AS BIGINT) + 86400) * 1000000 - 8 * 3600000000)) / 3600000000.0) AS max_delay_hours
FROM psi_readings GROUP BY reading_date
"""
ORDERED_BATCH_REPLAY_SQL = f"""
WITH ranked AS (
  SELECT ts, region, load_ts, source_file,
         row_number() OVER (PARTITION BY ts, region ORDER BY {_UPSERT_DESC}) AS rk
  FROM psi_readings),
per_batch AS (SELECT ts, region, load_ts, source_file, min(rk) AS best FROM ranked GROUP BY ALL),
flagged AS (
  SELECT *, min(best) OVER (PARTITION BY ts, region ORDER BY load_ts, source_file
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM per_batch),
effects AS (
  SELECT load_ts, source_file, count(*) FILTER (WHERE prev IS NULL OR best < prev) AS keys_changed,
         count(*) FILTER (WHERE prev IS NULL) AS new_keys
  FROM flagged GROUP BY ALL),
batches AS (SELECT source_file, load_ts, count(*) AS rows FROM psi_readings GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY b.load_ts, b.source_file) AS BIGINT) AS step, b.source_file, b.load_ts,
       CAST(b.rows AS BIGINT) AS rows, CAST(coalesce(e.keys_changed, 0) AS BIGINT) AS keys_changed,
       CAST(sum(coalesce(e.new_keys, 0)) OVER (ORDER BY b.load_ts, b.source_file ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS keys_total
FROM batches b LEFT JOIN effects e ON b.load_ts = e.load_ts AND b.source_file = e.source_file
"""
CLEAN_PSI_SQL = UNIFIED_WITH + " SELECT * FROM clean_psi"
CLEAN_PM25_SQL = UNIFIED_WITH + " SELECT * FROM clean_pm25"
JOIN_FEEDS_SQL = UNIFIED_WITH + " SELECT * FROM unified"
UNMATCHED_FEED_ROWS_SQL = UNIFIED_WITH.replace("WITH ", "WITH ", 1) + """,
p AS (SELECT reading_date, ts, region FROM current_psi WHERE region <> 'national'),
m AS (SELECT reading_date, ts, region FROM current_pm25)
SELECT 'psi_only' AS side, reading_date, ts, region FROM (SELECT * FROM p EXCEPT SELECT * FROM m)
UNION ALL
SELECT 'pm25_only' AS side, reading_date, ts, region FROM (SELECT * FROM m EXCEPT SELECT * FROM p)
"""
WIDE_TABLE_SQL = WIDE_WITH + " SELECT * FROM wide"
DATE_DIM_SQL = UNIFIED_WITH + f"""
SELECT md5({TIME_TEXT_SQL}) AS date_key, ts AS measurement_time, CAST(year(ts) AS INTEGER) AS year,
       CAST(month(ts) AS INTEGER) AS month, CAST(quarter(ts) AS INTEGER) AS quarter,
       CAST(day(ts) AS INTEGER) AS day, CAST(hour(ts) AS INTEGER) AS hour,
       CAST(isodow(ts) AS INTEGER) AS day_of_week
FROM (SELECT DISTINCT ts FROM unified)
"""
LOCATION_DIM_SQL = UNIFIED_WITH + f"""
SELECT {location_key_sql()} AS location_key, latitude, longitude, region
FROM (SELECT DISTINCT latitude, longitude, region FROM unified WHERE latitude IS NOT NULL AND longitude IS NOT NULL)
"""
FACT_TABLE_SQL = UNIFIED_WITH + f"""
SELECT md5({TIME_TEXT_SQL}) AS date_key,
       CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL THEN {location_key_sql()} END AS location_key,
       reading_date, pm10, pm25, o3, co, so2, {PROMINENT_SQL} AS prominent_pollutant, {AQI_SQL} AS aqi
FROM unified
"""
STAR_JOIN_SQL = UNIFIED_WITH + f""",
f AS ({FACT_TABLE_SQL.removeprefix(UNIFIED_WITH)}),
dd AS ({DATE_DIM_SQL.removeprefix(UNIFIED_WITH)}),
ld AS ({LOCATION_DIM_SQL.removeprefix(UNIFIED_WITH)})
SELECT dd.measurement_time, f.reading_date, ld.region, ld.latitude, ld.longitude, f.pm10, f.pm25, f.o3,
       f.co, f.so2, f.prominent_pollutant, f.aqi
FROM f JOIN dd ON f.date_key = dd.date_key JOIN ld ON f.location_key = ld.location_key
"""
COORDINATE_CONFLICTS_SQL = UNIFIED_WITH + f""",
k AS (SELECT {location_key_sql()} AS location_key, latitude, longitude, region
      FROM unified WHERE latitude IS NOT NULL AND longitude IS NOT NULL)
SELECT location_key, min(latitude) AS latitude, min(longitude) AS longitude,
       list_sort(list(DISTINCT region)) AS regions, CAST(count(DISTINCT region) AS INTEGER) AS region_count,
       CAST(count(*) AS BIGINT) AS unified_rows
FROM k GROUP BY location_key HAVING count(DISTINCT region) >= 2
"""
_ACTIVE, _, _ = score_sql(("pm10", "pm25", "o3", "co", "so2"))
HAS_MIN_POLLUTANTS_SQL = UNIFIED_WITH + f" SELECT ts, region, {_ACTIVE} AS active, {_ACTIVE} >= 3 AS passes FROM unified"
PROMINENT_POLLUTANT_SQL = UNIFIED_WITH + f" SELECT ts, region, {PROMINENT_SQL} AS prominent_pollutant FROM unified"
CONDITIONAL_AQI_SQL = UNIFIED_WITH + f" SELECT ts, region, {AQI_SQL} AS aqi FROM unified"
REGISTER_SQL_FUNCTIONS_SQL = (
    UNIFIED_WITH + f" SELECT ts, region, {_ACTIVE} >= 3 AS passes, {PROMINENT_SQL} AS prominent_pollutant FROM unified"
)
TIME_KEY_SQL = f"SELECT ts, md5({TIME_TEXT_SQL}) AS date_key FROM (SELECT DISTINCT ts FROM psi_readings)"
LOCATION_KEY_SQL = f"""
SELECT latitude, longitude, {location_key_sql()} AS location_key
FROM (SELECT DISTINCT latitude, longitude FROM psi_readings WHERE latitude IS NOT NULL AND longitude IS NOT NULL)
"""
CALENDAR_PARTS_SQL = """
SELECT ts, CAST(ts AS DATE) AS reading_date, CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
       CAST(quarter(ts) AS INTEGER) AS quarter, CAST(day(ts) AS INTEGER) AS day, CAST(hour(ts) AS INTEGER) AS hour,
       CAST(isodow(ts) AS INTEGER) AS day_of_week
FROM (SELECT DISTINCT ts FROM psi_readings)
"""
REGION_COVERAGE_SQL = UNIFIED_WITH + f""",
h AS (SELECT reading_date, hour(ts) AS hr, region, count(*) AS n,
             {', '.join(f'avg({c}) AS {c}_avg' for c in ('pm10', 'pm25', 'o3', 'co', 'so2'))}
      FROM unified GROUP BY reading_date, hour(ts), region)
SELECT reading_date AS measurement_date, region, CAST(count(*) AS INTEGER) AS hours_present,
       CAST(24 - count(*) AS INTEGER) AS missing_hours, CAST(sum(n) AS BIGINT) AS readings,
       CAST(count(*) FILTER (WHERE {score_sql(tuple(f'{c}_avg' for c in ('pm10', 'pm25', 'o3', 'co', 'so2')))[0]} >= 3) AS INTEGER) AS passing_hours
FROM h GROUP BY reading_date, region
"""
