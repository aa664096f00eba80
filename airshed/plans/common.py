"""Shared steps of the jobs: raw tables to unified readings and layers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.operators.clean import NATIONAL, unified_readings
from airshed.operators.merge import rows_for_dates
from airshed.operators.model import wide_table
from airshed.operators.rollups import daily_by_region, hourly_by_region
from airshed.sources.tables import read_table


def raw_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "psi_readings")


def raw_pm25(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pm25_readings")


def unified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unified readings from both raw tables (one shuffle for merge and join)."""
    return unified_readings(raw_psi(spark, data_dir), raw_pm25(spark, data_dir))


def _unified_on(psi: DataFrame, pm25: DataFrame, date: dt.date | str) -> DataFrame:
    day = dt.date.fromisoformat(str(date))
    return unified_readings(rows_for_dates(psi, [day]), rows_for_dates(pm25, [day])).where(F.col("reading_date") == day)


def unified_day(
    spark: SparkSession, data_dir: str, date: dt.date | str | None = None, region: str | None = None
) -> tuple[DataFrame, dt.date | str | None]:
    """Unified readings of one date, and that date; only readings with a row on that date are merged.

    Without a date it is the latest that has unified readings: dates that both
    tables hold are tried from the newest on, and the first nearly always has some.
    """
    psi, pm25 = raw_psi(spark, data_dir).where(F.col("region") != NATIONAL), raw_pm25(spark, data_dir)
    if date is None:
        shared = psi.select("reading_date").distinct().intersect(pm25.select("reading_date").distinct())
        newest = (r.reading_date for r in shared.orderBy(F.desc("reading_date")).collect())
        date = next((d for d in newest if not _unified_on(psi, pm25, d).isEmpty()), None)
    if date is None:
        return unified_readings(psi, pm25), None
    if region is not None:
        psi, pm25 = (t.where(F.col("region") == region) for t in (psi, pm25))
    return _unified_on(psi, pm25, date), date


def first_region(spark: SparkSession, data_dir: str) -> str | None:
    """First region in ascending order that has a unified reading on any date."""
    psi, pm25 = raw_psi(spark, data_dir).where(F.col("region") != NATIONAL), raw_pm25(spark, data_dir)
    region = psi.agg(F.min("region")).first()[0]
    while region is not None:
        if not unified_readings(*(t.where(F.col("region") == region) for t in (psi, pm25))).isEmpty():
            return region
        region = psi.where(F.col("region") > region).agg(F.min("region")).first()[0]
    return None


def wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return wide_table(unified(spark, data_dir))


def hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_by_region(unified(spark, data_dir))


def daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_by_region(hourly(spark, data_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating the same results over the source
# tables registered as views under their own names.  Tests run it and compare
# with the DataFrame jobs.  Fragments below are shared common table
# expressions; each query's own SQL sits beside its job.
# ---------------------------------------------------------------------------


def _desc(cols) -> str:
    return ", ".join(f"{c} DESC NULLS LAST" for c in cols)


def _current(table: str, measures: tuple[str, ...], name: str) -> str:
    order = ["updated_at", "load_ts", "source_file", *measures, "latitude", "longitude", "source_md5", "reading_date"]
    return (
        f"{name} AS (SELECT * FROM {table} "
        f"QUALIFY row_number() OVER (PARTITION BY ts, region ORDER BY {_desc(order)}) = 1)"
    )


def score_sql(cols: tuple[str, ...]) -> tuple[str, str, str]:
    """SQL for (active count, prominent pollutant, AQI) over five sub-index columns."""
    active = " + ".join(f"(CASE WHEN {c} > 0 THEN 1 ELSE 0 END)" for c in cols)
    top = f"greatest({', '.join(cols)})"
    labels = ("PM10", "PM2.5", "O3", "CO", "SO2")
    chain = " ".join(f"WHEN {c} = {top} THEN '{lab}'" for c, lab in zip(cols, labels))
    prominent = f"(CASE WHEN {top} > 0 THEN (CASE {chain} END) END)"
    aqi = f"(CASE WHEN ({active}) >= 3 THEN CAST({top} AS DOUBLE) ELSE 0.0 END)"
    return f"CAST(({active}) AS INTEGER)", prominent, aqi


_SUBS = ("pm10", "pm25", "o3", "co", "so2")
_AVGS = tuple(f"{c}_avg" for c in _SUBS)
_, PROMINENT_SQL, AQI_SQL = score_sql(_SUBS)
_, PROMINENT_AVG_SQL, AQI_AVG_SQL = score_sql(_AVGS)

CURRENT_PSI_CTE = _current("psi_readings", ("psi", "pm10", "pm25", "o3", "co", "so2", "no2"), "current_psi")
CURRENT_PM25_CTE = _current("pm25_readings", ("pm25_hourly",), "current_pm25")
CLEAN_CTE = (
    "clean_psi AS (SELECT reading_date, ts, region, latitude, longitude, "
    + ", ".join(f"coalesce({m}, 0.0) AS {m}" for m in ("psi", "pm10", "pm25", "o3", "co", "so2", "no2"))
    + " FROM current_psi WHERE region <> 'national'), "
    "clean_pm25 AS (SELECT reading_date, ts, region, latitude, longitude, "
    "coalesce(pm25_hourly, 0.0) AS pm25_hourly FROM current_pm25)"
)
UNIFIED_CTE = (
    "unified AS (SELECT p.reading_date, p.ts, p.region, p.latitude, p.longitude, m.pm25_hourly, "
    "p.psi, p.pm10, p.pm25, p.o3, p.co, p.so2, p.no2 FROM clean_psi p JOIN clean_pm25 m "
    "ON p.reading_date = m.reading_date AND p.ts = m.ts AND p.region = m.region)"
)
WIDE_CTE = (
    "wide AS (SELECT reading_date, ts, region, latitude, longitude, CAST(year(ts) AS INTEGER) AS year, "
    "CAST(month(ts) AS INTEGER) AS month, CAST(quarter(ts) AS INTEGER) AS quarter, "
    "CAST(day(ts) AS INTEGER) AS day, CAST(hour(ts) AS INTEGER) AS hour, pm25_hourly, psi, "
    f"pm10, pm25, o3, co, so2, no2, {PROMINENT_SQL} AS prominent_pollutant, {AQI_SQL} AS aqi FROM unified)"
)
HOURLY_CTE = (
    "hourly_avg AS (SELECT reading_date AS measurement_date, "
    "CAST(reading_date AS TIMESTAMP) + to_hours(CAST(hour(ts) AS BIGINT)) AS measurement_time, region, "
    + ", ".join(f"avg({c}) AS {c}_avg" for c in _SUBS)
    + " FROM unified GROUP BY reading_date, hour(ts), region), "
    f"hourly AS (SELECT measurement_date, measurement_time, region, {', '.join(_AVGS)}, "
    f"{PROMINENT_AVG_SQL} AS prominent_pollutant, {AQI_AVG_SQL} AS aqi FROM hourly_avg)"
)
DAILY_CTE = (
    "daily_avg AS (SELECT measurement_date, region, "
    + ", ".join(f"avg({c}) AS {c}" for c in _AVGS)
    + " FROM hourly GROUP BY measurement_date, region), "
    f"daily AS (SELECT measurement_date, region, {', '.join(_AVGS)}, "
    f"{PROMINENT_AVG_SQL} AS prominent_pollutant, {AQI_AVG_SQL} AS aqi FROM daily_avg)"
)


def gate_sql(prefix: str = "") -> str:
    """SQL for the three-pollutant gate over the five averages, columns optionally qualified."""
    return score_sql(tuple(f"{prefix}{c}" for c in _AVGS))[0] + " >= 3"


GATE_AVG_SQL = gate_sql()

UNIFIED_WITH = f"WITH {CURRENT_PSI_CTE}, {CURRENT_PM25_CTE}, {CLEAN_CTE}, {UNIFIED_CTE}"
WIDE_WITH = f"{UNIFIED_WITH}, {WIDE_CTE}"
HOURLY_WITH = f"{UNIFIED_WITH}, {HOURLY_CTE}"
DAILY_WITH = f"{HOURLY_WITH}, {DAILY_CTE}"
TIME_TEXT_SQL = (
    "(CASE WHEN microsecond(ts) % 1000000 = 0 THEN strftime(ts, '%Y-%m-%d %H:%M:%S') "
    "ELSE rtrim(strftime(ts, '%Y-%m-%d %H:%M:%S.%f'), '0') END)"
)


def location_key_sql(lat: str = "latitude", lon: str = "longitude") -> str:
    return (
        f"md5(CAST(CAST({lat} AS DECIMAL(38,6)) AS VARCHAR) || ':' || "
        f"CAST(CAST({lon} AS DECIMAL(38,6)) AS VARCHAR))"
    )
