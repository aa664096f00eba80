"""Withdrawal of faulty loads from the raw tables and the stored layers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.plans import layers as LY
from airshed.plans import loads as LD
from airshed.plans.common import DAILY_WITH
from airshed.sources.layer_store import read_layer, replace_dates, stored_or_empty
from airshed.sources.versions import read_version
from airshed.storage import delete_work_dir, new_work_dir

TABLES = {"psi": "psi_readings", "pm2.5": "pm25_readings"}
#: AQI values closer than this count as equal.
TOLERANCE = 1e-6


def load_date() -> Column:
    """Local date (UTC+8) on which a raw row was loaded."""
    return F.date_from_unix_date(F.floor((F.unix_seconds("load_ts") + 8 * 3600) / 86400).cast("int"))


def withdraw_loads(spark: SparkSession, root: str, first: dt.date, last: dt.date) -> DataFrame:
    """Take back every row loaded from ``first`` to ``last`` (local dates, inclusive).

    ``root`` holds both raw tables and ``layers``.  The rows leave the raw tables, unchanged, for
    ``<root>/withdrawn/<table>``; readings that they had replaced in a merge return from the superseded rows.  The
    layers are refreshed for the dates concerned, and readers switch to them at once.

    Returns the daily AQI values that differ: ``measurement_date``, ``region``, ``aqi_before`` and ``aqi_after``
    (null where that side has no row).  A range without loads changes nothing and gives no rows.  To load the
    withdrawn rows again, append them with ``append_raw`` and refresh their dates.
    """
    in_range = load_date().between(F.lit(first), F.lit(last))
    before = read_version(spark, f"{root}/layers")
    work = new_work_dir(spark, "withdrawal")
    raw = {feed: LD.read_raw(spark, f"{root}/{table}", feed) for feed, table in TABLES.items()}
    taken = {}
    for feed in TABLES:
        raw[feed].where(in_range).write.parquet(f"{work}/taken/{TABLES[feed]}")
        taken[feed] = spark.read.schema(LD.RAW_SCHEMAS[feed]).parquet(f"{work}/taken/{TABLES[feed]}")
    dates = LY.affected_dates(raw["psi"], raw["pm2.5"], taken["psi"], taken["pm2.5"])
    for feed, table in TABLES.items():
        touched = [r[0] for r in taken[feed].select("reading_date").distinct().collect()]
        if not touched:
            continue
        on_dates = F.col("reading_date").isin(*touched)
        replaced = stored_or_empty(spark, f"{root}/{table}_superseded", raw[feed]).where(on_dates & ~in_range)
        keys = taken[feed].select("ts", "region").distinct()
        LD.append_raw(taken[feed], f"{root}/withdrawn/{table}", feed)
        remaining = raw[feed].where(on_dates & ~in_range).unionByName(replaced.join(keys, ["ts", "region"], "left_semi"))
        remaining.repartitionByRange("ts", "region").distinct().write.parquet(f"{work}/remaining/{table}")
        staged = spark.read.schema(LD.RAW_SCHEMAS[feed]).parquet(f"{work}/remaining/{table}")
        replace_dates(staged, f"{root}/{table}", LD.RAW_SCHEMAS[feed], "reading_date", touched, arranged=True)
    LY.refresh_layers(*(LD.read_raw(spark, f"{root}/{table}", feed) for feed, table in TABLES.items()), f"{root}/layers", dates)
    delete_work_dir(spark, work)
    return changed_values(*(read_layer(spark, f"{root}/layers", "daily", v).where(F.col("measurement_date").isin(*dates)) for v in (before, None)))


def changed_values(before: DataFrame, after: DataFrame) -> DataFrame:
    """Daily AQI values that two states of the daily layer don't share."""
    keys = ["measurement_date", "region"]
    both = before.select(*keys, F.col("aqi").alias("aqi_before")).join(after.select(*keys, F.col("aqi").alias("aqi_after")), keys, "full")
    return both.where(F.coalesce(F.abs(F.col("aqi_before") - F.col("aqi_after")) > TOLERANCE, F.lit(True)))


_REMAINING_WITH = DAILY_WITH.replace("FROM psi_readings", "FROM remaining_psi").replace("FROM pm25_readings", "FROM remaining_pm25")
_REMAINS = "CAST(load_ts AT TIME ZONE 'UTC' + INTERVAL 8 HOUR AS DATE) NOT BETWEEN DATE '2025-03-01' AND DATE '2025-03-31'"
#: Daily AQI values that change when the loads of March 2025 are withdrawn.
WITHDRAWN_MARCH_SQL = f"""
WITH remaining_psi AS (SELECT * FROM psi_readings WHERE {_REMAINS}), remaining_pm25 AS (SELECT * FROM pm25_readings WHERE {_REMAINS}),
b AS ({DAILY_WITH} SELECT * FROM daily), a AS ({_REMAINING_WITH} SELECT * FROM daily)
SELECT measurement_date, region, b.aqi AS aqi_before, a.aqi AS aqi_after FROM b FULL JOIN a USING (measurement_date, region)
WHERE b.aqi IS NULL OR a.aqi IS NULL OR abs(b.aqi - a.aqi) > 1e-6
"""
