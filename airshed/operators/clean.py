"""Cleaned feeds and the unified (joined) readings.

* PSI: current rows, the ``national`` summary dropped, null measures as 0.
* PM2.5: current rows, a null level as 0.
* Unified: the inner join of both on ``(reading_date, ts, region)``;
  coordinates and sub-indices from PSI, ``pm25_hourly`` from PM2.5.

``unified_readings`` computes the merge of both feeds and their join in a
single shuffle: both raw tables are tagged, unioned and grouped once by
``(ts, region)``, each side keeping its greatest row.  A pair matches when
both sides exist with the same ``reading_date``, which is exactly the inner
join of the two merged tables (each has at most one row per key).  Compared
with merging each feed and then joining, this moves each raw row across the
network once instead of twice, and the map-side partial aggregate absorbs
replayed batches and hot keys before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.operators.merge import KEY, insert_only_order, merge_readings, ranking_struct, upsert_order
from airshed.schemas import PM25_MEASURES, PSI_MEASURES, UNIFIED, names
from airshed.storage import in_ranges

NATIONAL = "national"
JOIN_KEYS = ["reading_date", "ts", "region"]


def _zero(c: str):
    return F.coalesce(F.col(c), F.lit(0.0)).alias(c)


def clean_psi(current_psi: DataFrame) -> DataFrame:
    """Current PSI rows without ``national``, null measures replaced by 0; no lineage."""
    return current_psi.where(F.col("region") != F.lit(NATIONAL)).select(
        "reading_date", "ts", "region", "latitude", "longitude", *[_zero(m) for m in PSI_MEASURES]
    )


def clean_pm25(current_pm25: DataFrame) -> DataFrame:
    """Current PM2.5 rows with a null level replaced by 0; coordinates as stored; no lineage."""
    return current_pm25.select(
        "reading_date", "ts", "region", "latitude", "longitude", _zero("pm25_hourly")
    )


def join_feeds(clean_psi_df: DataFrame, clean_pm25_df: DataFrame, how: str = "inner") -> DataFrame:
    """Join cleaned feeds on date, time and region without duplicate columns."""
    pm25 = clean_pm25_df.select(*JOIN_KEYS, "pm25_hourly")
    return clean_psi_df.join(pm25, JOIN_KEYS, how).select(*names(UNIFIED))


def _tagged(raw: DataFrame, measures, side: str, other: str, mode: str) -> DataFrame:
    order = upsert_order(measures) if mode == "upsert" else insert_only_order(measures)
    return raw.select(
        *KEY,
        ranking_struct(raw, order, side),
        F.lit(None).alias(other),
    )


def current_pairs(
    psi_raw: DataFrame, pm25_raw: DataFrame, drop_national_psi: bool = True, mode: str = "upsert", by_time: bool = False
) -> DataFrame:
    """Per ``(ts, region)``: the current PSI row and the current PM2.5 row, each as a struct or null.

    One shuffle for both merges; ``mode`` is that of ``merge_readings``.  With ``drop_national_psi`` the PSI
    ``national`` rows are filtered at the scan.  ``by_time`` deals rows out by ranges of ``(ts, region)``, not by hash.
    """
    if drop_national_psi:
        psi_raw = psi_raw.where(F.col("region") != F.lit(NATIONAL))
    psi = _tagged(psi_raw, PSI_MEASURES, "psi_row", "pm25_row", mode)
    pm25 = _tagged(pm25_raw, PM25_MEASURES, "pm25_row", "psi_row", mode)
    psi = psi.withColumn("pm25_row", F.col("pm25_row").cast(pm25.schema["pm25_row"].dataType))
    pm25 = pm25.withColumn("psi_row", F.col("psi_row").cast(psi.schema["psi_row"].dataType))
    kept = F.max if mode == "upsert" else F.min
    both = psi.unionByName(pm25)
    both = in_ranges(both, *KEY) if by_time else both
    return both.groupBy(*KEY).agg(kept("psi_row").alias("psi_row"), kept("pm25_row").alias("pm25_row"))


def unified_readings(psi_raw: DataFrame, pm25_raw: DataFrame, mode: str = "upsert", by_time: bool = False) -> DataFrame:
    """Unified readings straight from the two raw tables (merge, clean and join in one shuffle).

    With ``by_time`` that shuffle deals out ranges of time, so the result can be stored by date without another one.
    """
    pairs = current_pairs(psi_raw, pm25_raw, mode=mode, by_time=by_time).where(
        F.col("psi_row").isNotNull()
        & F.col("pm25_row").isNotNull()
        & (F.col("psi_row.reading_date") == F.col("pm25_row.reading_date"))
    )
    return pairs.select(
        F.col("psi_row.reading_date").alias("reading_date"),
        "ts",
        "region",
        F.col("psi_row.latitude").alias("latitude"),
        F.col("psi_row.longitude").alias("longitude"),
        F.coalesce(F.col("pm25_row.pm25_hourly"), F.lit(0.0)).alias("pm25_hourly"),
        *[F.coalesce(F.col(f"psi_row.{m}"), F.lit(0.0)).alias(m) for m in PSI_MEASURES],
    )


def unified_by_join(psi_raw: DataFrame, pm25_raw: DataFrame) -> DataFrame:
    """The same rows as ``unified_readings``, built step by step (merge, clean, join)."""
    return join_feeds(
        clean_psi(merge_readings(psi_raw, PSI_MEASURES)),
        clean_pm25(merge_readings(pm25_raw, PM25_MEASURES)),
    )


def unmatched_feed_rows(psi_raw: DataFrame, pm25_raw: DataFrame) -> DataFrame:
    """Current readings present in one feed only, which the inner join drops.

    ``side`` is ``psi_only`` or ``pm25_only``.  Matching is on
    ``(reading_date, ts, region)`` with exact region text; values play no
    part.  PSI ``national`` rows are ignored.  When both feeds hold a key but
    with different dates, each side is reported.
    """
    pairs = current_pairs(psi_raw, pm25_raw)
    psi_d = F.col("psi_row.reading_date")
    pm_d = F.col("pm25_row.reading_date")
    matched = psi_d.isNotNull() & pm_d.isNotNull() & (psi_d == pm_d)
    has_psi = F.col("psi_row").isNotNull()
    has_pm = F.col("pm25_row").isNotNull()
    sides = F.array(
        F.when(has_psi & ~matched, F.struct(F.lit("psi_only").alias("side"), psi_d.alias("reading_date"))),
        F.when(has_pm & ~matched, F.struct(F.lit("pm25_only").alias("side"), pm_d.alias("reading_date"))),
    )
    return (
        pairs.where(~(has_psi & has_pm) | ~matched)
        .select("ts", "region", F.explode(sides).alias("s"))
        .where(F.col("s").isNotNull())
        .select("s.side", "s.reading_date", "ts", "region")
    )
