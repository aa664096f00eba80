"""Reporting queries over the hourly, daily and wide layers.

These answer what a dashboard shows for a chosen date and region: the date
and region pickers, the most and least polluted regions, their pollutant
breakdowns, hourly AQI and sub-index series, and map data.  Each also has an
all-dates form that computes every date in one job.

``date=None`` means the latest date present in the layer being queried (the
default report date); it is resolved inside the plan by a semi join with a
one-row aggregate, so no value travels through the driver.  ``region=None``
in the series queries means the first region in ascending order (the default
region choice).  Region matching is exact.

Winners are picked with aggregates or ``row_number`` windows that Spark runs
as partial top-k before the shuffle, never by collecting a group.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.operators.rollups import AVG_COLUMNS, passes_gate
from airshed.schemas import POLLUTANT_LABELS

DateLike = dt.date | str | None


def _on_value(df: DataFrame, column: str, value, pick: Column) -> DataFrame:
    """Rows of ``df`` whose ``column`` equals ``value``, or the value ``pick`` selects when None.

    ``pick`` is an aggregate over ``df`` (e.g. ``max(measurement_date)``); its
    single-row result is broadcast, which is safe because a global aggregate
    always has exactly one row.
    """
    if value is not None:
        lit = F.lit(value)
        if column.endswith("date"):
            lit = lit.cast("date")
        return df.where(F.col(column) == lit)
    chosen = df.agg(pick.alias("_chosen"))
    return df.join(F.broadcast(chosen), F.col(column) == F.col("_chosen"), "left_semi")


def on_date(df: DataFrame, date: DateLike, column: str = "measurement_date") -> DataFrame:
    """Rows of one date; the latest date of ``df`` when ``date`` is None."""
    return _on_value(df, column, date, F.max(column))


def for_region(df: DataFrame, region: str | None) -> DataFrame:
    """Rows of one region (exact match); the first region ascending when None."""
    return _on_value(df, "region", region, F.min("region"))


def available_dates(hourly: DataFrame) -> DataFrame:
    """Distinct measurement dates, newest first."""
    return hourly.select("measurement_date").distinct().orderBy(F.col("measurement_date").desc())


def date_bounds(hourly: DataFrame) -> DataFrame:
    """Exactly one row: earliest and latest measurement date (both null when empty)."""
    return hourly.agg(F.min("measurement_date").alias("min_date"), F.max("measurement_date").alias("max_date"))


def available_regions(hourly: DataFrame) -> DataFrame:
    """Distinct regions in ascending byte order."""
    return hourly.select("region").distinct().orderBy("region")


def slice_readings(wide: DataFrame, date: DateLike, region: str | None = None) -> DataFrame:
    """Wide rows of one date and, when given, one region (exact match)."""
    rows = on_date(wide, date, "reading_date")
    return rows if region is None else rows.where(F.col("region") == F.lit(region))


def peak_by_location_all_dates(wide: DataFrame) -> DataFrame:
    """Greatest reading-level AQI per date, region and coordinates (null coordinates group together)."""
    return wide.groupBy(
        F.col("reading_date").alias("measurement_date"), "region", "latitude", "longitude"
    ).agg(F.max("aqi").alias("max_aqi"))


def peak_by_location(wide: DataFrame, date: DateLike = None) -> DataFrame:
    """Greatest reading-level AQI per region and coordinates on one date, for the map."""
    return peak_by_location_all_dates(on_date(wide, date, "reading_date"))


def _extreme_per_date(daily: DataFrame, largest: bool, value_name: str) -> DataFrame:
    """Per date, the region with the largest (or least) AQI, ties to the first region.

    A single aggregation: the winner is the least ``(signed aqi, region)``
    struct, so the region name breaks ties and partial aggregation keeps one
    candidate per date and map task.
    """
    per_region = daily.groupBy("measurement_date", "region").agg(
        (F.max("aqi") if largest else F.min("aqi")).alias("v")
    )
    signed = -F.col("v") if largest else F.col("v")
    best = per_region.where(F.col("v").isNotNull()).groupBy("measurement_date").agg(
        F.min(F.struct(signed.alias("k"), F.col("region"), F.col("v"))).alias("w")
    )
    return best.select("measurement_date", F.col("w.region").alias("region"), F.col("w.v").alias(value_name))


def most_polluted_by_date(daily: DataFrame) -> DataFrame:
    """For every date, the region with the greatest daily AQI (ties to the first region)."""
    return _extreme_per_date(daily, True, "max_aqi")


def most_polluted(daily: DataFrame, date: DateLike = None) -> DataFrame:
    """The most polluted region on one date: one row, or none when the date has no rows."""
    return most_polluted_by_date(on_date(daily, date))


def least_polluted(daily: DataFrame, date: DateLike = None, valid_only: bool = False) -> DataFrame:
    """The least polluted region on one date.

    Regions failing the daily gate have AQI 0 and so tend to win; with
    ``valid_only`` only regions whose daily averages pass the gate compete.
    """
    rows = on_date(daily, date)
    if valid_only:
        rows = rows.where(passes_gate())
    return _extreme_per_date(rows, False, "min_aqi")


def least_polluted_by_date(daily: DataFrame) -> DataFrame:
    """For every date, the least polluted region overall and among gate-passing regions."""
    overall = _extreme_per_date(daily, False, "min_aqi")
    valid = _extreme_per_date(daily.where(passes_gate()), False, "min_aqi").select(
        "measurement_date", F.col("region").alias("valid_region"), F.col("min_aqi").alias("valid_min_aqi")
    )
    return overall.join(valid, "measurement_date", "left").select(
        "measurement_date", "region", "min_aqi", "valid_region", "valid_min_aqi"
    )


def most_polluted_top_k(daily: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` most polluted regions per date, ranked 1..k by AQI then region.

    ``row_number() <= k`` is planned with a partial window group limit, so
    each map task forwards at most ``k`` rows per date.
    """
    if k < 1:
        raise ValueError("k must be a positive integer")
    w = Window.partitionBy("measurement_date").orderBy(F.col("aqi").desc_nulls_last(), F.col("region").asc())
    return (
        daily.select("measurement_date", "region", "aqi", F.row_number().over(w).alias("rank"))
        .where(F.col("rank") <= k)
        .select("measurement_date", F.col("rank").cast("int").alias("rank"), "region", "aqi")
    )


def _series_rows(hourly: DataFrame, date: DateLike, region: str | None) -> DataFrame:
    """One region's rows of one date; the default region is the first of the whole layer, as a picker lists it."""
    if region is not None:
        return on_date(hourly, date).where(F.col("region") == F.lit(region))
    return on_date(hourly, date).join(hourly.agg(F.min("region").alias("region")), "region", "left_semi")


def hourly_aqi_series(hourly: DataFrame, date: DateLike = None, region: str | None = None) -> DataFrame:
    """Hour and AQI of one region on one date, ordered by hour; hours are not filled."""
    rows = _series_rows(hourly, date, region)
    return rows.select(F.hour("measurement_time").cast("int").alias("hour"), "aqi").orderBy("hour")


def hourly_subindex_series(hourly: DataFrame, date: DateLike = None, region: str | None = None) -> DataFrame:
    """Hour and the five average sub-indices of one region on one date, ordered by time."""
    rows = _series_rows(hourly, date, region)
    return rows.orderBy("measurement_time").select(
        F.hour("measurement_time").cast("int").alias("hour"), *AVG_COLUMNS
    )


def _pollutant_rows(total: Column | None = None) -> Column:
    """Array of (pollutant label, sub_index[, share]) structs over the five averages, for ``inline``."""
    items = []
    for c, label in zip(AVG_COLUMNS, POLLUTANT_LABELS):
        fields = [F.lit(label).alias("pollutant"), F.col(c).alias("sub_index")]
        if total is not None:
            fields.append(F.when(total != 0, F.try_divide(F.col(c), total)).alias("share"))
        items.append(F.struct(*fields))
    return F.array(*items)


def _long(df: DataFrame, ids: list[str]) -> DataFrame:
    """Five rows per input row: ``pollutant`` label and ``sub_index`` (zeros and nulls kept)."""
    return df.select(*ids, F.inline(_pollutant_rows()))


def hourly_subindex_long(hourly: DataFrame, date: DateLike = None, region: str | None = None) -> DataFrame:
    """The hourly sub-index series in long form: one row per hour and pollutant."""
    series = hourly_subindex_series(hourly, date, region)
    return _long(series, ["hour"]).orderBy("hour")


def _breakdown(daily: DataFrame, winner: DataFrame) -> DataFrame:
    rows = daily.join(winner.select("measurement_date", "region"), ["measurement_date", "region"], "left_semi")
    return _long(rows, ["measurement_date", "region"])


def most_polluted_breakdown(daily: DataFrame, date: DateLike = None) -> DataFrame:
    """The five daily averages of the most polluted region on a date, one row per pollutant."""
    day = on_date(daily, date)
    return _breakdown(day, most_polluted_by_date(day))


def least_polluted_breakdown(daily: DataFrame, date: DateLike = None) -> DataFrame:
    """The five daily averages of the least polluted region on a date, one row per pollutant."""
    day = on_date(daily, date)
    return _breakdown(day, _extreme_per_date(day, False, "min_aqi"))


def pollutant_share(daily: DataFrame) -> DataFrame:
    """Each pollutant's share of its daily row's total sub-index (null when the total is 0).

    The total is a row-level sum of five columns, so no window or shuffle is
    needed.
    """
    total = sum((F.col(c) for c in AVG_COLUMNS[1:]), F.col(AVG_COLUMNS[0]))
    return daily.select("measurement_date", "region", F.inline(_pollutant_rows(total)))
