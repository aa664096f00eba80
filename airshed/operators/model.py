"""Star schema and the wide reading-level table, built from unified readings.

* ``wide_table``: unified measures plus calendar parts, prominent pollutant
  and conditional AQI, one row per reading.
* ``date_dim``: one row per distinct reading time, keyed by ``time_key``.
* ``location_dim``: distinct ``(latitude, longitude, region)``, keyed by
  ``location_key`` (coordinates only, so regions sharing a coordinate share a key).
* ``fact_table``: both keys, the five sub-indices, prominent pollutant and AQI.
* ``star_join``: the fact table joined back to both dimensions.

Keys are hashes of the row's own columns, so the fact table is built with a
projection rather than lookup joins against the dimensions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.functions import (
    calendar_columns,
    conditional_aqi,
    iso_weekday,
    location_key,
    prominent_pollutant,
    time_key,
)
from airshed.schemas import DATE_DIM, FACT, SUB_INDICES, WIDE, names


def wide_table(unified: DataFrame, insufficient: float | None = 0.0) -> DataFrame:
    """Flat reading-level table: measures, calendar parts, coordinates, pollutant and AQI."""
    parts = calendar_columns("ts")
    return unified.select(
        "reading_date",
        "ts",
        "region",
        "latitude",
        "longitude",
        *[col.alias(name) for name, col in parts.items()],
        "pm25_hourly",
        "psi",
        *SUB_INDICES,
        "no2",
        prominent_pollutant().alias("prominent_pollutant"),
        conditional_aqi(insufficient=insufficient).alias("aqi"),
    ).select(*names(WIDE))


def date_dim(unified: DataFrame) -> DataFrame:
    """Time dimension: one row per distinct reading time with its hash key and calendar parts."""
    times = unified.select("ts").distinct()
    parts = calendar_columns("ts")
    return times.select(
        time_key("ts").alias("date_key"),
        F.col("ts").alias("measurement_time"),
        *[col.alias(name) for name, col in parts.items()],
        iso_weekday("ts").alias("day_of_week"),
    ).select(*names(DATE_DIM))


def location_dim(unified: DataFrame) -> DataFrame:
    """Location dimension: distinct non-null coordinates with their region, keyed by coordinates."""
    return (
        unified.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
        .select("latitude", "longitude", "region")
        .distinct()
        .select(location_key("latitude", "longitude").alias("location_key"), "latitude", "longitude", "region")
    )


def time_use(readings: DataFrame) -> DataFrame:
    """How many readings of each date use each reading time; ``date_dim`` can be built from it."""
    return readings.groupBy("reading_date", "ts").agg(F.count("*").alias("readings"))


def location_use(readings: DataFrame) -> DataFrame:
    """How many readings of each date use each location; ``location_dim`` can be built from it."""
    return readings.groupBy("reading_date", "latitude", "longitude", "region").agg(F.count("*").alias("readings"))


def fact_table(unified: DataFrame, insufficient: float | None = 0.0) -> DataFrame:
    """Fact rows: time and location keys, sub-indices, prominent pollutant and AQI."""
    return unified.select(
        time_key("ts").alias("date_key"),
        location_key("latitude", "longitude").alias("location_key"),
        "reading_date",
        *SUB_INDICES,
        prominent_pollutant().alias("prominent_pollutant"),
        conditional_aqi(insufficient=insufficient).alias("aqi"),
    ).select(*names(FACT))


def star_join(fact: DataFrame, dates: DataFrame, locations: DataFrame) -> DataFrame:
    """Restore time and region to fact rows through both dimensions (inner joins).

    No broadcast hint: both dimensions grow with the data (times with the
    span, locations with the number of sites).  Adaptive execution turns a
    join into a broadcast at run time when the measured dimension is small,
    and splits skewed partitions otherwise.
    """
    return (
        fact.join(dates.select("date_key", "measurement_time"), "date_key")
        .join(locations, "location_key")
        .select(
            "measurement_time",
            "reading_date",
            "region",
            "latitude",
            "longitude",
            *SUB_INDICES,
            "prominent_pollutant",
            "aqi",
        )
    )


def coordinate_conflicts(unified: DataFrame) -> DataFrame:
    """Location keys carried by two or more regions, with the unified rows that hit them.

    One aggregation over unified rows per location key: the distinct regions
    are gathered per key only after a distinct ``(key, region)`` pass, so the
    array holds the regions of one coordinate, never the readings.
    """
    keyed = unified.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        location_key("latitude", "longitude").alias("location_key"), "latitude", "longitude", "region"
    )
    per_region = keyed.groupBy("location_key", "region").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("latitude").alias("latitude"),
        F.min("longitude").alias("longitude"),
    )
    per_key = per_region.groupBy("location_key").agg(
        F.min("latitude").alias("latitude"),
        F.min("longitude").alias("longitude"),
        F.array_sort(F.collect_list("region")).alias("regions"),
        F.count(F.lit(1)).cast("int").alias("region_count"),
        F.sum("rows").cast("bigint").alias("unified_rows"),
    )
    return per_key.where(F.col("region_count") >= 2).select(
        "location_key", "latitude", "longitude", "regions", "region_count", "unified_rows"
    )
