"""Hourly and daily rollups per region.

Hourly: plain means of the five sub-indices per ``(reading_date, hour, region)``
(every reading weighs one, zeros from nulls included), then prominent
pollutant and AQI derived from the averages.  Daily: means of the *hourly*
averages per ``(date, region)`` (every present hour weighs one), scored
again.  Daily AQI is neither the mean nor the maximum of hourly AQI.

Both are hash aggregations with map-side partial aggregation, so a busy site
with many readings per hour is combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.functions import conditional_aqi, has_min_pollutants, hour_start, prominent_pollutant
from airshed.schemas import DAILY, HOURLY, SUB_INDICES, names

AVG_COLUMNS = tuple(f"{c}_avg" for c in SUB_INDICES)


def _scored(df: DataFrame, insufficient: float | None) -> DataFrame:
    return df.withColumn("prominent_pollutant", prominent_pollutant(AVG_COLUMNS)).withColumn(
        "aqi", conditional_aqi(AVG_COLUMNS, insufficient=insufficient)
    )


def hourly_by_region(unified: DataFrame, insufficient: float | None = 0.0) -> DataFrame:
    """Hourly layer: per date, hour and region, average sub-indices scored as a reading."""
    grouped = unified.groupBy(
        F.col("reading_date").alias("measurement_date"),
        hour_start("reading_date", "ts").alias("measurement_time"),
        "region",
    ).agg(*[F.avg(c).alias(f"{c}_avg") for c in SUB_INDICES])
    return _scored(grouped, insufficient).select(*names(HOURLY))


def daily_by_region(hourly: DataFrame, insufficient: float | None = 0.0) -> DataFrame:
    """Daily layer: per date and region, the mean of the hourly averages, scored again."""
    grouped = hourly.groupBy("measurement_date", "region").agg(*[F.avg(c).alias(c) for c in AVG_COLUMNS])
    return _scored(grouped, insufficient).select(*names(DAILY))


def passes_gate(prefix_cols=AVG_COLUMNS):
    """Gate over the five averages of an hourly or daily row."""
    return has_min_pollutants(prefix_cols)


def region_coverage(unified: DataFrame) -> DataFrame:
    """Per day and region: hours present and missing, unified readings, passing hours.

    Built from unified rows in two chained aggregations (hour, then day), the
    same grouping as the rollups but carrying reading counts, so no join of
    the hourly layer back to the readings is needed.
    """
    per_hour = unified.groupBy(
        "reading_date", hour_start("reading_date", "ts").alias("measurement_time"), "region"
    ).agg(F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(f"{c}_avg") for c in SUB_INDICES])
    per_day = per_hour.groupBy(F.col("reading_date").alias("measurement_date"), "region").agg(
        F.count(F.lit(1)).cast("int").alias("hours_present"),
        F.sum("n").cast("bigint").alias("readings"),
        F.count(F.when(passes_gate(), 1)).cast("int").alias("passing_hours"),
    )
    return per_day.select(
        "measurement_date",
        "region",
        "hours_present",
        (F.lit(24) - F.col("hours_present")).cast("int").alias("missing_hours"),
        "readings",
        "passing_hours",
    )
