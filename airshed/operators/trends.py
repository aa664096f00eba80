"""Runs, trends and revisions: what changed over time and how long it lasted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.operators.rollups import AVG_COLUMNS
from airshed.schemas import POLLUTANT_LABELS, PSI_MEASURES

#: Differences up to this size are rounding, not a change.
TOLERANCE = 1e-6


def _run(step: Column, *keys: str) -> Column:
    """A number shared by rows of ``keys`` whose ``step`` values follow each other without a gap."""
    return step - F.row_number().over(Window.partitionBy(*keys).orderBy(step))


def pollution_episodes(hourly: DataFrame, threshold: float = 100.0) -> DataFrame:
    """Longest runs of consecutive clock hours of a region with an AQI above ``threshold``.

    A missing hour ends an episode, midnight does not.  ``peak_at`` is the
    earliest hour with the greatest AQI and ``prominent_pollutant`` that hour's.
    Only hours above the threshold are shuffled, by region.
    """
    hour = F.unix_date(F.to_date("measurement_time")) * 24 + F.hour("measurement_time")
    high = hourly.where(F.col("aqi") > threshold).select(
        "region", "measurement_time", "aqi", "prominent_pollutant", hour.alias("hour")
    )
    peak = F.min(F.struct((-F.col("aqi")).alias("below"), "measurement_time", "aqi", "prominent_pollutant"))
    return (
        high.withColumn("run", _run(F.col("hour"), "region"))
        .groupBy("region", "run")
        .agg(
            F.min("measurement_time").alias("started_at"),
            F.max("measurement_time").alias("ended_at"),
            F.count("*").alias("hours"),
            peak.alias("peak"),
        )
        .select(
            "region", "started_at", "ended_at", "hours",
            F.col("peak.aqi").alias("peak_aqi"),
            F.col("peak.measurement_time").alias("peak_at"),
            "peak.prominent_pollutant",
        )
    )


def pollutant_trends(daily: DataFrame) -> DataFrame:
    """Monthly mean of each pollutant per region, with its change on the month and the year before.

    A change is null when the calendar month it refers to has no row.
    """
    months = daily.groupBy("region", F.year("measurement_date").alias("year"), F.month("measurement_date").alias("month")).agg(
        F.count("*").alias("days"), *[F.avg(c).alias(c) for c in AVG_COLUMNS]
    )
    order = Window.partitionBy("region").orderBy(F.col("year") * 12 + F.col("month"))

    def change(column: str, months_ago: int) -> Column:
        return F.col(column) - F.max(column).over(order.rangeBetween(-months_ago, -months_ago))

    pollutants = [
        F.struct(
            F.lit(label).alias("pollutant"),
            F.col(c).alias("mean_sub_index"),
            F.col(f"{c}_month").alias("month_change"),
            F.col(f"{c}_year").alias("year_change"),
        )
        for c, label in zip(AVG_COLUMNS, POLLUTANT_LABELS, strict=True)
    ]
    changes = {f"{c}_{name}": change(c, ago) for c in AVG_COLUMNS for name, ago in (("month", 1), ("year", 12))}
    return (
        months.withColumns(changes)
        .select("region", "year", "month", "days", F.inline(F.array(*pollutants)))
        .select("region", "pollutant", "year", "month", "days", "mean_sub_index", "month_change", "year_change")
    )


def sensor_outages(current_psi: DataFrame) -> DataFrame:
    """Longest runs of dates on which a reporting region has no value for a measure.

    ``current_psi`` holds current rows before nulls become 0.  A date without any
    row ends an outage.  ``readings`` counts the region's rows on those dates.
    """
    days = current_psi.where("region <> 'national'").groupBy("region", "reading_date").agg(
        F.count("*").alias("readings"), *[F.count(m).alias(m) for m in PSI_MEASURES]
    )
    silent = F.array(*[F.when(F.col(m) == 0, F.lit(m)) for m in PSI_MEASURES])
    return (
        days.select("region", "reading_date", "readings", F.explode(F.array_compact(silent)).alias("measure"))
        .withColumn("run", _run(F.unix_date("reading_date"), "region", "measure"))
        .groupBy("region", "measure", "run")
        .agg(
            F.min("reading_date").alias("first_date"),
            F.max("reading_date").alias("last_date"),
            F.count("*").alias("days"),
            F.sum("readings").alias("readings"),
        )
        .drop("run")
    )


def _paired(before: DataFrame, after: DataFrame, keys: list[str], kind: str) -> DataFrame:
    """Absolute AQI difference per key of two versions of a layer; a missing side counts as 0."""
    sides = before.select(*keys, (-F.col("aqi")).alias("aqi")).unionByName(after.select(*keys, "aqi"))
    return sides.groupBy(*keys).agg(F.abs(F.sum("aqi")).alias("change")).select("measurement_date", F.lit(kind).alias("kind"), "change")


def correction_impact(
    hourly_before: DataFrame, daily_before: DataFrame, hourly_after: DataFrame, daily_after: DataFrame
) -> DataFrame:
    """Per date, how many hourly and daily AQI values differ between two versions, and by how much."""
    changes = _paired(hourly_before, hourly_after, ["measurement_date", "measurement_time", "region"], "hourly").unionByName(
        _paired(daily_before, daily_after, ["measurement_date", "region"], "daily")
    )

    def summary(kind: str) -> list[Column]:
        changed = F.when((F.col("kind") == kind) & (F.col("change") > TOLERANCE), F.col("change"))
        return [
            F.count(changed).alias(f"{kind}_changed"),
            F.coalesce(F.avg(changed), F.lit(0.0)).alias(f"{kind}_mean_change"),
            F.coalesce(F.max(changed), F.lit(0.0)).alias(f"{kind}_max_change"),
        ]

    return changes.groupBy("measurement_date").agg(*summary("hourly"), *summary("daily"))
