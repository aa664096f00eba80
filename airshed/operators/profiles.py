"""Profiles and summaries over the layers: where and when AQI is high or withheld."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.functions import iso_weekday
from airshed.operators.rollups import AVG_COLUMNS, passes_gate


def prominent_pollutant_hours(hourly: DataFrame) -> DataFrame:
    """Hours each pollutant was prominent per date and region, with its share of the hours.

    Two chained aggregations (per pollutant, then per date and region) joined
    on the date and region; a null pollutant forms its own row.
    """
    per = hourly.groupBy("measurement_date", "region", F.col("prominent_pollutant").alias("pollutant")).agg(
        F.count(F.lit(1)).alias("hours")
    )
    totals = hourly.groupBy("measurement_date", "region").agg(F.count(F.lit(1)).alias("_all"))
    return per.join(totals, ["measurement_date", "region"]).select(
        "measurement_date",
        "region",
        "pollutant",
        F.col("hours").cast("bigint").alias("hours"),
        (F.col("hours") / F.col("_all")).alias("share"),
    )


def gate_failure_rate(hourly: DataFrame) -> DataFrame:
    """Per date and region: hours, hours failing the gate, their share, and whether the day's own averages pass."""
    per = hourly.groupBy("measurement_date", "region").agg(
        F.count(F.lit(1)).alias("hours"),
        F.count(F.when(~passes_gate(), 1)).alias("failing_hours"),
        *[F.avg(c).alias(c) for c in AVG_COLUMNS],
    )
    return per.select(
        "measurement_date",
        "region",
        F.col("hours").cast("bigint").alias("hours"),
        F.col("failing_hours").cast("bigint").alias("failing_hours"),
        (F.col("failing_hours") / F.col("hours")).alias("failure_share"),
        passes_gate().alias("daily_passes"),
    )


def hour_of_day_profile(hourly: DataFrame) -> DataFrame:
    """Per region and hour of day over all dates: rows, mean and greatest hourly AQI."""
    return hourly.groupBy("region", F.hour("measurement_time").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).cast("bigint").alias("days"),
        F.avg("aqi").alias("mean_aqi"),
        F.max("aqi").alias("max_aqi"),
    )


def day_of_week_profile(daily: DataFrame) -> DataFrame:
    """Per region and ISO weekday over all dates: days, mean and greatest daily AQI."""
    return daily.groupBy("region", iso_weekday("measurement_date").alias("day_of_week")).agg(
        F.count(F.lit(1)).cast("bigint").alias("days"),
        F.avg("aqi").alias("mean_aqi"),
        F.max("aqi").alias("max_aqi"),
    )


def monthly_aqi_by_region(daily: DataFrame) -> DataFrame:
    """Per region, year and month: days, mean and greatest daily AQI, days passing the gate."""
    return daily.groupBy(
        "region",
        F.year("measurement_date").cast("int").alias("year"),
        F.month("measurement_date").cast("int").alias("month"),
    ).agg(
        F.count(F.lit(1)).cast("bigint").alias("days"),
        F.avg("aqi").alias("mean_aqi"),
        F.max("aqi").alias("max_aqi"),
        F.count(F.when(passes_gate(), 1)).cast("bigint").alias("passing_days"),
    )


def approx_distinct_regions_per_day(raw: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct regions per reading date, from mergeable HLL sketches.

    Each map task folds its rows into one small sketch per date, so only
    sketches cross the network.  Small counts are held as exact coupon lists
    inside the sketch, so dates with few regions come out exact; larger
    counts carry a relative error of about 1 / sqrt(2 ** lg_config_k).
    """
    return raw.groupBy("reading_date").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("region", lg_config_k)).cast("bigint").alias("regions_estimate")
    )


def approx_aqi_percentiles(wide: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of reading AQI per region and month.

    Each returned value is an AQI of the group whose rank lies within
    ``readings / accuracy`` of the exact rank.
    """
    q = F.percentile_approx("aqi", [0.5, 0.9, 0.99], accuracy)
    return (
        wide.groupBy("region", "year", "month")
        .agg(F.count(F.lit(1)).cast("bigint").alias("readings"), q.alias("_q"))
        .select(
            "region",
            "year",
            "month",
            "readings",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


# Health bands of the index: name and inclusive upper bound, lowest first; the
# last band has no upper bound.
AQI_BANDS = (
    ("good", 50.0),
    ("moderate", 100.0),
    ("unhealthy", 200.0),
    ("very_unhealthy", 300.0),
    ("hazardous", None),
)


def aqi_band(aqi: str | F.Column = "aqi") -> F.Column:
    """Name of the health band an AQI value falls in (null for a null AQI)."""
    c = F.col(aqi) if isinstance(aqi, str) else aqi
    chain = None
    for name, upper in AQI_BANDS:
        cond = c.isNotNull() if upper is None else (c <= F.lit(upper))
        chain = F.when(cond, F.lit(name)) if chain is None else chain.when(cond, F.lit(name))
    return chain


def aqi_band_hours(hourly: DataFrame) -> DataFrame:
    """Hours per date, region and health band of the hourly AQI, with the band's share of the hours.

    One aggregation counts every band per date and region; the counts are
    then turned into rows, keeping the bands that occur.
    """
    band = aqi_band("aqi")
    counts = hourly.groupBy("measurement_date", "region").agg(
        F.count(F.lit(1)).alias("_all"),
        *[F.count(F.when(band == name, 1)).alias(f"_{name}") for name, _ in AQI_BANDS],
    )
    rows = F.array(
        *[F.struct(F.lit(name).alias("band"), F.col(f"_{name}").alias("hours")) for name, _ in AQI_BANDS]
    )
    return (
        counts.select("measurement_date", "region", "_all", F.inline(rows))
        .where(F.col("hours") > 0)
        .select(
            "measurement_date",
            "region",
            "band",
            F.col("hours").cast("bigint").alias("hours"),
            (F.col("hours") / F.col("_all")).alias("share"),
        )
    )
