"""Load audit, area reports and gap filling over readings and layers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions import conditional_aqi, prominent_pollutant
from airshed.operators.clean import NATIONAL, current_pairs
from airshed.operators.rollups import AVG_COLUMNS
from airshed.schemas import SUB_INDICES

#: What becomes of a raw row on its way to the unified readings.
FATES = ("repeated", "superseded", "national", "unmatched", "unified")
#: Decimals to which derived values are compared, so that rounding errors decide no tie.
DECIMALS = 9


def load_reconciliation(psi_raw: DataFrame, pm25_raw: DataFrame) -> DataFrame:
    """Per feed and reading date, how many raw rows met each of ``FATES``; together they make up ``raw_rows``.

    ``repeated`` are all copies but one of equal rows, ``superseded`` the distinct rows that lose the merge.  The
    rows that win are counted where they stand, whatever date the rows that they replaced have.
    """
    counts = []
    for feed, raw in (("psi", psi_raw), ("pm2.5", pm25_raw)):
        distinct = raw.groupBy(*raw.columns).agg(F.count("*").alias("copies"))
        rows = distinct.groupBy("reading_date").agg(F.sum("copies").alias("raw_rows"), F.count("*").alias("distinct_rows"))
        counts.append(rows.withColumn("feed", F.lit(feed)))

    psi, pm25 = F.col("psi_row.reading_date"), F.col("pm25_row.reading_date")
    national = F.col("region") == NATIONAL
    matched = F.coalesce(psi == pm25, F.lit(False)) & ~national
    sides = F.array(
        F.struct(F.lit("psi").alias("feed"), psi.alias("reading_date"), F.when(national, "national").when(matched, "unified").otherwise("unmatched").alias("fate")),
        F.struct(F.lit("pm2.5").alias("feed"), pm25.alias("reading_date"), F.when(matched, "unified").otherwise("unmatched").alias("fate")))
    kept = current_pairs(psi_raw, pm25_raw, drop_national_psi=False).select(F.inline(sides)).where("reading_date is not null")
    fates = kept.groupBy("feed", "reading_date").agg(*[F.count(F.when(F.col("fate") == f, 1)).alias(f) for f in FATES[2:]])
    joined = reduce(DataFrame.unionByName, counts).join(fates, ["feed", "reading_date"], "left").fillna(0, list(FATES[2:]))
    winners = F.col("national") + F.col("unmatched") + F.col("unified")
    return joined.withColumns({"repeated": F.col("raw_rows") - F.col("distinct_rows"), "superseded": F.col("distinct_rows") - winners}).select(
        "feed", "reading_date", "raw_rows", *FATES)


def area_report(daily: DataFrame, sites: DataFrame) -> DataFrame:
    """Air quality per area, and for the whole network (null area), by month, quarter and year.

    Averages are plain means over the daily rows and are scored like a reading.  The worst day is the row with the
    greatest AQI, the earliest and then the first region on ties.
    """
    areas = sites.where("area is not null").select("region", "area")
    scopes = F.when(F.col("area").isNull(), F.array(F.lit(None).cast("string"))).otherwise(F.array(F.lit(None).cast("string"), "area"))
    periods = F.array(*[F.struct(F.lit(p).alias("period"), F.to_date(F.date_trunc(p, "measurement_date")).alias("period_start")) for p in ("month", "quarter", "year")])
    rows = daily.join(areas, "region", "left").withColumn("area", F.explode(scopes)).select("*", F.inline(periods))
    worst = F.min(F.struct((-F.col("aqi")).alias("signed"), "measurement_date", "region", "aqi"))
    report = rows.groupBy("area", "period", "period_start").agg(
        F.count_distinct("region").alias("regions"), F.count("*").alias("region_days"), *[F.avg(c).alias(c) for c in AVG_COLUMNS], worst.alias("worst"))
    return report.select(
        "area", "period", "period_start", "regions", "region_days", *AVG_COLUMNS,
        prominent_pollutant(AVG_COLUMNS).alias("prominent_pollutant"), conditional_aqi(AVG_COLUMNS).alias("aqi"),
        F.col("worst.measurement_date").alias("worst_date"), F.col("worst.region").alias("worst_region"), F.col("worst.aqi").alias("worst_aqi"))


def gap_filled_hourly(current_psi: DataFrame, max_gap: int = 6) -> DataFrame:
    """Hourly sub-indices per region with gaps of at most ``max_gap`` hours filled on a straight line, and their AQI.

    ``current_psi`` holds current rows before nulls become 0.  An hour's value is the mean of its non-null values.
    Hours outside of a region's measured span, and longer gaps, stay empty.
    """
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    hour = F.timestamp_diff("HOUR", epoch, F.timestamp_add("MINUTE", -F.minute("ts"), F.timestamp_add("SECOND", -F.second("ts"), "ts")))
    hours = current_psi.where(F.col("region") != NATIONAL).groupBy("region", hour.alias("hour")).agg(*[F.avg(c).alias(c) for c in SUB_INDICES])
    long = hours.unpivot(["region", "hour"], list(SUB_INDICES), "measure", "value").where("value is not null")
    following = Window.partitionBy("region", "measure").orderBy("hour")
    steps = long.withColumns({"next_hour": F.lead("hour").over(following), "next_value": F.lead("value").over(following)})
    gap = F.col("next_hour") - F.col("hour") - 1
    last = F.when(gap.between(1, max_gap), gap).otherwise(0)
    slope = (F.col("next_value") - F.col("value")) / (F.col("next_hour") - F.col("hour"))
    filled = steps.select("region", "hour", "measure", "value", slope.alias("slope"), F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("step"))
    filled = filled.select("region", (F.col("hour") + F.col("step")).alias("hour"), "measure", "step", F.when(F.col("step") == 0, F.col("value")).otherwise(F.col("value") + F.col("slope") * F.col("step")).alias("value"))
    wide = filled.groupBy("region", "hour").agg(
        *[F.max(F.when(F.col("measure") == c, F.col("value"))).alias(c) for c in SUB_INDICES], F.count(F.when(F.col("step") > 0, 1)).cast("int").alias("filled"))
    scored = {f"_{c}": F.round(F.coalesce(F.col(c), F.lit(0.0)), DECIMALS) for c in SUB_INDICES}
    return wide.withColumns(scored).select(
        "region", F.timestamp_add("HOUR", F.col("hour").cast("int"), epoch).alias("measurement_time"),
        *SUB_INDICES, "filled", prominent_pollutant(tuple(scored)).alias("prominent_pollutant"), conditional_aqi(tuple(scored)).alias("aqi"))
