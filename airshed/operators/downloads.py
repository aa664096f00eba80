"""Download bookkeeping: request manifests, expected file names, retries and landing audits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.functions.paths import landing_path


def request_manifest(spark: SparkSession, start: dt.date | str, end: dt.date | str, feeds=("psi", "pm2.5")) -> DataFrame:
    """One request per day and feed, both ends inclusive; empty when ``start`` is after ``end``.

    Days are generated by ``sequence`` on the executors; the feed list is a
    literal of a few entries.
    """
    s = F.lit(str(start)).cast("date")
    e = F.lit(str(end)).cast("date")
    days = spark.range(1).select(
        F.explode(F.when(s <= e, F.sequence(s, e, F.expr("INTERVAL 1 DAY"))).otherwise(F.array().cast("array<date>"))).alias(
            "request_date"
        )
    )
    feed_col = F.explode(F.array(*[F.lit(f) for f in feeds])).alias("feed")
    return days.select(feed_col, "request_date")


def landing_paths(fetch_log: DataFrame) -> DataFrame:
    """Expected landing file name per distinct attempted batch, feed and day."""
    return (
        fetch_log.select("batch", "feed", "request_date")
        .distinct()
        .select("batch", "feed", "request_date", landing_path("feed", "request_date", "batch").alias("landing_path"))
    )


def fetch_retry_list(fetch_log: DataFrame) -> DataFrame:
    """Attempted batch-feed-days without a success (status 200 and no error), with their last outcome."""
    ok = (F.col("http_status") == 200) & F.col("error").isNull()
    last = F.max(F.struct("attempted_at", "attempt_id", "http_status", "error")).alias("last")
    return (
        fetch_log.groupBy("batch", "feed", "request_date")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.max(F.coalesce(ok, F.lit(False)).cast("int")).alias("_ok"),
            last,
        )
        .where(F.col("_ok") == 0)
        .select(
            "batch",
            "feed",
            "request_date",
            F.col("attempts").cast("bigint").alias("attempts"),
            F.col("last.http_status").alias("last_status"),
            F.col("last.error").alias("last_error"),
            F.col("last.attempted_at").alias("last_attempted_at"),
        )
    )


def audit_landing(manifest: DataFrame, landed: DataFrame) -> DataFrame:
    """Per requested feed-day: non-empty files landed, their bytes, and ``landed``/``missing``."""
    files = (
        landed.where(F.col("length") > 0)
        .groupBy("feed", F.col("day").alias("request_date"))
        .agg(F.count(F.lit(1)).alias("landed_files"), F.sum("length").alias("landed_bytes"))
    )
    j = manifest.join(files, ["feed", "request_date"], "left")
    n = F.coalesce(F.col("landed_files"), F.lit(0)).cast("bigint")
    return j.select(
        "feed",
        "request_date",
        n.alias("landed_files"),
        F.coalesce(F.col("landed_bytes"), F.lit(0)).cast("bigint").alias("landed_bytes"),
        F.when(n > 0, F.lit("landed")).otherwise(F.lit("missing")).alias("status"),
    )
