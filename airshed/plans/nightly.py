"""The scheduled night run and the backfill of a date range, from documents to the daily layer."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.plans import layers, loads
from airshed.side_by_side import side_by_side
from airshed.sources.acquire import fetch_feeds, land_payloads, landed_folder_files, previous_day_manifest
from airshed.sources.landed import SECOND_LAYOUT, PayloadFields, parsed_documents
from airshed.sources.layer_store import read_layer
from airshed.sources.tables import read_table
from airshed.storage import new_work_dir, stored

FEEDS = {"psi": "psi_readings", "pm2.5": "pm25_readings"}


def nightly_update(
    spark: SparkSession,
    root: str,
    as_of: dt.datetime,
    load_ts: dt.datetime,
    request: Callable[[DataFrame], DataFrame] = partial(fetch_feeds, max_attempts=3),
) -> DataFrame:
    """Fetch, land, load and report the day before ``as_of``; returns that day's rows of the daily layer.

    ``root`` holds both raw tables and gets ``fetch_log``, ``landing``, ``rejects``
    and ``layers``.  ``request`` turns the manifest into one row per answer, as
    ``fetch_feeds`` does, by default with three tries.  Every outcome is logged before anything is landed.
    Running the job again for the same day changes no table but the log.
    """
    manifest = previous_day_manifest(spark, as_of)
    yesterday = manifest.first()["request_date"]
    log = f"{root}/fetch_log/run={dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}"
    request(manifest).write.parquet(log)
    land_payloads(spark.read.parquet(log), f"{root}/landing")
    landed = landed_folder_files(spark, f"{root}/landing", manifest)
    dates = {yesterday}
    for feed, table in FEEDS.items():
        dates.update(loads.load_documents(spark, landed, feed, load_ts, f"{root}/{table}", f"{root}/rejects/{feed}"))
    raw = [loads.read_raw(spark, f"{root}/{table}", feed) for feed, table in FEEDS.items()]
    layers.refresh_layers(*raw, f"{root}/layers", dates)
    return read_layer(spark, f"{root}/layers", "daily").where(F.col("measurement_date") == yesterday)


def backfill_documents(files: DataFrame, root: str, load_ts: dt.datetime | str, fields: PayloadFields = SECOND_LAYOUT) -> DataFrame:
    """Load documents into new raw tables under ``root`` and build every layer; returns the daily layer.

    Files that are not one complete JSON object, and rejected rows, go to
    ``<root>/rejects`` with their reason.
    """
    spark = files.sparkSession
    unusable = parsed_documents(files, fields).where(~F.col("complete"))
    unusable.select(F.col("path").alias("source_file"), F.lit("unparseable").alias("reject_reason")).write.parquet(f"{root}/rejects/files")

    def load(feed: str, table: str) -> None:
        # Stored first, so that documents are parsed once for both the raw table and the rejects.
        rows, rejects = loads.split_rejects(stored(loads.document_rows(files, feed, load_ts, fields), "backfill-rows"), feed)
        loads.append_raw(rows, f"{root}/{table}", feed)
        rejects.write.parquet(f"{root}/rejects/{table}")

    side_by_side(spark, *[partial(load, feed, table) for feed, table in FEEDS.items()])
    layers.build_layers(*(loads.read_raw(spark, f"{root}/{table}", feed) for feed, table in FEEDS.items()), f"{root}/layers")
    return read_layer(spark, f"{root}/layers", "daily")


def range_backfill(spark: SparkSession, data_dir: str, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Daily layer of the backfilled documents of the days from ``start`` to ``end``, both inclusive."""
    files = read_table(spark, data_dir, "backfill_files")
    if start is not None:
        files = files.where(F.col("day") >= start)
    if end is not None:
        files = files.where(F.col("day") <= end)
    return backfill_documents(files, new_work_dir(spark, "backfill"), dt.datetime.now(dt.timezone.utc))
