"""Build, store and refresh the derived layers.

``build_layers`` rebuilds every layer from the raw tables; ``refresh_layers``
recomputes only the dates touched by new or corrected raw rows and must
leave the same tables a rebuild would.

Stored layers double as lineage cuts: unified readings are written first and
every later layer is computed from the stored copy, so a lost executor costs
at most the step it was running, never a recomputation of the raw merge.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.operators.clean import unified_readings
from airshed.operators.merge import dates_of_readings, day_spans, within
from airshed.operators.model import date_dim, fact_table, location_dim, location_use, time_use, wide_table
from airshed.operators.rollups import daily_by_region, hourly_by_region
from airshed.plans.common import raw_pm25, raw_psi
from airshed.schemas import LAYERS
from airshed.side_by_side import side_by_side
from airshed.sources.layer_store import read_layer, write_layer
from airshed.sources.versions import Version, next_version, publish, read_version, read_versioned, stored_dates, write_versioned
from airshed.storage import in_ranges, new_work_dir

ALL_LAYERS = ("unified", "wide", "fact", "hourly", "daily", "date_dim", "location_dim")


def build_layers(psi_raw: DataFrame, pm25_raw: DataFrame, root: str) -> None:
    """Rebuild every layer under ``root`` from the raw tables and publish them as a version without earlier rows."""
    _publish_layers(unified_readings(psi_raw, pm25_raw, by_time=True), root, None, ALL_LAYERS)


def _publish_layers(unified: DataFrame, root: str, dates: list[dt.date] | None, layers: Iterable[str]) -> None:
    """Store ``layers`` for ``dates`` (None: all) from their unified readings, then switch readers to them.

    The dimensions are built from counts of how many readings of a date use each time and location.  Only the
    counts of ``dates`` are made anew, so no readings of other dates are read; a key stays as long as any date uses it.
    """
    spark, layers = unified.sparkSession, set(layers)
    before = read_version(spark, root)
    number = 1 if before is None else before.number + 1

    def stored(name: str, rows: DataFrame) -> DataFrame:
        write_versioned(rows, root, name, number)
        return read_versioned(spark, root, name, version)

    write_versioned(unified, root, "unified", number, arranged=True)
    own = spark.read.schema(LAYERS["unified"][0]).parquet(f"{root.rstrip('/')}/unified/version={number}")
    written = stored_dates(spark, root, "unified", number)
    version = next_version(before, dates or (), written, whole=dates is None)

    def rollups() -> None:
        # Ranges of dates and regions suit both the averages and the write, which takes one shuffle instead of two.
        write_versioned(hourly_by_region(in_ranges(own, "reading_date", "region")), root, "hourly", number, arranged=True)
        if "daily" in layers:
            hourly = read_versioned(spark, root, "hourly", Version(number, dict.fromkeys(written, number)))
            write_versioned(daily_by_region(hourly), root, "daily", number)

    steps = {
        "wide": lambda: write_versioned(wide_table(own), root, "wide", number, arranged=True),
        "fact": lambda: write_versioned(fact_table(own), root, "fact", number, arranged=True),
        "hourly daily": rollups,
        "date_dim": lambda: write_versioned(date_dim(stored("time_use", time_use(own))), root, "date_dim", number),
        "location_dim": lambda: write_versioned(location_dim(stored("location_use", location_use(own))), root, "location_dim", number),
    }
    if layers & {"date_dim", "location_dim"}:
        layers |= {"date_dim", "location_dim"}
    side_by_side(spark, *[step for made, step in steps.items() if layers & set(made.split())])
    publish(spark, root, version)


def affected_dates(psi_raw: DataFrame, pm25_raw: DataFrame, new_psi: DataFrame, new_pm25: DataFrame) -> list[dt.date]:
    """Reading dates whose layer rows can change when the new rows are added.

    Those are the dates of every raw row (either feed, old or new) that
    shares a ``(ts, region)`` key with a new row, since the merge can move a
    key's current row between dates.  Only the days and the list of dates
    reach the driver.
    """
    columns = ["ts", "region", "reading_date"]
    new, stored = (a.select(*columns).unionByName(b.select(*columns)) for a, b in ((new_psi, new_pm25), (psi_raw, pm25_raw)))
    return dates_of_readings(new, stored)


def refresh_layers(
    psi_raw: DataFrame,
    pm25_raw: DataFrame,
    root: str,
    dates: Iterable[dt.date],
    layers: Iterable[str] = ALL_LAYERS,
) -> list[dt.date]:
    """Recompute the stored layers for ``dates`` only, then both dimensions, and publish them together.

    ``layers`` limits the work to some layers (unified readings are always
    stored, since the others are computed from them); refresh a root always
    with the same ones.

    ``psi_raw`` and ``pm25_raw`` are the raw tables including the new rows.
    Dates whose rows all vanished lose their layer rows; other dates are
    neither read nor written.  Safe to repeat: readers keep the version before
    until a refresh is complete.  Returns the refreshed dates.
    """
    dates = sorted(set(dates))
    if dates:
        # A reading with a row on one of the dates can have others elsewhere: all rows of its time are merged.
        on_dates = [raw.where(F.col("reading_date").isin(*dates)).select("ts", "reading_date") for raw in (psi_raw, pm25_raw)]
        spans = day_spans(on_dates[0].unionByName(on_dates[1]))
        near = within(spans) if spans else F.lit(False)
        unified = unified_readings(psi_raw.where(near), pm25_raw.where(near), by_time=True)
        _publish_layers(unified.where(F.col("reading_date").isin(*dates)), root, dates, layers)
    return dates


def layer_store_roundtrip(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Store the daily layer under a layer root and read it back by name."""
    root = root or new_work_dir(spark, "layers")
    h = hourly_by_region(unified_readings(raw_psi(spark, data_dir), raw_pm25(spark, data_dir)))
    write_layer(daily_by_region(h), root, "daily")
    return read_layer(spark, root, "daily")


def full_layer_rebuild(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Rebuild every layer from the raw tables and return the stored daily layer."""
    root = root or new_work_dir(spark, "layers")
    build_layers(raw_psi(spark, data_dir), raw_pm25(spark, data_dir), root)
    return read_layer(spark, root, "daily")
