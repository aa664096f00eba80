"""Dashboard queries served from stored layers.

A dashboard reads the hourly, daily and wide layers a rebuild or refresh has
stored, never the raw tables.  Date filters name the partition column, so
each query reads only the partitions of its date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airshed.operators.dashboard import dashboard_frame, dashboard_panels
from airshed.sources.layer_store import read_layer
from airshed.sources.versions import read_version


def stored_layers(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The hourly, daily and wide layers stored under ``root``, all as of the same version."""
    version = read_version(spark, root)
    return tuple(read_layer(spark, root, name, version) for name in ("hourly", "daily", "wide"))


def dashboard_from_layers(spark: SparkSession, root: str, date=None, region: str | None = None) -> DataFrame:
    """One dashboard refresh (all panels, stacked) over the layers stored under ``root``."""
    return dashboard_frame(*stored_layers(spark, root), date, region)


def panels_from_layers(spark: SparkSession, root: str, date=None, region: str | None = None) -> dict[str, DataFrame]:
    """The dashboard panels as separate DataFrames over the layers stored under ``root``."""
    return dashboard_panels(*stored_layers(spark, root), date, region)
