"""Names of landed files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def landing_path(feed: str | Column, day: str | Column, batch: str | Column | None = None) -> Column:
    """Landing name ``<FEED>/<yyyy_MM_dd>/<feed>_air_quality_data_<yyyy_MM_dd>[_<batch>].json``.

    The feed is upper-cased in the folder only; feed and batch are used as
    stored in the file name.
    """
    feed = F.col(feed) if isinstance(feed, str) else feed
    day = F.col(day) if isinstance(day, str) else day
    stamp = F.date_format(day, "yyyy_MM_dd")
    parts = [F.upper(feed), F.lit("/"), stamp, F.lit("/"), feed, F.lit("_air_quality_data_"), stamp]
    if batch is not None:
        batch = F.col(batch) if isinstance(batch, str) else batch
        parts += [F.lit("_"), batch]
    return F.concat(*parts, F.lit(".json"))
