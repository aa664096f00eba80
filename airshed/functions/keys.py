"""Surrogate keys of the star schema.

Keys are MD5 hex digests of canonical text, so they are stable across
engines, sessions and time zones:

* time key: the timestamp as ``yyyy-MM-dd HH:mm:ss``, followed by ``.`` and
  the fraction of a second without trailing zeros when it is not zero;
* location key: latitude and longitude each with exactly six decimals
  (half away from zero), joined by ``:``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_text(ts: str | Column) -> Column:
    """Canonical text of a TIMESTAMP_NTZ (no zone conversion takes place)."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return ts.cast("timestamp_ntz").cast("string")


def time_key(ts: str | Column) -> Column:
    """Lower-case hex MD5 of the canonical timestamp text."""
    return F.md5(timestamp_text(ts))


def coordinate_text(c: str | Column) -> Column:
    """A coordinate with exactly six decimals, rounded half away from zero."""
    c = F.col(c) if isinstance(c, str) else c
    return c.try_cast("decimal(38,6)").cast("string")


def location_key(lat: str | Column, lon: str | Column) -> Column:
    """Lower-case hex MD5 of ``lat:lon`` at six decimals; null when either is null."""
    lat = F.col(lat) if isinstance(lat, str) else lat
    lon = F.col(lon) if isinstance(lon, str) else lon
    text = F.concat(coordinate_text(lat), F.lit(":"), coordinate_text(lon))
    return F.when(lat.isNotNull() & lon.isNotNull(), F.md5(text))
