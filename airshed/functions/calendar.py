"""Calendar parts of local wall-clock times.

Reading times are TIMESTAMP_NTZ in local time (UTC+8), so no function here
converts zones and no result depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_weekday(d: str | Column) -> Column:
    """ISO day of week, Monday 1 to Sunday 7."""
    return (F.weekday(_c(d)) + 1).cast("int")


def hour_start(day: str | Column, ts: str | Column) -> Column:
    """TIMESTAMP_NTZ of ``day`` at the hour of ``ts``, minutes and seconds zero.

    Built with ``make_timestamp_ntz`` rather than ``date_trunc``, which would
    pass through a zoned timestamp.
    """
    day = _c(day)
    return F.make_timestamp_ntz(
        F.year(day), F.month(day), F.dayofmonth(day), F.hour(_c(ts)), F.lit(0), F.lit(0)
    )


def calendar_columns(ts: str | Column) -> dict[str, Column]:
    """Year, month, quarter, day of month and hour of ``ts`` as integers."""
    ts = _c(ts)
    return {
        "year": F.year(ts).cast("int"),
        "month": F.month(ts).cast("int"),
        "quarter": F.quarter(ts).cast("int"),
        "day": F.dayofmonth(ts).cast("int"),
        "hour": F.hour(ts).cast("int"),
    }
