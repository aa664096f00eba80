"""Validation and typing of text fields: white space, numerals, timestamps.

All parsing is done with regular expressions and ``try_`` constructors, so a
bad field becomes null instead of failing the job, and times are built as
TIMESTAMP_NTZ from their parts, so the session time zone never plays a part.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal numeral: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent.
NUMERAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Local wall-clock time.
LOCAL_TS_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-5][0-9])$"
# ISO 8601 time in whole seconds with a numeric offset (or Z when allowed).
OFFSET_TS_PATTERN = (
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-5][0-9])"
    r"(Z|([+-])([0-9]{2}):([0-9]{2}))$"
)
LOCAL_OFFSET_MINUTES = 8 * 60


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: str | Column) -> Column:
    """Text with leading and trailing white space (spaces, tabs, line breaks) removed."""
    return F.regexp_replace(_c(c), r"^\s+|\s+$", "")


def is_blank(t: Column) -> Column:
    return t.isNull() | (t == F.lit(""))


def numeral(t: Column) -> Column:
    """Double of a trimmed decimal numeral when finite; null for blank or anything else."""
    value = t.try_cast("double")
    # The pattern already refuses NaN and Infinity spellings; the bound refuses
    # numerals too large for a double, which cast to infinity.
    return F.when(t.rlike(NUMERAL_PATTERN) & (F.abs(value) <= F.lit(1.7976931348623157e308)), value)


def numeral_failed(t: Column) -> Column:
    """True when a trimmed field is not blank and not a finite decimal numeral."""
    return ~is_blank(t) & numeral(t).isNull()


def _int(t: Column, pattern: str, group: int) -> Column:
    return F.regexp_extract(t, pattern, group).cast("int")


def local_timestamp(t: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` as local TIMESTAMP_NTZ; null when malformed or impossible."""
    p = LOCAL_TS_PATTERN
    built = F.try_make_timestamp_ntz(
        _int(t, p, 1), _int(t, p, 2), _int(t, p, 3), _int(t, p, 4), _int(t, p, 5), _int(t, p, 6)
    )
    return F.when(t.rlike(p), built)


def offset_timestamp_to_local(t: Column, allow_z: bool = False) -> Column:
    """ISO time with an offset converted to UTC+8 wall clock, zone dropped; null when invalid.

    The wall clock of the text is built first, then shifted by
    ``8 hours - offset`` with ``timestamp_add``, which is exact for NTZ values.
    """
    p = OFFSET_TS_PATTERN
    wall = F.try_make_timestamp_ntz(*(_int(t, p, i) for i in range(1, 7)))
    zone = F.regexp_extract(t, p, 7)
    sign = F.when(F.regexp_extract(t, p, 8) == "-", F.lit(-1)).otherwise(F.lit(1))
    off_h = _int(t, p, 9)
    off_m = _int(t, p, 10)
    offset_ok = (zone == "Z") | ((off_h <= 23) & (off_m <= 59))
    offset_minutes = F.when(zone == "Z", F.lit(0)).otherwise(sign * (off_h * 60 + off_m))
    shifted = F.timestamp_add("MINUTE", F.lit(LOCAL_OFFSET_MINUTES) - offset_minutes, wall)
    valid = t.rlike(p) & offset_ok & (F.lit(True) if allow_z else (zone != "Z"))
    return F.when(valid, shifted)


def reading_time(t: Column, allow_z: bool = False) -> Column:
    """Local ``yyyy-MM-dd HH:mm:ss`` or ISO with offset, as UTC+8 TIMESTAMP_NTZ; else null."""
    return F.coalesce(local_timestamp(t), offset_timestamp_to_local(t, allow_z))
