"""Scoring rules: the three-pollutant gate, the prominent pollutant and the AQI.

The same rules apply at every grain (single readings, hourly averages, daily
averages):

* a sub-index is *active* when it is strictly above zero;
* the gate holds when at least ``minimum`` (3) of the five are active;
* the prominent pollutant is the label of the greatest sub-index, the earlier
  label winning ties, and null when the greatest is not above zero; it ignores
  the gate;
* the AQI is the greatest sub-index when the gate holds, else a fallback (0).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from airshed.schemas import POLLUTANT_LABELS, SUB_INDICES

MIN_ACTIVE = 3


def _cols(cols: Sequence[str | Column] | None) -> list[Column]:
    cols = SUB_INDICES if cols is None else cols
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def active_count(cols: Sequence[str | Column] | None = None) -> Column:
    """Number of sub-indices strictly above zero (nulls and negatives are inactive)."""
    flags = [F.when(c > 0, 1).otherwise(0) for c in _cols(cols)]
    return reduce(lambda a, b: a + b, flags).cast("int")


def has_min_pollutants(cols: Sequence[str | Column] | None = None, minimum: int = MIN_ACTIVE) -> Column:
    """True when at least ``minimum`` sub-indices are strictly above zero."""
    return active_count(cols) >= F.lit(minimum)


def prominent_pollutant(
    cols: Sequence[str | Column] | None = None, labels: Sequence[str] = POLLUTANT_LABELS
) -> Column:
    """Label of the greatest sub-index; earlier labels win ties; null if none is positive."""
    cols = _cols(cols)
    top = F.greatest(*cols)
    chain = None
    for c, label in zip(cols, labels):
        chain = F.when(c == top, F.lit(label)) if chain is None else chain.when(c == top, F.lit(label))
    return F.when(top > 0, chain)


def conditional_aqi(
    cols: Sequence[str | Column] | None = None,
    insufficient: float | None = 0.0,
    minimum: int = MIN_ACTIVE,
) -> Column:
    """Greatest sub-index when the gate holds, else ``insufficient`` (0 by default, may be None)."""
    cols = _cols(cols)
    fallback = F.lit(insufficient).cast("double")
    return F.when(has_min_pollutants(cols, minimum), F.greatest(*cols).cast("double")).otherwise(fallback)
