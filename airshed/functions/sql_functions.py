"""SQL forms of the scoring rules.

``register_functions`` creates session-scoped SQL functions whose bodies are
plain SQL expressions, so queries that call them are planned like any other
expression and never start a Python worker.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from airshed.schemas import POLLUTANT_LABELS

_ARGS = "pm10 DOUBLE, pm25 DOUBLE, o3 DOUBLE, co DOUBLE, so2 DOUBLE"
_ACTIVE = " + ".join(f"CASE WHEN {c} > 0 THEN 1 ELSE 0 END" for c in ("pm10", "pm25", "o3", "co", "so2"))
_TOP = "greatest(pm10, pm25, o3, co, so2)"
_LABEL_CHAIN = " ".join(
    f"WHEN {c} = {_TOP} THEN '{label}'" for c, label in zip(("pm10", "pm25", "o3", "co", "so2"), POLLUTANT_LABELS)
)


def register_functions(spark: SparkSession, prefix: str = "") -> list[str]:
    """Register ``three_sub_index_met`` and ``get_prominent_pollutant`` for SQL.

    ``three_sub_index_met(pm10, pm25, o3, co, so2)`` is true when at least
    three arguments are strictly above zero; ``get_prominent_pollutant(...)``
    returns the label of the greatest argument, earlier labels winning ties,
    or null when none is positive.  Returns the registered names.
    """
    gate = f"{prefix}three_sub_index_met"
    label = f"{prefix}get_prominent_pollutant"
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {gate}({_ARGS}) RETURNS BOOLEAN "
        f"RETURN ({_ACTIVE}) >= 3"
    )
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {label}({_ARGS}) RETURNS STRING "
        f"RETURN CASE WHEN {_TOP} > 0 THEN CASE {_LABEL_CHAIN} END END"
    )
    return [gate, label]
