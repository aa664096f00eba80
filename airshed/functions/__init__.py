"""Column expressions shared by every layer.

All of them are built from ``pyspark.sql.functions``, so they stay inside
whole-stage code generation and never call into Python.
"""

from airshed.functions.calendar import calendar_columns, hour_start, iso_weekday
from airshed.functions.keys import coordinate_text, location_key, time_key, timestamp_text
from airshed.functions.paths import landing_path
from airshed.functions.scoring import (
    active_count,
    conditional_aqi,
    has_min_pollutants,
    prominent_pollutant,
)
from airshed.functions.sql_functions import register_functions

__all__ = [
    "active_count",
    "calendar_columns",
    "conditional_aqi",
    "coordinate_text",
    "has_min_pollutants",
    "hour_start",
    "iso_weekday",
    "location_key",
    "prominent_pollutant",
    "register_functions",
    "time_key",
    "timestamp_text",
]
