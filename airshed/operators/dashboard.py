"""One dashboard refresh as data: every panel for the chosen date and region.

``dashboard_panels`` returns the panels as separate DataFrames;
``dashboard_frame`` stacks them into one long table with a ``panel`` column,
so a whole refresh is one Spark job whose shared inputs (the hourly and daily
layers) are computed once and reused across panels.  The default date is the
latest date of the hourly layer and the default region the first region in
ascending order, as the pickers preselect them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.operators import reports as R

PANEL_SCHEMA = (
    "panel string, measurement_date date, region string, label string, hour int, "
    "latitude double, longitude double, value double"
)


def dashboard_panels(hourly: DataFrame, daily: DataFrame, wide: DataFrame, date=None, region: str | None = None) -> dict[str, DataFrame]:
    """Date and region pickers, extremes, breakdowns, hourly series and map data."""
    return {
        "date_picker": R.available_dates(hourly),
        "region_picker": R.available_regions(hourly),
        "most_polluted": R.most_polluted(daily, date),
        "least_polluted": R.least_polluted(daily, date),
        "most_polluted_breakdown": R.most_polluted_breakdown(daily, date),
        "least_polluted_breakdown": R.least_polluted_breakdown(daily, date),
        "hourly_aqi": R.hourly_aqi_series(hourly, date, region),
        "hourly_subindex": R.hourly_subindex_long(hourly, date, region),
        "map": R.peak_by_location(wide, date),
    }


def dashboard_frame(hourly: DataFrame, daily: DataFrame, wide: DataFrame, date=None, region: str | None = None) -> DataFrame:
    """All panels of one refresh stacked as ``(panel, measurement_date, region, label, hour, latitude, longitude, value)``."""
    p = dashboard_panels(hourly, daily, wide, date, region)
    none_s = F.lit(None).cast("string")
    none_i = F.lit(None).cast("int")
    none_d = F.lit(None).cast("double")

    def frame(name, df, date_col=None, region_col=None, label=None, hour=None, lat=None, lon=None, value=None):
        return df.select(
            F.lit(name).alias("panel"),
            (F.col(date_col) if date_col else F.lit(None).cast("date")).alias("measurement_date"),
            (F.col(region_col) if region_col else none_s).alias("region"),
            (label if label is not None else none_s).alias("label"),
            (hour if hour is not None else none_i).alias("hour"),
            (lat if lat is not None else none_d).alias("latitude"),
            (lon if lon is not None else none_d).alias("longitude"),
            (value if value is not None else none_d).alias("value"),
        )

    parts = [
        frame("date_picker", p["date_picker"], date_col="measurement_date"),
        frame("region_picker", p["region_picker"], region_col="region"),
        frame("most_polluted", p["most_polluted"], "measurement_date", "region", value=F.col("max_aqi")),
        frame("least_polluted", p["least_polluted"], "measurement_date", "region", value=F.col("min_aqi")),
        frame("most_polluted_breakdown", p["most_polluted_breakdown"], "measurement_date", "region",
              label=F.col("pollutant"), value=F.col("sub_index")),
        frame("least_polluted_breakdown", p["least_polluted_breakdown"], "measurement_date", "region",
              label=F.col("pollutant"), value=F.col("sub_index")),
        frame("hourly_aqi", p["hourly_aqi"], hour=F.col("hour"), value=F.col("aqi")),
        frame("hourly_subindex", p["hourly_subindex"], label=F.col("pollutant"), hour=F.col("hour"),
              value=F.col("sub_index")),
        frame("map", p["map"], "measurement_date", "region", lat=F.col("latitude"), lon=F.col("longitude"),
              value=F.col("max_aqi")),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
