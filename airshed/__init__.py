"""airshed: air-quality analytics on Spark.

Hourly pollutant readings from two feeds (PSI with sub-indices, and PM2.5) are
landed, validated, merged, cleaned and joined, modelled as a star schema, scored
with an air quality index (AQI) and rolled up by hour and day.  Reporting
queries answer the questions a dashboard asks: the most and least polluted
regions, hourly trends, pollutant breakdowns and map data.

Layout:

* ``functions``  Column expressions (scoring, keys, calendar parts, parsing).
* ``sources``    Readers for raw tables, landed JSON documents, staged history
                 lines, and the date-partitioned layer store.
* ``operators``  DataFrame -> DataFrame transformations (merge, clean, model,
                 rollups, reports, profiles, data-quality checks).
* ``plans``      Runnable jobs of ``(spark, data_dir, ...)`` that compose the
                 above: loads, rebuilds, refreshes, reports.
* ``streaming``  Structured Streaming jobs that keep raw tables and layers
                 current as files and rows arrive.
"""

__version__ = "0.1.0"
