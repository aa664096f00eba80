"""Runnable jobs: each takes a SparkSession and the folder holding the source tables.

Optional keyword arguments carry the query parameters (report date, region,
``k``, load time...) with the defaults a dashboard or a scheduler would use.
"""
