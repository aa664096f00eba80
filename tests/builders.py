"""Small raw tables built by the tests (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from airshed.schemas import PM25_RAW, PSI_RAW

LOAD = dt.datetime(2025, 5, 10, 2, 0, 0)
COORDS = {
    "east": (1.35, 103.94),
    "west": (1.35, 103.70),
    "north": (1.42, 103.82),
    "south": (1.29, 103.82),
    "central": (1.35, 103.82),
    "national": (None, None),
}


def psi_row(day, hh, mm, region, pm10, pm25, o3, co, so2, updated=None, load=LOAD, source="psi.json", psi=None, no2=0.0):
    ts = dt.datetime.combine(day, dt.time(hh, mm))
    lat, lon = COORDS.get(region, (1.0, 103.0))
    return (day, ts, region, lat, lon, updated or ts, psi, pm10, pm25, o3, co, so2, no2, source, "md5", load)


def pm25_row(day, hh, mm, region, value, updated=None, load=LOAD, source="pm25.json"):
    ts = dt.datetime.combine(day, dt.time(hh, mm))
    lat, lon = COORDS.get(region, (1.0, 103.0))
    return (day, ts, region, lat, lon, updated or ts, value, source, "md5", load)


def frames(spark, psi_rows, pm25_rows):
    return spark.createDataFrame(psi_rows, PSI_RAW), spark.createDataFrame(pm25_rows, PM25_RAW)


def edge_case_tables(spark):
    """PSI rows for one day covering the gate, ties, nulls, negatives and unmatched rows.

    The PM2.5 feed has a partner for every PSI row except central, plus an
    unmatched east row at 02:00.
    """
    d = dt.date(2025, 5, 9)
    psi = [
        psi_row(d, 0, 0, "east", 30.0, 55.0, 10.0, 5.0, 3.0),
        psi_row(d, 0, 30, "east", 10.0, 45.0, 20.0, 5.0, 3.0),
        psi_row(d, 1, 0, "east", 40.0, 40.0, 10.0, 0.0, 0.0),
        psi_row(d, 0, 0, "west", 80.0, 20.0, None, 0.0, 0.0),
        psi_row(d, 1, 0, "west", 0.0, 0.0, 12.0, 0.0, 0.0),
        psi_row(d, 0, 0, "north", None, None, None, None, None),
        psi_row(d, 0, 0, "south", 30.0, 45.0, 9.0, -1.0, 0.0),
        psi_row(d, 0, 0, "national", 99.0, 99.0, 99.0, 99.0, 99.0),
        psi_row(d, 0, 0, "central", 70.0, 70.0, 70.0, 70.0, 70.0),
    ]
    pm25 = [
        pm25_row(d, 0, 0, "east", 12.0),
        pm25_row(d, 0, 30, "east", None),
        pm25_row(d, 1, 0, "east", 8.0),
        pm25_row(d, 0, 0, "west", 5.0),
        pm25_row(d, 1, 0, "west", 5.0),
        pm25_row(d, 0, 0, "north", None),
        pm25_row(d, 0, 0, "south", 7.0),
        pm25_row(d, 0, 0, "national", 1.0),
        pm25_row(d, 2, 0, "east", 9.0),
    ]
    return frames(spark, psi, pm25)
