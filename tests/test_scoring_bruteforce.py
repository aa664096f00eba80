"""Scoring expressions against a plain-Python statement of the rules, over generated rows."""

import itertools
import random

from airshed.functions import active_count, conditional_aqi, has_min_pollutants, prominent_pollutant

LABELS = ("PM10", "PM2.5", "O3", "CO", "SO2")
VALUES = (None, -1.0, 0.0, 0.5, 10.0, 40.0, 55.0)


def expected(row, insufficient=0.0):
    vals = [v for v in row if v is not None]
    active = sum(1 for v in vals if v > 0)
    top = max(vals) if vals else None
    label = None
    if top is not None and top > 0:
        label = next(lab for lab, v in zip(LABELS, row) if v == top)
    aqi = top if active >= 3 else insufficient
    return active, active >= 3, label, aqi


def test_scoring_matches_python_rules(spark):
    rng = random.Random(7)
    rows = [tuple(rng.choice(VALUES) for _ in range(5)) for _ in range(3000)]
    rows += [tuple(v) for v in itertools.product((0.0, 40.0), repeat=5)]
    df = spark.createDataFrame(rows, "pm10 double, pm25 double, o3 double, co double, so2 double")
    got = df.select(
        "*",
        active_count().alias("active"),
        has_min_pollutants().alias("passes"),
        prominent_pollutant().alias("label"),
        conditional_aqi().alias("aqi"),
        conditional_aqi(insufficient=None).alias("aqi_or_null"),
    ).collect()
    for r in got:
        row = tuple(r[:5])
        assert (r.active, r.passes, r.label, r.aqi) == expected(row), row
        assert r.aqi_or_null == expected(row, None)[3], row
