"""Approximate queries against exact answers computed by DuckDB."""

import math
import os

import pytest

from airshed.plans import reports
from airshed.plans.common import wide as wide_job
from tests.compare import duck


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_distinct_regions_estimate(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    exact = dict(duck(path).execute(
        "SELECT reading_date, count(DISTINCT region) FROM psi_readings GROUP BY reading_date"
    ).fetchall())
    got = {r.reading_date: r.regions_estimate for r in reports.approx_distinct_regions_per_day(spark, path).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        if n <= 100:
            assert got[day] == n, day
        else:
            assert abs(got[day] - n) <= 0.05 * n


def test_aqi_percentiles_are_values_within_one_percent_rank(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    values = {}
    for r in wide_job(spark, path).select("region", "year", "month", "aqi").collect():
        values.setdefault((r.region, r.year, r.month), []).append(r.aqi)
    for r in reports.approx_aqi_percentiles(spark, path).collect():
        vals = sorted(values[(r.region, r.year, r.month)])
        assert r.readings == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * len(vals))
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, (q, v)
            assert min(abs(k - target) for k in ranks) <= max(1, 0.01 * len(vals))
