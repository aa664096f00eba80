"""Unexpected shapes and names in landed documents, and impossible times (all made up for the tests)."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from airshed.functions.parsing import reading_time
from airshed.schemas import LANDED_FILES

REGIONS = [{"name": "east", "latitude": 1.35, "longitude": 103.94}]
TIME = "2025-05-09T01:00:00+08:00"


def landed(spark, *contents):
    day = dt.date(2025, 5, 9)
    rows = [(f"{i}.json", "pm2.5", day, c, len(c), dt.datetime(2025, 5, 10)) for i, c in enumerate(contents)]
    return spark.createDataFrame(rows, LANDED_FILES)


def document(readings, regions=REGIONS):
    return json.dumps({"data": {"regions": regions, "items": [{"timestamp": TIME, "updated_at": TIME, "readings": readings}]}})


@pytest.mark.parametrize("text, good", [
    ("2025-05-09 00:00:59", True), ("2025-05-09 00:00:60", False), ("2025-05-09T00:00:60+08:00", False),
    ("2025-05-09T00:00:00.5+08:00", False), ("2025-02-30 00:00:00", False), ("2025-05-09T00:00:00+08:00", True),
])
def test_only_possible_whole_seconds_are_times(spark, text, good):
    assert (spark.range(1).select(reading_time(F.lit(text))).first()[0] is not None) == good
