"""Withdrawal of loads from stored tables."""

import datetime as dt
from airshed.plans.rollback import load_date

D1, D2 = dt.date(2025, 5, 8), dt.date(2025, 5, 9)


def instant(day, hour):
    return dt.datetime(2025, 5, day, hour, tzinfo=dt.timezone.utc)


def test_load_dates_are_local_whatever_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", name)
            times = spark.sql("SELECT timestamp_seconds(s) AS load_ts FROM VALUES (1740758399), (1740758400), (-1) t(s)")
            assert [r[0] for r in times.select(load_date()).collect()] == [dt.date(2025, 2, 28), dt.date(2025, 3, 1), dt.date(1970, 1, 1)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
