"""Manifests, fetching and landing, with a fetcher that needs no network."""

import datetime as dt
import json

from airshed.operators.downloads import request_manifest
from airshed.sources.acquire import (
    audit_landing_folder,
    daily_feed_download,
    download_with_retries,
    fetch_feeds,
    land_payloads,
    previous_day_manifest,
)


def test_manifest_covers_both_ends_and_is_empty_when_reversed(spark):
    rows = request_manifest(spark, "2025-01-01", "2025-05-09").collect()
    assert len(rows) == 258
    assert {r.feed for r in rows} == {"psi", "pm2.5"}
    assert request_manifest(spark, "2025-05-09", "2025-01-01").collect() == []


def test_yesterday_is_measured_in_local_time(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        before = previous_day_manifest(spark, dt.datetime(2025, 5, 9, 15, 59, tzinfo=dt.timezone.utc)).collect()
        after = previous_day_manifest(spark, dt.datetime(2025, 5, 9, 16, 0, tzinfo=dt.timezone.utc)).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert {r.request_date for r in before} == {dt.date(2025, 5, 8)}
    assert {r.request_date for r in after} == {dt.date(2025, 5, 9)}


class ScriptedFetcher:
    """Answers made up for the test: a document, a 404, an exception and a 200 that is not JSON."""

    def __call__(self, feed, day):
        if day == dt.date(2025, 5, 1):
            return 200, json.dumps({"data": {"items": [], "regions": []}, "feed": feed}), None
        if day == dt.date(2025, 5, 2):
            return 404, "not found", "HTTP 404: Not Found"
        if day == dt.date(2025, 5, 3):
            raise TimeoutError("read timed out")
        return 200, "<html>busy</html>", None


def test_failures_are_recorded_and_only_good_payloads_land(spark, tmp_path):
    manifest = request_manifest(spark, "2025-05-01", "2025-05-04", feeds=("psi",))
    fetched = {r.request_date.day: r for r in fetch_feeds(manifest, ScriptedFetcher(), parallelism=2).collect()}
    assert fetched[1].ok and fetched[1].http_status == 200
    assert not fetched[2].ok and fetched[2].http_status == 404
    assert not fetched[3].ok and fetched[3].http_status is None and "TimeoutError" in fetched[3].error
    assert not fetched[4].ok and fetched[4].http_status == 200 and fetched[4].error
    audit = {
        r.request_date.day: r.status
        for r in daily_feed_download(spark, str(tmp_path / "landing"), str(tmp_path / "log"), fetcher=ScriptedFetcher(),
                                     manifest=manifest).collect()
    }
    assert audit == {1: "landed", 2: "missing", 3: "missing", 4: "missing"}
    assert spark.read.parquet(str(tmp_path / "log")).count() == 4


def test_landing_twice_keeps_one_file_per_feed_day(spark, tmp_path):
    manifest = request_manifest(spark, "2025-05-01", "2025-05-01", feeds=("psi",))
    for _ in range(2):
        land_payloads(fetch_feeds(manifest, ScriptedFetcher()), str(tmp_path))
    rows = audit_landing_folder(manifest, spark, str(tmp_path)).collect()
    assert [(r.landed_files, r.status) for r in rows] == [(1, "landed")]


class RecoveringFetcher:
    """Answers made up for the test: each day fails as many times as its number says, then gives a document."""

    def __init__(self):
        self.asked = {}

    def __call__(self, feed, day, batch):
        self.asked[day] = self.asked.get(day, 0) + 1
        return (200, json.dumps({"batch": batch}), None) if self.asked[day] > day.day else (502, None, "bad gateway")


def test_failed_requests_are_repeated_until_they_succeed(spark, tmp_path):
    days = [dt.date(2025, 4, 30) + dt.timedelta(days=n) for n in range(1, 5)]
    manifest = spark.createDataFrame([("b1", "psi", day) for day in days], "batch string, feed string, request_date date")
    got = download_with_retries(manifest, str(tmp_path / "landing"), str(tmp_path / "log"), RecoveringFetcher(), wait=0.01)
    rows = {r.request_date.day: tuple(r)[3:] for r in got.collect()}
    failed = (3, "failed", 502, "bad gateway")
    assert rows == {1: (2, "landed", 200, None), 2: (3, "landed", 200, None), 3: failed, 4: failed}
    assert spark.read.parquet(str(tmp_path / "log")).count() == 11
    landed = audit_landing_folder(manifest.select("feed", "request_date"), spark, str(tmp_path / "landing")).collect()
    assert {r.request_date.day: r.status for r in landed} == {1: "landed", 2: "landed", 3: "missing", 4: "missing"}
