"""Plan checks: scans are pruned and filtered, and no query leaves the JVM."""

import datetime as dt
import os

import pytest

from airshed import storage
from airshed.operators import merge as M
from airshed.operators.clean import unified_readings
from airshed.plans import model, reports
from tests.builders import frames, pm25_row, psi_row


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_filter_reaches_the_scan(spark, data_root):
    plan = _plan(model.join_feeds(spark, os.path.join(data_root, "sf0.001")))
    assert "PushedFilters: [IsNotNull(region), Not(EqualTo(region,national))]" in plan or "Not(EqualTo(region,national))" in plan


def test_single_shuffle_for_merge_and_join(spark, data_root):
    old = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df = model.join_feeds(spark, os.path.join(data_root, "sf0.001"))
        plan = _plan(df)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", old)
    assert plan.count("Exchange hashpartitioning") == 1


def test_single_date_report_reads_only_readings_of_that_date(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    report = reports.most_polluted(spark, folder, "2025-02-03")
    lines = report._jdf.queryExecution().optimizedPlan().toString().splitlines()
    above_scans = [above for above, line in zip(lines, lines[1:]) if "Relation [" in line]
    assert above_scans and all("Filter" in line and "2025-02-03" in line for line in above_scans)


def test_batch_replay_shuffles_raw_rows_once(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(M, "running_totals", lambda df, *_, **__: seen.append(df) or df.selectExpr("*", "1 AS _position", "1 AS _running"))
    raw, _ = frames(spark, [psi_row(dt.date(2025, 5, 9), 0, 0, "east", 1.0, 1.0, 1.0, 1.0, 1.0)], [])
    M.ordered_batch_replay(raw)
    assert _plan(seen[0]).count("Exchange hashpartitioning(ts") == 1


def test_document_merge_shuffles_once_and_leaves_out_known_rows(spark):
    day, at = dt.date(2025, 5, 9), dt.datetime(2025, 5, 10)
    old, new = (psi_row(day, 0, 0, "east", v, v, v, 1.0, 1.0, updated=dt.datetime(2025, 5, 9, h), load=at) for v, h in ((1.0, 1), (2.0, 2)))
    again = (*old[:-1], at + dt.timedelta(hours=1))
    stored, arrived, nothing = (frames(spark, rows, [])[0] for rows in ([old], [new, again], []))
    resolved = M.resolve_versions(stored, nothing, arrived)
    assert _plan(resolved).count("Exchange ") == 1
    assert sorted((r.pm10, r.current) for r in resolved.collect()) == [(1.0, False), (2.0, True)]


def test_tasks_that_sort_readings_grow_in_number_with_the_rows(spark, monkeypatch):
    monkeypatch.setattr(storage, "TASK_ROWS", 10)
    day = dt.date(2025, 5, 9)
    rows = [(h, m) for h in range(24) for m in range(60)]
    psi, pm25 = frames(spark, [psi_row(day, h, m, "east", 1.0, 1.0, 1.0, 1.0, 1.0) for h, m in rows], [pm25_row(day, h, m, "east", 1.0) for h, m in rows])
    unified = unified_readings(psi, pm25, by_time=True)
    assert unified.count() == len(rows)
    assert unified.rdd.getNumPartitions() >= 2 * len(rows) // 10
