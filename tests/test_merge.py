"""Merge rules: order independence, idempotence, insert-only, corrections."""

import datetime as dt
import os

from pyspark.sql import functions as F

from airshed.operators.merge import correction_log, exact_duplicate_rows, merge_readings, ordered_batch_replay
from airshed.sources.tables import read_table
from tests.builders import frames, psi_row

D = dt.date(2025, 5, 9)
T0 = dt.datetime(2025, 5, 10, 2)


def test_merge_does_not_depend_on_order_or_partitions(spark, data_root):
    raw = read_table(spark, os.path.join(data_root, "odd"), "psi_readings")
    a = sorted(merge_readings(raw).collect())
    b = sorted(merge_readings(raw.repartition(7, F.rand(3)).orderBy(F.rand(5))).collect())
    assert a == b


def test_merge_is_idempotent(spark, data_root):
    raw = read_table(spark, os.path.join(data_root, "odd"), "psi_readings")
    once = merge_readings(raw)
    assert sorted(merge_readings(once).collect()) == sorted(once.collect())
    assert once.count() == raw.select("ts", "region").distinct().count()


def test_upsert_and_insert_only_choose_as_documented(spark):
    rows = [
        psi_row(D, 0, 0, "east", 10.0, 10.0, 10.0, 1.0, 1.0, updated=dt.datetime(2025, 5, 9, 0, 10), load=T0),
        # a correction with a later updated_at, loaded later
        psi_row(D, 0, 0, "east", 20.0, 20.0, 20.0, 1.0, 1.0, updated=dt.datetime(2025, 5, 9, 0, 20),
                load=T0 + dt.timedelta(hours=1)),
        # a stale revision: older updated_at, loaded last
        psi_row(D, 0, 0, "east", 5.0, 5.0, 5.0, 1.0, 1.0, updated=dt.datetime(2025, 5, 9, 0, 5),
                load=T0 + dt.timedelta(hours=2)),
        # an exact replay of the first row
        psi_row(D, 0, 0, "east", 10.0, 10.0, 10.0, 1.0, 1.0, updated=dt.datetime(2025, 5, 9, 0, 10), load=T0),
        # null updated_at ranks below any time
        psi_row(D, 1, 0, "west", 1.0, 1.0, 1.0, 1.0, 1.0, load=T0 + dt.timedelta(hours=3)),
    ]
    rows[-1] = rows[-1][:5] + (None,) + rows[-1][6:]
    rows.append(psi_row(D, 1, 0, "west", 2.0, 2.0, 2.0, 2.0, 2.0, updated=dt.datetime(2025, 5, 9, 1, 1), load=T0))
    psi, _ = frames(spark, rows, [])
    up = {r.region: r.pm10 for r in merge_readings(psi).collect()}
    assert up == {"east": 20.0, "west": 2.0}
    first = {r.region: r.pm10 for r in merge_readings(psi, mode="insert_only").collect()}
    assert first == {"east": 10.0, "west": 2.0}
    log = {r.region: r for r in correction_log(psi).collect()}
    assert log["east"].versions == 3 and log["east"].stale_last is True
    assert log["west"].versions == 2 and log["west"].stale_last is True
    dups = exact_duplicate_rows(psi).collect()
    assert len(dups) == 1 and dups[0].copies == 2


def test_batch_replay_ends_in_the_merged_state(spark, data_root):
    raw = read_table(spark, os.path.join(data_root, "sf0.001"), "psi_readings")
    steps = ordered_batch_replay(raw).orderBy("step").collect()
    assert [s.step for s in steps] == list(range(1, len(steps) + 1))
    assert steps[-1].keys_total == merge_readings(raw).count()
    assert sum(s.rows for s in steps) == raw.count()
    assert all(s.keys_changed >= 0 for s in steps)
