"""Layer store semantics, loads and their replay safety."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F
from airshed.operators.rollups import daily_by_region, hourly_by_region
from airshed.plans import loads as LD
from airshed.schemas import DAILY, LANDED_FILES
from airshed.sources.tables import read_table
from tests.builders import frames, psi_row


def _daily_rows(spark, rows):
    return spark.createDataFrame(rows, DAILY)


def _landed(spark, docs):
    rows = [
        (path, feed, day, content, len(content.encode()), dt.datetime(2025, 5, 10, 18, i))
        for i, (path, feed, day, content) in enumerate(docs)
    ]
    return spark.createDataFrame(rows, LANDED_FILES)


def _doc(items, regions):
    return json.dumps({"code": 0, "data": {"regions": regions, "items": items}}, indent=2)


def test_document_load_merges_and_reloading_changes_nothing(spark, tmp_path):
    day = dt.date(2025, 5, 9)
    regions = [{"name": "east", "latitude": 1.35, "longitude": 103.94}, {"name": "West ", "latitude": 1.35, "longitude": 103.7}]
    items = [
        {"timestamp": "2025-05-09T01:00:00+08:00", "updated_at": "2025-05-09T01:15:00+08:00",
         "readings": {"pm10": {"east": 40, " EAST": 41, "west": None, "nowhere": 3}, "o3": {"east": 10}}},
        {"timestamp": "not a time", "updated_at": None, "readings": {"pm10": {"east": 1}}},
    ]
    landed = _landed(spark, [("PSI/2025_05_09/a.json", "psi", day, _doc(items, regions)),
                             ("PSI/2025_05_09/b.json", "psi", day, "<html>502</html>")])
    raw_path = str(tmp_path / "psi_readings")
    existing, _ = frames(spark, [psi_row(day, 1, 0, "east", 1.0, 1.0, 1.0, 1.0, 1.0,
                                         updated=dt.datetime(2025, 5, 9, 1, 5))], [])
    LD.append_raw(existing, raw_path, "psi")
    LD.load_documents(spark, landed, "psi", dt.datetime(2025, 5, 11), raw_path, str(tmp_path / "rejects"))
    first = sorted(LD.read_raw(spark, raw_path, "psi").collect())
    kept = {r.region: r for r in first}
    assert set(kept) == {"east", "west"}
    assert kept["east"].pm10 == 41.0 and kept["east"].o3 == 10.0
    assert kept["west"].latitude == 1.35 and kept["west"].pm10 is None
    rejects = spark.read.parquet(str(tmp_path / "rejects")).collect()
    assert [(r.region, r.reject_reason) for r in rejects] == [("nowhere", "missing_coordinates")]
    LD.load_documents(spark, landed, "psi", dt.datetime(2025, 5, 12), raw_path, str(tmp_path / "rejects"))
    assert sorted(LD.read_raw(spark, raw_path, "psi").collect()) == first


def test_history_load_appends_valid_lines_and_quarantines_rejects(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    staged = read_table(spark, folder, "psi_staged")
    sites = read_table(spark, folder, "sites")
    raw_path, rejects_path = str(tmp_path / "raw"), str(tmp_path / "rejects")
    LD.load_history(staged, "psi", "2025-06-01 00:00:00", raw_path, rejects_path, sites)
    raw = LD.read_raw(spark, raw_path, "psi")
    rejects = spark.read.parquet(rejects_path)
    assert raw.count() + rejects.count() == staged.count()
    assert raw.where(F.col("reading_date").isNull() | F.col("region").isNull()).count() == 0
    assert raw.select("source_file", "source_md5").distinct().count() == raw.select("source_file").distinct().count()
    assert {r[0] for r in raw.select(F.unix_micros("load_ts")).distinct().collect()} == {1748736000000000}


def test_loading_tied_files_again_changes_nothing(spark, tmp_path):
    """Two files hold the same reading with equal ``updated_at`` and different values."""
    day = dt.date(2025, 5, 9)
    regions = [{"name": "east", "latitude": 1.35, "longitude": 103.94}]

    def item(value):
        return [{"timestamp": "2025-05-09T01:00:00+08:00", "updated_at": "2025-05-09T01:15:00+08:00", "readings": {"pm10": {"east": value}}}]

    landed = _landed(spark, [("a.json", "psi", day, _doc(item(20), regions)), ("b.json", "psi", day, _doc(item(10), regions))])
    raw_path = str(tmp_path / "psi_readings")
    LD.append_raw(frames(spark, [], [])[0], raw_path, "psi")
    LD.load_documents(spark, landed, "psi", dt.datetime(2025, 5, 11), raw_path)
    first = LD.read_raw(spark, raw_path, "psi").collect()
    assert [(r.region, r.source_file, r.pm10) for r in first] == [("east", "b.json", 10.0)]
    for hour in (1, 2):
        LD.load_documents(spark, landed, "psi", dt.datetime(2025, 5, 12, hour), raw_path)
        assert LD.read_raw(spark, raw_path, "psi").collect() == first
