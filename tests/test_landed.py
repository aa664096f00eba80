"""Landed-document readers against a plain-Python parse of the same files."""

import datetime as dt
import hashlib
import json
import os
import re

import duckdb
import pytest

MEASURES = {"psi": ("psi", "pm10", "pm25", "o3", "co", "so2", "no2"), "pm2.5": ("pm25_hourly",)}
ISO = re.compile(r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.\d{1,9})?(Z|([+-])(\d{2}):(\d{2}))$")


def _local(text):
    if not isinstance(text, str):
        return None
    m = ISO.match(text.strip())
    if not m:
        return None
    try:
        wall = dt.datetime(*[int(m.group(i)) for i in range(1, 7)])
    except ValueError:
        return None
    if m.group(7):
        wall += dt.timedelta(microseconds=round(float(m.group(7)) * 1e6))
    off = 0 if m.group(8) == "Z" else (-1 if m.group(9) == "-" else 1) * (int(m.group(10)) * 60 + int(m.group(11)))
    return wall + dt.timedelta(minutes=480 - off)


def _num(v):
    if v is None or isinstance(v, bool):
        return None
    try:
        x = float(v)
    except (TypeError, ValueError):
        return None
    return x if abs(x) != float("inf") and x == x else None


def expected_rows(files, feed):
    out = []
    for path, f, content in files:
        if f != feed:
            continue
        try:
            doc = json.loads(content)
        except ValueError:
            continue
        if not isinstance(doc, dict) or not isinstance(doc.get("data"), dict):
            continue
        items = doc["data"].get("items")
        if not isinstance(items, list):
            continue
        coords = {}
        for r in doc["data"].get("regions") or []:
            name = (r.get("name") or "").strip().lower()
            if name not in coords:
                coords[name] = (_num(r.get("latitude")), _num(r.get("longitude")))
        md5 = hashlib.md5(content.encode("utf-8")).hexdigest()
        for it in items:
            ts = _local(it.get("timestamp"))
            if ts is None:
                continue
            values = {}
            for m in MEASURES[feed]:
                for key, v in ((it.get("readings") or {}).get(m) or {}).items():
                    region = key.strip().lower()
                    if not region:
                        continue
                    slot = values.setdefault(region, {})
                    x = _num(v)
                    if x is not None and (slot.get(m) is None or x > slot[m]):
                        slot[m] = x
                    slot.setdefault(m, None)
            for region, slot in values.items():
                lat, lon = coords.get(region, (None, None))
                out.append(
                    (ts.date(), ts, region, lat, lon, _local(it.get("updated_at")),
                     *[slot.get(m) for m in MEASURES[feed]], path, md5)
                )
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def _files(folder):
    return duckdb.sql(f"SELECT path, feed, content FROM read_parquet('{folder}/landed_files.parquet')").fetchall()


def test_history_files_read_as_numbered_text_lines(spark, tmp_path):
    from airshed.sources.history import read_history, standardize_pm25_history

    # made-up history files for the test
    folder = tmp_path / "history" / "pm25"
    folder.mkdir(parents=True)
    (folder / "a.csv").write_text(
        "timestamp,region,latitude,longitude,pm25_hourly\n"
        "2024-06-01 01:00:00, East ,1.35,103.94,12\n"
        '2024-06-01T02:00:00+08:00,"west, outer",,,n/a\n'
        "\n"
        "2024-06-01 03:00:00,north,1.42,103.82,\n"
    )
    (folder / "b.csv").write_text("timestamp,region,latitude,longitude,pm25_hourly\n2024-06-02 00:00:00,,1,2,3\n")
    rows = sorted(tuple(r) for r in read_history(spark, str(tmp_path / "history"), "pm2.5").collect())
    assert rows[0][:2] == ("pm25/a.csv", 2) and rows[0][3] == " East "
    assert rows[1][:4] == ("pm25/a.csv", 3, "2024-06-01T02:00:00+08:00", "west, outer")
    assert rows[2][:2] == ("pm25/a.csv", 5)
    assert rows[3][:2] == ("pm25/b.csv", 2)
    std = {(r.source_file, r.line_number): r for r in standardize_pm25_history(read_history(spark, str(tmp_path / "history"), "pm2.5")).collect()}
    assert std[("pm25/a.csv", 2)].region == "east" and std[("pm25/a.csv", 2)].reject_reason is None
    assert std[("pm25/a.csv", 3)].reject_reason == "bad_measure"
    assert std[("pm25/a.csv", 5)].pm25_hourly is None and std[("pm25/a.csv", 5)].reject_reason is None
    assert std[("pm25/b.csv", 2)].reject_reason == "blank_region"
