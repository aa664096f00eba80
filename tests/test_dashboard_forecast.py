"""The dashboard refresh equals its standalone reports; the forecast beats persistence on held-out days."""

import datetime as dt
import os

from airshed.plans import reports


def test_dashboard_panels_equal_their_reports(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    frame = reports.dashboard_render(spark, folder).collect()
    panels = {}
    for r in frame:
        panels.setdefault(r.panel, []).append(r)

    def rows(name, *cols):
        return sorted(tuple(getattr(r, c) for c in cols) for r in panels.get(name, []))

    assert rows("date_picker", "measurement_date") == sorted(
        (r.measurement_date,) for r in reports.available_dates(spark, folder).collect()
    )
    assert rows("region_picker", "region") == sorted((r.region,) for r in reports.available_regions(spark, folder).collect())
    assert rows("most_polluted", "measurement_date", "region", "value") == sorted(
        tuple(r) for r in reports.most_polluted(spark, folder).collect()
    )
    assert rows("least_polluted", "measurement_date", "region", "value") == sorted(
        tuple(r) for r in reports.least_polluted(spark, folder).collect()
    )
    assert rows("most_polluted_breakdown", "measurement_date", "region", "label", "value") == sorted(
        tuple(r) for r in reports.most_polluted_breakdown(spark, folder).collect()
    )
    assert rows("hourly_aqi", "hour", "value") == sorted(tuple(r) for r in reports.hourly_aqi_series(spark, folder).collect())
    assert rows("hourly_subindex", "hour", "label", "value") == sorted(
        tuple(r) for r in reports.hourly_subindex_long(spark, folder).collect()
    )
    assert rows("map", "measurement_date", "region", "latitude", "longitude", "value") == sorted(
        tuple(r) for r in reports.peak_by_location(spark, folder).collect()
    )


def test_forecast_beats_persistence_on_held_out_days(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    rows = reports.daily_aqi_forecast(spark, folder).collect()
    regions = {r.region for r in reports.available_regions(spark, folder).collect()}
    assert {r.region for r in rows} == regions and len(rows) == len(regions)
    for r in rows:
        assert r.forecast_date == r.last_date + dt.timedelta(days=1)
        assert r.predicted_aqi >= 0
    first = rows[0]
    assert first.holdout_rows > 0 and first.train_rows > first.holdout_rows
    assert first.model_rmse < first.persistence_rmse


def test_dashboard_from_stored_layers_equals_raw_path(spark, data_root, tmp_path):
    from airshed.plans.layers import full_layer_rebuild
    from airshed.plans.serve import dashboard_from_layers

    folder = os.path.join(data_root, "sf0.001")
    full_layer_rebuild(spark, folder, root=str(tmp_path)).count()
    served = dashboard_from_layers(spark, str(tmp_path)).collect()
    assert sorted(served) == sorted(reports.dashboard_render(spark, folder).collect())
    day = max(r.measurement_date for r in served if r.panel == "date_picker")
    plan = dashboard_from_layers(spark, str(tmp_path), date=day)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(measurement_date" in plan
