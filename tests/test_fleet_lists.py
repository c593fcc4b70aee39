"""The maintenance list against the single checks it combines, and forecasts far ahead."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import rows_of, tables_dir
from pyspark.sql import functions as F

from dwell import schemas
from dwell.operators import battery, configs, fleet
from dwell.operators.report import latest_battery
from dwell.plans.fleet import detection_anomalies_job
from dwell.sources.tables import read_configs, read_detections

START, END = "2026-12-01 00:00:00", "2026-12-31 23:59:59"


def test_quarantine_holds_whole_readings(spark):
    det = read_detections(spark, tables_dir("odd"))
    reasons = detection_anomalies_job(spark, tables_dir("odd"))
    held = spark.read.parquet(*reasons.inputFiles()).drop("reasons")
    assert rows_of(held) == rows_of(det.join(reasons, "id", "left_semi").select(*held.columns)) != []
    assert set(held.columns) == set(det.columns)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_maintenance_list_combines_its_checks(spark, scale):
    det, conf = read_detections(spark, tables_dir(scale)), read_configs(spark, tables_dir(scale))
    # One device reports only after the period, another never closed its door.
    late, never = dt.datetime(2027, 1, 2), dt.datetime(2026, 12, 30)
    extra = spark.createDataFrame([(-1, late, late, "late", 0, 90, 7), (-2, never, never, "open", 1, 90, 7)], schemas.DETECTIONS)
    det = det.unionByName(extra)
    silent = {r.mac for r in fleet.silent_devices(det, conf, END).collect()}
    low = {r.mac for r in latest_battery(det, START, END).where("battery < 20").collect()}
    left = {r.mac for r in fleet.stuck_open(det, START, END).where("open_for_s > 1800").collect()}
    newest = {}
    for r in configs.first_error(configs.normalize_configs(conf)).collect():
        newest[r.mac.upper()] = max(newest.get(r.mac.upper(), (dt.datetime.min, 0, None)), (r.updated_at, r.device_id, r.first_error), key=lambda x: x[:2])
    wrong = {mac for mac, (_, _, error) in newest.items() if error}
    got = fleet.maintenance_list(det, conf, START, END).collect()
    assert len(got) == len({r.mac for r in got})
    assert {r.mac: (r.silent, r.low_battery, r.left_open, r.bad_config) for r in got} == {
        mac: (mac in silent, mac in low, mac in left, mac in wrong) for mac in silent | low | left | wrong}
    assert {"LATE", "OPEN"} <= {r.mac for r in got}


def test_forecasts_end_with_the_year_9999(spark):
    def rows(mac, fall_every):
        return [(i, t := dt.datetime(2026, 12, 1) + dt.timedelta(seconds=i), t, mac, 1, 50 - (i >= fall_every), 7) for i in range(20)]

    # Both lines fall; the second is made nearly flat by a later reading of the first level.
    day = dt.datetime(2026, 12, 30)
    flat = [(100 + i, day + dt.timedelta(seconds=i), day, "B", 1, 50, 7) for i in range(20)]
    det = spark.createDataFrame(rows("A", 10) + [(i + 50, t, t, "B", 1, b, 7) for i, t, _, _, _, b, _ in rows("B", 20)] + flat, schemas.DETECTIONS)
    got = {r.mac: (r.slope_per_day, r.empty_at) for r in battery.drain_forecast(det, START, END).select("mac", "slope_per_day", F.col("empty_at").cast("string")).collect()}
    assert got["A"][0] < 0 and got["A"][1].startswith("2026-12-01")
    assert got["B"] == (0.0, None)
