"""Column expressions: durations, cards, dates, calibration, addresses, energy."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from dwell.functions.battery import battery_percent
from dwell.functions.labels import battery_band, duration_text
from dwell.functions.network import clean_text, is_ipv4
from dwell.functions.time import hms, spanish_long_date
from dwell.operators.energy import battery_runtime, daily_energy
from dwell import schemas


def _one_col(spark, values, expr, dtype):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_hms(spark):
    assert _one_col(spark, [0, 90061, 3020399, 3020400, None], hms, "long") == [
        "00:00:00", "25:01:01", "838:59:59", "838:59:59", None]


def _js_to_fixed_1(seconds: int) -> str:
    # JavaScript rounds the exact binary value of the double, ties up.
    exact = Decimal(seconds / 3600)
    return str(exact.quantize(Decimal("0.1"), rounding=ROUND_HALF_UP))


def test_duration_text(spark):
    got = _one_col(spark, [59, 60, 90, 3599, 3600, 4140, 4500], duration_text, "long")
    assert got == ["59 segundos", "1 min", "2 min", "60 min", "1.0 horas", "1.1 horas", "1.3 horas"]


def test_duration_text_hours_follow_binary_doubles(spark):
    values = list(range(3600, 3020400, 179))
    got = _one_col(spark, values, duration_text, "long")
    assert got == [f"{_js_to_fixed_1(s)} horas" for s in values]


def test_spanish_long_date(spark):
    got = _one_col(spark, [dt.datetime(2024, 1, 8, 9, 5, 7), dt.datetime(2026, 12, 31, 23, 0, 0)],
                   spanish_long_date, "timestamp_ntz")
    assert got == ["lunes, 8 de enero de 2024 9:05:07", "jueves, 31 de diciembre de 2026 23:00:00"]


def test_battery_percent(spark):
    got = _one_col(spark, [0, 731, 736, 790, 877, 1000, 1023], battery_percent, "int")
    assert got == [0, 0, 1, 20, 50, 91, 99]


def test_battery_band(spark):
    assert _one_col(spark, [19, 20, 49, 50], battery_band, "int") == ["danger", "warning", "warning", "success"]


def test_ipv4(spark):
    values = ["10.0.0.1", "010.0.0.1", "256.0.0.1", "10.0.0", "a.b.c.d", "", None, "１０.0.0.1", "192.168.001.020"]
    assert _one_col(spark, values, is_ipv4, "string") == [True, True, False, False, False, False, False, False, True]


def test_clean_text_trims_unicode_space(spark):
    assert _one_col(spark, ["  a b ", " x　", None], clean_text, "string") == ["a b", "x", ""]


def test_energy_worked_example(spark):
    day = dt.datetime(2024, 1, 8, 10, 0, 0)
    rows = [(i, day + dt.timedelta(minutes=i), day, "AA:00:00:00:00:01", i % 2, 80, 7) for i in range(30)]
    rows.append((99, dt.datetime(2024, 1, 10, 10, 0, 0), day, "AA:00:00:00:00:01", 0, 80, 7))
    det = spark.createDataFrame(rows, schemas.DETECTIONS)
    daily = {r.day.isoformat(): r for r in daily_energy(det).collect()}
    assert daily["2024-01-08"].active_s == 210
    assert daily["2024-01-08"].mah == pytest.approx(7.0608333, abs=1e-6)
    assert daily["2024-01-09"].events == 0 and daily["2024-01-09"].mah == pytest.approx(2.4)
    only_busy = det.where(F.col("id") < 99)
    runtime = battery_runtime(daily_energy(only_busy)).first()
    assert runtime.runtime_days == pytest.approx(424.88, abs=0.01)


def test_ipv4_check_used_twice_keeps_bad_groups_apart(spark):
    from dwell.functions.network import is_ipv4

    row = spark.createDataFrame([("a.b.c.d",)], "ip string").select(is_ipv4("ip").alias("x"), (~is_ipv4("ip")).alias("y")).first()
    assert tuple(row) == (False, True)
