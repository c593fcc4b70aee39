"""Device report: hand-checked cases, forced slicing and its SQL statement."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import assert_same_rows, duck, rows_of, sql_rows, tables_dir

from dwell import schemas
from dwell.operators import report as rep
from dwell.operators.intervals import pair_intervals
from dwell.plans import reference_sql
from dwell.plans.report import device_report_job

DAY = "2024-01-08 "


def _golden(spark):
    # Made-up readings for the test: per device as time/state/battery, ids in the order written.
    cases = {
        "aa:00:00:00:00:0a": ["10:00:00/1/90", "10:00:30/0/89", "10:10:00/1/88", "10:12:01/0/87", "10:50:00/1/86"],
        "AA:00:00:00:00:0B": ["10:01:00/1/50", "10:02:00/1/50", "10:03:00/0/49"],
        "AA:00:00:00:00:0C": ["10:05:00/1/21", "10:05:00/0/21", "11:00:00/0/20"],
        "AA:00:00:00:00:0D": ["09:59:59/1/70", "10:20:00/0/70", "10:59:00/1/70", "11:00:01/0/70"],
        "AA:00:00:00:00:0E": ["10:00:10/1/20", "10:00:20/0/20", "10:30:00/1/20", "10:30:10/0/20", "10:30:10/2/19"],
    }
    rows, next_id = [], 1
    for mac, readings in cases.items():
        for r in readings:
            t, s, b = r.split("/")
            ts = dt.datetime.fromisoformat(DAY + t)
            rows.append((next_id, ts, ts, mac, int(s), int(b), 7))
            next_id += 1
    return spark.createDataFrame(rows, schemas.DETECTIONS)


EXPECTED = [
    ("AA:00:00:00:00:0A", 151, "00:02:31", "00:01:15", 2, 86, "Abierto", "00:02:01", DAY + "10:10:00", DAY + "10:00:00", DAY + "10:10:00"),
    ("AA:00:00:00:00:0B", 180, "00:03:00", "00:01:30", 2, 49, "Cerrado", "00:02:00", DAY + "10:01:00", DAY + "10:01:00", DAY + "10:02:00"),
    ("AA:00:00:00:00:0C", 3300, "00:55:00", "00:55:00", 1, 20, "Cerrado", "00:55:00", DAY + "10:05:00", DAY + "10:05:00", DAY + "10:05:00"),
    ("AA:00:00:00:00:0E", 20, "00:00:20", "00:00:10", 2, 19, "Desconocido", "00:00:10", DAY + "10:00:10", DAY + "10:00:10", DAY + "10:30:00"),
]


@pytest.mark.parametrize("target_rows", [2_000_000, 1])
def test_golden_report(spark, target_rows):
    df = _golden(spark)
    out = rep.device_report(df, DAY + "10:00:00", DAY + "11:00:00", target_rows=target_rows)
    assert out.columns == rep.REPORT_COLUMNS
    assert [tuple(r) for r in out.collect()] == EXPECTED


def test_missing_bound_rejected(spark):
    df = _golden(spark)
    with pytest.raises(ValueError):
        rep.device_report(df, None, DAY + "11:00:00")


def test_reversed_period_is_empty(spark):
    df = _golden(spark)
    assert rep.device_report(df, DAY + "11:00:00", DAY + "10:00:00").count() == 0


def test_report_matches_reference_sql(spark):
    d = tables_dir("sf0.01")
    actual = rows_of(device_report_job(spark, d))
    expected = sql_rows(duck(d), reference_sql("device_report"))
    assert actual and actual == expected


def test_slicing_does_not_change_pairs(spark):
    d = tables_dir("sf0.01")
    from dwell.sources.tables import read_detections
    det = read_detections(spark, d)
    whole = rows_of(pair_intervals(det, "2026-11-01 00:00:00", "2026-12-31 23:59:59"))
    sliced = rows_of(pair_intervals(det, "2026-11-01 00:00:00", "2026-12-31 23:59:59", target_rows=500))
    assert_same_rows(sliced, whole)


def test_joined_form_equals_fused_report(spark):
    from dwell.sources.tables import read_detections
    det = read_detections(spark, tables_dir("odd"))
    fused = rows_of(rep.device_report(det, "2026-12-01 00:00:00", "2026-12-08 00:00:00"))
    joined = rows_of(rep.device_report_joined(det, "2026-12-01 00:00:00", "2026-12-08 00:00:00"))
    assert_same_rows(joined, fused)


def test_first_n_keeps_the_first_rows_per_key(spark):
    from pyspark.sql import functions as F
    from dwell.operators.topn import first_n
    df = spark.range(100).select((F.col("id") % 3).alias("k"), F.col("id").alias("v"))
    got = sorted((r.k, r.v) for r in first_n(df, ["k"], ["v"], 2).collect())
    assert got == [(0, 0), (0, 3), (1, 1), (1, 4), (2, 2), (2, 5)]
