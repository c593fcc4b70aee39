"""Sketch tolerances, dashboard cards, and properties of the physical plans."""

from __future__ import annotations

import math

import pytest
from conftest import duck, tables_dir

from dwell.operators import cards
from dwell.plans import fleet, reference_sql, report, serving

DAILY_EXACT = "SELECT CAST(created_at AS DATE), count(DISTINCT upper(mac)) FROM detections GROUP BY 1"
OPENS_EXACT = "SELECT upper(mac), count(*) FROM detections WHERE state = 1 GROUP BY 1"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_daily_active_devices_within_five_percent(spark, scale):
    d = tables_dir(scale)
    exact = dict(duck(d).execute(DAILY_EXACT).fetchall())
    est = {r.day: r.devices_est for r in fleet.approx_daily_active_devices_job(spark, d).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_open_duration_percentiles_are_real_ranks(spark):
    d = tables_dir("sf0.01")
    sql = reference_sql("unusual_openings").split("),\ns AS")[0] + ")\nSELECT mac, duration_s FROM iv"
    durations = {}
    for mac, dur in duck(d).execute(sql).fetchall():
        durations.setdefault(mac, []).append(dur)
    got = fleet.approx_open_duration_percentiles_job(spark, d).collect()
    assert {r.mac for r in got} == set(durations)
    for r in got:
        values = sorted(durations[r.mac])
        n = len(values)
        assert r.n == n
        for p, v in ((0.5, r.p50_s), (0.9, r.p90_s), (0.99, r.p99_s)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_top_devices(spark):
    d = tables_dir("sf0.01")
    exact = dict(duck(d).execute(OPENS_EXACT).fetchall())
    got = fleet.approx_top_devices_job(spark, d).collect()
    assert [r.rank for r in got] == list(range(1, min(20, len(exact)) + 1))
    assert all(abs(r.count_est - exact[r.mac]) <= 0.01 * exact[r.mac] for r in got)
    twentieth = sorted(exact.values(), reverse=True)[min(20, len(exact)) - 1]
    must = {m for m, c in exact.items() if c > 1.02 * twentieth}
    assert must <= {r.mac for r in got}


def test_status_cards(spark):
    row = ("AA:00:00:00:00:01", 4500, "01:15:00", "00:00:59", 2, 19, "cerrado", "00:59:59",
           "2024-01-08 09:05:07", "2024-01-08 09:05:07", "2024-01-09 10:00:00")
    df = spark.createDataFrame([row], ", ".join(f"{c} {t}" for c, t in zip(
        cards.REPORT_FIELDS, ["string", "bigint", "string", "string", "bigint", "int", "string", "string",
                              "string", "string", "string"])))
    out = cards.status_cards(df).first()
    assert (out.open_text, out.avg_open_text, out.longest_open_text) == ("1.3 horas", "59 segundos", "60 min")
    assert (out.battery_band, out.state_band, out.door) == ("danger", "primary", "closed")
    assert out.first_opened_long == "lunes, 8 de enero de 2024 9:05:07"
    assert out.last_opened_long == "martes, 9 de enero de 2024 10:00:00"


def test_export_docs_parse_to_report_rows(spark):
    import json
    d = tables_dir("sf0.001")
    docs = {r.mac: json.loads(r.doc) for r in serving.export_report_json_job(spark, d).collect()}
    rows = {r.mac: r.asDict() for r in report.device_report_job(spark, d).collect()}
    assert docs == rows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_plan_pushes_filters_and_prunes_columns(spark):
    df = report.device_report_job(spark, tables_dir("sf0.01"))
    df.collect()
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(created_at), GreaterThanOrEqual(created_at" in plan
    assert "modified_at" not in plan and "uptime_s" not in plan
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


@pytest.mark.parametrize("job", [report.open_intervals_job, fleet.state_changes_job, fleet.wake_sessions_job,
                                 fleet.daily_device_report_job, fleet.unusual_openings_job])
def test_batch_plans_stay_in_the_jvm(spark, job):
    df = job(spark, tables_dir("sf0.001"))
    df.collect()
    plan = _plan(df)
    assert "EvalPython" not in plan and "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


def test_report_from_store_prunes_partitions(spark):
    df = serving.report_from_store_job(spark, tables_dir("sf0.001"))
    df.collect()
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(event_date" in plan
