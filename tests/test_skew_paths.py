"""Hot-key slicing changes no answer: forced tiny slices equal the plain result."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import rows_of, tables_dir
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dwell import schemas
from dwell.operators import battery, sessions
from dwell.operators import report as rep
from dwell.operators.intervals import pair_intervals
from dwell.operators.ordered import assign_slices
from dwell.sources.tables import read_detections


def test_an_odd_date_leaves_a_hot_device_in_many_slices(spark):
    day = 20_000 * 86_400
    times = [day + i * 30 for i in range(10_000)] + [day + 1000 * 365 * 86_400]
    rows = spark.createDataFrame([("A", t) for t in times] + [("B", 1)], "mac string, t long")
    sizes = {(r.mac, r._slice): r["count"] for r in assign_slices(rows, ["mac"], F.col("t"), 1000).groupBy("mac", "_slice").count().collect()}
    assert 10 <= len(sizes) <= 14 and max(sizes.values()) <= 1200
    assert sizes["B", 0] == 1


def test_input_order_and_partitioning_change_nothing(spark):
    det = read_detections(spark, tables_dir("sf0.01"))
    shuffled = det.repartition(13).sortWithinPartitions("uptime_s")
    start, end = "2026-12-01 00:00:00", "2026-12-08 00:00:00"
    assert rows_of(rep.device_report(shuffled, start, end)) == rows_of(rep.device_report(det, start, end))


def _brute_pairs(rows, start, end):
    inside = [r for r in rows if start <= r[1] <= end]
    out = []
    for rid, t, _, mac, state, _, _ in inside:
        if state != 1:
            continue
        later = [t2 for _, t2, _, m2, s2, _, _ in inside if m2.upper() == mac.upper() and s2 == 0 and t2 > t]
        close = min(later) if later else None
        out.append((rid, mac.upper(), t, close, int((close - t).total_seconds()) if close else None))
    return sorted(out, key=repr)


T0 = dt.datetime(2024, 1, 8, 10, 0, 0)
reading = st.tuples(st.sampled_from(["aa:00:00:00:00:01", "AA:00:00:00:00:01", "AA:00:00:00:00:02"]),
                    st.integers(0, 40), st.sampled_from([0, 1, 1, 0, 2, -1]))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(reading, min_size=1, max_size=40), st.integers(1, 5))
def test_pairing_equals_brute_force(spark, readings, target_rows):
    # Made-up readings: a few devices, times with ties, any state codes.
    rows = [(i, T0 + dt.timedelta(seconds=s), T0, mac, state, 50, 7) for i, (mac, s, state) in enumerate(readings)]
    df = spark.createDataFrame(rows, schemas.DETECTIONS)
    start, end = T0 + dt.timedelta(seconds=5), T0 + dt.timedelta(seconds=35)
    got = rows_of(pair_intervals(df, start, end, target_rows=target_rows))
    assert got == _brute_pairs(rows, start, end)


def test_nearly_flat_battery_line_has_no_forecast(spark):
    from dwell.operators.battery import drain_forecast

    rows = [(i, f"2026-12-{1 + i % 28:02d} 00:00:00", "AA", 1, 80) for i in range(1, 60)] + [(99, "2026-12-28 00:00:01", "AA", 1, 80)]
    flat = spark.createDataFrame(rows, "id long, created_at string, mac string, state int, battery int")
    flat = flat.withColumn("created_at", F.col("created_at").cast("timestamp_ntz"))
    got = drain_forecast(flat, "2026-12-01 00:00:00", "2026-12-31 00:00:00").collect()
    assert [(r.mac, r.empty_at) for r in got] == [("AA", None)]
