"""Battery charges against a plain model, with readings cut into slices."""

from __future__ import annotations

import datetime as dt
import random

from dwell import schemas
from dwell.functions.time import epoch_seconds
from dwell.operators.battery import _runs_without_swap, battery_use
from dwell.operators.ordered import assign_slices


def test_charges_over_many_slices_equal_a_plain_model(spark):
    rng, t0, level, rows = random.Random(3), dt.datetime(2026, 12, 1), 90, []
    for i in range(400):
        level = rng.choice([95, 60]) if level < 10 else level - rng.randrange(4)
        rows.append((i, t0 + dt.timedelta(minutes=i // 2), t0, "aA"[i % 2], 1, level, 7))
    want = []
    for i, at, _, _, _, battery, _ in rows:
        if not want or battery - want[-1][4] >= 30:
            want.append([i, at, 0, battery, battery])
        want[-1][2] += 1
        want[-1][4] = battery
    detections = spark.createDataFrame(rows, schemas.DETECTIONS)
    for target_rows in (20, 1000):
        got = battery_use(detections, target_rows=target_rows).orderBy("first_id").collect()
        assert [(r.first_id, r.started_at, r.events, r.used_percent) for r in got] == [(i, at, n, a - b) for i, at, n, a, b in want]
    assert len(want) > 5
    # What the later steps sort and join is a row for each charge, not for each reading.
    sliced = assign_slices(detections.selectExpr("id", "upper(mac) mac", "created_at", "battery"), ["mac"], epoch_seconds("created_at"))
    assert _runs_without_swap(sliced).count() == len(want)
