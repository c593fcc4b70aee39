"""Doors open at once, exact quantiles and replay documents against plain models."""

from __future__ import annotations

import datetime as dt
import json
import math
import random
from collections import defaultdict

from conftest import assert_same_rows, rows_of, tables_dir

from dwell import schemas
from dwell.operators.concurrency import open_doors_by_hour
from dwell.operators.intervals import completed, pair_intervals
from dwell.operators.quantiles import exact_quantiles, value_counts

START = dt.datetime(2026, 12, 5, 22, 50)


def _detections(spark, readings):
    rows = [(i, at, at, mac, state, 50, 7) for i, (at, mac, state) in enumerate(readings)]
    return spark.createDataFrame(rows, schemas.DETECTIONS)


def test_doors_open_at_once_equal_a_count_of_every_second(spark):
    rng = random.Random(8)
    readings = []
    for device in range(6):
        at = 0
        for _ in range(40):
            at += rng.choice([0, 1, 2, 30, 400, 900])
            readings.append((START + dt.timedelta(seconds=at), f"aa:{device}" if rng.random() < 0.5 else f"AA:{device}", rng.choice([1, 1, 0, 0, 2])))
    det = _detections(spark, readings)
    intervals = completed(pair_intervals(det, START, START + dt.timedelta(days=1)))
    open_at = defaultdict(set)
    for r in intervals.collect():
        for s in range(r.duration_s):
            open_at[r.opened_at + dt.timedelta(seconds=s)].add(r.mac)
    hours = defaultdict(list)
    for at, macs in open_at.items():
        hours[at.replace(minute=0, second=0)].append(macs)
    want = [(hour, len(set.union(*seconds)), max(map(len, seconds)), sum(map(len, seconds))) for hour, seconds in hours.items()]
    assert len(want) > 2
    assert_same_rows(rows_of(open_doors_by_hour(intervals)), sorted(want, key=repr))


def test_a_door_closing_as_another_opens_is_not_open_with_it(spark):
    t = [START + dt.timedelta(seconds=s) for s in (0, 60, 120)]
    det = _detections(spark, [(t[0], "A", 1), (t[1], "A", 0), (t[1], "B", 1), (t[2], "B", 0)])
    row = open_doors_by_hour(completed(pair_intervals(det, t[0], t[2]))).first()
    assert (row.devices, row.peak_devices, row.open_s) == (2, 1, 120)


def test_quantiles_equal_a_full_sort(spark):
    rng = random.Random(9)
    groups = {"a": [rng.choice([0, 7, 7, 7, 9, 65535, 65536, rng.randrange(4_294_967_296)]) for _ in range(2000)], "b": [5], "c": [3, 1 << 31]}
    df = spark.createDataFrame([(g, v) for g, values in groups.items() for v in values], "g string, v long")
    percents = {"p0": 0, "p50": 50, "p95": 95, "p100": 100}
    got = {r.g: r for r in exact_quantiles(value_counts(df, ["g"], "v"), ["g"], "v", {k: p for k, p in percents.items() if p}).collect()}
    for g, values in groups.items():
        for name in ("p50", "p95", "p100"):
            assert got[g][name] == sorted(values)[math.ceil(len(values) * percents[name] / 100) - 1], (g, name)
