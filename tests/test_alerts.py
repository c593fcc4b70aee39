"""Alerts for doors left open: raised in time, withdrawn by late readings, kept across restarts."""

from __future__ import annotations

import datetime as dt
import random

from dwell import schemas
from dwell.plans.streams import state_partitions
from dwell.session import new_output_dir
from dwell.streaming.alerts import read_open_alerts, start_open_alerts
from dwell.streaming.sources import read_stream

NOON = dt.datetime(2026, 12, 5, 12)


class Feed:
    """Readings landed file by file, each followed by a fresh start of the stream from its checkpoint."""

    def __init__(self, spark, **settings):
        self.spark, self.root, self.settings, self.n = spark, new_output_dir(spark, "test_alerts"), settings, 0

    def land(self, *readings):
        rows = [(self.n + i, at, at, mac, state, 50, 7) for i, (at, mac, state) in enumerate(readings)]
        self.n += len(rows)
        self.spark.createDataFrame(rows, schemas.DETECTIONS).coalesce(1).write.mode("append").parquet(f"{self.root}/landing")

    def alerts(self):
        stream = read_stream(self.spark, f"{self.root}/landing", schemas.DETECTIONS, files_per_batch=1)
        with state_partitions(self.spark, 2):
            start_open_alerts(stream, f"{self.root}/alerts", f"{self.root}/checkpoint", **self.settings).awaitTermination()
        return sorted((r.mac, (r.opened_at - NOON).total_seconds() / 60, (r.alert_at - r.opened_at).total_seconds()) for r in read_open_alerts(self.spark, f"{self.root}/alerts").collect())


def at(minutes):
    return NOON + dt.timedelta(minutes=minutes)


def test_alerts_follow_readings_of_any_device_and_late_ones(spark):
    feed = Feed(spark)
    feed.land((at(0), "aa:1", 1), (at(1), "BB:2", 0))
    assert feed.alerts() == []
    feed.land((at(30), "BB:2", 2))  # another device shows that half an hour has passed
    assert feed.alerts() == [("AA:1", 0, 1800)]
    feed.land((at(12), "AA:1", 1), (at(10), "AA:1", 0))  # late: it was closed and opened again
    assert feed.alerts() == []
    feed.land((at(42), "BB:2", 1))
    assert feed.alerts() == [("AA:1", 12, 1800)]
    feed.land((at(90), "AA:1", 0), (at(90), "BB:2", 0))  # both closed too late
    assert feed.alerts() == [("AA:1", 12, 1800), ("BB:2", 42, 1800)]


def test_alerts_equal_a_plain_model_however_readings_arrive(spark):
    rng = random.Random(10)
    readings = [(at(rng.randrange(600)), f"D{rng.randrange(4)}", rng.choice([0, 1, 1, 2])) for _ in range(160)]
    feed = Feed(spark, limit_s=1800, delay_days=1)
    for low in range(0, len(readings), 40):
        feed.land(*readings[low : low + 40])
    got = feed.alerts()
    newest, want = max(r[0] for r in readings), set()
    for opened, mac, state in readings:
        closes = [t for t, m, s in readings if m == mac and s == 0]
        if state == 1:
            closing = min((t for t in closes if t > opened), default=None)
            first = min(t for t, m, s in readings if m == mac and s == 1 and t <= opened and min((c for c in closes if c > t), default=None) == closing)
            if (closing is None or closing - first > dt.timedelta(minutes=30)) and first + dt.timedelta(minutes=30) <= newest:
                want.add((mac, (first - NOON).total_seconds() / 60, 1800))
    assert got == sorted(want) and got
