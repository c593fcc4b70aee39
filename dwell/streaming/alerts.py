"""Alerts for doors left open, raised while the door is still open.

An opening lasts from a device's first open reading to the next closing. It is
alerted once the newest reading of any device lies ``limit_s`` or more after
it, unless a closing has come by then. Readings may arrive ``delay`` late: one
that shows the door was closed, or opened at another time, withdraws the alert.

The watermark trails the newest reading by ``delay``. A timer set ``delay``
before the alert's time therefore goes off as soon as any device has reported
a reading at that time, although late readings are still accepted.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from dwell.streaming import sinks
from dwell.streaming.live import start_table
from dwell.streaming.sources import event_time

# The state functions run in Python workers: ship their code with the task
# so workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LIMIT_S = 1800
DELAY_DAYS = 14
KEYS = ["mac", "opened_at"]
ALERTS = "mac string, opened_at timestamp_ntz, alert_at timestamp_ntz, active boolean"
STATE = "readings binary, since array<bigint>, raised array<bigint>"
NEVER = 2**62


def openings(since: int | None, readings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Times of first open readings and of their closings or ``NEVER``, from readings after an opening at ``since``.

    A reading is twice its time, plus one if the door is open. At equal times
    closings sort first, so a closing never ends an opening of its own instant.
    """
    at, is_open = readings >> 1, (readings & 1).astype(bool)
    was_open = np.concatenate(([since is not None], is_open))[:-1]
    opened, closed = at[is_open & ~was_open], at[~is_open & was_open]
    if since is not None:
        opened = np.concatenate(([since], opened))
    return opened, np.concatenate((closed, np.full(len(opened) - len(closed), NEVER)))


def _watch(limit_us: int, delay_us: int):
    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        packed, since, raised = state.get if state.exists else (b"", [], [])
        readings, since = [np.frombuffer(packed, "int64")], int(since[0]) if len(since) else None
        watermark = state.getCurrentWatermarkMs() * 1000
        clock = watermark + delay_us
        for batch in filter(len, batches):  # a timer passes an empty one
            clock = max(clock, int(batch["ts_us"].max()))
            known = batch[batch["state"].isin([0, 1])]
            readings.append(np.unique(known["ts_us"].to_numpy("int64") * 2 + (known["state"] == 1).to_numpy()))
        readings = np.unique(np.concatenate(readings))
        opened, closed = openings(since, readings)
        is_due = (opened + limit_us <= clock) & (closed - opened > limit_us)
        due = opened[is_due]
        changes = [(at, True) for at in np.setdiff1d(due, raised).tolist()] + [(at, False) for at in np.setdiff1d(raised, due).tolist()]

        # Readings up to the watermark are settled: only whether they leave the door open still matters.
        settled, waiting = np.split(readings, [np.searchsorted(readings, watermark * 2 + 1, "right")])
        before, ends = openings(since, settled)
        since = [int(before[-1])] if len(ends) and ends[-1] == NEVER else []
        raised = opened[is_due & (closed > watermark)].tolist()
        if len(waiting) or raised or since:
            state.update((waiting.tobytes(), since, raised))
            if len(opened) and closed[-1] == NEVER and not is_due[-1]:
                alert_ms = (int(opened[-1]) + limit_us - delay_us) // 1000
                state.setTimeoutTimestamp(max(alert_ms - 1, watermark // 1000 + 1))
        elif state.exists:
            state.remove()
        if changes:
            at = pd.Series([at for at, _ in changes], dtype="int64")
            yield pd.DataFrame({"mac": key[0], "opened_at": pd.to_datetime(at, unit="us"),
                                "alert_at": pd.to_datetime(at + limit_us, unit="us"), "active": [active for _, active in changes]})
    return step


def open_alerts(stream: DataFrame, limit_s: int = LIMIT_S, delay_days: int = DELAY_DAYS) -> DataFrame:
    """Changes to the alert table: an alert that is raised is ``active``, one that a late reading refutes is not."""
    rows = event_time(stream, "created_at", f"{delay_days} days").select(F.upper("mac").alias("mac"), "ts_us", "state", "event_ts")
    return rows.groupBy("mac").applyInPandasWithState(
        _watch(limit_s * 1_000_000, delay_days * 86_400_000_000), ALERTS, STATE, "update", GroupStateTimeout.EventTimeTimeout)


def start_open_alerts(stream: DataFrame, path: str, checkpoint: str, limit_s: int = LIMIT_S, delay_days: int = DELAY_DAYS,
                      **trigger) -> StreamingQuery:
    """Keep the alert table at ``path`` up to date; see :func:`dwell.streaming.live.start_table`."""
    return start_table(open_alerts(stream, limit_s, delay_days), path, checkpoint, **trigger)


def read_open_alerts(spark: SparkSession, path: str) -> DataFrame:
    """The alerts that stand: mac, opened_at, alert_at."""
    return sinks.read_keyed(spark, path, KEYS, ALERTS).where("active").drop("active")
