"""Live monitoring streams over detections: status, pairing, totals, windows.

Pairing on a stream waits for the watermark: readings are buffered per
device and processed in event-time order only once the watermark has
passed them, because a late-arriving closing can still be the earliest one
for an opening. Within the lateness allowance this equals the batch pairing
with no end bound; rows behind the watermark are dropped by Spark and
counted (see ``sinks.record_late_rows``).

The ``start_`` functions take a checkpoint folder. A query started again with
the same one goes on where it stopped.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from dwell.streaming import sinks
from dwell.streaming.sources import drop_end_marker, event_time

# The state functions run in Python workers: ship their code with the task
# so workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

INTERVAL_SCHEMA = "id bigint, mac string, opened_at timestamp_ntz, closed_at timestamp_ntz, duration_s bigint"
PAIR_STATE = "open_us binary, open_id binary, close_us binary"
OUTPUT_ROWS = 20_000


def live_status(stream: DataFrame) -> DataFrame:
    """Per device, its newest reading so far; run in update mode."""
    rows = (stream.where(F.col("_end_of_input").isNull()).drop("_end_of_input")
            if "_end_of_input" in stream.columns else stream)
    newest = (rows.groupBy(F.upper("mac").alias("mac"))
              .agg(F.max_by(F.struct("state", "battery", "created_at", "id"),
                            F.struct("created_at", "id")).alias("r")))
    return newest.select("mac", F.col("r.state").alias("state"), F.col("r.battery").alias("battery"),
                         F.col("r.created_at").alias("last_seen"), F.col("r.id").alias("last_id"))


def _pair_device(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Hold a device's openings until the watermark has passed the closing that follows them.

    Times and ids are kept as packed 64-bit integers: a busy device can have
    millions of readings within the lateness allowance.
    """
    open_us, open_id, close_us = ([np.frombuffer(packed, "int64")] for packed in (state.get if state.exists else (b"", b"", b"")))
    for batch in filter(len, batches):  # a timer passes an empty one
        opens, closes = batch[batch["state"] == 1], batch[batch["state"] == 0]
        open_us.append(opens["ts_us"].to_numpy("int64"))
        open_id.append(opens["id"].to_numpy("int64"))
        close_us.append(closes["ts_us"].unique().astype("int64"))
    open_us, open_id, close_us = np.concatenate(open_us), np.concatenate(open_id), np.unique(np.concatenate(close_us))
    watermark_ms = state.getCurrentWatermarkMs()
    settled, waiting = np.split(close_us, [np.searchsorted(close_us, watermark_ms * 1000, "right")])
    # The first closing strictly later; one of the same second does not close an opening.
    closing = np.searchsorted(settled, open_us, "right")
    paired = closing < len(settled)
    if len(waiting) or not paired.all():
        state.update((open_us[~paired].tobytes(), open_id[~paired].tobytes(), waiting.tobytes()))
        if len(waiting):
            state.setTimeoutTimestamp(max(int(waiting[0]) // 1000, watermark_ms + 1))
    elif state.exists:
        state.remove()
    open_us, open_id, closing = open_us[paired], open_id[paired], closing[paired]
    for low in range(0, len(open_us), OUTPUT_ROWS):
        part = slice(low, low + OUTPUT_ROWS)
        opened, closed = open_us[part], settled[closing[part]]
        yield pd.DataFrame({
            "id": open_id[part],
            "mac": key[0],
            "opened_at": pd.to_datetime(opened, unit="us"),
            "closed_at": pd.to_datetime(closed, unit="us"),
            "duration_s": (closed - opened) // 1_000_000,
        })


def live_intervals(stream: DataFrame, delay: str = "6 days") -> DataFrame:
    """Openings paired with their closing as the watermark passes them (append)."""
    rows = drop_end_marker(event_time(stream, "created_at", delay))
    keyed = rows.select(F.upper("mac").alias("mac"), "id", "ts_us", "state", "event_ts")
    return keyed.groupBy("mac").applyInPandasWithState(
        _pair_device, INTERVAL_SCHEMA, PAIR_STATE, "append", GroupStateTimeout.EventTimeTimeout)


def open_totals(intervals: DataFrame) -> DataFrame:
    """Running open-time totals per device over a stream of completed intervals."""
    return intervals.groupBy("mac").agg(
        F.sum("duration_s").cast("long").alias("open_seconds"),
        F.count(F.lit(1)).alias("open_count"),
        F.max("duration_s").alias("longest_s"),
        F.max("closed_at").alias("last_closed_at"))


def daily_counts(stream: DataFrame, delay: str = "6 days") -> DataFrame:
    """Tumbling calendar-day counts per device, each emitted once (append)."""
    rows = drop_end_marker(event_time(stream, "created_at", delay))
    agg = rows.groupBy(F.upper("mac").alias("mac"), F.window("event_ts", "1 day").alias("w")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("state") == 1).alias("opens"),
        F.count_if(F.col("state") == 0).alias("closes"),
        F.count_if(~F.col("state").isin(0, 1)).alias("unknown"))
    return agg.select("mac", F.to_date(F.col("w.start")).alias("day"), "readings", "opens", "closes", "unknown")


def sessions(stream: DataFrame, gap_s: int = 60, delay: str = "6 days") -> DataFrame:
    """Activity bursts on a stream: session windows with a ``gap_s`` quiet gap."""
    rows = drop_end_marker(event_time(stream, "created_at", delay))
    agg = rows.groupBy(F.upper("mac").alias("mac"),
                       F.session_window("event_ts", f"{gap_s} seconds").alias("s")).agg(
        F.min("created_at").alias("session_start"),
        F.max("created_at").alias("session_end"),
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("state") == 1).alias("opens"))
    return agg.select("mac", "session_start", "session_end", "readings", "opens")


def start_table(updates: DataFrame, path: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Keep a keyed table at ``path`` up to date with the newest row of each key."""
    return (updates.writeStream.outputMode("update")
            .foreachBatch(lambda batch, epoch: sinks.upsert_batch(batch, epoch, path))
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())


def start_log(rows: DataFrame, path: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Append each finished row once to Parquet files at ``path``."""
    return (rows.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start(path))
