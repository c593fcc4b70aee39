"""Activity bursts: readings of a device separated by quiet gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwell.functions.time import duration_s, epoch_seconds
from dwell.operators.ordered import DEFAULT_SLICE_ROWS, assign_slices, previous_value, running_before

GAP_S = 60


def wake_sessions(detections: DataFrame, gap_s: int = GAP_S, target_rows: int = DEFAULT_SLICE_ROWS) -> DataFrame:
    """Sessions per device: a new one starts after more than ``gap_s`` of quiet.

    Readings exactly ``gap_s`` apart stay together. Each reading's session
    start is the latest session-opening time at or before it, found with
    the sliced scans, so a busy device is not sorted by one task; the final
    grouping by (device, session start) aggregates map-side.
    """
    rows = detections.select(F.upper("mac").alias("mac"), "id", "created_at", "state")
    order = [F.col("created_at"), F.col("id")]
    # Both scans share one slicing of the devices.
    rows = assign_slices(rows, ["mac"], epoch_seconds("created_at"), target_rows)
    with_prev = previous_value(rows, ["mac"], order, F.col("created_at"), "_prev",
                               slice_order=epoch_seconds("created_at"), target_rows=target_rows)
    starts = with_prev.withColumn(
        "_start", F.when(F.col("_prev").isNull() | (duration_s("_prev", "created_at") > gap_s), F.col("created_at")))
    with_start = running_before(starts, ["mac"], order, F.col("_start"), "max", "_open_before",
                                slice_order=epoch_seconds("created_at"), target_rows=target_rows)
    session = F.coalesce("_start", "_open_before")
    return (with_start.drop("_slice").groupBy("mac", session.alias("session_start"))
            .agg(F.max("created_at").alias("session_end"),
                 F.count(F.lit(1)).alias("readings"),
                 F.count_if(F.col("state") == 1).alias("opens")))
