"""The device report and its parts.

One row per device with at least one completed opening in the period: total,
mean and longest open time, opening count, latest battery and state, and the
first and last completed opening. The report is one pairing window and one
aggregation by device: the latest reading, the longest interval and the
interval totals are all aggregates of the same rows, so no joins are needed
and the aggregation is partial (map-side) before its single shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwell.functions.labels import state_label
from dwell.functions.time import duration_s, format_ts, hms
from dwell.operators.intervals import OPEN, attach_closes, completed, device_key, pair_intervals
from dwell.operators.ordered import DEFAULT_SLICE_ROWS
from dwell.operators.period import in_period

REPORT_COLUMNS = [
    "mac", "open_seconds", "open_hms", "avg_open_hms", "open_count", "latest_battery",
    "latest_state", "longest_open_hms", "longest_opened_at", "first_opened_at", "last_opened_at",
]


def _newest(*fields: str):
    """Fields of the reading with the greatest (created_at, id)."""
    return F.max_by(F.struct(*fields), F.struct("created_at", "id"))


def report_aggregates(rows: DataFrame) -> DataFrame:
    """Aggregate paired rows (all readings of the period, with ``closed_at``)."""
    dur = duration_s("created_at", "closed_at")
    has = dur.isNotNull()
    agg = (rows.withColumn("_dur", dur)
           .groupBy("mac")
           .agg(F.sum("_dur").alias("open_seconds"),
                F.count("_dur").alias("open_count"),
                _newest("battery", "state").alias("_latest"),
                # Longest: greatest duration, the earliest opening among ties.
                F.min_by(F.struct(F.col("_dur").alias("d"), F.col("created_at").alias("t")),
                         F.when(has, F.struct((-F.col("_dur")).alias("nd"), F.col("created_at").alias("t"))))
                .alias("_longest"),
                F.min(F.when(has, F.col("created_at"))).alias("_first"),
                F.max(F.when(has, F.col("created_at"))).alias("_last")))
    return agg.where(F.col("open_count") > 0)


def format_report(agg: DataFrame) -> DataFrame:
    """Shape report aggregates into the eleven published columns."""
    avg = F.floor(F.col("open_seconds") / F.col("open_count")).cast("long")
    return agg.select(
        "mac",
        F.col("open_seconds").cast("long").alias("open_seconds"),
        hms("open_seconds").alias("open_hms"),
        hms(avg).alias("avg_open_hms"),
        F.col("open_count").cast("long").alias("open_count"),
        F.col("_latest.battery").alias("latest_battery"),
        state_label(F.col("_latest.state")).alias("latest_state"),
        hms(F.col("_longest.d")).alias("longest_open_hms"),
        format_ts(F.col("_longest.t")).alias("longest_opened_at"),
        format_ts("_first").alias("first_opened_at"),
        format_ts("_last").alias("last_opened_at"),
    )


def device_report(detections: DataFrame, start, end,
                  target_rows: int = DEFAULT_SLICE_ROWS, date_col: str | None = None) -> DataFrame:
    """The flagship report over ``start <= created_at <= end``, ordered by MAC.

    ``date_col`` names the date column a stored table is partitioned by, so
    the period also prunes partitions.
    """
    rows = (device_key(in_period(detections, start, end, date_col=date_col))
            .select("id", "mac", "created_at", "state", "battery"))
    paired = attach_closes(rows, target_rows=target_rows)
    return format_report(report_aggregates(paired)).orderBy("mac")


def interval_stats(intervals: DataFrame) -> DataFrame:
    """Per device: total, mean and count of completed openings, first and last start."""
    done = completed(intervals)
    agg = done.groupBy("mac").agg(
        F.sum("duration_s").alias("open_seconds"),
        F.count("duration_s").alias("open_count"),
        F.min("opened_at").alias("first_opened_at"),
        F.max("opened_at").alias("last_opened_at"))
    return agg.select(
        "mac", F.col("open_seconds").cast("long").alias("open_seconds"),
        F.floor(F.col("open_seconds") / F.col("open_count")).cast("long").alias("avg_open_s"),
        "open_count", "first_opened_at", "last_opened_at")


def longest_opening(intervals: DataFrame) -> DataFrame:
    """Per device, the longest completed opening; ties take the earliest start."""
    done = completed(intervals)
    best = done.groupBy("mac").agg(
        F.min_by(F.struct("opened_at", "duration_s"),
                 F.struct((-F.col("duration_s")).alias("nd"), F.col("opened_at"))).alias("b"))
    return best.select("mac", F.col("b.opened_at").alias("opened_at"), F.col("b.duration_s").alias("duration_s"))


def latest_reading(detections: DataFrame, start, end) -> DataFrame:
    """Per device with any reading in the period: its newest reading's fields."""
    rows = device_key(in_period(detections, start, end))
    newest = rows.groupBy("mac").agg(_newest("created_at", "state", "battery", "id", "uptime_s").alias("r"))
    return newest.select("mac", "r.*")


def latest_battery(detections: DataFrame, start, end) -> DataFrame:
    r = latest_reading(detections, start, end)
    return r.select("mac", "battery", F.col("created_at").alias("as_of"))


def latest_state(detections: DataFrame, start, end) -> DataFrame:
    r = latest_reading(detections, start, end)
    return r.select("mac", "state", state_label("state").alias("label"), F.col("created_at").alias("as_of"))


def open_intervals(detections: DataFrame, start, end, target_rows: int = DEFAULT_SLICE_ROWS) -> DataFrame:
    return pair_intervals(detections, start, end, target_rows=target_rows)


__all__ = [
    "REPORT_COLUMNS", "OPEN", "device_report", "format_report", "report_aggregates",
    "interval_stats", "longest_opening", "latest_reading", "latest_battery", "latest_state",
    "open_intervals",
]


def unusual_openings(completed_iv: DataFrame, min_openings: int = 10, sigmas: float = 3.0) -> DataFrame:
    """Completed openings longer than the device mean plus ``sigmas`` standard deviations.

    Devices need ``min_openings`` completed openings; the deviation is the
    population one. Per-device moments aggregate map-side and join back as
    a table of one row per device.
    """
    stats = (completed_iv.groupBy("mac")
             .agg(F.count(F.lit(1)).alias("_n"), F.avg("duration_s").alias("_mean"),
                  F.stddev_pop("duration_s").alias("_std"))
             .where(F.col("_n") >= min_openings))
    joined = completed_iv.join(stats, "mac")
    return (joined.where(F.col("duration_s") > F.col("_mean") + F.lit(sigmas) * F.col("_std"))
            .select("id", "mac", "opened_at", "duration_s",
                    ((F.col("duration_s") - F.col("_mean")) / F.col("_std")).alias("z")))


def device_report_joined(detections: DataFrame, start, end, target_rows: int = DEFAULT_SLICE_ROWS) -> DataFrame:
    """The device report assembled from its parts with left joins.

    Interval totals, then the latest battery, latest state and longest
    opening joined on the device, as separate per-device tables. It returns
    the same rows as :func:`device_report`, which computes all parts in one
    aggregation; this form is kept for readers who want the parts.
    """
    iv = pair_intervals(detections, start, end, target_rows=target_rows)
    stats = interval_stats(iv)
    longest = longest_opening(iv)
    newest = latest_reading(detections, start, end).select("mac", "battery", "state")
    joined = (stats.join(newest, "mac", "left").join(longest, "mac", "left"))
    return joined.select(
        "mac", "open_seconds",
        hms("open_seconds").alias("open_hms"),
        hms("avg_open_s").alias("avg_open_hms"),
        "open_count",
        F.col("battery").alias("latest_battery"),
        state_label("state").alias("latest_state"),
        hms("duration_s").alias("longest_open_hms"),
        format_ts("opened_at").alias("longest_opened_at"),
        format_ts("first_opened_at").alias("first_opened_at"),
        format_ts("last_opened_at").alias("last_opened_at"),
    ).orderBy("mac")
