"""Calendar rollups: fleet health per day, device open time per day and week."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dwell.operators.intervals import pair_within
from dwell.operators.ordered import DEFAULT_SLICE_ROWS

LOW_BATTERY = 20


def fleet_daily_summary(detections: DataFrame) -> DataFrame:
    """Per day: devices, readings, openings, unknown states, low-battery devices.

    Counted per (day, device) first, so the distinct counts become plain
    counts of a small table and both aggregations combine map-side.
    """
    per_device = (detections
                  .groupBy(F.to_date("created_at").alias("day"), F.upper("mac").alias("mac"))
                  .agg(F.count(F.lit(1)).alias("readings"),
                       F.count_if(F.col("state") == 1).alias("opens"),
                       F.count_if(~F.col("state").isin(0, 1)).alias("unknown"),
                       F.max(F.col("battery") < LOW_BATTERY).alias("low")))
    return per_device.groupBy("day").agg(
        F.count(F.lit(1)).alias("devices"),
        F.sum("readings").cast("long").alias("readings"),
        F.sum("opens").cast("long").alias("opens"),
        F.sum("unknown").cast("long").alias("unknown"),
        F.count_if("low").alias("low_battery"))


def daily_device_report(detections: DataFrame, target_rows: int = DEFAULT_SLICE_ROWS) -> DataFrame:
    """Per device and day, pairing within the day: open time, count, longest, unclosed."""
    iv = pair_within(detections, "day", F.to_date("created_at"), target_rows=target_rows)
    agg = iv.groupBy("mac", "day").agg(
        F.sum("duration_s").cast("long").alias("open_seconds"),
        F.count("duration_s").alias("open_count"),
        F.max("duration_s").alias("longest_s"),
        F.count_if(F.col("closed_at").isNull()).alias("unclosed"))
    return agg.where(F.col("open_count") > 0)


def weekly_device_report(detections: DataFrame, target_rows: int = DEFAULT_SLICE_ROWS) -> DataFrame:
    """Per device and Monday-start week, pairing within the week."""
    week = F.to_date(F.date_trunc("week", F.col("created_at")))
    iv = pair_within(detections, "week_start", week, target_rows=target_rows)
    agg = iv.groupBy("mac", "week_start").agg(
        F.sum("duration_s").cast("long").alias("open_seconds"),
        F.count("duration_s").alias("open_count"),
        F.max("duration_s").alias("longest_s"))
    return (agg.where(F.col("open_count") > 0)
            .select("mac", "week_start", "open_seconds", "open_count",
                    F.floor(F.col("open_seconds") / F.col("open_count")).cast("long").alias("avg_open_s"),
                    "longest_s"))


def hourly_opening_profile(detections: DataFrame) -> DataFrame:
    """Openings per device and hour of day, with the device's share per hour."""
    per_hour = (detections.where(F.col("state") == 1)
                .groupBy(F.upper("mac").alias("mac"), F.hour("created_at").alias("hour"))
                .agg(F.count(F.lit(1)).alias("openings")))
    total = F.sum("openings").over(Window.partitionBy("mac"))
    return per_hour.select("mac", "hour", "openings", (F.col("openings") / total).alias("share"))
