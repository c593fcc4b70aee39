"""How many doors stand open at once, hour by hour.

Openings that share a closing lie inside one another, and openings with
different closings never overlap, so the earliest opening per closing merges a
device's overlapping intervals without ordering them. The number of doors open
at an instant is the running sum of openings minus closings up to it; both are
first added up per second, so an hour has at most 3,600 steps however many
doors there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dwell.functions.time import duration_s, truncate_ntz


def _next_hour() -> Column:
    return F.timestamp_add("HOUR", F.lit(1), F.col("hour"))


def merge_overlaps(intervals: DataFrame) -> DataFrame:
    """Spans in which a device is open: completed intervals with overlaps counted once."""
    return intervals.groupBy("mac", "closed_at").agg(F.min("opened_at").alias("opened_at"))


def split_by_hour(spans: DataFrame) -> DataFrame:
    """``(hour, mac, from, to)``: each span cut at the full hours inside it."""
    last = truncate_ntz("hour", F.timestamp_add("MICROSECOND", F.lit(-1), F.col("closed_at")))
    hours = F.explode(F.sequence(truncate_ntz("hour", "opened_at"), last, F.expr("interval 1 hour")))
    return spans.select("mac", "opened_at", "closed_at", hours.alias("hour")).select(
        "hour", "mac", F.greatest("opened_at", "hour").alias("from"), F.least("closed_at", _next_hour()).alias("to"))


def open_doors_by_hour(intervals: DataFrame) -> DataFrame:
    """Per hour with an open door: devices, the most open at one instant, and seconds open over all devices.

    A door that closes in the second another opens is not open together with it.
    """
    pieces = split_by_hour(merge_overlaps(intervals))
    devices = pieces.groupBy("hour", "mac").agg(F.sum(duration_s("from", "to")).alias("open_s"))
    totals = devices.groupBy("hour").agg(F.count(F.lit(1)).alias("devices"), F.sum("open_s").cast("long").alias("open_s"))
    steps = F.explode(F.array(F.struct(F.col("from").alias("at"), F.lit(1).alias("step")),
                              F.struct(F.col("to").alias("at"), F.lit(-1).alias("step"))))
    changes = (pieces.select("hour", steps.alias("s")).where(F.col("s.at") < _next_hour())
               .groupBy("hour", "s.at").agg(F.sum("s.step").alias("change")))
    open_now = F.sum("change").over(Window.partitionBy("hour").orderBy("at"))
    peaks = changes.select("hour", open_now.alias("open")).groupBy("hour").agg(F.max("open").cast("long").alias("peak_devices"))
    return totals.join(peaks, "hour").select("hour", "devices", "peak_devices", "open_s")
