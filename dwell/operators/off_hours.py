"""Openings at a time of day when the door has not been opened in the weeks before.

The hours of a day at which a device was opened fit into 24 bits. The bits of
the days before are combined by a window over days, so its size is the number of
days and not of openings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOURS = (1 << 24) - 1


def _with_neighbours(hours: Column) -> Column:
    """The hours themselves, one earlier and one later; 23 and 0 are neighbours."""
    later = F.shiftleft(hours, 1).bitwiseOR(F.shiftright(hours, 23))
    earlier = F.shiftright(hours, 1).bitwiseOR(F.shiftleft(hours, 23))
    return hours.bitwiseOR(later).bitwiseOR(earlier).bitwiseAND(F.lit(HOURS))


def off_hours_openings(detections: DataFrame, days: int = 28, active_days: int = 14) -> DataFrame:
    """Openings with none in the same hour, the one before or after on the ``days`` days before theirs.

    Only devices opened on at least ``active_days`` of those days have usual hours.
    """
    opens = detections.where(F.col("state") == 1).select(
        F.upper("mac").alias("mac"), F.col("created_at").alias("opened_at"),
        F.unix_date(F.to_date("created_at")).alias("day"), F.hour("created_at").alias("hour"))
    bit = F.call_function("shiftleft", F.lit(1), F.col("hour"))
    by_day = opens.groupBy("mac", "day").agg(F.bit_or(bit).alias("hours"))
    before = Window.partitionBy("mac").orderBy("day").rangeBetween(-days, -1)
    usual = by_day.select("mac", "day", "hours", F.count(F.lit(1)).over(before).cast("int").alias("active_days"),
                          F.coalesce(F.bit_or("hours").over(before), F.lit(0)).alias("usual"))
    odd = F.col("hours").bitwiseAND(F.bitwise_not(_with_neighbours(F.col("usual"))))
    odd_hours = (usual.where(F.col("active_days") >= active_days)
                 .select("mac", "day", "active_days", odd.alias("odd"), F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
                 .where(F.call_function("shiftright", F.col("odd"), F.col("hour")).bitwiseAND(F.lit(1)) == 1))
    return opens.join(odd_hours, ["mac", "day", "hour"]).select("mac", "opened_at", "active_days").distinct()
