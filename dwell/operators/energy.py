"""Energy budget of battery-powered sensors.

Each reading is one wake of the radio: ``wake_s`` seconds at the active
current; the rest of the day draws the standby current. Charge is summed in
integer microamp-seconds and divided once, so a day's figure is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DAY_S = 86400
ACTIVE_MA, STANDBY_MA, WAKE_S = 80.0, 0.1, 7
CAPACITY_MAH = 3000


def daily_energy(detections: DataFrame, active_ma: float = ACTIVE_MA, standby_ma: float = STANDBY_MA,
                 wake_s: int = WAKE_S) -> DataFrame:
    """Per device and calendar day, silent days included: events, active seconds, mAh."""
    per_day = (detections
               .groupBy(F.upper("mac").alias("mac"), F.to_date("created_at").alias("day"))
               .agg(F.count(F.lit(1)).alias("events")))
    span = per_day.groupBy("mac").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    calendar = span.select("mac", F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 DAY"))).alias("day"))
    days = calendar.join(per_day, ["mac", "day"], "left").withColumn("events", F.coalesce("events", F.lit(0)))
    active_s = F.least(F.col("events") * F.lit(wake_s), F.lit(DAY_S)).cast("long")
    active_ua, standby_ua = round(active_ma * 1000), round(standby_ma * 1000)
    micro_amp_s = F.col("active_s") * F.lit(active_ua) + (F.lit(DAY_S) - F.col("active_s")) * F.lit(standby_ua)
    return (days.withColumn("active_s", active_s)
            .withColumn("mah", micro_amp_s / F.lit(3_600_000.0))
            .select("mac", "day", F.col("events").cast("long").alias("events"), "active_s", "mah"))


def battery_runtime(daily: DataFrame, capacity_mah: float = CAPACITY_MAH) -> DataFrame:
    """Days one charge lasts per device, from its mean daily charge."""
    agg = daily.groupBy("mac").agg(F.count(F.lit(1)).alias("days"), F.avg("mah").alias("mean_mah"))
    return agg.withColumn("runtime_days", F.lit(float(capacity_mah)) / F.col("mean_mah"))


def slow_wakes(detections: DataFrame, budget_s: int = 12, wake_s: int = WAKE_S) -> DataFrame:
    """Per device and day: wakes that overran the active-time budget.

    A reading's ``uptime_s`` is how long the radio was on before the upload;
    the energy estimate assumes ``wake_s`` per reading and good conditions
    keep it under ``budget_s``. Long wakes (a weak network, retries) drain
    the battery; ``extra_active_s`` is their time beyond ``wake_s``.
    """
    rows = detections.select(F.upper("mac").alias("mac"), F.to_date("created_at").alias("day"), "uptime_s")
    slow = F.col("uptime_s") > F.lit(budget_s)
    agg = rows.groupBy("mac", "day").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(slow).alias("slow"),
        F.max("uptime_s").alias("longest_s"),
        F.sum(F.when(slow, F.col("uptime_s") - F.lit(wake_s)).otherwise(F.lit(0))).cast("long").alias("extra_active_s"))
    return agg.where(F.col("slow") > 0).select("mac", "day", "readings", "slow",
                                               (F.col("slow") / F.col("readings")).alias("slow_share"),
                                               "longest_s", "extra_active_s")
