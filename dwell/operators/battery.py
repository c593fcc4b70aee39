"""Battery analyses over stored readings: swaps, drain forecast, low levels."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dwell.functions.labels import battery_band
from dwell.functions.time import duration_s, epoch_seconds
from dwell.operators.ordered import DEFAULT_SLICE_ROWS, SLICE, assign_slices, previous_value, running_before

JUMP = 30
# From 2000 on, further days lead beyond the year 9999 for certain; the exact end is checked on the date.
MAX_FORECAST_DAYS = 3_000_000
LAST_MOMENT = "9999-12-31 23:59:59.999999"
MIN_READINGS = 10


def valid_battery(detections: DataFrame) -> DataFrame:
    return detections.where(F.col("battery").between(0, 100)).withColumn("mac", F.upper("mac"))


def battery_replacements(detections: DataFrame, jump: int = JUMP,
                         target_rows: int = DEFAULT_SLICE_ROWS) -> DataFrame:
    """Readings whose battery rose ``jump`` points or more over the previous one."""
    rows = valid_battery(detections).select("id", "mac", "created_at", "battery")
    with_prev = previous_value(rows, ["mac"], [F.col("created_at"), F.col("id")], F.col("battery"), "_before",
                               slice_order=epoch_seconds("created_at"), target_rows=target_rows)
    return (with_prev.where(F.col("battery") - F.col("_before") >= jump)
            .select("mac", "id", F.col("created_at").alias("replaced_at"),
                    F.col("_before").alias("before"), F.col("battery").alias("after")))


def drain_forecast(detections: DataFrame, start: str, end: str,
                   target_rows: int = DEFAULT_SLICE_ROWS) -> DataFrame:
    """Least-squares battery line per device over a period, and when it hits zero.

    Only readings after the device's last battery swap count. x is days
    since ``start``; devices need ``MIN_READINGS`` readings at two or more
    distinct times. The fit uses Spark's regression aggregates, which are
    computed map-side from running moments. A line so flat that it ends after
    the year 9999 has no forecast.
    """
    base = F.lit(start).cast("timestamp_ntz")
    swaps = (battery_replacements(detections, target_rows=target_rows)
             .groupBy("mac").agg(F.max(F.struct("replaced_at", "id")).alias("_swap")))
    rows = (valid_battery(detections)
            .where(F.col("created_at").between(base, F.lit(end).cast("timestamp_ntz")))
            .join(swaps, "mac", "left")
            .where(F.col("_swap").isNull()
                   | (F.struct("created_at", "id") > F.col("_swap"))))
    x = (epoch_seconds("created_at") - epoch_seconds(base)) / F.lit(86400.0)
    fit = (rows.withColumn("x", x).withColumn("y", F.col("battery").cast("double"))
           .groupBy("mac").agg(F.count(F.lit(1)).alias("readings"),
                               F.min("x").alias("_x0"), F.max("x").alias("_x1"),
                               F.regr_intercept("y", "x").alias("intercept"),
                               F.regr_slope("y", "x").alias("slope_per_day")))
    fit = fit.where((F.col("readings") >= MIN_READINGS) & (F.col("_x0") < F.col("_x1")))
    days = F.when(F.col("slope_per_day") < 0, -F.col("intercept") / F.col("slope_per_day"))
    days = F.when(F.abs(days) < MAX_FORECAST_DAYS, days)
    empty_at = F.timestamp_add("MICROSECOND", (days * F.lit(86400e6)).cast("long"), base)
    storable = F.when(empty_at <= F.lit(LAST_MOMENT).cast("timestamp_ntz"), empty_at)
    return fit.select("mac", "readings", "intercept", "slope_per_day", storable.alias("empty_at"))


def _runs_without_swap(rows: DataFrame) -> DataFrame:
    """Readings of each slice summed up per run in which no battery was swapped.

    ``created_at`` and ``id`` are those of the run's first reading, ``first``
    and ``last`` its first and last battery level. All sums are plain numbers,
    so that the readings are sorted once and then held in memory no more.
    """
    inner = Window.partitionBy("mac", SLICE).orderBy("created_at", "id")
    rise = F.col("battery") - F.lag("battery").over(inner)
    rows = rows.withColumn("_rise", rise).withColumn("_starts", F.col("_rise").isNull() | (F.col("_rise") >= JUMP))
    rows = rows.withColumn("_run", F.count_if("_starts").over(inner.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    of_first = {c: F.max(F.when(F.col("_starts"), F.col(c))) for c in ("created_at", "id", "battery")}
    runs = rows.groupBy("mac", SLICE, "_run").agg(
        of_first["created_at"].alias("_at"), of_first["id"].alias("id"), of_first["battery"].alias("first"),
        F.sum(F.when(~F.col("_starts"), F.col("_rise"))).alias("_change"),
        F.max("created_at").alias("ended_at"), F.count(F.lit(1)).alias("events"))
    last = (F.col("first") + F.coalesce("_change", F.lit(0))).cast("int")
    # Dealt out anew, the few runs are computed once for all steps that read them.
    return runs.select("mac", SLICE, "id", F.col("_at").alias("created_at"), "first", last.alias("last"), "ended_at",
                       "events").repartition(SLICE, "mac")


def battery_use(detections: DataFrame, capacity_mah: float = 3000.0, active_ma: float = 80.0, standby_ma: float = 0.1,
                wake_s: int = 7, target_rows: int = DEFAULT_SLICE_ROWS) -> DataFrame:
    """Per device and battery charge, the charge used against what the door's activity explains.

    A charge begins with the device's first reading and with each battery
    swap. ``ratio`` above 1 means that the battery drained faster than its
    wakes and standby time account for; it is null for a charge of one moment.
    """
    rows = assign_slices(valid_battery(detections).select("id", "mac", "created_at", "battery"), ["mac"],
                         epoch_seconds("created_at"), target_rows)
    runs = _runs_without_swap(rows)
    place, order = epoch_seconds("created_at"), [F.col("created_at"), F.col("id")]
    runs = previous_value(runs, ["mac"], order, F.col("last"), "_before", place, target_rows)
    begins = F.col("_before").isNull() | (F.col("first") - F.col("_before") >= JUMP)
    runs = runs.withColumn("_begin", F.when(begins, F.struct("created_at", "id")))
    runs = running_before(runs, ["mac"], order, F.col("_begin"), "max", "_earlier", place, target_rows)
    at = F.struct("created_at", "id")
    charges = runs.groupBy("mac", F.coalesce("_begin", "_earlier").alias("_charge")).agg(
        F.max("ended_at").alias("ended_at"), F.sum("events").alias("events"),
        (F.min_by("first", at) - F.max_by("last", at)).alias("used_percent"))
    elapsed = duration_s("_charge.created_at", "ended_at")
    active = F.least(F.lit(wake_s) * F.col("events"), elapsed)
    measured = F.lit(capacity_mah) * F.col("used_percent") / 100
    expected = (F.lit(active_ma) * active + F.lit(standby_ma) * (elapsed - active)) / 3600
    return charges.select(
        F.col("_charge.id").alias("first_id"), "mac", F.col("_charge.created_at").alias("started_at"), "ended_at", "events", "used_percent",
        measured.alias("measured_mah"), expected.alias("expected_mah"), F.when(elapsed != 0, measured / expected).alias("ratio"))


def low_battery(latest: DataFrame) -> DataFrame:
    """Devices whose latest battery is in the danger or warning band."""
    return (latest.where(F.col("battery") < 50)
            .select("mac", "battery", battery_band("battery").alias("band"), "as_of"))
