"""Fleet views: device inventory, silent devices, stuck openings, current status."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwell.functions.time import duration_s
from dwell.operators.configs import addressing_mode, first_error, normalize_configs
from dwell.operators.quantiles import exact_quantiles, value_counts
from dwell.operators.report import latest_reading

STATUS_FIELDS = ["state", "battery", "uptime_s", "created_at", "id"]


def registrations(configs: DataFrame) -> DataFrame:
    """Per device: how often it is registered, and the addressing mode of its newest registration."""
    modes = addressing_mode(configs).withColumn("mac", F.upper("mac"))
    return (modes.groupBy("mac")
            .agg(F.count(F.lit(1)).alias("registrations"),
                 F.max_by("mode", F.struct("updated_at", "device_id")).alias("mode")))


def device_inventory(detections: DataFrame, configs: DataFrame) -> DataFrame:
    """One row per device seen in readings or registrations."""
    seen = (detections.groupBy(F.upper("mac").alias("mac"))
            .agg(F.min("created_at").alias("first_seen"), F.max("created_at").alias("last_seen"),
                 F.count(F.lit(1)).alias("readings")))
    both = seen.join(registrations(configs), "mac", "full_outer")
    return both.select("mac", "first_seen", "last_seen",
                       F.coalesce("readings", F.lit(0)).cast("long").alias("readings"),
                       F.coalesce("registrations", F.lit(0)).cast("long").alias("registrations"),
                       "mode")


def uptime_by_addressing(detections: DataFrame, configs: DataFrame) -> DataFrame:
    """Uptime of all readings by the addressing mode of their device: mean, median and 95th percentile.

    Readings are counted per device and uptime before the modes are joined,
    so a busy device costs as many rows as it has different uptimes.
    """
    counts = value_counts(detections.select(F.upper("mac").alias("mac"), "uptime_s"), ["mac"], "uptime_s")
    with_mode = (counts.join(registrations(configs).select("mac", "mode"), "mac", "left")
                 .withColumn("mode", F.coalesce("mode", F.lit("unregistered"))))
    totals = (with_mode.groupBy("mode", "mac").agg(F.sum("n").alias("n"), F.sum(F.col("uptime_s") * F.col("n")).alias("s"))
              .groupBy("mode").agg(F.count(F.lit(1)).alias("devices"), F.sum("n").alias("readings"),
                                   (F.sum("s") / F.sum("n")).alias("mean_uptime_s")))
    by_value = with_mode.groupBy("mode", "uptime_s").agg(F.sum("n").alias("n"))
    ranks = exact_quantiles(by_value, ["mode"], "uptime_s", {"median_uptime_s": 50, "p95_uptime_s": 95})
    return totals.join(ranks, "mode").select("mode", "devices", "readings", "mean_uptime_s", "median_uptime_s", "p95_uptime_s")


def silent_devices(detections: DataFrame, configs: DataFrame, as_of: str, quiet_days: int = 3) -> DataFrame:
    """Devices with no reading in the ``quiet_days`` days up to ``as_of``."""
    moment = F.lit(as_of).cast("timestamp_ntz")
    last = (detections.groupBy(F.upper("mac").alias("mac"))
            .agg(F.max(F.when(F.col("created_at") <= moment, F.col("created_at"))).alias("last_seen")))
    registered = configs.select(F.upper("mac").alias("mac")).distinct()
    devices = last.join(registered, "mac", "full_outer")
    cutoff = F.timestamp_add("DAY", F.lit(-quiet_days), moment)
    return (devices.where(F.col("last_seen").isNull() | (F.col("last_seen") < cutoff))
            .select("mac", "last_seen", duration_s("last_seen", moment).alias("silent_s")))


def maintenance_list(detections: DataFrame, configs: DataFrame, start, end, quiet_days: int = 3,
                     low_battery: int = 20, open_limit_s: int = 1800) -> DataFrame:
    """Devices that need a visit, and why: silent, battery low, left open or wrongly configured.

    One aggregation of the readings answers the first three questions for
    every device; its newest registration answers the last.
    """
    lo, hi = F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz")
    newest = F.max(F.when(F.col("created_at").between(lo, hi), F.struct("created_at", "id", "state", "battery")))
    seen = (detections.where(F.col("created_at") <= hi).groupBy(F.upper("mac").alias("mac"))
            .agg(F.max("created_at").alias("last_seen"), newest.alias("r")))
    later = detections.select(F.upper("mac").alias("mac")).distinct()
    errors = (first_error(normalize_configs(configs)).groupBy(F.upper("mac").alias("mac"))
              .agg(F.max_by("first_error", F.struct("updated_at", "device_id")).alias("first_error")))
    devices = later.join(seen, "mac", "left").join(errors, "mac", "full_outer")
    no = F.lit(False)
    listed = devices.select(
        "mac",
        (F.col("last_seen").isNull() | (F.col("last_seen") < F.timestamp_add("DAY", F.lit(-quiet_days), hi))).alias("silent"),
        F.coalesce(F.col("r.battery") < low_battery, no).alias("low_battery"),
        F.coalesce((F.col("r.state") == 1) & (duration_s("r.created_at", hi) > open_limit_s), no).alias("left_open"),
        F.col("first_error").isNotNull().alias("bad_config"),
        "last_seen", F.col("r.battery").alias("battery"))
    return listed.where("silent or low_battery or left_open or bad_config")


def stuck_open(detections: DataFrame, start, end) -> DataFrame:
    """Devices whose newest reading in the period is an opening, and for how long."""
    newest = latest_reading(detections, start, end).where(F.col("state") == 1)
    stop = F.lit(end).cast("timestamp_ntz")
    return newest.select("mac", F.col("created_at").alias("opened_at"),
                         duration_s("created_at", stop).alias("open_for_s"), "battery")


def newest_status(readings: DataFrame) -> DataFrame:
    """Per device, the fields of its reading with the greatest (created_at, id)."""
    return (readings.groupBy(F.upper("mac").alias("mac"))
            .agg(F.max_by(F.struct(*STATUS_FIELDS), F.struct("created_at", "id")).alias("r"))
            .select("mac", *[F.col(f"r.{f}").alias(f) for f in STATUS_FIELDS]))


def merge_status(current: DataFrame, readings: DataFrame) -> DataFrame:
    """Upsert a status table with new readings: the newest reading wins.

    ``current`` has one row per device with ``STATUS_FIELDS``. Merging the
    same readings again gives the same table, and an older late reading
    never replaces a newer one.
    """
    incoming = newest_status(readings)
    return newest_status(current.unionByName(incoming))


def status_columns(status: DataFrame) -> DataFrame:
    return status.select("mac", "state", "battery", "uptime_s",
                         F.col("created_at").alias("last_seen"), F.col("id").alias("last_id"))
