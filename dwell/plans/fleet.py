"""Fleet, quality, energy, configuration and rollup jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwell.operators import approx, battery, configs, energy, fleet, quality, rollups, sessions
from dwell.operators import report as rep
from dwell.operators.concurrency import open_doors_by_hour
from dwell.operators.corrections import report_corrections
from dwell.operators.intervals import completed, pair_intervals
from dwell.operators.off_hours import off_hours_openings
from dwell.session import new_output_dir
from dwell.sources.tables import read_configs, read_detections
from dwell.plans.report import WEEK_END, WEEK_START

QUARTER_START, QUARTER_END = "2026-10-01 00:00:00", "2026-12-31 23:59:59"
DECEMBER_START, DECEMBER_END = "2026-12-01 00:00:00", "2026-12-31 23:59:59"
YEAR_END = "2026-12-31 23:59:59"


def daily_energy_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Charge drawn per device and day, silent days included."""
    return energy.daily_energy(read_detections(spark, tables_dir))


def battery_runtime_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days one 3000 mAh charge lasts per device."""
    return energy.battery_runtime(energy.daily_energy(read_detections(spark, tables_dir)))


def config_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised network settings with their first broken rule."""
    return configs.audit_configs(read_configs(spark, tables_dir))


def addressing_mode_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each registration joins its network."""
    return configs.addressing_mode(read_configs(spark, tables_dir)).select("device_id", "mac", "mode")


def config_address_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity of every non-empty address field."""
    return configs.address_check(read_configs(spark, tables_dir))


def config_error_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count of registrations by first broken rule."""
    return configs.error_summary(configs.audit_configs(read_configs(spark, tables_dir)))


def device_inventory_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every known device with its reading span, registrations and mode."""
    return fleet.device_inventory(read_detections(spark, tables_dir), read_configs(spark, tables_dir))


def silent_devices_job(spark: SparkSession, tables_dir: str, as_of: str = YEAR_END) -> DataFrame:
    """Devices silent for three days before ``as_of``."""
    return fleet.silent_devices(read_detections(spark, tables_dir), read_configs(spark, tables_dir), as_of)


def stuck_open_devices_job(spark: SparkSession, tables_dir: str,
                           start=WEEK_START, end=WEEK_END) -> DataFrame:
    """Devices left open at the end of the period."""
    return fleet.stuck_open(read_detections(spark, tables_dir), start, end)


def low_battery_devices_job(spark: SparkSession, tables_dir: str,
                            start=WEEK_START, end=WEEK_END) -> DataFrame:
    """Devices whose latest battery is below 50."""
    return battery.low_battery(rep.latest_battery(read_detections(spark, tables_dir), start, end))


def battery_replacements_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Battery swaps or recharges: jumps of 30 points or more."""
    return battery.battery_replacements(read_detections(spark, tables_dir))


def battery_drain_forecast_job(spark: SparkSession, tables_dir: str,
                               start: str = DECEMBER_START, end: str = DECEMBER_END) -> DataFrame:
    """Battery decline per device over a month and its forecast empty time."""
    return battery.drain_forecast(read_detections(spark, tables_dir), start, end)


def duplicate_detections_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings stored more than once."""
    return quality.duplicate_detections(read_detections(spark, tables_dir))


def dedup_detections_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detections without repeats, written as a table and read back."""
    path = f"{new_output_dir(spark, 'dedup_detections')}/detections"
    quality.dedup_detections(read_detections(spark, tables_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def out_of_order_detections_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings that arrived after a later reading of the same device."""
    return quality.out_of_order(read_detections(spark, tables_dir))


def detection_anomalies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings breaking the device contract, written to a quarantine table."""
    path = f"{new_output_dir(spark, 'detection_anomalies')}/quarantine"
    quality.flagged_readings(read_detections(spark, tables_dir)).write.mode("overwrite").parquet(path)
    return quality.anomalies(spark.read.parquet(path))


def state_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings whose state differs from the device's previous reading."""
    return quality.state_changes(read_detections(spark, tables_dir))


def report_without_overlaps_job(spark: SparkSession, tables_dir: str,
                                start=WEEK_START, end=WEEK_END) -> DataFrame:
    """The device report after dropping repeated states."""
    return rep.device_report(quality.state_changes(read_detections(spark, tables_dir)), start, end)


def fleet_daily_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fleet health per calendar day."""
    return rollups.fleet_daily_summary(read_detections(spark, tables_dir))


def daily_device_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open time per device and calendar day."""
    return rollups.daily_device_report(read_detections(spark, tables_dir))


def weekly_device_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open time per device and Monday-start week."""
    return rollups.weekly_device_report(read_detections(spark, tables_dir))


def hourly_opening_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Openings per device and hour of day."""
    return rollups.hourly_opening_profile(read_detections(spark, tables_dir))


def unusual_openings_job(spark: SparkSession, tables_dir: str,
                         start: str = QUARTER_START, end: str = QUARTER_END) -> DataFrame:
    """Openings far longer than usual for their device."""
    iv = completed(pair_intervals(read_detections(spark, tables_dir), start, end))
    return rep.unusual_openings(iv)


def approx_daily_active_devices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct devices per day."""
    return approx.daily_active_devices(read_detections(spark, tables_dir))


def approx_open_duration_percentiles_job(spark: SparkSession, tables_dir: str,
                                         start: str = QUARTER_START, end: str = QUARTER_END) -> DataFrame:
    """Approximate opening-duration percentiles per device."""
    iv = completed(pair_intervals(read_detections(spark, tables_dir), start, end))
    return approx.open_duration_percentiles(iv)


def approx_top_devices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty devices with the most openings."""
    return approx.top_devices(read_detections(spark, tables_dir))


def wake_sessions_job(spark: SparkSession, tables_dir: str, gap_s: int = 60) -> DataFrame:
    """Activity bursts per device."""
    return sessions.wake_sessions(read_detections(spark, tables_dir), gap_s)


def device_status_merge_job(spark: SparkSession, tables_dir: str, batches: int = 10) -> DataFrame:
    """Keep a stored status table upserted batch by batch in id order.

    The detections are split into ``batches`` equal-width id ranges and
    merged one after another; each merged version is written and read back,
    so every merge starts from the stored table, not from a growing plan.
    """
    det = read_detections(spark, tables_dir)
    bounds = det.agg(F.min("id").alias("lo"), F.max("id").alias("hi")).first()
    root = new_output_dir(spark, "device_status_merge")
    schema = fleet.newest_status(det).schema
    current = spark.createDataFrame([], schema)
    if bounds["lo"] is not None:
        lo, hi = bounds["lo"], bounds["hi"]
        edges = [lo + (hi - lo + 1) * b // batches for b in range(batches + 1)]
        for b in range(batches):
            part = det.where((F.col("id") >= edges[b]) & (F.col("id") < edges[b + 1]))
            path = f"{root}/v{b}"
            fleet.merge_status(current, part).write.mode("overwrite").parquet(path)
            current = spark.read.parquet(path)
    return fleet.status_columns(current)


def slow_wakes_job(spark: SparkSession, tables_dir: str, budget_s: int = 12) -> DataFrame:
    """Per device and day, wakes longer than the active-time budget and their extra seconds."""
    return energy.slow_wakes(read_detections(spark, tables_dir), budget_s)


def open_doors_by_hour_job(spark: SparkSession, tables_dir: str,
                           start: str = DECEMBER_START, end: str = DECEMBER_END) -> DataFrame:
    """How many doors stand open at once, their number and open time, per clock hour."""
    return open_doors_by_hour(completed(pair_intervals(read_detections(spark, tables_dir), start, end)))


def uptime_by_addressing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether static addressing shortens wakes: uptime of all readings by addressing mode."""
    return fleet.uptime_by_addressing(read_detections(spark, tables_dir), read_configs(spark, tables_dir))


def maintenance_list_job(spark: SparkSession, tables_dir: str,
                         start: str = DECEMBER_START, end: str = DECEMBER_END) -> DataFrame:
    """Devices that need a visit, and why: silent, battery low, left open or wrongly configured."""
    return fleet.maintenance_list(read_detections(spark, tables_dir), read_configs(spark, tables_dir), start, end)


def off_hours_openings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Openings at a time of day unusual for their door in the four weeks before."""
    return off_hours_openings(read_detections(spark, tables_dir))


def report_corrections_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily open times and openings that late readings changed after they were shown."""
    return report_corrections(read_detections(spark, tables_dir))


def battery_use_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batteries that drain faster than the door's activity explains, per device and charge."""
    return battery.battery_use(read_detections(spark, tables_dir))
