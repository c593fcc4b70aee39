"""Report jobs over the stored detections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dwell.operators import report as rep
from dwell.operators.intervals import completed, pair_intervals
from dwell.operators.period import in_period, trailing_period
from dwell.sources.tables import read_detections

# The report period a dashboard opens with, both ends inclusive.
WEEK_START, WEEK_END = "2026-12-01 00:00:00", "2026-12-08 00:00:00"
MONTH_START, MONTH_END = "2026-12-01 00:00:00", "2026-12-31 23:59:59"


def device_report_job(spark: SparkSession, tables_dir: str,
                      start=WEEK_START, end=WEEK_END) -> DataFrame:
    """Per-device open-time report for one period."""
    return rep.device_report(read_detections(spark, tables_dir), start, end)


def device_report_month_job(spark: SparkSession, tables_dir: str,
                            start=MONTH_START, end=MONTH_END) -> DataFrame:
    """The report over a calendar month, where totals reach the display cap."""
    return rep.device_report(read_detections(spark, tables_dir), start, end)


def trailing_week_report_job(spark: SparkSession, tables_dir: str,
                             as_of="2026-12-20 13:47:31", days: int = 7) -> DataFrame:
    """The report for the ``days`` days before ``as_of``, both ends cut to the minute."""
    start, end = trailing_period(as_of, days)
    return rep.device_report(read_detections(spark, tables_dir), start, end)


def period_filter_job(spark: SparkSession, tables_dir: str,
                      start=WEEK_START, end=WEEK_END) -> DataFrame:
    """Detections inside an inclusive period, columns unchanged."""
    return in_period(read_detections(spark, tables_dir), start, end)


def open_intervals_job(spark: SparkSession, tables_dir: str,
                       start=WEEK_START, end=WEEK_END) -> DataFrame:
    """Every opening in the period with its closing, or null."""
    return pair_intervals(read_detections(spark, tables_dir), start, end)


def completed_intervals_job(spark: SparkSession, tables_dir: str,
                            start=WEEK_START, end=WEEK_END) -> DataFrame:
    """Openings that closed within the period."""
    return completed(pair_intervals(read_detections(spark, tables_dir), start, end))


def interval_stats_job(spark: SparkSession, tables_dir: str,
                       start=WEEK_START, end=WEEK_END) -> DataFrame:
    """Per device totals of completed openings."""
    return rep.interval_stats(pair_intervals(read_detections(spark, tables_dir), start, end))


def longest_opening_job(spark: SparkSession, tables_dir: str,
                        start=WEEK_START, end=WEEK_END) -> DataFrame:
    """Per device longest completed opening."""
    return rep.longest_opening(pair_intervals(read_detections(spark, tables_dir), start, end))


def latest_battery_job(spark: SparkSession, tables_dir: str,
                       start=WEEK_START, end=WEEK_END) -> DataFrame:
    """Battery on each device's newest reading in the period."""
    return rep.latest_battery(read_detections(spark, tables_dir), start, end)


def latest_state_job(spark: SparkSession, tables_dir: str,
                     start=WEEK_START, end=WEEK_END) -> DataFrame:
    """State on each device's newest reading in the period."""
    return rep.latest_state(read_detections(spark, tables_dir), start, end)
