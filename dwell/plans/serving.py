"""Serving and storage jobs: cards, JSON export, the partitioned store, replay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dwell.operators import cards
from dwell.operators import report as rep
from dwell.operators.replay import replay_uploads
from dwell.session import new_output_dir
from dwell.sources import store
from dwell.sources.export import read_json_lines, write_json_lines
from dwell.sources.tables import read_detections
from dwell.plans.report import WEEK_END, WEEK_START


def status_cards_job(spark: SparkSession, tables_dir: str, start=WEEK_START, end=WEEK_END) -> DataFrame:
    """Dashboard card table for the report period, written for serving."""
    report = rep.device_report(read_detections(spark, tables_dir), start, end)
    path = f"{new_output_dir(spark, 'status_cards')}/cards"
    cards.status_cards(report).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def export_report_json_job(spark: SparkSession, tables_dir: str, start=WEEK_START, end=WEEK_END) -> DataFrame:
    """Report rows as JSON objects, written as JSON lines and returned with their MAC."""
    docs = cards.report_docs(rep.device_report(read_detections(spark, tables_dir), start, end))
    root = new_output_dir(spark, "export_report_json")
    docs.write.mode("overwrite").parquet(f"{root}/docs")
    staged = spark.read.parquet(f"{root}/docs")
    write_json_lines(staged, f"{root}/json")
    return staged


def store_detections_job(spark: SparkSession, tables_dir: str,
                         first_date: str = "2026-12-01", last_date: str = "2026-12-07") -> DataFrame:
    """Append detections to a date-partitioned table, then read a date range back."""
    path = f"{new_output_dir(spark, 'store_detections')}/detections"
    store.append_detections(read_detections(spark, tables_dir), path)
    return store.read_stored_detections(spark, path, first_date, last_date)


def report_from_store_job(spark: SparkSession, tables_dir: str, start=WEEK_START, end=WEEK_END) -> DataFrame:
    """The device report read from the date-partitioned store, pruned to the period's dates."""
    path = f"{new_output_dir(spark, 'report_from_store')}/detections"
    store.append_detections(read_detections(spark, tables_dir), path)
    stored = store.read_stored_detections(spark, path)
    return rep.device_report(stored, start, end, date_col=store.EVENT_DATE)


def replay_uploads_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored detections packed back into one upload document per device and day."""
    return replay_uploads(read_detections(spark, tables_dir))


def read_exported_docs(spark: SparkSession, path: str) -> DataFrame:
    return read_json_lines(spark, path)
