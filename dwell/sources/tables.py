"""Declared-schema readers for the stored tables.

Each table is a Parquet file or folder named ``<table>.parquet`` under a
tables folder. Reading with the declared schema lets Spark skip footer
inference and keeps the plan's ``ReadSchema`` down to the columns a job
actually uses once Catalyst prunes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dwell import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(tables_dir, name))


def read_detections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "detections")


def read_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "uploads")


def read_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "edges")


def read_cursors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "cursors")


def read_battery_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "battery_samples")


def read_wake_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "wake_log")


def read_configs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "configs")
