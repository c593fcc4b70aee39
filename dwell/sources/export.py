"""JSON-lines export of report documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_json_lines(docs: DataFrame, path: str, column: str = "doc") -> None:
    """Write one JSON document per line into a folder."""
    docs.select(column).write.mode("overwrite").text(path)


def read_json_lines(spark: SparkSession, path: str, column: str = "doc") -> DataFrame:
    return spark.read.text(path).withColumnRenamed("value", column)
