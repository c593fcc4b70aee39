"""Relational connector for the detections table of the original API.

The relational table keeps the API's column names (``createdDate``,
``estatus``, ...). Reads are split into ranges of ``id`` so many tasks read
in parallel, times are read zone-free, and MACs are upper-cased because the
relational column compared them without case.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwell.schemas import DETECTION_COLUMNS, RELATIONAL_NAMES


def to_relational(detections: DataFrame) -> DataFrame:
    return detections.select(*[F.col(c).alias(RELATIONAL_NAMES[c]) for c in DETECTION_COLUMNS])


def from_relational(df: DataFrame) -> DataFrame:
    cols = []
    for c in DETECTION_COLUMNS:
        src = F.col(RELATIONAL_NAMES[c])
        if c == "mac":
            src = F.upper(src)
        cols.append(src.alias(c))
    return df.select(*cols)


def write_jdbc(detections: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Append detections to a relational table with the original column names."""
    to_relational(detections).write.jdbc(url, table, mode="append", properties=properties or {})


def read_jdbc(spark: SparkSession, url: str, table: str, lower_id: int, upper_id: int,
              partitions: int, properties: dict | None = None) -> DataFrame:
    """Read the relational table in ``partitions`` ranges of id, renamed to our schema."""
    props = {"preferTimestampNTZ": "true", **(properties or {})}
    df = spark.read.jdbc(url, table, column="id", lowerBound=lower_id, upperBound=upper_id,
                         numPartitions=partitions, properties=props)
    return from_relational(df)
