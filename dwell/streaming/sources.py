"""Stream sources over landed files, and helpers to land a table for replay."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from dwell.functions.time import epoch_micros

END_FLAG = "_end_of_input"
# Far-future event time of the end-of-input row: it moves the watermark past
# every real reading so windows and buffered state are emitted.
END_TIME = "9999-12-31 00:00:00"


def read_stream(spark: SparkSession, folder: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """A stream of the Parquet files landing in ``folder``, oldest first."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def in_ranges(df: DataFrame, order_col: str, parts: int) -> Iterator[DataFrame]:
    """``df`` as ``parts`` tables in the order of a whole-number column, of equal width in it.

    Landing one after another replays a stored table as a feed. Each part is
    written by as many tasks as hold rows of it.
    """
    bounds = df.agg(F.min(order_col).alias("lo"), F.max(order_col).alias("hi")).first()
    if bounds["lo"] is None:
        yield df.limit(0)
        return
    lo, width = bounds["lo"], bounds["hi"] - bounds["lo"] + 1
    edges = [lo + width * i // parts for i in range(parts + 1)]
    for low, high in zip(edges[:-1], edges[1:]):
        yield df.where((F.col(order_col) >= low) & (F.col(order_col) < high))


def land_end_marker(spark: SparkSession, folder: str, schema: StructType, time_col: str) -> None:
    """Land one end-of-input row (flagged) whose time is far in the future."""
    full = with_end_flag(schema)
    row = tuple(True if f.name == END_FLAG else None for f in full.fields)
    df = spark.createDataFrame([row], full).withColumn(time_col, F.lit(END_TIME).cast("timestamp_ntz"))
    df.coalesce(1).write.mode("append").parquet(folder)


def with_end_flag(schema: StructType) -> StructType:
    """The stream schema: the table's columns, all nullable, plus the end flag."""
    fields = [StructField(f.name, f.dataType, True) for f in schema.fields]
    return StructType(fields + [StructField(END_FLAG, BooleanType(), True)])


def event_time(df: DataFrame, time_col: str = "created_at", delay: str = "6 days") -> DataFrame:
    """Add a zone-aware ``event_ts`` for the watermark and ``ts_us`` micros.

    Watermarks need TIMESTAMP, while stored times are zone-free; the session
    zone is UTC, so the cast keeps the wall-clock value.
    """
    return (df.withColumn("event_ts", F.col(time_col).cast("timestamp"))
            .withColumn("ts_us", epoch_micros(time_col))
            .withWatermark("event_ts", delay))


def drop_end_marker(df: DataFrame, time_col: str = "event_ts") -> DataFrame:
    """Remove the end-of-input row after the watermark has seen it.

    The predicate mentions the event-time column on purpose: Catalyst pushes
    filters that do not reference it below the watermark, where the marker
    would be removed before it could move the watermark.
    """
    keep = ~F.coalesce(F.col(END_FLAG), F.col(time_col).isNull())
    return df.where(keep).drop(END_FLAG)
