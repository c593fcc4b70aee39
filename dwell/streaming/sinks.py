"""Idempotent keyed sinks for streaming queries.

A keyed table is kept as a log of per-batch upserts partitioned by the
micro-batch id. Each batch replaces only its own partition, so a batch
replayed after a failure never duplicates rows; the current table is the
newest version of each key, which readers take with one aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

BATCH = "batch_id_"


def upsert_batch(batch: DataFrame, epoch_id: int, path: str) -> None:
    """Write one micro-batch's upserts, replacing that batch's earlier attempt."""
    (batch.withColumn(BATCH, F.lit(epoch_id).cast("long")).write
     .mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BATCH).parquet(path))


def read_keyed(spark: SparkSession, path: str, keys: Sequence[str], schema: str | None = None) -> DataFrame:
    """The current keyed table: for each key its row from the newest batch.

    With ``schema`` a table that no batch has written rows to reads as empty.
    """
    reader = spark.read.schema(f"{schema}, {BATCH} bigint") if schema else spark.read
    log = reader.parquet(path)
    values = [c for c in log.columns if c not in keys and c != BATCH]
    newest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("_v"))
    return newest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def record_late_rows(query: StreamingQuery, path: str) -> None:
    """Store how many rows each micro-batch dropped as later than the watermark.

    A query remembers its last batches (100 unless
    ``spark.sql.streaming.numRecentProgressUpdates`` says otherwise), so a query that runs
    on is recorded at least that often. Recording a batch again changes nothing.
    """
    dropped = [(p.batchId, sum(op.numRowsDroppedByWatermark for op in p.stateOperators)) for p in query.recentProgress]
    if dropped:
        log = SparkSession.active().createDataFrame(dropped, f"{BATCH} long, dropped_late long").groupBy(BATCH).agg(F.sum("dropped_late").alias("dropped_late"))
        log.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(path)
