"""Live ingest: landed upload files to stored detections, rejects and receipts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dwell.plans.ingest import IngestTables, run_ingest


def load_name(epoch_id: int) -> str:
    """The load that a micro-batch is stored as."""
    return f"batch-{epoch_id:012d}"


def start_ingest(spark: SparkSession, uploads: DataFrame, tables: IngestTables, checkpoint: str,
                 **trigger) -> StreamingQuery:
    """Run batch ingest on every micro-batch of an upload stream.

    Each micro-batch is one load named after its batch id, and its writes
    replace only that load's partitions. The checkpoint records which files
    each batch read, so after a stop the query resumes where it left off and
    a batch replayed after a failure rewrites exactly its own output.
    """
    def write(batch: DataFrame, epoch_id: int) -> None:
        run_ingest(spark, batch, tables, load_id=load_name(epoch_id))

    return (uploads.writeStream.foreachBatch(write)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True}))
            .start())
