"""Signal-cleaning jobs over recorded edges, cursors and battery samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwell.operators import signal as sig
from dwell.operators.report import device_report
from dwell.plans.ingest import IngestTables, run_ingest
from dwell.session import new_output_dir
from dwell.sources.store import read_stored_detections
from dwell.sources.tables import read_battery_samples, read_cursors, read_edges, read_wake_log

CURSOR_COLUMNS = ["mac", "wake_id", "next_seq"]


def debounce_edges_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted events of every wake cycle."""
    return sig.debounce(read_edges(spark, tables_dir))


def event_gaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted events delta-encoded against the previous accepted event."""
    return sig.event_gaps(read_edges(spark, tables_dir))


def wake_cap_hits_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wake cycles whose accepted events filled the buffer."""
    return sig.wake_cap_hits(read_edges(spark, tables_dir))


def bounce_rates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device share of raw edges the debounce dropped."""
    return sig.bounce_rates(read_edges(spark, tables_dir))


def unsent_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted events still to upload, past each wake cycle's cursor."""
    return sig.unsent_events(read_edges(spark, tables_dir), read_cursors(spark, tables_dir))


def _write_cursors(spark: SparkSession, cursors: DataFrame, path: str) -> DataFrame:
    cursors.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def advance_cursors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the cursor table with the accepted counts of every wake cycle.

    The merged table is written to a cursor folder and read back; merging
    the same edges into it again leaves it unchanged.
    """
    cycles = sig.wake_cycles(read_edges(spark, tables_dir))
    merged = sig.advance_cursors(read_cursors(spark, tables_dir), sig.accepted_counts(cycles))
    path = f"{new_output_dir(spark, 'advance_cursors')}/cursors"
    return _write_cursors(spark, merged, path).select(*CURSOR_COLUMNS)


def battery_percent_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Battery percent of every ADC sample."""
    return sig.calibrate(read_battery_samples(spark, tables_dir))


def wake_battery_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Battery percent per wake cycle from its latest sample."""
    return sig.wake_battery(read_battery_samples(spark, tables_dir))


def edges_to_uploads_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw edges, cursors and battery samples to upload documents of unsent events.

    The documents are written as JSON lines to a landing folder, and the
    cursors of the wake cycles sent are advanced past what was sent.
    """
    edges, cursors = read_edges(spark, tables_dir), read_cursors(spark, tables_dir)
    cycles = sig.wake_cycles(edges)
    unsent = sig.unsent_of(cycles, cursors)
    docs = sig.pack_uploads(unsent, sig.wake_battery(read_battery_samples(spark, tables_dir)))
    root = new_output_dir(spark, "edges_to_uploads")
    docs.select("mac", "wake_id", "n_events", "body", "sent_upto").write.mode("overwrite").parquet(f"{root}/staged")
    staged = spark.read.parquet(f"{root}/staged")
    staged.select("body").write.mode("overwrite").text(f"{root}/landing")
    sent = staged.select("mac", "wake_id", F.col("sent_upto").alias("accepted"))
    _write_cursors(spark, sig.advance_cursors(cursors, sent), f"{root}/cursors")
    return staged.select("mac", "wake_id", "n_events", "body")


def edges_to_report_job(spark: SparkSession, tables_dir: str,
                        start: str = "2026-10-01 00:00:00", end: str = "2026-12-31 23:59:59") -> DataFrame:
    """Sensor to dashboard: raw edges become clean events, uploads, stored readings and the device report.

    Every wake cycle is uploaded whole, whether its events were sent before or
    not. A rerun writes a table of its own, so readings are never stored twice.
    """
    events = sig.gaps_of(sig.wake_cycles(read_edges(spark, tables_dir)))
    docs = sig.pack_uploads(events, sig.wake_battery(read_battery_samples(spark, tables_dir)))
    tables = IngestTables(new_output_dir(spark, "edges_to_report"))
    run_ingest(spark, sig.as_uploads(docs, read_wake_log(spark, tables_dir)), tables, "full")
    return device_report(read_stored_detections(spark, tables.detections, str(start)[:10], str(end)[:10]), start, end)
