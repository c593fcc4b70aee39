"""Streaming jobs, run over a stored table replayed as a feed.

Each job lands the table range by range in arrival order. After each landing the
streaming query is started from its checkpoint and runs until all that has
landed is processed, as after a stop. A far-future end-of-input row lets
watermark-driven queries emit their last windows; on a live feed new data does
that. The result is what the sink holds at the end.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dwell import schemas
from dwell.plans.ingest import STORED_COLUMNS, IngestTables
from dwell.session import new_output_dir
from dwell.sources.tables import read_detections, read_edges, read_uploads
from dwell.streaming import alerts, dashboard, debounce, live, sinks
from dwell.streaming.ingest import start_ingest
from dwell.streaming.sources import in_ranges, land_end_marker, read_stream, with_end_flag

LANDINGS = 3
STATE_ROWS = 2_000_000  # of the replayed table for each state partition
DELAY = "6 days"


@contextmanager
def state_partitions(spark: SparkSession, partitions: int | None = None):
    """Start stateful queries with ``partitions`` state partitions.

    A stateful query keeps the shuffle partition count it first started
    with in its checkpoint. The default is the cluster's parallelism (its
    total cores), so each core holds one state partition instead of the
    session's generic shuffle setting; the setting is restored afterwards.
    """
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(partitions or spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def replay(table: DataFrame, order_col: str, folder: str, start: Callable[[], StreamingQuery], end_marker: bool = False) -> None:
    """Land ``table`` in ``folder`` part by part, each followed by a run of the query that ``start`` starts.

    A Python worker can hold the state of a whole partition at once, so large tables get more state partitions.
    """
    spark = table.sparkSession
    with state_partitions(spark, max(spark.sparkContext.defaultParallelism, table.count() // STATE_ROWS)):
        for part in in_ranges(table, order_col, LANDINGS):
            part.write.mode("append").parquet(folder)
            start().awaitTermination()
        if end_marker:
            land_end_marker(spark, folder, table.schema, "created_at")
            start().awaitTermination()


def _replay_detections(spark: SparkSession, tables_dir: str, root: str, start: Callable[[DataFrame], StreamingQuery],
                       end_marker: bool = False) -> None:
    folder = f"{root}/landing"
    replay(read_detections(spark, tables_dir), "id", folder,
           lambda: start(read_stream(spark, folder, with_end_flag(schemas.DETECTIONS))), end_marker)


def stream_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest uploads landing as files; returns the stored rows of all micro-batches."""
    root = new_output_dir(spark, "stream_ingest")
    tables = IngestTables(f"{root}/tables")
    replay(read_uploads(spark, tables_dir), "batch_id", f"{root}/landing", lambda: start_ingest(
        spark, read_stream(spark, f"{root}/landing", schemas.UPLOADS), tables, f"{root}/checkpoint"))
    return spark.read.parquet(tables.detections).select(*STORED_COLUMNS)


def live_dashboard_job(spark: SparkSession, tables_dir: str, days: int = dashboard.DAYS) -> DataFrame:
    """One readable card per device for the ``days`` days up to the newest upload, kept current as uploads land."""
    root = new_output_dir(spark, "live_dashboard")
    replay(read_uploads(spark, tables_dir), "batch_id", f"{root}/landing", lambda: dashboard.start_dashboard(
        spark, read_stream(spark, f"{root}/landing", schemas.UPLOADS), IngestTables(f"{root}/tables"),
        f"{root}/dashboard", f"{root}/checkpoint", days))
    return dashboard.read_dashboard(spark, f"{root}/dashboard")


def live_status_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest state and battery per device, upserted into a keyed table as readings stream."""
    root = new_output_dir(spark, "live_status")
    _replay_detections(spark, tables_dir, root, lambda stream: live.start_table(
        live.live_status(stream), f"{root}/status", f"{root}/checkpoint"))
    return sinks.read_keyed(spark, f"{root}/status", ["mac"])


def _run_intervals(spark: SparkSession, tables_dir: str, root: str) -> str:
    runs = []

    def start(stream: DataFrame) -> StreamingQuery:
        runs.append(live.start_log(live.live_intervals(stream, DELAY), f"{root}/intervals", f"{root}/checkpoint"))
        return runs[-1]

    _replay_detections(spark, tables_dir, root, start, end_marker=True)
    for query in runs:
        sinks.record_late_rows(query, f"{root}/late_rows")
    return f"{root}/intervals"


def live_intervals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Openings paired with closings on the stream, written by an exactly-once file sink."""
    root = new_output_dir(spark, "live_intervals")
    return spark.read.parquet(_run_intervals(spark, tables_dir, root))


def live_open_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running totals per device over the live pairing, upserted into a keyed table."""
    root = new_output_dir(spark, "live_open_totals")
    intervals = _run_intervals(spark, tables_dir, root)
    stream = spark.readStream.schema(spark.read.parquet(intervals).schema).parquet(intervals)
    with state_partitions(spark):
        live.start_table(live.open_totals(stream), f"{root}/totals", f"{root}/totals_checkpoint").awaitTermination()
    return sinks.read_keyed(spark, f"{root}/totals", ["mac"])


def live_debounce_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Debounced edges from an edge stream, keeping per-wake-cycle state."""
    root = new_output_dir(spark, "live_debounce")
    replay(read_edges(spark, tables_dir), "seq", f"{root}/landing", lambda: live.start_log(
        debounce.live_debounce(read_stream(spark, f"{root}/landing", schemas.EDGES)), f"{root}/accepted", f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/accepted")


def stream_daily_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar-day counts per device, each window emitted once after the allowance."""
    root = new_output_dir(spark, "stream_daily_counts")
    _replay_detections(spark, tables_dir, root, lambda stream: live.start_log(
        live.daily_counts(stream, DELAY), f"{root}/daily", f"{root}/checkpoint"), end_marker=True)
    return spark.read.parquet(f"{root}/daily")


def stream_sessions_job(spark: SparkSession, tables_dir: str, gap_s: int = 60) -> DataFrame:
    """Activity bursts from the stream of readings, as session windows."""
    root = new_output_dir(spark, "stream_sessions")
    _replay_detections(spark, tables_dir, root, lambda stream: live.start_log(
        live.sessions(stream, gap_s, DELAY), f"{root}/sessions", f"{root}/checkpoint"), end_marker=True)
    return spark.read.parquet(f"{root}/sessions")


def live_open_alerts_job(spark: SparkSession, tables_dir: str, limit_s: int = alerts.LIMIT_S) -> DataFrame:
    """Doors left open for longer than ``limit_s``, alerted as soon as any device reports a later reading."""
    root = new_output_dir(spark, "live_open_alerts")
    _replay_detections(spark, tables_dir, root, lambda stream: alerts.start_open_alerts(
        stream, f"{root}/alerts", f"{root}/checkpoint", limit_s))
    return alerts.read_open_alerts(spark, f"{root}/alerts")
