"""Streams equal their batch forms, across micro-batches and restarts."""

from __future__ import annotations

import datetime as dt

from conftest import assert_same_rows, rows_of, tables_dir
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

from dwell import schemas
from dwell.operators import signal as sig
from dwell.operators.sessions import wake_sessions
from dwell.plans import streams
from dwell.session import new_output_dir
from dwell.sources.tables import read_detections, read_edges
from dwell.streaming.debounce import live_debounce
from dwell.streaming.live import live_intervals, start_log
from dwell.streaming.sinks import record_late_rows
from dwell.streaming.sources import read_stream, with_end_flag


def test_live_debounce_equals_batch(spark):
    d = tables_dir("sf0.001")
    assert_same_rows(rows_of(streams.live_debounce_job(spark, d)), rows_of(sig.debounce(read_edges(spark, d))))


def test_a_copy_behind_the_watermark_does_not_start_an_expired_wake_cycle_anew(spark):
    root = new_output_dir(spark, "test_debounce_expiry")
    schema = StructType([*schemas.EDGES.fields, StructField("at", TimestampType())])
    noon = dt.datetime(2026, 12, 5, 12)

    def run(*edges):
        rows = [(mac, 1, seq, 1000 * seq, seq % 2, noon + dt.timedelta(minutes=minute)) for mac, seq, minute in edges]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{root}/landing")
        stream = read_stream(spark, f"{root}/landing", schema).withColumnRenamed("at", "event_ts").withWatermark("event_ts", "10 minutes")
        with streams.state_partitions(spark, 2):
            query = start_log(live_debounce(stream, idle_ms=3_600_000), f"{root}/out", f"{root}/checkpoint")
            query.awaitTermination()
        record_late_rows(query, f"{root}/late")
        return sorted((r.mac, r.src_seq) for r in spark.read.parquet(f"{root}/out").collect()), query.lastProgress.stateOperators[0].numRowsTotal

    assert run(("A", 0, 0), ("A", 1, 1)) == ([("A", 0), ("A", 1)], 1)
    assert run(("B", 0, 120)) == ([("A", 0), ("A", 1), ("B", 0)], 1)  # A has expired
    assert run(("A", 0, 0), ("B", 1, 121)) == ([("A", 0), ("A", 1), ("B", 0), ("B", 1)], 1)
    assert spark.read.parquet(f"{root}/late").agg(F.sum("dropped_late")).first()[0] == 1


def test_wake_cycles_with_neighbouring_ids_share_state_and_expire_one_by_one(spark):
    root = new_output_dir(spark, "test_debounce_blocks")
    schema = StructType([*schemas.EDGES.fields, StructField("at", TimestampType())])
    noon = dt.datetime(2026, 12, 5, 12)

    def run(*edges):
        rows = [("A", wake_id, seq, 1000 * seq, seq % 2, noon + dt.timedelta(minutes=minute)) for wake_id, seq, minute in edges]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{root}/landing")
        stream = read_stream(spark, f"{root}/landing", schema).withColumnRenamed("at", "event_ts").withWatermark("event_ts", "10 minutes")
        with streams.state_partitions(spark, 2):
            query = start_log(live_debounce(stream, idle_ms=3_600_000), f"{root}/out", f"{root}/checkpoint")
            query.awaitTermination()
        return query.lastProgress.stateOperators[0].numRowsTotal

    assert run(*[(wake_id, 0, 0) for wake_id in range(1, 500)]) == 1
    run((7, 1, 50))
    run((2000, 0, 100))  # all but wake cycle 7 have expired
    run((7, 0, 101), (7, 2, 101), (8, 0, 101))  # 7 goes on after its seq 1, 8 starts anew
    got = [(r.wake_id, r.seq, r.src_seq) for r in spark.read.parquet(f"{root}/out").where("wake_id in (7, 8)").collect()]
    assert sorted(got) == [(7, 0, 0), (7, 1, 1), (7, 2, 2), (8, 0, 0), (8, 0, 0)]


def test_late_rows_of_all_runs_are_counted(spark):
    root = new_output_dir(spark, "test_late_rows")
    t0 = dt.datetime(2026, 12, 5)
    days = [(0, 1), (30, 0), (1, 0), (60, 1), (2, 1), (3, 1)]  # the third, fifth and sixth come over six days late
    for i, (day, state) in enumerate(days):
        at = t0 + dt.timedelta(days=day)
        spark.createDataFrame([(i, at, at, "A", state, 50, 7)], schemas.DETECTIONS).write.mode("append").parquet(f"{root}/landing")
        stream = read_stream(spark, f"{root}/landing", with_end_flag(schemas.DETECTIONS))
        with streams.state_partitions(spark, 2):
            query = start_log(live_intervals(stream), f"{root}/intervals", f"{root}/checkpoint")
            query.awaitTermination()
        record_late_rows(query, f"{root}/late")
        record_late_rows(query, f"{root}/late")  # again: changes nothing
    assert spark.read.parquet(f"{root}/late").agg(F.sum("dropped_late")).first()[0] == 3
    assert [(r.id, r.duration_s) for r in spark.read.parquet(f"{root}/intervals").collect()] == [(0, 30 * 86400)]


def test_large_tables_get_more_state_partitions(spark, monkeypatch):
    monkeypatch.setattr(streams, "STATE_ROWS", 5)
    root, t0 = new_output_dir(spark, "test_state_partitions"), dt.datetime(2026, 12, 5)
    table = spark.createDataFrame([(i, t0, t0, f"D{i}", 1, 50, 7) for i in range(45)], schemas.DETECTIONS)
    runs = []

    def start():
        runs.append(start_log(live_intervals(read_stream(spark, f"{root}/landing", with_end_flag(schemas.DETECTIONS))), f"{root}/out", f"{root}/checkpoint"))
        return runs[-1]

    streams.replay(table, "id", f"{root}/landing", start)
    assert {q.lastProgress.stateOperators[0].numShufflePartitions for q in runs} == {9}


def test_stream_sessions_equal_batch(spark):
    d = tables_dir("sf0.001")
    got = rows_of(streams.stream_sessions_job(spark, d))
    want = rows_of(wake_sessions(read_detections(spark, d)))
    assert_same_rows(got, want)
