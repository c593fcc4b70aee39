"""Signal cleaning: the debounce fold, cursors, packing and replay round trips."""

from __future__ import annotations

import datetime as dt
import json
from itertools import accumulate

from conftest import assert_same_rows, rows_of, tables_dir
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dwell import schemas
from dwell.operators import signal as sig
from dwell.operators.replay import replay_uploads
from dwell.sources.tables import read_cursors, read_edges


def _edges(spark, rows, mac="AA:00:00:00:00:01", wake=1):
    return spark.createDataFrame([(mac, wake, i, t, lv) for i, (t, lv) in enumerate(rows)], schemas.EDGES)


def test_debounce_measures_from_last_accepted_edge(spark):
    edges = _edges(spark, [(0, 1), (500, 0), (700, 1), (900, 1), (2600, 1), (2800, 0)])
    got = [(r.src_seq, r.t_ms, r.gap_ms, r.offset_s) for r in
           sig.gaps_of(sig.wake_cycles(edges)).join(sig.debounce(edges).select("wake_id", "seq", "src_seq"),
                                                     ["wake_id", "seq"]).orderBy("seq").collect()]
    assert got == [(0, 0, 0, 0), (1, 500, 500, 0), (3, 900, 400, 0), (5, 2800, 1900, 1)]


def test_debounce_cap(spark):
    edges = _edges(spark, [(0, 0)] + [(1000 * i, i % 2) for i in range(1, 26)])
    out = sig.debounce(edges).orderBy("seq").collect()
    assert len(out) == 20 and out[-1].t_ms == 19000


def test_debounce_is_idempotent(spark):
    edges = read_edges(spark, tables_dir("sf0.01"))
    once = sig.debounce(edges)
    again = sig.debounce(once.select("mac", "wake_id", F.col("src_seq").alias("seq"), "t_ms", "level"))
    assert_same_rows(rows_of(again.select("mac", "wake_id", "seq", "src_seq", "t_ms", "level")),
                     rows_of(once.select("mac", "wake_id", "seq", "src_seq", "t_ms", "level")))


def test_advance_cursors_is_idempotent(spark):
    d = tables_dir("sf0.01")
    counts = sig.accepted_counts(sig.wake_cycles(read_edges(spark, d)))
    once = sig.advance_cursors(read_cursors(spark, d), counts)
    twice = sig.advance_cursors(once, counts)
    assert_same_rows(rows_of(twice), rows_of(once))


def test_packed_documents_hold_the_unsent_events(spark):
    d = tables_dir("sf0.01")
    cycles = sig.wake_cycles(read_edges(spark, d))
    unsent = sig.unsent_of(cycles, read_cursors(spark, d))
    docs = sig.pack_uploads(unsent, sig.wake_battery(spark.read.parquet(f"{d}/battery_samples.parquet")))
    by_wake = {}
    for r in unsent.collect():
        by_wake.setdefault((r.mac, r.wake_id), []).append((r.seq, r.level == 1, r.offset_s))
    docs = docs.collect()
    assert len(docs) == len(by_wake)
    for doc in docs:
        events = json.loads(doc.body)["eventos"]
        expected = sorted(by_wake[(doc.mac, doc.wake_id)])
        assert doc.n_events == len(events) == len(expected)
        assert [(e["estatus"], e["segundosExtra"]) for e in events] == [(s, o) for _, s, o in expected]
        assert all(e["mac"] == doc.mac and e["tiempoEncendido"] >= 0 for e in events)


def test_replay_offsets_are_seconds_between_elements(spark):
    t0 = dt.datetime(2024, 1, 8, 10, 0, 0)
    rows = [(1, t0, t0, "aa:00:00:00:00:01", 1, 50, 7), (2, t0 + dt.timedelta(seconds=75), t0, "AA:00:00:00:00:01", 2, 49, 8)]
    doc = replay_uploads(spark.createDataFrame(rows, schemas.DETECTIONS)).first()
    events = json.loads(doc.body)["eventos"]
    assert [(e["estatus"], e["segundosExtra"]) for e in events] == [(True, 0), (2, 75)]
    assert doc.received_at == t0 and doc.n_events == 2


def _accept(rows, min_gap_ms, cap):
    """The firmware's rule, edge by edge, and the edges later than the last accepted one."""
    out = []
    for seq, (t, level) in enumerate(rows):
        if not out or (len(out) < cap and t - out[-1][1] >= min_gap_ms and level != out[-1][2]):
            out.append((seq, t, level))
    return out, sum(t > out[-1][1] for t, _ in rows)


# Made-up wake cycles: bursts, long rests and several edges within a millisecond.
steps = st.lists(st.tuples(st.sampled_from([0, 0, 1, 2, 3, 5, 9, 10, 11, 25, 100]), st.integers(0, 1)), min_size=1, max_size=80)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(steps, min_size=1, max_size=30), st.integers(1, 12), st.integers(1, 6))
def test_wake_cycles_equal_the_rule_applied_edge_by_edge(spark, cycles, min_gap_ms, cap):
    cycles = [list(zip(accumulate(gap for gap, _ in c), [level for _, level in c])) for c in cycles]
    rows = [("A", wake, seq, t, level) for wake, c in enumerate(cycles) for seq, (t, level) in enumerate(c)]
    got = sig.wake_cycles(spark.createDataFrame(rows + rows[::3], schemas.EDGES), min_gap_ms, cap).collect()
    assert len(got) == len(cycles)
    for r in got:
        accepted, after = _accept(cycles[r.wake_id], min_gap_ms, cap)
        assert [tuple(e) for e in r.accepted] == accepted
        assert (r.raw_edges, r.edges_after) == (len(cycles[r.wake_id]), after)


def test_a_huge_wake_cycle_is_never_gathered(spark):
    # A contact that rests for long, then bounces three times a millisecond without end.
    edges = spark.range(600_000).select(
        F.lit("A").alias("mac"), F.lit(1).cast("long").alias("wake_id"), F.col("id").alias("seq"),
        F.when(F.col("id") < 300_000, F.col("id") * 7).otherwise(2_100_000 + F.floor((F.col("id") - 300_000) / 3)).alias("t_ms"),
        F.when(F.col("id") < 300_000, 0).otherwise(F.col("id") % 2).cast("int").alias("level"))
    kept = sig._acceptable(sig._spans(edges, 400), 20).select("raw_edges", F.size("raw").alias("n")).first()
    assert kept.raw_edges == 600_000 and kept.n <= 3 * 20 * 3 * 800
    got = sig.wake_cycles(edges).first()
    rows = [(i * 7, 0) if i < 300_000 else (2_100_000 + (i - 300_000) // 3, i % 2) for i in range(600_000)]
    accepted, after = _accept(rows, 400, 20)
    assert [tuple(e) for e in got.accepted] == accepted and got.edges_after == after and len(accepted) == 20


def test_sent_wake_cycles_have_nothing_left_to_send(spark):
    import glob
    import os
    from dwell.plans.signal import edges_to_uploads_job
    from dwell.session import shared_root
    d = tables_dir("sf0.01")
    docs = edges_to_uploads_job(spark, d)
    sent = {(r.mac, r.wake_id) for r in docs.collect()}
    assert sent
    folders = sorted(glob.glob(shared_root(spark).replace("file:", "") + "/dwell/edges_to_uploads/*/cursors"))
    newest = max(folders, key=os.path.getmtime)
    advanced = spark.read.parquet(newest)
    left = sig.unsent_of(sig.wake_cycles(read_edges(spark, d)), advanced).collect()
    assert not [r for r in left if (r.mac, r.wake_id) in sent]
    landing = spark.read.text(newest.replace("/cursors", "/landing")).count()
    assert landing == len(sent)
