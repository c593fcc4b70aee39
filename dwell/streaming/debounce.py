"""Debounce of switch edges as they stream in.

State per wake cycle is the highest seq handled, the time and level of the last
accepted edge, the count accepted and the newest event time. Each micro-batch's
edges are sorted by (seq, t_ms) and folded on from that state, so the result
equals the batch fold whatever the batching. Repeats of handled edges are
ignored.

A wake cycle has only a few edges, so calling Python for each one would cost far
more than the fold. Wake cycles with neighbouring ids are therefore grouped and
folded in one call, and share one state row.

State can expire by event time, where the edges carry one: a wake cycle is
forgotten once the watermark lies ``idle`` behind its last edge. A copy that
comes even later is behind the watermark and dropped, so it cannot start the
cycle anew.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from dwell.operators.signal import CAP, MIN_GAP_MS

# The state functions run in Python workers: ship their code with the task
# so workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

OUTPUT_SCHEMA = "mac string, wake_id bigint, seq bigint, src_seq bigint, t_ms bigint, level int"
STATE_SCHEMA = ("cycles array<struct<mac string, wake_id bigint, max_seq bigint, last_t bigint, last_level int, accepted int, "
                "newest bigint>>")
EDGE_COLUMNS = ["mac", "wake_id", "seq", "t_ms", "level", "event_ms"]
BLOCK_BITS = 10  # wake cycles whose ids differ only in their last 10 bits share a group


def _fold(min_gap_ms: int, cap: int, idle_ms: int | None):
    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        cycles = {(mac, wake_id): values for mac, wake_id, *values in state.get[0]} if state.exists else {}
        frames = [b for b in batches if len(b)]  # a timer passes an empty one
        out = []
        if frames:
            edges = pd.concat(frames, ignore_index=True).sort_values(["seq", "t_ms"])
            for mac, wake_id, seq, t_ms, level, event_ms in zip(*(edges[c].tolist() for c in EDGE_COLUMNS)):
                cycle = (mac, None if key[0] is None else wake_id)
                max_seq, last_t, last_level, accepted, newest = cycles.get(cycle, (-1, None, None, 0, 0))
                if seq > max_seq:
                    max_seq = seq
                    if last_t is None or (accepted < cap and t_ms - last_t >= min_gap_ms and level != last_level):
                        out.append((*cycle, accepted, seq, t_ms, level))
                        last_t, last_level, accepted = t_ms, level, accepted + 1
                cycles[cycle] = max_seq, last_t, last_level, accepted, max(newest, event_ms)
        if idle_ms is not None:
            watermark = state.getCurrentWatermarkMs()
            cycles = {cycle: values for cycle, values in cycles.items() if values[-1] + idle_ms >= watermark}
        if cycles:
            state.update(([(*cycle, *values) for cycle, values in cycles.items()],))
            if idle_ms is not None:
                state.setTimeoutTimestamp(max(min(values[-1] for values in cycles.values()) + idle_ms, watermark + 1))
        elif state.exists:
            state.remove()
        if out:
            yield pd.DataFrame(out, columns=["mac", "wake_id", "seq", "src_seq", "t_ms", "level"])
    return step


def live_debounce(edges: DataFrame, min_gap_ms: int = MIN_GAP_MS, cap: int = CAP, idle_ms: int | None = None) -> DataFrame:
    """Accepted edges as they are accepted (append).

    ``idle_ms``, longer than any pause within a wake cycle, lets state expire.
    The edges then need a column ``event_ts`` with a watermark, such as the
    logged start of the wake cycle plus ``t_ms``. Without it the state of every
    wake cycle, its key and five numbers, is kept.
    """
    columns = ["mac", "wake_id", "seq", "t_ms", "level"]
    if idle_ms is None:
        rows, timeout = edges.select(*columns, F.lit(0).cast("long").alias("event_ms")), GroupStateTimeout.NoTimeout
    else:
        rows, timeout = edges.select(*columns, "event_ts", F.unix_millis("event_ts").alias("event_ms")), GroupStateTimeout.EventTimeTimeout
    return rows.withColumn("block", F.shiftright("wake_id", BLOCK_BITS)).groupBy("block").applyInPandasWithState(
        _fold(min_gap_ms, cap, idle_ms), OUTPUT_SCHEMA, STATE_SCHEMA, "append", timeout)
