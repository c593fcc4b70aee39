"""Signal cleaning: raw switch edges to accepted events to upload documents.

A wake cycle is one power-on of a device: a seed reading (seq 0, time 0)
and then the edges its interrupt saw, many of them contact bounce. The
firmware accepts an edge when it is at least ``min_gap_ms`` after the last
*accepted* edge, has a new level and the 20-slot buffer is not full.
Rejected edges change nothing, so acceptance is a fold over the wake cycle
in order, not a comparison with the previous raw edge. The fold runs as a
Spark higher-order ``aggregate`` over those edges of a wake cycle that could
be accepted at all, a number bounded by the gap and the buffer size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dwell.functions.battery import battery_percent, centivolts

MIN_GAP_MS = 400
CAP = 20
WAKE = ["mac", "wake_id"]

_EVENT = "struct<src_seq:bigint,t_ms:bigint,level:int>"


def _spans(edges: DataFrame, width: int) -> DataFrame:
    """Edges summed up per wake cycle and span of ``width`` ms, copies counted once.

    A span keeps the first edge of each level at each of its milliseconds, so
    its array is bounded by ``width`` however often the contact bounced. Edges
    are shuffled once, by span, which spreads a busy wake cycle over many tasks.
    """
    span = [*WAKE, "span"]
    spread = edges.select(*WAKE, F.floor(F.col("t_ms") / F.lit(width)).alias("span"), "seq", "t_ms", "level").repartition(*span)
    moments = spread.distinct().groupBy(*span, "t_ms", "level").agg(F.min("seq").alias("seq"), F.count(F.lit(1)).alias("n"))
    return moments.groupBy(*span).agg(F.sum("n").alias("n"),
                                      F.array_sort(F.collect_list(F.struct("seq", "t_ms", "level", "n"))).alias("moments"))


def _acceptable(spans: DataFrame, cap: int) -> DataFrame:
    """Per wake cycle its number of edges and, as ``raw``, a bounded part of them that holds every accepted one.

    Call a span in which the level changes a turn; the first span is one too.
    An edge in a later span without a turn has the level of all edges since the
    last turn. It can be accepted in the span right after that turn, or as the
    first edge behind it, when the gap is over for certain. Of four turns in a
    row, the last three bring at least one accepted edge, so the buffer is full
    after ``3 * cap`` turns. All other spans are left out.
    """
    in_order = Window.partitionBy(*WAKE).orderBy("span")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    first, last = F.element_at("moments", 1).getField("level"), F.col("_last_level")
    turn = ~F.lag(last).over(in_order).eqNullSafe(first) | F.exists("moments", lambda e: e.getField("level") != first)
    marked = (spans.withColumn("_last_level", F.element_at("moments", -1).getField("level"))
              .withColumn("_turn", turn)
              .withColumn("_turns", F.count_if("_turn").over(so_far))
              .withColumn("_last_turn", F.max(F.when(F.col("_turn"), F.col("span"))).over(so_far))
              .withColumn("_previous", F.lag("span").over(in_order))
              .withColumn("_before", F.sum("n").over(so_far) - F.col("n")))
    keep = (F.col("_turns") <= 3 * cap) & (F.col("_previous").isNull() | (F.col("_previous") <= F.col("_last_turn") + 1))
    edges = F.transform("moments", lambda e: e.withField("before", F.col("_before")))
    return marked.groupBy(*WAKE).agg(F.sum("n").alias("raw_edges"),
                                     F.array_sort(F.flatten(F.collect_list(F.when(keep, edges)))).alias("raw"))


def wake_cycles(edges: DataFrame, min_gap_ms: int = MIN_GAP_MS, cap: int = CAP) -> DataFrame:
    """One row per wake cycle: its accepted events and raw-edge counts.

    Columns: mac, wake_id, raw_edges (distinct edges), accepted (array of
    ``struct<src_seq, t_ms, level>`` in acceptance order, at most ``cap``)
    and edges_after (raw edges later than the last accepted one). Times must
    not decrease with seq, as they come from one clock.
    """
    if min_gap_ms < 1 or cap < 1:
        raise ValueError("min_gap_ms and cap must be at least 1")
    fold = F.expr(f"""
        aggregate(
          raw,
          named_struct('out', cast(array() as array<{_EVENT}>),
                       'last_t', cast(null as bigint), 'last_level', cast(null as int)),
          (acc, e) -> IF(
            acc.last_t IS NULL
              OR (size(acc.out) < {cap} AND e.t_ms - acc.last_t >= {min_gap_ms} AND e.level != acc.last_level),
            named_struct('out', concat(acc.out, array(named_struct('src_seq', e.seq, 't_ms', e.t_ms, 'level', e.level))),
                         'last_t', e.t_ms, 'last_level', e.level),
            acc),
          acc -> acc.out)
    """)
    # Edges up to the last accepted one: those before its span, and those of its span up to its time.
    edges_upto = F.expr("""
        aggregate(filter(raw, e -> e.t_ms <= element_at(accepted, -1).t_ms), named_struct('before', -1L, 'n', 0L),
                  (acc, e) -> named_struct('before', e.before, 'n', e.n + IF(e.before = acc.before, acc.n, 0L)),
                  acc -> acc.before + acc.n)
    """)
    return (_acceptable(_spans(edges, min_gap_ms), cap).withColumn("accepted", fold)
            .select(*WAKE, "raw_edges", "accepted", (F.col("raw_edges") - edges_upto).alias("edges_after")))


def _with_gaps(accepted: str = "accepted"):
    return F.expr(f"""
        transform({accepted}, (e, i) -> named_struct(
            'src_seq', e.src_seq, 't_ms', e.t_ms, 'level', e.level,
            'gap_ms', IF(i = 0, cast(0 as bigint), e.t_ms - {accepted}[i - 1].t_ms)))
    """)


def debounce(edges: DataFrame, min_gap_ms: int = MIN_GAP_MS, cap: int = CAP) -> DataFrame:
    """Accepted events: seq renumbered 0.. in acceptance order, src_seq the original."""
    cycles = wake_cycles(edges, min_gap_ms, cap)
    return (cycles.select(*WAKE, F.posexplode("accepted").alias("seq", "e"))
            .select(*WAKE, F.col("seq").cast("long").alias("seq"),
                    F.col("e.src_seq").alias("src_seq"), F.col("e.t_ms").alias("t_ms"),
                    F.col("e.level").alias("level")))


def gaps_of(cycles: DataFrame) -> DataFrame:
    """Delta-encode accepted events of wake cycles: gap_ms and whole-second offset_s."""
    return (cycles.select(*WAKE, F.posexplode(_with_gaps()).alias("seq", "e"))
            .select(*WAKE, F.col("seq").cast("long").alias("seq"),
                    F.col("e.t_ms").alias("t_ms"), F.col("e.level").alias("level"),
                    F.col("e.gap_ms").alias("gap_ms"),
                    F.floor(F.col("e.gap_ms") / 1000).cast("long").alias("offset_s")))


def event_gaps(edges: DataFrame, min_gap_ms: int = MIN_GAP_MS, cap: int = CAP) -> DataFrame:
    return gaps_of(wake_cycles(edges, min_gap_ms, cap))


def wake_cap_hits(edges: DataFrame, min_gap_ms: int = MIN_GAP_MS, cap: int = CAP) -> DataFrame:
    """Wake cycles that filled the buffer, with the raw edges seen after the last slot."""
    cycles = wake_cycles(edges, min_gap_ms, cap).where(F.size("accepted") == cap)
    return cycles.select(*WAKE, "raw_edges", F.element_at("accepted", cap).getField("t_ms").alias("last_t_ms"),
                         "edges_after")


def bounce_rates(edges: DataFrame, min_gap_ms: int = MIN_GAP_MS, cap: int = CAP) -> DataFrame:
    """Per device: wake cycles, distinct raw edges, accepted events and the dropped share."""
    per_wake = wake_cycles(edges, min_gap_ms, cap)
    agg = per_wake.groupBy("mac").agg(
        F.count(F.lit(1)).alias("wakes"),
        F.sum("raw_edges").cast("long").alias("raw_edges"),
        F.sum(F.size("accepted")).cast("long").alias("accepted"))
    return agg.withColumn("drop_share", F.lit(1.0) - F.col("accepted") / F.col("raw_edges"))


def distinct_cursors(cursors: DataFrame) -> DataFrame:
    """Cursors with copies removed (rows equal in mac, wake_id are copies)."""
    return cursors.dropDuplicates(WAKE)


def unsent_of(cycles: DataFrame, cursors: DataFrame) -> DataFrame:
    """Accepted events at or past each wake cycle's cursor (0 without one).

    The cursor is joined per wake cycle before the events are exploded, so
    the join has one row per wake cycle on each side.
    """
    with_cursor = cycles.join(distinct_cursors(cursors), WAKE, "left")
    gaps = (with_cursor.select(*WAKE, F.coalesce("next_seq", F.lit(0)).alias("next_seq"),
                               F.posexplode(_with_gaps()).alias("seq", "e")))
    return (gaps.where(F.col("seq") >= F.col("next_seq"))
            .select(*WAKE, F.col("seq").cast("long").alias("seq"),
                    F.col("e.t_ms").alias("t_ms"), F.col("e.level").alias("level"),
                    F.col("e.gap_ms").alias("gap_ms"),
                    F.floor(F.col("e.gap_ms") / 1000).cast("long").alias("offset_s")))


def unsent_events(edges: DataFrame, cursors: DataFrame) -> DataFrame:
    return unsent_of(wake_cycles(edges), cursors)


def advance_cursors(cursors: DataFrame, sent: DataFrame) -> DataFrame:
    """Merge cursors with the accepted counts just sent: never moved back.

    ``sent`` has (mac, wake_id, accepted). One row per wake cycle in either
    input; next_seq = greatest(old or 0, accepted or 0). Merging the same
    input twice gives the same table.
    """
    merged = distinct_cursors(cursors).join(sent, WAKE, "full_outer")
    return merged.select(*WAKE, F.greatest(F.coalesce("next_seq", F.lit(0)),
                                           F.coalesce("accepted", F.lit(0))).cast("long").alias("next_seq"))


def accepted_counts(cycles: DataFrame) -> DataFrame:
    return cycles.select(*WAKE, F.size("accepted").cast("long").alias("accepted"))


def calibrate(samples: DataFrame) -> DataFrame:
    """Battery percent of every raw ADC sample."""
    return samples.select("sample_id", "mac", "wake_id",
                          centivolts("adc").alias("centivolts"),
                          battery_percent("adc").alias("percent"))


def wake_battery(samples: DataFrame) -> DataFrame:
    """Per wake cycle: percent of its latest sample and the spread of its samples."""
    pct = samples.withColumn("percent", battery_percent("adc"))
    return pct.groupBy(*WAKE).agg(
        F.max_by("percent", F.struct("t_ms", "sample_id")).alias("percent"),
        F.count(F.lit(1)).alias("samples"),
        F.min("percent").alias("min_percent"),
        F.max("percent").alias("max_percent"))


def pack_uploads(unsent: DataFrame, battery: DataFrame) -> DataFrame:
    """Upload documents of the unsent events: one per wake cycle with any.

    Each element carries the MAC, the wake cycle's battery percent (null
    without samples), the level as a JSON boolean, the uptime in seconds
    when the document was built (the last event's time, rounded up) and the
    whole-second offset since the previous accepted event.
    """
    per_wake = (unsent.groupBy(*WAKE)
                .agg(F.array_sort(F.collect_list(F.struct("seq", "level", "offset_s", "t_ms"))).alias("ev")))
    with_batt = per_wake.join(battery.select(*WAKE, "percent"), WAKE, "left")
    uptime = F.ceil(F.array_max(F.transform("ev", lambda e: e.getField("t_ms"))) / 1000).cast("long")
    elements = F.transform("ev", lambda e: F.struct(
        F.col("mac").alias("mac"),
        F.col("percent").alias("bateria"),
        (e.getField("level") == 1).alias("estatus"),
        uptime.alias("tiempoEncendido"),
        e.getField("offset_s").alias("segundosExtra")))
    body = F.to_json(F.struct(elements.alias("eventos")), {"ignoreNullFields": "false"})
    return with_batt.select(*WAKE, F.size("ev").alias("n_events"), body.alias("body"),
                            (F.array_max(F.transform("ev", lambda e: e.getField("seq"))) + 1).alias("sent_upto"))


def as_uploads(docs: DataFrame, wake_log: DataFrame) -> DataFrame:
    """Upload documents as they would have landed: received when their wake cycle started.

    A wake cycle without a logged start has no time to give its events, so
    its document is left out.
    """
    return docs.join(wake_log, WAKE).select(F.col("wake_id").alias("batch_id"), F.col("started_at").alias("received_at"), "body")
