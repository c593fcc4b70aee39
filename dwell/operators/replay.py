"""Backfill: pack stored readings back into upload documents.

A device's readings of a calendar day fill documents of ``max_events`` readings
each, numbered from 0, so every body stays under the upload size limit.
Offsets are the seconds since the previous element of the document, so
ingesting it (receipt time = its first reading) rebuilds every reading's time,
state, battery and uptime.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwell.functions.time import epoch_seconds
from dwell.operators.ordered import DEFAULT_SLICE_ROWS, row_numbers

# About 200 bytes an element keep a body of this many below 10 MB.
MAX_EVENTS = 50_000


def _state_json(state):
    return F.parse_json(F.when(state == 1, F.lit("true"))
                        .when(state == 0, F.lit("false"))
                        .otherwise(state.cast("string")))


def replay_uploads(detections: DataFrame, max_events: int = MAX_EVENTS, target_rows: int = DEFAULT_SLICE_ROWS) -> DataFrame:
    """One row per document: mac, day, part, received_at, n_events, body."""
    rows = detections.select(F.upper("mac").alias("mac"), F.to_date("created_at").alias("day"),
                             "created_at", "id", "state", "battery", "uptime_s")
    placed = row_numbers(rows, ["mac", "day"], [F.col("created_at"), F.col("id")], "_place",
                         slice_order=epoch_seconds("created_at"), target_rows=target_rows)
    part = F.floor(F.col("_place") / max_events).cast("int")
    grouped = (placed.groupBy("mac", "day", part.alias("part"))
               .agg(F.array_sort(F.collect_list(F.struct("created_at", "id", "state", "battery", "uptime_s")))
                    .alias("r")))
    elements = F.transform("r", lambda e, i: F.struct(
        F.col("mac").alias("mac"),
        e.getField("battery").alias("bateria"),
        _state_json(e.getField("state")).alias("estatus"),
        e.getField("uptime_s").alias("tiempoEncendido"),
        F.when(i == 0, F.lit(0).cast("long"))
         .otherwise(F.timestamp_diff("SECOND", F.col("r")[i - 1].getField("created_at"), e.getField("created_at")))
         .alias("segundosExtra")))
    body = F.to_json(F.struct(elements.alias("eventos")), {"ignoreNullFields": "false"})
    return grouped.select("mac", "day", "part", F.col("r")[0].getField("created_at").alias("received_at"),
                          F.size("r").alias("n_events"), body.alias("body"))
