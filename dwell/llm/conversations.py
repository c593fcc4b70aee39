"""Conversations as streams of turns: each passes one task in order, a turn at a time."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame

BATCH_ROWS = 1000


def in_order(rows: DataFrame, *order: Column | str) -> DataFrame:
    """Rows dealt by ``conv_id`` and sorted within it, so a task meets every conversation whole and in order.

    The sort spills to disk, so a conversation may be larger than a task's memory.
    """
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *order)


def each_conversation(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, Iterator[dict]]]:
    """``(conv_id, turns)`` for rows in order; turns are read as they are asked for."""
    rows = (row for batch in batches for row in batch.to_pylist())
    return groupby(rows, key=lambda row: row["conv_id"])


def in_batches(rows: Iterator[tuple], schema: pa.Schema, most: int = BATCH_ROWS, most_chars: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Tuples as record batches of bounded length and text size."""
    waiting, chars = [], 0
    for row in rows:
        waiting.append(row)
        chars += sum(len(value) for value in row if isinstance(value, str))
        if len(waiting) == most or chars > most_chars:
            yield _batch(waiting, schema)
            waiting, chars = [], 0
    if waiting:
        yield _batch(waiting, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), schema.types)], schema=schema)
