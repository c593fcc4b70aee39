"""Blocks: documents dealt into groups of bounded size, in order of their ids.

Corpus-wide questions ("does this window occur in another document?") are
answered by two exchanges. Each block sends one sorted array of hashes per
hash range, each range answers every block with a bitmap, and the block
applies the answers to its own texts. A value that is frequent in the corpus
travels once per block, so it never gathers many rows in one task.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 8 << 20


def text_blocks(docs: DataFrame, id_col: str, text_col: str, block_bytes: int = BLOCK_BYTES) -> tuple[DataFrame, int]:
    """``(block, doc_id, text)`` with about ``block_bytes`` of text per block, and the number of blocks.

    Blocks follow the order of the numeric ids: equal ids share a block, and
    every id of a block is below those of the next. Rows without an id form
    the last block, as though null were the largest id.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = max(1, math.ceil(total / block_bytes))
    key = F.col("doc_id").cast("double")
    inner = docs.select(key.alias("key")).approxQuantile("key", [i / n for i in range(1, n)], 0.1 / n) if n > 1 else []
    if not inner:
        return docs.select(F.lit(0).alias("block"), "doc_id", "text").repartition(n, "block"), n
    splits = [-math.inf, *sorted(set(inner)), math.inf]
    deal = Bucketizer(splits=splits, inputCol="key", outputCol="block", handleInvalid="keep")
    keyed = deal.transform(docs.withColumn("key", F.coalesce(key, F.lit(math.nan))))
    return keyed.select(F.col("block").cast("int").alias("block"), "doc_id", "text").repartition(n, "block"), n


def range_bounds(hashes: np.ndarray, n_ranges: int) -> np.ndarray:
    """Where each of ``n_ranges`` equal hash ranges begins in sorted ``hashes``."""
    ranges = ((hashes >> np.uint64(32)) * np.uint64(n_ranges)) >> np.uint64(32)
    return np.searchsorted(ranges, np.arange(n_ranges + 1, dtype=np.uint64))


REQUEST = "bucket int, block int, hashes binary"
ANSWER = "block int, bucket int, marks binary"


def requests(block: int, hashes: np.ndarray, n_ranges: int) -> pa.Table:
    """One row per hash range that sorted distinct ``hashes`` of a block fall in."""
    bounds = range_bounds(hashes, n_ranges)
    full = np.flatnonzero(np.diff(bounds))
    blobs = [hashes[bounds[i] : bounds[i + 1]].tobytes() for i in full]
    return pa.table({
        "bucket": pa.array(full, pa.int32()),
        "block": pa.array(np.full(len(full), block), pa.int32()),
        "hashes": pa.array(blobs, pa.binary()),
    })


def gathered(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All hashes of one range, the block of each, and where each request begins."""
    blobs = table["hashes"].to_pylist()
    sizes = np.array([len(b) // 8 for b in blobs])
    blocks = np.repeat(table["block"].to_numpy(), sizes)
    return np.frombuffer(b"".join(blobs), dtype=np.uint64), blocks, np.concatenate([[0], np.cumsum(sizes)])


def answers(table: pa.Table, marks: np.ndarray, bounds: np.ndarray) -> pa.Table:
    """One bitmap per request, aligned with its hashes."""
    bits = [np.packbits(marks[a:b]).tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
    return pa.table({
        "block": table["block"].cast(pa.int32()),
        "bucket": table["bucket"].cast(pa.int32()),
        "marks": pa.array(bits, pa.binary()),
    })


def in_other_block(table: pa.Table) -> pa.Table:
    """Marks the hashes of one range that two blocks or more have asked about."""
    hashes, _, bounds = gathered(table)
    order = np.argsort(hashes)
    equal = np.zeros(len(hashes) + 1, dtype=bool)
    equal[1:-1] = hashes[order[1:]] == hashes[order[:-1]]
    marks = np.zeros(len(hashes), dtype=bool)
    marks[order] = equal[1:] | equal[:-1]
    return answers(table, marks, bounds)


def marked(hashes: np.ndarray, replies: pa.Table, n_ranges: int) -> np.ndarray:
    """The answers of all ranges, aligned with the sorted ``hashes`` of a block."""
    sizes = np.diff(range_bounds(hashes, n_ranges))
    marks = np.zeros(len(hashes), dtype=bool)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    for bucket, bits in zip(replies["bucket"].to_pylist(), replies["marks"].to_pylist()):
        found = np.unpackbits(np.frombuffer(bits, dtype=np.uint8), count=sizes[bucket])
        marks[starts[bucket] : starts[bucket + 1]] = found
    return marks
