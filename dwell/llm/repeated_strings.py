"""Substring deduplication by suffix order: bytes covered by a long string that starts elsewhere too.

The corpus is never sorted as one text. Each ``length``-byte string is keyed by
the least hash of its 16-byte grams, so equal strings share a key, neighbouring
strings mostly do too, and a stretch of text with one key travels as a snippet.
Keys found once are dropped; snippets whose keys recur meet in one task each,
where a Burrows-Wheeler transform tells which of their strings are equal.
Equal snippets travel once per block and are sorted once per task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dwell.llm import blocks
from dwell.llm.suffixes import prefix_classes
from dwell.llm.text import RangeHashes, chunks, covered, intervals, mix, utf8

GRAM = 16
LONGEST_RUN = 4096
SORTS_PER_BLOCK = 4  # snippets are up to three times the text they cover, and sorting takes 50 bytes a byte
BORDER = 0xFF  # never occurs in UTF-8

SENT = [("bucket", pa.int32()), ("block", pa.int32()), *((k, pa.binary()) for k in ("hashes", "sizes", "often", "data"))]
SNIPPETS = "bucket int, block int, hashes binary, sizes binary, often binary, data binary"
REPEATS = "block int, hashes binary, sizes binary, marks binary"
RESULT = "doc_id long, kept binary, n_bytes long, n_removed long, removed array<struct<first:long,end:long>>"


def _sliding(pick, values: np.ndarray, width: int) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` consecutive values."""
    done = 1
    while done * 2 <= width:
        values = pick(values[:-done], values[done:])
        done *= 2
    rest = width - done
    return pick(values[: len(values) - rest], values[rest:]) if rest else values


class _Runs:
    """Stretches of one document whose ``length``-byte strings share the least gram hash."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, length: int, with_grams: bool = False):
        self.keys = self.starts = self.counts = self.hashes = self.grams = np.zeros(0, dtype=np.uint64)
        n, span = len(data), length - GRAM + 1
        if n < length:
            return
        hashed = RangeHashes(data)
        grams = hashed.of(slice(None, -GRAM), slice(GRAM, None))
        least = _sliding(np.minimum, grams, span)
        inside = np.zeros(len(least) + 1, dtype=np.int32)
        long = np.diff(offsets) >= length
        np.add.at(inside, offsets[:-1][long], 1)
        np.add.at(inside, offsets[1:][long] - length + 1, -1)
        inside = np.cumsum(inside[:-1]) > 0
        if with_grams:
            most = np.zeros(len(grams) + span - 1, dtype=np.uint64)
            most[span - 1 : span - 1 + len(least)] = np.where(inside, least, 0)
            self.grams = mix(grams[grams == _sliding(np.maximum, most, span)])
        new = np.ones(len(least), dtype=bool)
        new[1:] = (least[1:] != least[:-1]) | ~inside[:-1]
        new[offsets[:-1][long]] = True
        starts = np.flatnonzero(new & inside)
        stops = np.flatnonzero(inside & np.concatenate([new[1:] | ~inside[1:], [True]])) + 1
        pieces = -(-(stops - starts) // LONGEST_RUN)
        if pieces.sum() > len(starts):
            step = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            stops = np.minimum(np.repeat(stops, pieces), np.repeat(starts, pieces) + (step + 1) * LONGEST_RUN)
            starts = np.repeat(starts, pieces) + step * LONGEST_RUN
        self.keys, self.starts, self.counts = mix(least[starts]), starts, stops - starts
        self.hashes = hashed.of(starts, stops + length - 1)


def _parts(table: pa.Table):
    data, offsets = utf8(table["text"])
    for low, high in chunks(offsets):
        yield data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low]


def _ask_keys(length: int, n_ranges: int):
    def ask(table: pa.Table) -> pa.Table:
        found = [_Runs(data, offsets, length, True).grams for data, offsets in _parts(table)]
        return blocks.requests(table["block"][0].as_py(), np.unique(np.concatenate(found)), n_ranges)

    return ask


def _send_snippets(length: int, n_ranges: int, n_tasks: int):
    def send(table: pa.Table, replies: pa.Table) -> pa.Table:
        parts = [(data, _Runs(data, offsets, length, True)) for data, offsets in _parts(table)]
        distinct, counts = np.unique(np.concatenate([runs.grams for _, runs in parts]), return_counts=True)
        wanted = distinct[(counts > 1) | blocks.marked(distinct, replies, n_ranges)]
        keys, hashes, sizes, texts = [], [], [], []
        for data, runs in parts:
            if not len(runs.keys) or not len(wanted):
                continue
            at = np.minimum(np.searchsorted(wanted, runs.keys), len(wanted) - 1)
            chosen = np.flatnonzero(wanted[at] == runs.keys)
            ends = runs.starts[chosen] + runs.counts[chosen] + length - 1
            texts += [data[a:b] for a, b in zip(runs.starts[chosen], ends)]
            keys.append(runs.keys[chosen])
            hashes.append(runs.hashes[chosen])
            sizes.append(runs.counts[chosen] + length - 1)
        if not keys:
            return pa.table({name: pa.array([], kind) for name, kind in SENT})
        keys, hashes, sizes = np.concatenate(keys), np.concatenate(hashes), np.concatenate(sizes).astype(np.int32)
        _, first, times = np.unique(hashes, return_index=True, return_counts=True)
        order = np.argsort(keys[first])
        first, often = first[order], times[order] > 1
        bounds = blocks.range_bounds(keys[first], n_tasks)
        rows = [(i, bounds[i], bounds[i + 1]) for i in np.flatnonzero(np.diff(bounds))]
        return pa.table({
            "bucket": pa.array([i for i, _, _ in rows], pa.int32()),
            "block": pa.array([table["block"][0].as_py()] * len(rows), pa.int32()),
            "hashes": pa.array([hashes[first[a:b]].tobytes() for _, a, b in rows], pa.binary()),
            "sizes": pa.array([sizes[first[a:b]].tobytes() for _, a, b in rows], pa.binary()),
            "often": pa.array([often[a:b].tobytes() for _, a, b in rows], pa.binary()),
            "data": pa.array([b"".join(texts[k].tobytes() for k in first[a:b]) for _, a, b in rows], pa.binary()),
        })

    return send


def _compare(length: int):
    def compare(table: pa.Table) -> pa.Table:
        """Which strings of each snippet start anywhere else, from one sort of the distinct snippets."""
        joined = {k: b"".join(table[k].to_pylist()) for k in ("hashes", "sizes", "often", "data")}
        hashes, sizes = np.frombuffer(joined["hashes"], np.uint64), np.frombuffer(joined["sizes"], np.int32).astype(np.int64)
        data, often = np.frombuffer(joined["data"], np.uint8), np.frombuffer(joined["often"], bool)
        distinct, first, which, times = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
        weight = np.maximum(np.bincount(which, weights=often) > 0, times > 1) + 1
        begins, lengths = (np.cumsum(sizes) - sizes)[first], sizes[first]
        text = np.full(lengths.sum() + len(first), BORDER, dtype=np.uint8)
        places = np.cumsum(lengths + 1) - lengths - 1
        inside = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        text[np.repeat(places, lengths) + inside] = data[np.repeat(begins, lengths) + inside]
        weights = np.zeros(len(text), dtype=np.int64)
        counts = lengths - length + 1
        inside = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        whole = np.repeat(places, counts) + inside
        weights[whole] = np.repeat(weight, counts)
        order, classes = prefix_classes(text, length)
        total = np.bincount(classes, weights=weights[order])
        repeated = np.empty(len(text), dtype=bool)
        repeated[order] = total[classes] > 1
        repeated = repeated[whole]
        ends = np.cumsum(counts)
        some = np.add.reduceat(repeated, ends - counts, dtype=np.int64) > 0
        out, at = {"block": [], "hashes": [], "sizes": [], "marks": []}, 0
        for block, blob in zip(table["block"].to_pylist(), table["hashes"].to_pylist()):
            mine = which[at : at + len(blob) // 8]
            at += len(mine)
            mine = mine[some[mine]]
            if len(mine):
                out["block"].append(block)
                out["hashes"].append(distinct[mine].tobytes())
                out["sizes"].append(counts[mine].astype(np.int32).tobytes())
                out["marks"].append(np.packbits(np.concatenate([repeated[ends[i] - counts[i] : ends[i]] for i in mine])).tobytes())
        return pa.table({"block": pa.array(out["block"], pa.int32()), **{k: pa.array(out[k], pa.binary()) for k in ("hashes", "sizes", "marks")}})

    return compare


def _remove(length: int):
    def remove(table: pa.Table, replies: pa.Table) -> pa.Table:
        hashes, sizes, marks = [np.zeros(0, np.uint64)], [np.zeros(0, np.int32)], [np.zeros(0, bool)]
        for row in replies.to_pylist():
            hashes.append(np.frombuffer(row["hashes"], np.uint64))
            sizes.append(np.frombuffer(row["sizes"], np.int32))
            marks.append(np.unpackbits(np.frombuffer(row["marks"], np.uint8), count=sizes[-1].sum()).astype(bool))
        hashes, sizes, marks = np.concatenate(hashes), np.concatenate(sizes).astype(np.int64), np.concatenate(marks)
        begins, order = np.cumsum(sizes) - sizes, np.argsort(hashes)
        hashes = hashes[order]
        kept, counts, spans = [], [], []
        for data, offsets in _parts(table):
            runs = _Runs(data, offsets, length)
            at = np.zeros(0, dtype=np.int64)
            if len(hashes) and len(runs.hashes):
                found = np.minimum(np.searchsorted(hashes, runs.hashes), len(hashes) - 1)
                mine = np.flatnonzero(hashes[found] == runs.hashes)
                found, n = order[found[mine]], runs.counts[mine]
                inside = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                at = (np.repeat(runs.starts[mine], n) + inside)[marks[np.repeat(begins[found], n) + inside]]
            gone = covered(at, length, len(data))
            left = np.concatenate([[0], np.cumsum(~gone)])
            kept.append(pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(left[offsets]), pa.py_buffer(data[~gone])]))
            counts.append(np.diff(offsets) - np.diff(left[offsets]))
            spans.append(intervals(gone, offsets))
        return pa.table({
            "doc_id": table["doc_id"],
            "kept": pa.concat_arrays(kept).cast(pa.binary()),
            "n_bytes": np.diff(utf8(table["text"])[1]),
            "n_removed": np.concatenate(counts),
            "removed": pa.concat_arrays(spans),
        })

    return remove


def drop_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 200) -> DataFrame:
    """One row per input row: its UTF-8 bytes without those in a ``length``-byte string that starts elsewhere too.

    Overlapping occurrences and occurrences in the same text count; all copies
    go, none stays. Strings never cross texts and are judged on the input.
    ``removed`` lists the maximal removed byte ranges. What is kept may begin
    or end inside a character, so it is binary. Null and empty texts keep
    nothing and lose nothing; repeated rows are documents of their own, so
    long ones empty each other. ``length`` is at least 32. Other columns of
    ``docs`` are ignored.
    """
    dealt, n = blocks.text_blocks(docs, id_col, text_col)
    asked = dealt.groupBy("block").applyInArrow(_ask_keys(length, n), blocks.REQUEST)
    recurring = asked.groupBy("bucket").applyInArrow(blocks.in_other_block, blocks.ANSWER)
    send = _send_snippets(length, n, SORTS_PER_BLOCK * n)
    sent = dealt.groupBy("block").cogroup(recurring.groupBy("block")).applyInArrow(send, SNIPPETS)
    repeats = sent.groupBy("bucket").applyInArrow(_compare(length), REPEATS)
    return dealt.groupBy("block").cogroup(repeats.groupBy("block")).applyInArrow(_remove(length), RESULT)
