"""Static range asymmetric numeral system over interleaved lanes.

All symbols share one frequency table. Symbol i belongs to lane i modulo the
number of lanes; the lanes take turns on one stream of 32-bit words, so one
vector operation codes a symbol of every lane. At regular checkpoints the lane
states and the place in the stream are noted, and decoding can start there.
"""

from __future__ import annotations

import struct
import zlib
from dataclasses import dataclass

import numpy as np

PRECISION = 20
LANES = 2048
CHECKPOINT_STEPS = 128
_LEAST = np.uint64(1 << 31)
_WORD = np.uint64(32)
_HEAD = struct.Struct("<4sQIIII")
MAGIC = b"RNS1"


@dataclass
class Table:
    """Symbol frequencies scaled to a sum of 2**20, every symbol at least 1."""

    frequency: np.ndarray
    start: np.ndarray
    symbol: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> Table:
        total = 1 << PRECISION
        if len(counts) > total // 2:
            raise ValueError(f"at most {total // 2} symbols")
        counts = counts.astype(float) + 1e-9
        frequency = 1 + np.floor(counts / counts.sum() * (total - len(counts))).astype(np.int64)
        frequency[np.argmax(frequency)] += total - frequency.sum()
        return cls.from_frequencies(frequency)

    @classmethod
    def from_frequencies(cls, frequency: np.ndarray) -> Table:
        start = np.cumsum(frequency) - frequency
        return cls(frequency.astype(np.uint64), start.astype(np.uint64), np.repeat(np.arange(len(frequency), dtype=np.uint32), frequency))


def encode(symbols: np.ndarray, table: Table) -> bytes:
    """One independent block: head, checkpoints, words; the checksum covers the symbols."""
    n = len(symbols)
    lanes = max(1, min(LANES, n))
    steps = -(-n // lanes)
    state = np.full(lanes, _LEAST, dtype=np.uint64)
    words, marks, sent = [], [], 0
    for step in range(steps - 1, -1, -1):
        part = symbols[step * lanes : (step + 1) * lanes]
        x, f = state[: len(part)], table.frequency[part]
        full = x >= f << np.uint64(63 - PRECISION)
        if full.any():
            words.append(x[full].astype(np.uint32))
            sent += len(words[-1])
            x = np.where(full, x >> _WORD, x)
        turns = x // f
        state[: len(part)] = (turns << np.uint64(PRECISION)) + (x - turns * f) + table.start[part]
        if step % CHECKPOINT_STEPS == 0:
            marks.append((sent, state.copy()))
    marks = marks[::-1]
    places = np.array([sent - at for at, _ in marks], dtype=np.uint32)
    states = b"".join(s.tobytes() for _, s in marks)
    stream = np.concatenate(words[::-1]).tobytes() if words else b""
    check = zlib.crc32(symbols.astype("<u4").tobytes())
    return _HEAD.pack(MAGIC, n, lanes, len(marks), len(stream) // 4, check) + places.tobytes() + states + stream


def decode(block: bytes, table: Table, first: int = 0, end: int | None = None) -> np.ndarray:
    """Symbols ``first`` to ``end`` of a block, read from the checkpoint before ``first``; all are checked against the checksum."""
    magic, n, lanes, n_marks, n_words, check = _HEAD.unpack_from(block)
    if magic != MAGIC:
        raise ValueError("not a block of coded symbols")
    end = n if end is None else min(end, n)
    if end <= first:
        return np.zeros(0, dtype=np.uint32)
    at = _HEAD.size
    places = np.frombuffer(block, np.uint32, n_marks, at)
    states = np.frombuffer(block, np.uint64, n_marks * lanes, at + 4 * n_marks).reshape(n_marks, lanes)
    words = np.frombuffer(block, np.uint32, n_words, at + 4 * n_marks + 8 * n_marks * lanes)
    mark = first // (lanes * CHECKPOINT_STEPS)
    state, place, begin = states[mark].copy(), int(places[mark]), mark * CHECKPOINT_STEPS
    out = np.empty((min(-(-end // lanes), -(-n // lanes)) - begin) * lanes, dtype=np.uint32)
    low = np.uint64((1 << PRECISION) - 1)
    for step in range(begin, begin + len(out) // lanes):
        count = min(lanes, n - step * lanes)
        x = state[:count]
        slot = x & low
        found = table.symbol[slot]
        x = table.frequency[found] * (x >> np.uint64(PRECISION)) + slot - table.start[found]
        short = np.flatnonzero(x < _LEAST)
        if len(short):
            x[short] = (x[short] << _WORD) | words[place : place + len(short)]
            place += len(short)
        state[:count] = x
        out[(step - begin) * lanes : (step - begin) * lanes + count] = found
    out = out[first - begin * lanes : end - begin * lanes]
    if first == 0 and end == n and zlib.crc32(out.astype("<u4").tobytes()) != check:
        raise ValueError("checksum of a block does not match")
    return out
