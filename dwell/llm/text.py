"""Words, word hashes and word windows of whole Arrow text columns at once.

A word is a maximal run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return. Null texts count as empty. Every function
works on the concatenated UTF-8 bytes of many texts, so the cost per text is a
few vector operations rather than a Python loop.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE_BYTES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
CHUNK_BYTES = 1 << 20

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[list(SPACE_BYTES)] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_WINDOW_BASE = np.uint64(0xD1342543DE82EF95)
_BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = {base: np.ones(1, dtype=np.uint64) for base in (_BASE, _BASE_INVERSE)}


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = values ^ (values >> np.uint64(31))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(29)
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64, kept between calls."""
    if len(_powers[base]) < n:
        terms = np.full(max(n, CHUNK_BYTES + 1), base, dtype=np.uint64)
        terms[0] = 1
        _powers[base] = np.multiply.accumulate(terms)
    return _powers[base][:n]


def utf8(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text begins and ends."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
        if isinstance(texts, pa.ChunkedArray):
            texts = pa.concat_arrays(texts.chunks)
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or offsets[0] == offsets[-1]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def text_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Inverse of :func:`utf8`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)


def chunks(offsets: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of whole texts with at most ``limit`` bytes each, or one longer text."""
    low, n = 0, len(offsets) - 1
    while low < n:
        high = int(np.searchsorted(offsets, offsets[low] + limit, side="right")) - 1
        high = min(max(high, low + 1), n)
        yield low, high
        low = high


def per_text(marks: np.ndarray, first: np.ndarray) -> np.ndarray:
    """How many marked positions each text has."""
    return np.diff(np.concatenate([[0], np.cumsum(marks)])[first])


@dataclass
class Words:
    """Words of several texts: byte ranges, the text each is in, and each text's first word."""

    starts: np.ndarray
    ends: np.ndarray
    owner: np.ndarray
    first: np.ndarray


def find_words(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = IS_SPACE) -> Words:
    """All words, in order; a word never spans two texts. ``between`` marks the byte values outside words."""
    if not len(data):
        none = np.zeros(0, dtype=np.int64)
        return Words(none, none, none, np.zeros(len(offsets), dtype=np.int64))
    space = between[data]
    before, after = np.empty_like(space), np.empty_like(space)
    before[1:], after[:-1] = space[:-1], space[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    before[0] = after[-1] = True
    before[edges] = after[edges - 1] = True
    starts = np.flatnonzero(~space & before)
    ends = np.flatnonzero(~space & after) + 1
    first = np.searchsorted(starts, offsets)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    return Words(starts, ends, owner, first)


class RangeHashes:
    """Polynomial hashes of any byte ranges of one buffer, from sums of all its prefixes."""

    def __init__(self, data: np.ndarray, lower: bool = False):
        n = len(data) + 1
        values = _BYTE_VALUES[LOWER] if lower else _BYTE_VALUES
        self.sums = np.zeros(n, dtype=np.uint64)
        np.cumsum(values[data] * powers(_BASE, n)[:-1], out=self.sums[1:])
        self.back = powers(_BASE_INVERSE, n)

    def of(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.back[starts])


def hash_words(data: np.ndarray, words: Words, lower: bool = False) -> np.ndarray:
    """A 64-bit polynomial hash of each word; ``lower`` folds A-Z first."""
    return RangeHashes(data, lower).of(words.starts, words.ends)


def hash_windows(hashes: np.ndarray, owner: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Rolling hash of every ``width`` consecutive words of one text, and the index of its first word."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    rolled = hashes[:n].copy()
    for step in range(1, width):
        rolled *= _WINDOW_BASE
        rolled += hashes[step : step + n]
    at = np.flatnonzero(owner[:n] == owner[width - 1 :])
    return mix(rolled[at]), at


def covered(starts: np.ndarray, width: int | np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` positions lie in a range of ``width`` from one of ``starts``."""
    depth = np.bincount(starts, minlength=n + 1) - np.bincount(starts + width, minlength=n + 1)[: n + 1]
    return np.cumsum(depth[:n]) > 0


def join_words(data: np.ndarray, offsets: np.ndarray, words: Words, keep: np.ndarray) -> pa.Array:
    """The kept words of each text joined by single spaces."""
    kept = np.flatnonzero(keep)
    gaps = words.ends[kept[:-1]][words.owner[kept[:-1]] == words.owner[kept[1:]]]
    data, taken = data.copy(), np.zeros(len(data) + 1, dtype=np.int8)
    taken[words.starts[kept]] += 1
    taken[words.ends[kept]] -= 1
    taken = np.cumsum(taken[:-1], dtype=np.int8) > 0
    data[gaps], taken[gaps] = 0x20, True
    lengths = np.concatenate([[0], np.cumsum(taken)])
    return text_array(data[taken], lengths[offsets])


def intervals(hit: np.ndarray, first: np.ndarray) -> pa.Array:
    """Maximal runs of hit positions of each text, counted from its first position."""
    edge = np.zeros(len(hit) + 1, dtype=bool)
    edge[first] = True
    begins = np.flatnonzero(hit & (edge[:-1] | ~np.concatenate([[False], hit])[:-1]))
    ends = np.flatnonzero(hit & (edge[1:] | ~np.concatenate([hit, [False]])[1:])) + 1
    at = np.searchsorted(begins, first)
    base = np.repeat(first[:-1], np.diff(at))
    pairs = pa.StructArray.from_arrays([pa.array(begins - base), pa.array(ends - base)], ["first", "end"])
    return pa.ListArray.from_arrays(pa.array(at, pa.int32()), pairs)
