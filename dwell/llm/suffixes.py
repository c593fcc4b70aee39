"""Repeated strings of a text from its suffix order and Burrows-Wheeler transform."""

from __future__ import annotations

import numpy as np

PACKED = 8


def suffix_order(text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all cyclic suffixes sorted by at least ``depth`` bytes, and the sorted first 8 bytes."""
    n = len(text)
    key = np.zeros(n, dtype=np.uint64)
    for step in range(PACKED):
        key = (key << np.uint64(8)) | np.roll(text, -step)
    order = np.argsort(key)
    first = values = key[order]
    rank, places, known = np.empty(n, dtype=np.uint64), np.arange(n), PACKED
    while True:
        # The rank of a suffix is the place where those equal to it so far begin.
        heads = np.ones(len(places) + 1, dtype=bool)
        heads[1:-1] = values[1:] != values[:-1]
        rank[order[places]] = np.maximum.accumulate(np.where(heads[:-1], places, 0))
        places = places[~(heads[:-1] & heads[1:])]
        if known >= depth or not len(places):
            return order.astype(np.int32), first
        tied = order[places]
        key = (rank[tied] << np.uint64(32)) | rank[(tied + known) % n]
        turn = np.argsort(key)
        order[places], values = tied[turn], key[turn]
        known *= 2


def prefix_classes(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffix starts in sorted order, and a number shared by neighbours with ``length`` equal first bytes.

    Common prefixes are derived in increasing order: an interval of the suffix
    order holds all suffixes that begin with one string, and its extensions by
    one byte to the left are read off the Burrows-Wheeler transform. An
    extension whose end is not yet a known border fixes the common prefix
    there and is expanded in turn; the search stops at ``length``, so borders
    still unknown separate suffixes that agree in ``length`` bytes or more.
    The first eight values are read from the packed leading bytes at once.
    """
    n = len(text)
    order, first = suffix_order(text, length)
    before = text[order - 1]
    by_byte = np.argsort(before, kind="stable").astype(np.int32)
    step_back = np.empty(n, dtype=np.int32)
    step_back[by_byte] = np.arange(n, dtype=np.int32)
    same = before[by_byte[1:]] == before[by_byte[:-1]]
    previous, following = np.full(n, -1, dtype=np.int32), np.full(n, n, dtype=np.int32)
    previous[by_byte[1:][same]] = by_byte[:-1][same]
    following[by_byte[:-1][same]] = by_byte[1:][same]

    differ = np.ones(n + 1, dtype=np.uint64)
    differ[1:n] = first[1:] ^ first[:-1]
    border = differ != 0
    edges = np.flatnonzero(border)
    newest = differ[edges[1:]] < 256
    low, high = edges[:-1][newest], edges[1:][newest]
    for _ in range(PACKED, length):
        widths = high - low
        if not len(low):
            break
        ends = np.cumsum(widths)
        at = np.arange(ends[-1]) + np.repeat(low - ends + widths, widths)
        low = np.sort(step_back[at[previous[at] < np.repeat(low, widths)]])
        high = np.sort(step_back[at[following[at] >= np.repeat(high, widths)]]) + 1
        new = ~border[high]
        low, high = low[new].astype(np.int64), high[new].astype(np.int64)
        border[high] = True
    return order, np.cumsum(border[:n]) - 1
