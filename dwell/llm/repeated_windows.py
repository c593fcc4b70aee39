"""Substring deduplication by rolling hashes of fixed-length word windows.

Every window of ``width`` consecutive words gets a Rabin-Karp hash. A window
is removed where the same words also start in a document with a smaller id;
overlapping and touching windows merge into maximal intervals. Hashes have 64
bits, so for n windows about n**2 / 2**65 pairs are confused.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dwell.llm import blocks
from dwell.llm.text import chunks, covered, find_words, hash_windows, hash_words, intervals, join_words, utf8

RESULT = "doc_id long, text string, n_words long, n_removed long, removed array<struct<first:long,end:long>>"


class _Block:
    """The windows of one block: their distinct hashes, and which occur in an earlier document of it."""

    def __init__(self, table: pa.Table, width: int):
        self.table = table.sort_by("doc_id")
        ids = self.table["doc_id"].combine_chunks()
        self.ids = ids if isinstance(ids, pa.Array) else pa.concat_arrays(ids.chunks)
        filled, missing = self.ids.fill_null(0).to_numpy(), self.ids.is_null().to_numpy(zero_copy_only=False)
        new = np.ones(len(filled), dtype=bool)
        new[1:] = (filled[1:] != filled[:-1]) | (missing[1:] != missing[:-1])
        rank = np.cumsum(new).astype(np.int32)
        self.data, self.offsets = utf8(self.table["text"])
        self.parts, hashes, ranks = [], [], []
        for low, high in chunks(self.offsets):
            at = self.offsets[low : high + 1] - self.offsets[low]
            data = self.data[self.offsets[low] : self.offsets[high]]
            words = find_words(data, at)
            found, first = hash_windows(hash_words(data, words), words.owner, width)
            self.parts.append((data, at, words, first))
            hashes.append(found)
            ranks.append(rank[low:high][words.owner[first]])
        every, ranks = np.concatenate(hashes), np.concatenate(ranks)
        self.order = np.argsort(every)
        every, ranks = every[self.order], ranks[self.order]
        heads = np.ones(len(every), dtype=bool)
        heads[1:] = every[1:] != every[:-1]
        self.group = np.cumsum(heads) - 1
        heads = np.flatnonzero(heads)
        self.hashes = every[heads]
        least = np.minimum.reduceat(ranks, heads) if len(heads) else ranks
        self.repeated = ranks > least[self.group]


def _ask(width: int, n_ranges: int):
    def ask(table: pa.Table) -> pa.Table:
        return blocks.requests(table["block"][0].as_py(), _Block(table, width).hashes, n_ranges)

    return ask


def _in_earlier_block(table: pa.Table) -> pa.Table:
    hashes, block, bounds = blocks.gathered(table)
    order = np.argsort(hashes)
    hashes, sorted_block = hashes[order], block[order]
    heads = np.ones(len(hashes), dtype=bool)
    heads[1:] = hashes[1:] != hashes[:-1]
    least = np.minimum.reduceat(sorted_block, np.flatnonzero(heads))
    marks = np.zeros(len(hashes), dtype=bool)
    marks[order] = sorted_block > least[np.cumsum(heads) - 1]
    return blocks.answers(table, marks, bounds)


def _remove(width: int, n_ranges: int):
    def remove(table: pa.Table, replies: pa.Table) -> pa.Table:
        block = _Block(table, width)
        gone = np.zeros(len(block.order), dtype=bool)
        gone[block.order] = block.repeated | blocks.marked(block.hashes, replies, n_ranges)[block.group]
        texts, counts, removed, spans, done = [], [], [], [], 0
        for data, offsets, words, first in block.parts:
            hit = covered(first[gone[done : done + len(first)]], width, len(words.starts))
            done += len(first)
            texts.append(join_words(data, offsets, words, ~hit))
            counts.append(np.diff(words.first))
            total = np.concatenate([[0], np.cumsum(hit)])
            removed.append(np.diff(total[words.first]))
            spans.append(intervals(hit, words.first))
        return pa.table({
            "doc_id": block.ids,
            "text": pa.concat_arrays(texts).cast(pa.string()),
            "n_words": np.concatenate(counts),
            "n_removed": np.concatenate(removed),
            "removed": pa.concat_arrays(spans),
        })

    return remove


def drop_repeated_windows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 13) -> DataFrame:
    """One row per input row: the text without words of windows seen in a document with a smaller id.

    Kept words are joined by one space; ``removed`` lists the maximal runs of
    removed words as word numbers. Windows are judged on the input, so a
    removal never saves or condemns another window. Null and empty texts give
    an empty text; rows with equal ids never remove each other's words; a null
    id counts as the largest. Other columns of ``docs`` are ignored.
    """
    dealt, n = blocks.text_blocks(docs, id_col, text_col)
    asked = dealt.groupBy("block").applyInArrow(_ask(width, n), blocks.REQUEST)
    replies = asked.groupBy("bucket").applyInArrow(_in_earlier_block, blocks.ANSWER)
    return dealt.groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(_remove(width, n), RESULT)
