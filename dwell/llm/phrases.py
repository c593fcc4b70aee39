"""Frequent phrases whose words belong together, mined on a weighted de Bruijn graph.

Texts are split into pieces at punctuation and line ends. Nodes of the graph
are runs of words, edges the longest runs, weighted by how often they occur; a
run that stops at the end of its piece is a shorter edge. Every occurrence of a
phrase then leaves its node by exactly one edge or piece end, so the count of
each shorter phrase is the sum of the weights below it and is never counted on
its own.

Only frequent phrases matter, and all parts of a frequent phrase are frequent.
So runs of two and three words are counted first, by hash, and the graph is cut
where such a run is rare. Two hashes that collide can only keep a run that
could have been cut: all counts that are returned come from the words
themselves.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dwell.llm import blocks
from dwell.llm.text import LOWER, chunks, find_words, hash_words, mix, text_array, utf8
from dwell.session import ensure_checkpoint_dir

LONGEST = 5
#: Text of a block: its runs of words take about fifty times as much memory.
BLOCK_BYTES = 4 << 20
NO_LANGUAGE = "und"
PIECE_ENDS = b".,;:!?\n\v\f\r"

_ENDS = np.zeros(256, dtype=bool)
_ENDS[list(PIECE_ENDS)] = True
_BETWEEN = _ENDS.copy()
_BETWEEN[list(b" \t")] = True
_STEP = np.uint64(0xD1342543DE82EF95)

COUNTED = "bucket int, block int, hashes binary, counts binary"
EDGES = "lang string, phrase string, length int, n long"

# Products of two counts pass 64 bits, so they are decimals of 38 digits.
SCORE = "cast(1000 * n as decimal(20, 0)) * cast(words as decimal(18, 0)) div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))"


def _slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of many ranges in a row, and where each begins and ends."""
    sizes = ends - starts
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    return data[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)], offsets


class _Block:
    """The words of a block of texts: hashes of each run of two or three words by language, and their counts."""

    def __init__(self, table: pa.Table):
        langs = table["lang"].combine_chunks().dictionary_encode()
        self.langs = langs.combine_chunks() if isinstance(langs, pa.ChunkedArray) else langs
        salts = [int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest(), "little") for name in self.langs.dictionary.to_pylist()]
        codes = self.langs.indices.to_numpy()
        salt = np.array(salts, dtype=np.uint64)[codes]
        data, offsets = utf8(table["text"])
        self.parts, hashes = [], [np.zeros(0, dtype=np.uint64)]
        for low, high in chunks(offsets):
            part = LOWER[data[offsets[low] : offsets[high]]]
            words = find_words(part, offsets[low : high + 1] - offsets[low], _BETWEEN)
            keys = mix(hash_words(part, words) ^ salt[low:high][words.owner])
            ends = np.concatenate([[0], np.cumsum(_ENDS[part])])
            together = (words.owner[1:] == words.owner[:-1]) & (ends[words.starts[1:]] == ends[words.ends[:-1]])
            threes = together[:-1] & together[1:]
            pairs = mix(keys[:-1] * _STEP + keys[1:])
            self.parts.append((part, words, codes[low:high][words.owner], np.flatnonzero(together), np.flatnonzero(threes)))
            hashes += [pairs[together], mix(pairs[:-1] * _STEP + keys[2:])[threes]]
        self.hashes, self.place, self.counts = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)


def _count(n_ranges: int):
    def count(table: pa.Table) -> pa.Table:
        block = _Block(table)
        asked = blocks.requests(table["block"][0].as_py(), block.hashes, n_ranges)
        bounds = blocks.range_bounds(block.hashes, n_ranges)[[*asked["bucket"].to_pylist(), n_ranges]]
        counts = block.counts.astype(np.uint32)
        return asked.append_column("counts", pa.array([counts[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary()))

    return count


def _frequent(least: int):
    def frequent(table: pa.Table) -> pa.Table:
        hashes, _, bounds = blocks.gathered(table)
        counts = np.frombuffer(b"".join(table["counts"].to_pylist()), dtype=np.uint32)
        order = np.argsort(hashes)
        heads = np.ones(len(hashes), dtype=bool)
        heads[1:] = hashes[order[1:]] != hashes[order[:-1]]
        total = np.add.reduceat(counts[order].astype(np.int64), np.flatnonzero(heads))
        marks = np.zeros(len(hashes), dtype=bool)
        marks[order] = total[np.cumsum(heads) - 1] >= least
        return blocks.answers(table, marks, bounds)

    return frequent


def _edges(n_ranges: int, longest: int):
    """Per block: how often each longest run of words begins, cut at piece ends and before a rare end of two or three words."""

    def edges(table: pa.Table, replies: pa.Table) -> pa.Table:
        found, done = [], 0
        if len(table):
            block = _Block(table)
            frequent = blocks.marked(block.hashes, replies, n_ranges)[block.place]
            for data, words, lang, pairs, threes in block.parts:
                n = len(words.starts)
                two, three = np.split(frequent[done : done + len(pairs) + len(threes)], [len(pairs)])
                done += len(pairs) + len(threes)
                last, stops = np.arange(n), np.ones(n + 1, dtype=bool)
                stops[threes[three]] = False
                stops, begins = np.flatnonzero(stops), pairs[two]
                last[begins] = np.minimum(stops[np.searchsorted(stops, begins)] + 1, begins + longest - 1)
                joined, at = _slices(np.append(data, np.uint8(0x20)), words.starts, words.ends + 1)
                joined[at[1:] - 1] = 0x20
                texts, offsets = _slices(joined, at[:-1], at[last + 1] - 1)
                found.append(pa.table({"lang": lang, "phrase": text_array(texts, offsets), "length": (last - np.arange(n) + 1).astype(np.int32)}))
        if not found:
            return pa.table({"lang": pa.array([], pa.string()), "phrase": pa.array([], pa.string()), "length": pa.array([], pa.int32()), "n": pa.array([], pa.int64())})
        counted = pa.concat_tables(found).group_by(["lang", "phrase", "length"]).aggregate([([], "count_all")])
        return pa.table({
            "lang": block.langs.dictionary.take(counted["lang"].combine_chunks()).cast(pa.string()),
            "phrase": counted["phrase"].cast(pa.string()),
            "length": counted["length"],
            "n": counted["count_all"],
        })

    return edges


def _words(phrase: str, n: Column) -> Column:
    """The first ``n`` words of a phrase, or its last ``-n``."""
    return F.call_function("substring_index", F.col(phrase), F.lit(" "), n)


def count_phrases(docs: DataFrame, least: int = 100, longest: int = LONGEST, id_col: str = "doc_id", text_col: str = "text",
                  lang_col: str = "lang", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``(lang, phrase, length, n)``: phrases of up to ``longest`` words that occur ``least`` times or more in a language.

    The empty phrase, of length 0, stands for all words of the language. Texts
    are dealt by a hash of id and text, so copies under many ids spread out.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(lang_col), F.lit(NO_LANGUAGE)).alias("lang"), F.col(text_col).alias("text"))
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = max(1, math.ceil(total / block_bytes))
    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(n)).cast("int").alias("block")
    dealt = docs.filter("text is not null").select(block, "lang", "text").repartition(n, "block")
    counted = dealt.groupBy("block").applyInArrow(_count(n), COUNTED)
    replies = counted.groupBy("bucket").applyInArrow(_frequent(least), blocks.ANSWER)
    edges = dealt.groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(_edges(n, longest), EDGES)
    nodes = F.posexplode(F.transform(F.sequence(F.lit(0), "length"), lambda k: _words("phrase", k)))
    flow = edges.select("lang", "n", nodes.alias("length", "phrase")).groupBy("lang", "phrase", "length").agg(F.sum("n").alias("n"))
    return flow.filter(F.col("n") >= least)


def find_phrases(docs: DataFrame, least: int = 100, top: int = 2000, longest: int = LONGEST, **columns) -> DataFrame:
    """The ``top`` phrases of each language by how much more often their words meet than chance has it.

    A phrase of two words or more that occurs ``a`` times is cut in two where
    its score ``floor(1000 * a * n / (l * r))`` is lowest (the first such place
    on a tie); ``l`` and ``r`` count its parts, ``n`` all words of the
    language. Where every occurrence of a phrase runs on into the same longer
    one, the path between them has no branch, and only the longer one stays.
    Rows: lang, rank from 1, phrase, a, l, r, n, score; equal scores rank by
    ``a``, then by the bytes of the phrase.

    A-Z are lower-cased. Null texts and texts without words add nothing, rows
    without a language form the language ``und``, copies and repeated rows
    count each time, texts of any length count whole, and other columns are
    ignored. A table without frequent phrases gives no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    counts = count_phrases(docs, least, longest, **columns).checkpoint()
    longer = counts.filter("length > 2").select("lang", F.explode(F.array(
        _words("phrase", F.col("length") - 1), _words("phrase", 1 - F.col("length")))).alias("phrase"), "n")
    words = counts.filter("length = 0").select("lang", F.col("n").alias("words"))
    phrases = counts.filter("length > 1").join(longer, ["lang", "phrase", "n"], "left_anti").join(words, "lang")
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("k"))
    cuts = cuts.withColumn("left", _words("phrase", F.col("k"))).withColumn("right", _words("phrase", F.col("k") - F.col("length")))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(count)), ["lang", side])
    score = F.expr(SCORE)
    weakest = cuts.groupBy("lang", "phrase").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"), F.first("n").alias("a"), F.first("words").alias("n"))
    scored = weakest.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # A language may hold most phrases: rank its parts first, then only the best of each part.
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(parts))).orderBy(*order)
    best = scored.withColumn("rank", F.row_number().over(part)).filter(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).filter(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
