"""Benchmark decontamination with one multi-pattern automaton.

Benchmark texts are normalised to lower-case words and cut into windows of
consecutive words. An Aho-Corasick automaton over all windows reads every
normalised document once, and matches are mapped back to the original text.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwell.session import ensure_checkpoint_dir

WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_NORMAL = bytes(c + 32 if 65 <= c <= 90 else c if WORD.match(bytes([c])) else 32 for c in range(256))

#: Benchmark text that one automaton holds; each byte takes up to ``width`` nodes of about 30 bytes.
AUTOMATON_BYTES = 1 << 19

_automata: dict[int, tuple[ahocorasick.Automaton, list]] = {}


def normal_words(text: str | None) -> list[bytes]:
    """Lower-case words of ASCII letters, digits and all characters beyond ASCII, as UTF-8."""
    return (text or "").encode().translate(_NORMAL).split()


def _phrase(words: list[bytes]) -> str:
    return f" {b' '.join(words).decode('latin-1')} "


def windows(text: str | None, width: int) -> list[list[bytes]]:
    words = normal_words(text)
    return [words[i : i + width] for i in range(max(len(words) - width, 0) + 1)] if words else []


def _automaton(shared: Broadcast) -> tuple[ahocorasick.Automaton, list]:
    """Built once per Python worker from the broadcast windows."""
    if shared.value["key"] not in _automata:
        _automata.clear()
        found = ahocorasick.Automaton()
        for number, (phrase, _, _) in enumerate(shared.value["windows"]):
            found.add_word(phrase, number)
        found.make_automaton()
        _automata[shared.value["key"]] = found, shared.value["windows"]
    return _automata[shared.value["key"]]


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for first, end in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((first, end))
    return out


def _scan(shared: Broadcast, last: bool):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, known = _automaton(shared)
        for batch in batches:
            counts, hits, items = [], [], []
            for text, old_hits, old_items in zip(*(batch.column(c) for c in ("text", "hits", "items"))):
                words = normal_words(text.as_py())
                phrase, spans, named, last_word, read = _phrase(words), [], set(), 0, 0
                for end, number in automaton.iter(phrase) if words else ():
                    _, length, owners = known[number]
                    last_word += phrase.count(" ", read, end)
                    read = end
                    spans.append((last_word - length, last_word))
                    named.update(owners)
                counts.append(len(words))
                hits.append(_merged(spans + [(s["first"], s["end"]) for s in old_hits.as_py()]))
                items.append(sorted(named.union(old_items.as_py())))
            spans = pa.array([[{"first": a, "end": b} for a, b in h] for h in hits], HITS)
            where = []
            if last:
                for text, found in zip(batch.column("text"), hits):
                    at = [m.span() for m in WORD.finditer(text.as_py().encode())] if found else []
                    where.append([{"first": at[a][0], "end": at[b - 1][1]} for a, b in found])
            texts = pa.nulls(batch.num_rows, pa.string()) if last else batch.column("text")
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), texts, pa.array(counts, pa.int64()), spans, pa.array(items, pa.list_(pa.string())),
                 pa.array(where if last else [[]] * batch.num_rows, HITS)], ["doc_id", "text", "n_words", "hits", "items", "bytes"])

    return scan


HITS = pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))
_SPANS = "array<struct<first:long,end:long>>"
SCANNED = f"doc_id long, text string, n_words long, hits {_SPANS}, items array<string>, bytes {_SPANS}"


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        item_id_col: str = "item_id", item_text_col: str = "text", width: int = 10) -> DataFrame:
    """One row per document: its words, those inside benchmark windows, and the items they come from.

    ``n_hit`` counts words in any window of ``width`` words of an item (an item
    with fewer words is one window); ``items`` are the distinct item ids as
    sorted strings; ``bytes`` are the matched byte ranges of the original text.
    Null and empty texts have no words; an empty benchmark matches nothing; an
    item without an id marks words but is not listed. Texts of any length are read whole. The automaton is
    broadcast; a benchmark beyond ``AUTOMATON_BYTES`` is dealt over several
    automata, and the documents are read once for each.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_id_col).cast("string").alias("item"), F.col(item_text_col).alias("text"))
    items = items.filter(F.length("text") > 0)
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = max(1, math.ceil(total / AUTOMATON_BYTES))
    found = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"),
                        F.array().cast(_SPANS).alias("hits"), F.array().cast("array<string>").alias("items"))
    for part in range(n):
        known: dict[str, tuple[int, set[str]]] = {}
        for item, text in items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(n)) == part).toLocalIterator():
            for window in windows(text, width):
                known.setdefault(_phrase(window), (len(window), set()))[1].update([item] if item is not None else [])
        listed = [(phrase, length, sorted(owners)) for phrase, (length, owners) in sorted(known.items())]
        shared = spark.sparkContext.broadcast({"key": (part, n, hash(tuple(known))), "windows": listed or [(" \0 ", 1, [])]})
        found = found.select("doc_id", "text", "hits", "items").mapInArrow(_scan(shared, part == n - 1), SCANNED)
        if part < n - 1:
            ensure_checkpoint_dir(spark)
            found = found.checkpoint()
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda total, h: total + h["end"] - h["first"])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), "items", "bytes")
