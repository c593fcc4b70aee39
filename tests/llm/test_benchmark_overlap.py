"""Benchmark windows found by the automaton against a plain search."""

import random
import re
import time

from pyspark.sql import functions as F

from dwell.llm import benchmark_overlap
from dwell.llm.benchmark_overlap import find_benchmark_text

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def brute(docs, items, width):
    windows = {}
    for item, text in items:
        w = words_of(text)
        for s in range(max(len(w) - width, 0) + 1) if w else ():
            windows.setdefault(tuple(w[s : s + width]), set()).add(item)
    out = []
    for i, text in docs:
        w, hit, named = words_of(text), set(), set()
        for window, owners in windows.items():
            for s in range(len(w) - len(window) + 1):
                if tuple(w[s : s + len(window)]) == window:
                    hit.update(range(s, s + len(window)))
                    named |= owners
        out.append((i, len(w), len(hit), sorted(str(x) for x in named if x is not None)))
    return sorted(out, key=repr)


def cases():
    rng = random.Random(9)
    word = lambda: rng.choice(["Ab", "c3", "été", "ÉTÉ", "x", "yy", "Zed"])
    items = [(k, ", ".join(word() for _ in range(rng.randrange(2, 9)))) for k in range(12)]
    items += [(3, "dup id"), (None, "no id here"), (20, None), (21, "--"), (22, "one"), (22, "one")]
    docs = [(None, None), (1, ""), (2, "?!"), (3, "One"), (3, "One"), (4, "no-id HERE dup/id")]
    docs += [(i, rng.choice([" ", "-", "\n"]).join(word() for _ in range(rng.randrange(60)))) for i in range(10, 60)]
    return docs, items


def check(spark):
    docs, items = cases()
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumn("hits", F.lit("clash"))
    found = find_benchmark_text(frame, spark.createDataFrame(items, "item_id long, text string"), width=4).collect()
    assert sorted(((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in found), key=repr) == brute(docs, items, 4)
    texts = dict(docs)
    for r in found:
        spans = [texts[r.doc_id].encode()[s.first : s.end].decode() for s in r.bytes]
        assert sum(len(words_of(s)) for s in spans) == r.n_hit


def test_matches_plain_search(spark):
    check(spark)


def test_large_benchmarks_take_several_automata(spark, monkeypatch):
    monkeypatch.setattr(benchmark_overlap, "AUTOMATON_BYTES", 100)
    check(spark)


def test_empty_tables(spark):
    none, some = spark.createDataFrame([], "item_id long, text string"), spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert find_benchmark_text(some, none).first().n_hit == 0
    assert find_benchmark_text(none, some, id_col="item_id", item_id_col="doc_id").collect() == []


def test_long_text_full_of_matches_takes_linear_time(spark):
    docs = spark.createDataFrame([(1, "a " * 500_000)], "doc_id long, text string")
    items = spark.createDataFrame([(7, "a a a")], "item_id long, text string")
    started = time.monotonic()
    found = find_benchmark_text(docs, items, width=3).first()
    assert (found.n_words, found.n_hit, found["items"]) == (500_000, 500_000, ["7"])
    assert [tuple(s) for s in found.bytes] == [(0, 999_999)]
    assert time.monotonic() - started < 60
