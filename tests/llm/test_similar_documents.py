"""The Jaccard join against a comparison of all pairs."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from dwell.llm import similar_documents
from dwell.llm.components import components
from dwell.llm.similar_documents import group_similar, most_shared, shared, sketch

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text):
    words = WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def brute(rows):
    sets = [shingles(t) for _, t in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    linked = [set() for _ in rows]
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                root[find(i)] = find(j)
                if a != sets[j]:
                    linked[i].add(frozenset(sets[j]))
                    linked[j].add(frozenset(a))
    least = {}
    for i, (d, _) in enumerate(rows):
        least[find(i)] = min(least.get(find(i), d), d)
    return sorted((d, len(sets[i]), least[find(i)], len(linked[i])) for i, (d, _) in enumerate(rows))


@pytest.mark.parametrize("short_list, tile", [(24, 1000), (3, 1000), (3, 4)])
def test_matches_all_pairs(spark, monkeypatch, short_list, tile):
    rng = random.Random(short_list)
    word = lambda: "w%d" % rng.randrange(300)
    passage = [word() for _ in range(25)]
    rows = [(1, None), (2, ""), (3, " \n"), (4, "A b"), (5, "a B"), (6, "a b c d e"), (7, "a b c d"), (8, "a  b\tc d e")]
    for base in range(14):
        words = [word() for _ in range(rng.choice([6, 9, 14, 30, 80, 150]))]
        if base % 3 == 0:
            words += passage
        for _ in range(rng.randrange(1, 12)):
            copy = list(words)
            for _ in range(rng.randrange(5)):
                copy[rng.randrange(len(copy))] = word()
            rows.append((len(rows) + 1, " ".join(copy[rng.randrange(3) :])))
    monkeypatch.setattr(similar_documents, "SHORT_LIST", short_list)
    monkeypatch.setattr(similar_documents, "TILE", tile)
    monkeypatch.setattr(similar_documents, "BLOCK_BYTES", 4000)
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("class", F.lit("clash"))
    got = group_similar(docs, count_links=True).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id, r.n_links) for r in got) == brute(rows)


def test_links_of_many_near_copies_are_all_counted(spark):
    words = [f"w{i}" for i in range(300)]
    rows = [(i, " ".join(words[:i] + ["new"] + words[i + 1 :])) for i in range(10, 70)]
    assert {r.n_links for r in group_similar(spark.createDataFrame(rows, "doc_id long, text string"), count_links=True).collect()} == {59}


def test_shared_shingles_equal_plain_sets(monkeypatch):
    monkeypatch.setattr(similar_documents, "COLUMNS", 7)
    rng = np.random.default_rng(6)
    sets = [np.unique(rng.integers(0, 90, n).astype(np.uint64)) for n in (1, 5, 40, 80, 200)]
    assert shared(sets, sets[1:]).tolist() == [[len(np.intersect1d(a, b)) for b in sets[1:]] for a in sets]
    assert shared(sets[:1], [sets[0] + np.uint64(1000)]).tolist() == [[0]]


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(50, 60), (60, 50), (7, 7)], "a long, b long")
    found = {r.node: r.root for r in components(links).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 50: 50, 60: 50}


def test_empty_table_and_repeated_rows(spark):
    rows = [(None, "x y"), (3, "x y"), (3, "x y"), (None, None)]
    got = group_similar(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted([(r.doc_id, r.component_id) for r in got.collect()], key=repr) == [(3, 3), (3, 3), (None, 3), (None, None)]
    assert group_similar(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def bitmaps(shingles):
    return np.frombuffer(sketch(shingles), np.uint8).reshape(1, -1)


def test_sketches_never_hide_shared_shingles():
    rng = np.random.default_rng(5)
    for n, m, both in [(1, 1, 1), (1, 1, 0), (7, 9, 6), (100, 130, 99), (1000, 1030, 1000), (40, 4000, 40)]:
        values = rng.choice(1 << 32, n + m - both, replace=False).astype(np.uint32)
        x, y = values[:n], values[n - both :]
        assert both <= most_shared(bitmaps(x), bitmaps(y), n, m)[0] <= min(n, m)
    far = rng.choice(1 << 32, 2000, replace=False).astype(np.uint32)
    assert most_shared(bitmaps(far[:1000]), bitmaps(far[1000:]), 1000, 1000)[0] < 500
