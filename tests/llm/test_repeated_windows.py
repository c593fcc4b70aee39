"""Window deduplication against a brute-force search."""

import re

from pyspark.sql import functions as F

from dwell.llm import blocks
from dwell.llm.repeated_windows import drop_repeated_windows

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute(rows, width):
    words = [(i, WORD.findall(t or "")) for i, t in rows]
    least = {}
    for i, w in words:
        key = float("inf") if i is None else i
        for s in range(len(w) - width + 1):
            k = tuple(w[s : s + width])
            least[k] = min(least.get(k, key), key)
    out = []
    for i, w in words:
        key, gone = float("inf") if i is None else i, set()
        for s in range(len(w) - width + 1):
            if least[tuple(w[s : s + width])] < key:
                gone.update(range(s, s + width))
        out.append((i, " ".join(x for k, x in enumerate(w) if k not in gone), len(w), len(gone)))
    return sorted(out, key=repr)


def test_matches_brute_force(spark, monkeypatch):
    import random

    rng = random.Random(3)
    passages = [[rng.choice("abcdefgh é   x".split(" ")) or "z" for _ in range(30)] for _ in range(6)]
    rows = [(None, "a b c d e f"), (None, "a b c d e f"), (5, None), (6, ""), (7, " \t\n"), (8, "one"), (8, "one")]
    for i in range(10, 90):
        words = [f"w{rng.randrange(400)}" for _ in range(rng.randrange(40))]
        if i % 3 == 0:
            p = rng.choice(passages)
            words[5:5] = p[rng.randrange(10) :]
        rows.append((rng.choice([i, i - 1]), rng.choice([" ", "\n", "  \t"]).join(words)))
    rows += [(200, "same " * 50), (201, "same " * 20), (202, rows[-1][1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("block", F.lit("clash"))
    monkeypatch.setattr(blocks.text_blocks, "__defaults__", (500,))
    got = drop_repeated_windows(docs, width=4).collect()
    assert sorted(((r.doc_id, r.text, r.n_words, r.n_removed) for r in got), key=repr) == brute(rows, 4)
    for r in got:
        assert sum(s.end - s.first for s in r.removed) == r.n_removed
        assert all(a.end < b.first for a, b in zip(r.removed, r.removed[1:]))


def test_empty_table(spark):
    assert drop_repeated_windows(spark.createDataFrame([], "doc_id long, text string")).collect() == []
