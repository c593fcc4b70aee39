"""String deduplication against a brute-force search."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from dwell.llm import blocks
from dwell.llm.repeated_strings import drop_repeated_strings
from dwell.llm.suffixes import prefix_classes

LENGTH = 40


def brute(rows):
    texts = [(i, (t or "").encode()) for i, t in rows]
    seen = Counter(t[s : s + LENGTH] for _, t in texts for s in range(len(t) - LENGTH + 1))
    out = []
    for i, t in texts:
        gone = set()
        for s in range(len(t) - LENGTH + 1):
            if seen[t[s : s + LENGTH]] > 1:
                gone.update(range(s, s + LENGTH))
        spans = sum(k - 1 not in gone for k in gone)
        out.append((i, bytes(b for k, b in enumerate(t) if k not in gone), len(t), len(gone), spans))
    return sorted(out, key=repr)


@pytest.mark.parametrize("seed", range(2))
def test_matches_brute_force(spark, monkeypatch, seed):
    rng = random.Random(seed)
    noise = lambda n: "".join(rng.choice("abcdefgh éñ\n") for _ in range(n))
    shared = [noise(rng.randrange(30, 150)) for _ in range(8)]
    rows = [(None, None), (1, ""), (2, "short"), (3, "x" * 300), (4, "ab" * 60), (5, "x" * 39), (5, noise(39) + "q" * 41)]
    for i in range(10, 80):
        text = noise(rng.randrange(120))
        for _ in range(rng.randrange(3)):
            text += rng.choice(shared)[rng.randrange(20) :] + noise(rng.randrange(60))
        rows.append((i, text))
    rows += [(90, rows[20][1]), rows[21]]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("block", F.lit("clash"))
    monkeypatch.setattr(blocks.text_blocks, "__defaults__", (3000,))
    got = [(r.doc_id, bytes(r.kept), r.n_bytes, r.n_removed, len(r.removed)) for r in drop_repeated_strings(docs, length=LENGTH).collect()]
    assert sorted(got, key=repr) == brute(rows)


def test_prefix_classes():
    rng = np.random.default_rng(1)
    text = rng.integers(97, 99, 400).astype(np.uint8)
    text[200:260] = text[20:80]
    text[-1] = 255
    order, classes = prefix_classes(text, 24)
    strings = [np.roll(text, -s)[:24].tobytes() for s in order]
    assert [a == b for a, b in zip(strings, strings[1:])] == list(classes[1:] == classes[:-1])


def test_empty_table(spark):
    assert drop_repeated_strings(spark.createDataFrame([], "doc_id long, text string")).collect() == []
