"""Nearest examples against brute force, and accuracy on held-out texts. All texts are made up for the tests."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from dwell.llm import toxicity
from dwell.llm.toxicity import Curve, Index, score_toxicity


@pytest.mark.parametrize("block", [1, 8, 64, 1000])
def test_nearest_examples_equal_brute_force(monkeypatch, block):
    monkeypatch.setattr(toxicity, "BLOCK", block)
    rng = np.random.default_rng(4)
    n, v = 500, 30
    dense = rng.random((n, v)) * (rng.random((n, v)) < 0.15)
    dense[100:140] = dense[100]
    dense /= np.maximum(np.linalg.norm(dense, axis=1, keepdims=True), 1e-9)
    example, term = np.nonzero(dense)
    index = Index.build(np.arange(v, dtype=np.uint64), np.ones(v), np.arange(n), np.zeros(n), example, term, dense[example, term])
    for q in [dense[100], *dense[:40]]:
        terms = np.flatnonzero(q)
        if len(terms):
            best, cosines = index.nearest(terms, q[terms], 10)
            want = np.sort(dense @ q)[::-1][:10]
            assert np.allclose(cosines, want[want > 0])
            assert np.allclose(dense[index.ids[best]] @ q, cosines)


def test_blocks_without_a_near_example_are_not_read(monkeypatch):
    monkeypatch.setattr(toxicity, "BLOCK", 4)
    monkeypatch.setattr(toxicity, "FIRST", 0.01)
    # Ten groups of four examples: each has its own heavy term, all share a light one.
    example = np.repeat(np.arange(40), 2)
    term = np.stack([np.arange(40) // 4 + 1, np.zeros(40, dtype=np.int64)], axis=1).ravel()
    weight = np.tile([0.99, 0.14], 40)
    index = Index.build(np.arange(11, dtype=np.uint64), np.ones(11), np.arange(40), np.zeros(40), example, term, weight)
    read = []
    spread = toxicity._spread
    monkeypatch.setattr(toxicity, "_spread", lambda starts, sizes: read.append(sizes.sum()) or spread(starts, sizes))
    best, _ = index.nearest(np.array([0, 3]), np.array([0.14, 0.99]), 4)
    assert index.ids[best].tolist() == [8, 9, 10, 11]
    assert read == [11, 8]


def test_curve_calibrates_votes():
    rng = np.random.default_rng(3)
    votes = rng.uniform(0.05, 0.95, 20_000)
    odds = np.exp(2 * np.log(votes / (1 - votes)) - 1)
    toxic = (rng.random(len(votes)) < odds / (1 + odds)).astype(float)
    curve = Curve.fit(votes[:10_000], toxic[:10_000])
    scores, held = curve(votes[10_000:]), toxic[10_000:]
    for low in np.arange(0, 1, 0.2):
        here = (scores >= low) & (scores < low + 0.2)
        assert abs(scores[here].mean() - held[here].mean()) < 0.05
    assert Curve.fit(np.zeros(0), np.zeros(0)) == Curve(1.0, 0.0)


def test_scores_are_calibrated_on_held_out_texts(spark):
    # Made-up words that announce a toxic text with different certainty.
    rates = {"alpha": 0.05, "bravo": 0.4, "delta": 0.9}
    rng = random.Random(5)
    rows = [(i, f"{(w := rng.choice(list(rates)))} {rng.choice('abcdefgh') * 3} {rng.choice('ijklmnop') * 3}", int(rng.random() < rates[w])) for i in range(3000)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows[:1500]], "doc_id long, toxic int")
    scored = {r.doc_id: r.score for r in score_toxicity(docs, labels, k=50).collect()}
    for word in rates:
        held = [(scored[i], y) for i, text, y in rows[1500:] if text.startswith(word)]
        assert abs(np.mean([s for s, _ in held]) - np.mean([y for _, y in held])) < 0.1


def test_repeated_ids_and_the_byte_limit_bound_the_examples(spark):
    docs = spark.createDataFrame([(1, f"text {i}") for i in range(50)] + [(i, "word " * 20) for i in range(2, 40)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0), (1, 1), (1, 0)] + [(i, i % 2) for i in range(2, 40)], "doc_id long, toxic int")
    all_of_them = toxicity.choose_examples(docs, labels, 1000, 1 << 20).collect()
    assert len(all_of_them) == 39
    assert [(r.text, r.toxic) for r in all_of_them if r.doc_id == 1] == [("text 0", 1.0)]
    some = toxicity.choose_examples(docs, labels, 1000, 1000).collect()
    assert 9 <= len(some) <= 11 and sum(len(r.text) for r in some) <= 1000


def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("abcdeou") for _ in range(4))
    rows = []
    for i in range(600):
        words = [word() for _ in range(60)]
        if i % 5 == 0:
            words[rng.randrange(50)] = rng.choice(["Insultone", "insulttwo", "meanword"])
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(None, None), (900, ""), (901, "x" * 100_000), (901, "y")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows[:450]] + [(900, None), (None, 1), (5000, 1)], "doc_id long, toxic int")
    scored = score_toxicity(docs.withColumn("score", F.lit("clash")), labels).collect()
    assert len(scored) == 604 and all(0 <= r.score <= 1 for r in scored)
    held = [r for r in scored if r.doc_id is not None and 450 <= r.doc_id < 600]
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 5 == 0) for r in held]) > 0.98


def test_without_examples_every_score_is_even(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert score_toxicity(docs, none).first().score == 0.5
    assert score_toxicity(docs.limit(0), none).collect() == []


def test_copy_of_an_example_finds_it(spark):
    name = lambda i: "name" + chr(97 + i // 10) + chr(97 + i % 10)
    rows = [(i, f"{name(i)} talks about weather") for i in range(100)] + [(200, f"{name(8)} talks about weather")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 10 == 8)) for i in range(100)], "doc_id long, toxic int")
    assert score_toxicity(docs, labels).filter("doc_id = 200").first().evidence[0] == 8
