"""Targets against repeated resharing, and the promises of the mix."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from dwell.llm import source_mix
from dwell.llm.source_mix import BLOCK_WORDS, mix_texts, plan_mix, shard_counts, source_targets

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def reshared(sizes):
    """Share by weight, cap, and share the excess again until no target is above its cap."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    total, capped = sum(sizes.values()), set()
    while True:
        free = [s for s in names if s not in capped]
        left = total - sum(3 * sizes[s] for s in capped)
        target = {s: left * weight[s] / sum(weight[x] for x in free) for s in free} | {s: 3.0 * sizes[s] for s in capped}
        above = {s for s in free if target[s] > 3 * sizes[s]}
        if not above:
            return target
        capped |= above


@pytest.mark.parametrize("seed", range(3))
def test_targets(spark, seed):
    rng = random.Random(seed)
    sizes = {s: rng.choice([0, 1, 50, 1000, 30000]) for s in [None, "", "é", "B", "a", "zz", "\U0001F600", "b"]} | {"big": 5000}
    got = source_targets(spark.createDataFrame(list(sizes.items()), "source string, size long")).collect()
    assert {r.source: pytest.approx(r.target) for r in got} == reshared(sizes)


def documents(spark):
    rng = random.Random(1)
    rows = [(None, None, "a"), (1, "", None), (2, " \n", "a"), (3, "same row", "b"), (3, "same row", "b"), (4, "é " * 5000, "b")]
    rows += [(i, rng.choice([" ", "\n"]).join(f"w{k}" for k in range(rng.randrange(400))), rng.choice(["a", "a", "a", "b", "c", None])) for i in range(10, 600)]
    return rows, spark.createDataFrame(rows, "doc_id long, text string, source string")


def test_mix_meets_targets_and_reruns_agree(spark):
    rows, docs = documents(spark)
    plan = plan_mix(docs.withColumn("size", F.lit("clash"))).collect()
    assert sorted((r.doc_id, r["size"]) for r in plan if r.doc_id) == sorted((i, len(WORD.findall(t or ""))) for i, t, _ in rows if i)
    taken, target = defaultdict(int), {}
    for r in plan:
        assert 0 <= r.taken <= 3 * r["size"]
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= 2 * BLOCK_WORDS for s in target)
    again = plan_mix(docs.repartition(7)).collect()
    assert sorted(map(repr, plan)) == sorted(map(repr, again))
    slots = shard_counts(docs).groupBy("source").agg(F.sum("slots").alias("n")).collect()
    assert all(abs(r.n * BLOCK_WORDS - target[r.source]) <= BLOCK_WORDS for r in slots)


def test_mixed_texts_hold_the_words_taken(spark):
    rows, docs = documents(spark)
    docs = docs.filter("doc_id <> 3").withColumn("n_chars", F.length("text").cast("long"))
    plan = {r.doc_id: r.taken for r in plan_mix(docs).collect() if r.taken}
    mixed, texts = defaultdict(int), {i: t for i, t, _ in rows}
    for r in mix_texts(docs).collect():
        mixed[r.doc_id] += len(WORD.findall(r.text))
        assert r.n_chars == len(r.text) and set(WORD.findall(r.text)) <= set(WORD.findall(texts[r.doc_id]))
    assert mixed == plan


def test_shards_are_counted_from_the_plan(spark):
    _, docs = documents(spark)
    slots = {(p.shard, p.slot, r.source) for r in plan_mix(docs).collect() for p in r.pieces or []}
    assert len({slot for _, slot, _ in slots}) == len(slots)
    assert Counter((shard, source) for shard, _, source in slots) == {(r.shard, r.source): r.slots for r in shard_counts(docs).collect()}


def test_slots_spread_over_shards(spark, monkeypatch):
    monkeypatch.setattr(source_mix, "SHARD_SLOTS", 100)
    _, docs = documents(spark)
    counts = shard_counts(docs).groupBy("shard").agg(F.sum("slots").alias("n")).collect()
    assert len(counts) > 5 and all(50 < r.n < 150 for r in counts)


def test_pieces_are_runs_of_the_text_in_order_of_the_mix(spark):
    rows, docs = documents(spark)
    texts, mixed = {i: t for i, t, _ in rows}, mix_texts(docs).collect()
    assert all(r.text in texts[r.doc_id] for r in mixed)
    places = [(r.shard, r.slot, r.place) for r in mixed]
    assert places == sorted(set(places))
    words = defaultdict(int)
    for r in mixed:
        assert words[r.slot] == r.place
        words[r.slot] += len(WORD.findall(r.text))
    assert max(words.values()) == BLOCK_WORDS
    assert sum(words.values()) == sum(r.taken for r in plan_mix(docs).collect())


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string, source string")
    assert plan_mix(none).collect() == [] and mix_texts(none).collect() == []
