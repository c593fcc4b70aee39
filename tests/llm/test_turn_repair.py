"""Conversation repair against a search through all edits. All turns here are made up for the tests."""

import hashlib
import itertools
import random
import re
from collections import defaultdict
from functools import lru_cache

from pyspark.sql import functions as F

from dwell.llm.turn_repair import cheapest_edits, repair_conversations, repair_report

NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}


def search(turns):
    """Least cost and edits by trying every edit at every turn; ``turns`` has (role initial, fault)."""
    @lru_cache(None)
    def best(i, state, inserts):
        options = []
        if i == len(turns) and state in ("", "a"):
            options.append((0, ""))
        if inserts < 3:
            options.append(("I", 2, best(i, NEXT[state], inserts + 1)))
        if i < len(turns):
            role, fault = turns[i]
            options.append(("D", 3, best(i + 1, state, 0)))
            if fault not in ("blank", "duplicate"):
                extra = fault == "truncated"
                options.append(("R", 2 + extra, best(i + 1, NEXT[state], 0)))
                if role == NEXT[state] or (role == "s" and state == ""):
                    options.append(("K", extra, best(i + 1, role, 0)))
        return min((o if len(o) == 2 else (o[1] + o[2][0], o[0] + o[2][1]) for o in options), default=(10**9, ""))

    return best(0, "", 0)


def test_edits_equal_a_full_search():
    kind = {(role, fault): 3 * r + f for r, role in enumerate(["x", "s", "u", "a"]) for f, fault in enumerate([None, "truncated", "blank"])}
    for n in range(4):
        for turns in itertools.product(kind, repeat=n):
            assert cheapest_edits(bytes(kind[t] for t in turns)) == search(turns), turns
    rng = random.Random(1)
    for _ in range(300):
        turns = tuple(rng.choice(list(kind)) for _ in range(rng.randrange(4, 40)))
        assert cheapest_edits(bytes(kind[t] for t in turns)) == search(turns), turns


def expected(turns):
    """``turns`` of one conversation in order, as (turn, role, text)."""
    faults, seen, count = [], set(), defaultdict(int)
    for _, role, text in turns:
        last = re.findall(r"[^\x20\x09-\x0D]", text)
        fault = "blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last[-1] not in ".!?" else None
        seen.add((role, text))
        faults.append(fault)
        count[fault] += 1
    numbers = [t for t, _, _ in turns if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    initials = [role[:1] for _, role, _ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    cost, audit = search(tuple(zip(initials, faults)))
    lines, state, rows = [], "", iter(turns)
    for edit in audit:
        _, role, text = (None, "", "") if edit == "I" else next(rows)
        if edit != "D":
            state = role[:1] if edit == "K" else NEXT[state]
            lines.append(f"{role if edit == 'K' else {'u': 'user', 'a': 'assistant'}[state]}:{text}")
    return gaps, count["blank"], count["duplicate"], count["truncated"], illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_reports_match_plain_python(spark):
    rng = random.Random(2)
    rows, want = [], {}
    texts = ["Hello.", "Yes!", "No", "  \n", "", "Why? ", "Ünï…", "a.b", "Long. " * 2000]
    for conv in range(60):
        turns = []
        for turn in sorted(rng.sample(range(12), rng.randrange(9))):
            turn = (turn, rng.choice(["system", "user", "user", "assistant", "assistant", "tool", " "]), rng.choice(texts))
            turns += [turn] * rng.choice([1, 1, 1, 2])
        if conv % 7 == 0:
            turns.insert(0, (None, "user", "First?"))
        want[conv] = expected(turns)
        rows += [(conv, t, None if role == " " else role, text) for t, role, text in turns]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("audit", F.lit(1)).withColumn("key", F.lit("clash"))
    got = {r[0]: tuple(r)[1:] for r in repair_report(turns, spark.range(60).withColumnRenamed("id", "conv_id")).collect()}
    assert got == want


def test_repaired_turns_alternate_and_keep_sound_ones(spark):
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hi."), (1, 2, "user", "Hello."), (1, 3, "assistant", None), (2, 5, "assistant", "Well.")]
    turns = repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert sorted(map(tuple, turns.collect())) == [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello."), (2, 0, "user", ""), (2, 1, "assistant", "Well.")]


def test_a_very_long_conversation_and_an_empty_table(spark):
    turns = spark.range(30001).select(F.lit(1).cast("long").alias("conv_id"), F.col("id").alias("turn"),
                                      F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"), F.concat("id", F.lit(".")).alias("text"))
    row = repair_report(turns).first()
    assert (row.cost, row.audit) == (2, "K" * 30001 + "I")
    assert repair_report(turns.limit(0)).collect() == []
