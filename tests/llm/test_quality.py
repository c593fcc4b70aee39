"""Quality measures against plain Python, and the fitted verdicts."""

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from dwell.llm.quality import RULES, posteriors, score_quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute(text):
    words = WORD.findall(text or "")
    lines, seen, dup = (text or "").split("\n"), set(), 0
    for line in lines:
        if WORD.search(line):
            dup += line in seen
            seen.add(line)
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    repeated = {k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(i, i + 3)}
    n = len(words)
    return n, sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), dup, len(repeated), n < 50 or 100 * len(repeated) > 50 * n


def test_measures_match_plain_python(spark):
    rng = random.Random(5)
    rows = [(None, None), (1, ""), (2, " \n\t"), (3, "a"), (4, "é ñ\nü\n\né ñ\n"), (5, "x y z " * 40), (5, "x y z " * 40)]
    for i in range(10, 120):
        pieces = [rng.choice(["uno", "dos", "trés", "#", "|a|", " ", "<b>", "w%d" % rng.randrange(200)]) for _ in range(rng.randrange(120))]
        rows.append((i, "".join(p + rng.choice([" ", " ", "\n", "\r\n", "\x0b"]) for p in pieces) + "\nuno dos\nuno dos\n\nuno dos"[: rng.randrange(30)]))
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_words", F.lit("clash"))
    got = [(r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in score_quality(docs).collect()]
    assert sorted(got, key=repr) == sorted(((i, *brute(t)) for i, t in rows), key=repr)


def test_defective_texts_go_and_clean_ones_stay(spark):
    rng = random.Random(6)
    sentence = lambda: " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(80))
    rows = [(i, sentence() if i % 10 else sentence().replace(" ", "%%% ")) for i in range(300)]
    kept = {r.doc_id: r.kept for r in score_quality(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(kept[i] == bool(i % 10) for i in kept)


def test_rules_that_abstain_leave_the_prior():
    patterns = np.array([0, 2 * 3 ** len(RULES)])
    good = posteriors(patterns, np.array([1000.0, 50.0]))
    assert np.isclose(good[0], 0.8) and good[1] < 0.1


def test_empty_table(spark):
    assert score_quality(spark.createDataFrame([], "doc_id long, text string")).collect() == []
