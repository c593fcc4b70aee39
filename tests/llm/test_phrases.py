"""Mined phrases against a plain count of every run of words."""

import random
import re
from collections import Counter, defaultdict

import pytest

from dwell.llm.phrases import find_phrases

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute(rows, least, top):
    counts, total = defaultdict(Counter), Counter()
    for _, lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts[lang].update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = []
    for lang, count in counts.items():
        n, found = total[lang], []
        inside = defaultdict(int)
        for phrase, f in count.items():
            for k in range(2, len(phrase)):
                for i in range(len(phrase) - k + 1):
                    inside[phrase[i : i + k]] = max(inside[phrase[i : i + k]], f)
        for phrase, a in count.items():
            if len(phrase) > 1 and a >= least and inside[phrase] < a:
                cuts = [(1000 * a * n // (count[phrase[:k]] * count[phrase[k:]]), k) for k in range(1, len(phrase))]
                score, k = min(cuts)
                found.append((-score, -a, " ".join(phrase).encode(), count[phrase[:k]], count[phrase[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, n, -score))
    return sorted(out)


def found(spark, rows, **settings):
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    return sorted(tuple(r) for r in find_phrases(docs, **settings).collect())


@pytest.mark.parametrize("block_bytes", [2000, 8 << 20])
def test_phrases_match_plain_counts(spark, block_bytes):
    rng = random.Random(3)
    vocabulary = ["New", "york", "é", "ç", "to", "be", "or", "not", "the", "x\x01", "\x00y", "İ", "日本"] + [f"w{i}" for i in range(30)]
    fixed = ["to be or not to be", "the new  york\ttimes", "x\x01 \x00y İ 日本 é ç"]
    rows = [(None, None, None), (1, "en", ""), (2, "en", " .,\n"), (3, "xx", "solo"), (3, "xx", "solo"), (5, "", "to be " * 700)]
    for i in range(10, 160):
        words = [rng.choice(fixed) if rng.random() < 0.2 else rng.choice(vocabulary[: rng.randrange(5, 43)]) for _ in range(rng.randrange(60))]
        text = "".join(w + rng.choice([" ", " ", " ", "\t ", ", ", ".", "\n", "\r\n", "! "]) for w in words)
        rows.append((i, rng.choice(["en", "en", "en", "fr", None, "und"]), text))
    expected = brute(rows, 5, 40)
    assert len({r[0] for r in expected}) > 2 and max(r[1] for r in expected) == 40
    assert found(spark, rows, least=5, top=40, block_bytes=block_bytes) == expected


def test_only_the_longest_of_phrases_that_always_run_on_stays(spark):
    rows = [(i, "en", f"terms and conditions apply here x{i}") for i in range(6)]
    assert [r[2] for r in found(spark, rows, least=5)] == ["terms and conditions apply here"]


def test_counts_beyond_64_bits_stay_exact(spark):
    from pyspark.sql import functions as F
    a, n, l, r = 3 * 10**12 + 7, 9 * 10**12 + 1, 4 * 10**12 + 3, 5 * 10**12 + 9
    row = spark.range(1).select(*[F.lit(v).cast("long").alias(k) for k, v in {"n": a, "words": n, "l": l, "r": r}.items()])
    from dwell.llm.phrases import SCORE
    assert row.select(F.expr(SCORE)).first()[0] == 1000 * a * n // (l * r)


def test_no_rows_and_clashing_columns(spark):
    from pyspark.sql import functions as F
    docs = spark.createDataFrame([], "doc_id long, lang string, text string")
    assert find_phrases(docs).collect() == []
    docs = spark.createDataFrame([(i, "en", "so it goes") for i in range(4)], "doc_id long, lang string, text string")
    clash = docs.withColumn("n", F.lit("x")).withColumn("block", F.lit(-1)).withColumn("phrase", F.lit(None))
    assert [r.phrase for r in find_phrases(clash, least=4).collect()] == ["so it goes"]
