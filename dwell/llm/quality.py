"""Quality filtering by weak supervision.

Each rule looks at one property of a text and votes good, bad or abstains. No
rule decides alone: expectation-maximisation over the vote patterns of the
whole corpus estimates how often each rule votes how on good and on bad texts,
and a text stays when its posterior probability of being good is high enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwell.llm.text import RangeHashes, chunks, covered, find_words, hash_windows, hash_words, mix, per_text, utf8
from dwell.session import ensure_checkpoint_dir

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_capitals", "n_letters", "n_shouts")

# One rule per line: name, the measured ratio, and from where on it speaks for a good or a bad text.
RULES = (
    ("symbols", ("n_symbols", "n_words"), 0.01, 0.10),
    ("repeated_lines", ("n_dup_lines", "n_lines"), 0.05, 0.30),
    ("repeated_words", ("n_repeat_words", "n_words"), 0.10, 0.30),
    ("capitals", ("n_capitals", "n_letters"), 0.15, 0.50),
    ("exclamations", ("n_shouts", "n_words"), 0.02, 0.10),
)
#: The most often that a rule may call a good text bad. Without it, a frequent defect would pass as a trait of good texts.
MAX_FALSE_ALARMS = 0.005
#: Share of good texts expected before any vote; a text on which no rule votes keeps it.
SHARE_GOOD = 0.8
LONG_WORDS, SHORT_WORDS, USUAL_WORDS = 14.0, 2.5, (3.5, 10.0)


def _table(characters: str) -> np.ndarray:
    marked = np.zeros(256, dtype=bool)
    marked[[ord(c) for c in characters]] = True
    return marked


_SYMBOL, _SHOUT, _BREAK = _table(SYMBOLS), _table("!"), _table("\n")
_CAPITAL = _table("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_LETTER = _CAPITAL | _table("abcdefghijklmnopqrstuvwxyz")


def _again(keys: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur earlier in their text, and which occur twice or more there."""
    keys = mix(keys ^ mix(owner.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(keys, kind="stable")
    equal = np.zeros(len(keys) + 1, dtype=bool)
    equal[1:-1] = keys[order[1:]] == keys[order[:-1]]
    earlier, often = np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
    earlier[order], often[order] = equal[:-1], equal[1:] | equal[:-1]
    return earlier, often


def measure(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """The measures of each text."""
    words = find_words(data, offsets)
    if not len(words.starts):
        return {name: np.zeros(len(offsets) - 1, dtype=np.int64) for name in MEASURES}
    inside = covered(words.starts, words.ends - words.starts, len(data))
    breaks = np.flatnonzero(_BREAK[data])
    line = np.searchsorted(breaks, words.starts)
    new = np.ones(len(line), dtype=bool)
    new[1:] = (line[1:] != line[:-1]) | (words.owner[1:] != words.owner[:-1])
    line, owner = line[new], words.owner[new]
    bounds = np.concatenate([[-1], breaks, [len(data)]])
    starts, ends = np.maximum(bounds[line] + 1, offsets[owner]), np.minimum(bounds[line + 1], offsets[owner + 1])
    dup_lines, _ = _again(RangeHashes(data).of(starts, ends), owner)
    windows, at = hash_windows(hash_words(data, words), words.owner, 3)
    _, often = _again(windows, words.owner[at])
    n = len(offsets) - 1
    return {
        "n_words": np.diff(words.first),
        "word_chars": per_text(inside & ((data & 0xC0) != 0x80), offsets),
        "n_symbols": per_text(_SYMBOL[data], offsets),
        "n_lines": np.bincount(owner, minlength=n),
        "n_dup_lines": np.bincount(owner[dup_lines], minlength=n),
        "n_repeat_words": per_text(covered(at[often], 3, len(words.starts)), words.first),
        "n_capitals": per_text(_CAPITAL[data], offsets),
        "n_letters": per_text(_LETTER[data], offsets),
        "n_shouts": per_text(_SHOUT[data], offsets),
    }


def votes(found: dict[str, np.ndarray]) -> np.ndarray:
    """One column per rule: 1 for good, 2 for bad, 0 for no opinion."""
    columns = []
    for _, (part, whole), good, bad in RULES:
        ratio = found[part] / np.maximum(found[whole], 1)
        columns.append(np.where(ratio >= bad, 2, np.where(ratio <= good, 1, 0)))
    length = found["word_chars"] / np.maximum(found["n_words"], 1)
    usual = (length >= USUAL_WORDS[0]) & (length <= USUAL_WORDS[1])
    columns.append(np.where((length < SHORT_WORDS) | (length > LONG_WORDS), 2, np.where(usual, 1, 0)))
    return np.stack(columns, axis=1)


def _measure_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = utf8(batch.column("text"))
        for low, high in chunks(offsets):
            found = measure(data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low])
            pattern = votes(found) @ (3 ** np.arange(len(RULES) + 1))
            columns = [pa.array(found[name], pa.int64()) for name in MEASURES]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id")[low:high], *columns, pa.array(pattern, pa.int32())],
                                             ["doc_id", *MEASURES, "pattern"])


def posteriors(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability of being good for each vote pattern, by expectation-maximisation.

    Good and bad texts each have their own chance of a bad vote per rule. The
    start takes texts without a bad vote as probably good.
    """
    ballots = np.stack([patterns // 3**i % 3 for i in range(len(RULES) + 1)], axis=1)
    cast = np.eye(3)[ballots][:, :, 1:]  # an abstention says nothing about the text
    good = np.where((ballots == 2).any(axis=1), 0.1, 0.9)
    for _ in range(rounds):
        logs = []
        for share, prior, most_bad in ((good, SHARE_GOOD, MAX_FALSE_ALARMS), (1 - good, 1 - SHARE_GOOD, 1.0)):
            weight = share * counts
            chance = np.einsum("p,prv->rv", weight, cast) + 0.5
            chance /= chance.sum(axis=1, keepdims=True)
            chance[:, 1] = np.minimum(chance[:, 1], most_bad)
            logs.append(np.log(prior) + np.einsum("prv,rv->p", cast, np.log(chance)))
        good = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -500, 500)))
    return good


def score_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep_from: float = 0.5) -> DataFrame:
    """One row per input row: its measures, ``base_failed``, ``p_good`` and ``kept``.

    ``base_failed`` marks texts under 50 words or with over half of their words
    in repeated three-word windows; they are never kept, and the model is
    fitted to the others. Null and empty texts have no words and so fail.
    Repeated rows are judged alike. Other columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    schema = "doc_id long, " + ", ".join(f"{name} long" for name in MEASURES) + ", pattern int"
    measured = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(_measure_batches, schema)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    measured = measured.withColumn("base_failed", failed).checkpoint()
    # At most 3 ** (number of rules) rows, however large the corpus is.
    seen = measured.filter(~F.col("base_failed")).groupBy("pattern").count().orderBy("pattern").collect()
    patterns, counts = np.array([r["pattern"] for r in seen], dtype=np.int64), np.array([r["count"] for r in seen], dtype=float)
    fitted = [(int(p), float(g)) for p, g in zip(patterns, posteriors(patterns, counts))] if seen else []
    fitted = F.broadcast(spark.createDataFrame(fitted, "pattern int, p_good double"))
    judged = measured.join(fitted, "pattern", "left").withColumn("p_good", F.when(F.col("base_failed"), 0.0).otherwise(F.col("p_good")))
    return judged.withColumn("kept", F.col("p_good") >= keep_from).drop("pattern")
