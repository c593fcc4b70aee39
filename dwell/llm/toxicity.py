"""Toxicity scores from the nearest labelled examples.

Examples and texts are TF-IDF vectors over all words and word beginnings of the
examples. Terms whose use differs between the labels weigh more, so that one
insult counts for more than a common topic. The examples with the highest cosine
are found exactly by a block-max inverted index: similar examples share a block,
every term knows its largest weight in each block, and a block is read only if
these maxima allow a cosine among the best. Neighbours vote with their cosine as
weight, and a curve fitted to the examples turns votes into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwell.llm.text import RangeHashes, chunks, find_words, mix, utf8
from dwell.session import ensure_checkpoint_dir

STEM_BYTES = 5
#: Examples in a block of the index, and the part of all blocks that is read before any is ruled out.
BLOCK, FIRST = 64, 1 / 4
#: Cosines closer than this are ties.
TIE = 1e-6
#: Longer texts, in bytes, are scored but never serve as examples.
LONGEST_EXAMPLE = 1 << 20
#: Weight of a term that both labels use alike, and the standard errors by which use must differ to weigh more.
EVEN, ERRORS = 0.03, 3.0
_BETWEEN_LETTERS = np.ones(256, dtype=bool)
_BETWEEN_LETTERS[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False


def terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every word of letters and of the beginning of every longer one, with the text each is in."""
    words = find_words(data, offsets, _BETWEEN_LETTERS)
    hashed = RangeHashes(data, lower=True)
    long = words.ends - words.starts > STEM_BYTES
    stems = mix(hashed.of(words.starts[long], words.starts[long] + STEM_BYTES))
    return np.concatenate([hashed.of(words.starts, words.ends), stems]), np.concatenate([words.owner, words.owner[long]])


def vectors(data: np.ndarray, offsets: np.ndarray, vocabulary: np.ndarray, idf: np.ndarray):
    """Unit TF-IDF vectors as parallel arrays: text, term number, weight."""
    found, owner = terms(data, offsets)
    if not len(vocabulary) or not len(found):
        none = np.zeros(0, dtype=np.int64)
        return none, none, none.astype(float)
    at = np.minimum(np.searchsorted(vocabulary, found), len(vocabulary) - 1)
    known = vocabulary[at] == found
    pairs, counts = np.unique(owner[known] * len(vocabulary) + at[known], return_counts=True)
    text, term = np.divmod(pairs, len(vocabulary))
    weight = (1 + np.log(counts)) * idf[term]
    norms = np.sqrt(np.bincount(text, weights=weight**2, minlength=len(offsets) - 1))
    return text, term, weight / norms[text]


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of many ranges in a row."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())


def _by_likeness(n: int, example: np.ndarray, term: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """An order of the examples by their heaviest term among those that could fill a block."""
    shared = np.flatnonzero(np.bincount(term)[term] >= BLOCK) if len(term) else term
    shared = shared[np.lexsort((term[shared], -weight[shared], example[shared]))]
    known, first = np.unique(example[shared], return_index=True)
    heaviest, most = np.full(n, -1), np.zeros(n)
    heaviest[known], most[known] = term[shared][first], weight[shared][first]
    return np.lexsort((most, heaviest))


@dataclass
class Index:
    """Labelled examples by term and block.

    Term ``t`` has the entries ``entry_starts[t]`` to ``entry_starts[t + 1]``, one
    for each block that holds it, with its largest weight there; entry ``e`` has
    the postings ``posting_starts[e]`` to ``posting_starts[e + 1]``. ``empty`` is
    the score of a text without known terms.
    """

    vocabulary: np.ndarray
    idf: np.ndarray
    ids: np.ndarray
    toxic: np.ndarray
    entry_starts: np.ndarray
    entry_blocks: np.ndarray
    entry_most: np.ndarray
    posting_starts: np.ndarray
    posting_examples: np.ndarray
    posting_weights: np.ndarray
    empty: float
    prior: float

    @classmethod
    def build(cls, vocabulary, idf, ids, toxic, example, term, weight) -> Index:
        known = np.zeros(len(ids), dtype=bool)
        known[example] = True
        prior = (toxic.sum() + 1) / (len(toxic) + 2)
        empty = (toxic[~known].sum() + prior) / ((~known).sum() + 1)
        order = _by_likeness(len(ids), example, term, weight)
        place = np.empty(len(ids), dtype=np.int64)
        place[order] = np.arange(len(ids))
        example = place[example]
        by_term = np.lexsort((example, term))
        example, term, weight = example[by_term], term[by_term], weight[by_term].astype(np.float32)
        block = example // BLOCK
        new = np.ones(len(term), dtype=bool)
        new[1:] = (term[1:] != term[:-1]) | (block[1:] != block[:-1])
        entries = np.flatnonzero(new)
        most = np.maximum.reduceat(weight, entries) if len(entries) else weight
        return cls(vocabulary, idf, ids[order], toxic[order],
                   np.searchsorted(term[entries], np.arange(len(vocabulary) + 1)).astype(np.int32),
                   block[entries].astype(np.min_scalar_type(len(ids))), most, np.append(entries, len(term)).astype(np.int32),
                   example.astype(np.min_scalar_type(len(ids))), weight, float(empty), float(prior))

    def nearest(self, term: np.ndarray, weight: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` examples with the largest positive cosine, and the cosines; ties go to smaller ids."""
        sizes = self.entry_starts[term + 1] - self.entry_starts[term]
        entries, weight = _spread(self.entry_starts[term], sizes), np.repeat(weight.astype(np.float32), sizes)
        block, k = self.entry_blocks[entries], min(k, len(self.ids))
        bounds = np.bincount(block, weights=self.entry_most[entries] * weight, minlength=-(-len(self.ids) // BLOCK))
        cosines, unread = np.zeros(len(self.ids)), bounds > 0
        wanted = unread & (bounds >= np.sort(bounds)[-max(1, int(len(bounds) * FIRST))])
        while wanted.any():
            here = wanted[block]
            starts = self.posting_starts[entries[here]]
            sizes = self.posting_starts[entries[here] + 1] - starts
            postings = _spread(starts, sizes)
            products = self.posting_weights[postings] * np.repeat(weight[here], sizes)
            cosines += np.bincount(self.posting_examples[postings], weights=products, minlength=len(cosines))
            unread &= ~wanted
            least = np.partition(cosines, -k)[-k] - TIE
            wanted = unread & (bounds >= least)
        best = np.flatnonzero((cosines >= least) & (cosines > 0))
        # Rounded, equal examples tie whatever order their products were added in.
        best = best[np.lexsort((self.ids[best], -np.round(cosines[best], 6)))[:k]]
        return best, cosines[best]

    def vote(self, term: np.ndarray, weight: np.ndarray, k: int, without: int | None = None) -> tuple[float, np.ndarray]:
        """The toxic share of the nearest examples by cosine, and their ids; the example ``without`` has no vote."""
        best, cosines = self.nearest(term, weight, k + (without is not None))
        others = self.ids[best] != without if without is not None else np.ones(len(best), dtype=bool)
        best, cosines = best[others][:k], cosines[others][:k]
        return float((cosines @ self.toxic[best] + 0.5 * self.prior) / (cosines.sum() + 0.5)), self.ids[best]


def _log_odds(share: np.ndarray) -> np.ndarray:
    return np.log(share) - np.log1p(-share)


@dataclass
class Curve:
    """Turns votes into probabilities: a logistic curve over the log odds of a vote."""

    slope: float = 1.0
    shift: float = 0.0

    def __call__(self, votes: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * _log_odds(votes) + self.shift, -30, 30)))

    @classmethod
    def fit(cls, votes: np.ndarray, toxic: np.ndarray, steps: int = 50) -> Curve:
        """The likeliest curve, held near the unchanged vote by a normal prior, which decides where labels are few."""
        x = np.stack([_log_odds(votes), np.ones(len(votes))], axis=1)
        unchanged = np.array([1.0, 0.0])

        def loss(at: np.ndarray) -> float:
            return np.logaddexp(0, x @ at).sum() - toxic @ (x @ at) + ((at - unchanged) ** 2).sum() / 2

        found = unchanged
        for _ in range(steps):
            p = 1 / (1 + np.exp(-np.clip(x @ found, -30, 30)))
            step = np.linalg.solve((x.T * (p * (1 - p))) @ x + np.eye(2), x.T @ (p - toxic) + found - unchanged)
            while loss(found - step) > loss(found) and np.abs(step).max() > 1e-9:
                step = step / 2
            found = found - step
            if np.abs(step).max() < 1e-9:
                break
        return cls(*found.tolist())


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = utf8(batch.column("text"))
        toxic = batch.column("toxic").to_numpy()
        for low, high in chunks(offsets):
            found, owner = terms(data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low])
            order = np.lexsort((owner, found))
            found, owner = found[order], owner[order]
            new = np.ones(len(found), dtype=bool)
            new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
            distinct, which, counts = np.unique(found[new], return_inverse=True, return_counts=True)
            positive = np.bincount(which, weights=toxic[low:high][owner[new]], minlength=len(distinct))
            yield pa.RecordBatch.from_arrays([pa.array(distinct.view(np.int64)), pa.array(counts, pa.int64()), pa.array(positive.astype(np.int64))], ["term", "n", "n_toxic"])


def _count_known(shared: Broadcast):
    """How many texts hold each term of the vocabulary, summed over a task; number -1 counts all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value
        total, n = np.zeros(len(vocabulary), dtype=np.int64), 0
        for batch in batches:
            data, offsets = utf8(batch.column("text"))
            n += batch.num_rows
            for low, high in chunks(offsets):
                _, term, _ = vectors(data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low], vocabulary, np.ones(len(vocabulary)))
                total += np.bincount(term, minlength=len(total))
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(held, -1)), pa.array(np.append(total[held], n))], ["number", "n"])

    return count


def label_weights(n: np.ndarray, n_toxic: np.ndarray, examples: int, toxic: int) -> np.ndarray:
    """A weight for every term: ``EVEN`` and the part of its log ratio between the labels that chance does not explain."""
    a, b = n_toxic + 0.5, n - n_toxic + 0.5
    ratio = np.log(a / (toxic + 1.0)) - np.log(b / (examples - toxic + 1.0))
    return EVEN + np.maximum(0.0, np.abs(ratio) - ERRORS * np.sqrt(1 / a + 1 / b))


def choose_examples(docs: DataFrame, labels: DataFrame, max_examples: int, max_bytes: int) -> DataFrame:
    """A sample of labelled texts by a hash of their id, with at most about ``max_examples`` rows and ``max_bytes`` of text.

    Repeated labels of an id count once, as toxic if any is; of several texts
    with one id the least is taken. So the sample stays small whatever repeats.
    """
    labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, max_examples / max(labels.count(), 1))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40))
    few = labels.withColumn("place", place).filter(F.col("place") < int(share * (1 << 40)))
    texts = docs.filter(F.coalesce(F.octet_length("text"), F.lit(0)) <= LONGEST_EXAMPLE)
    ensure_checkpoint_dir(docs.sparkSession)
    chosen = texts.join(F.broadcast(few), "doc_id").groupBy("doc_id", "toxic", "place").agg(F.min("text").alias("text")).checkpoint()
    sizes = chosen.select("place", F.coalesce(F.octet_length("text"), F.lit(0)).alias("size")).toArrow().sort_by("place")
    over = np.flatnonzero(np.cumsum(sizes["size"].to_numpy().astype(np.int64)) > max_bytes)
    return chosen.filter(F.col("place") < sizes["place"][int(over[0])].as_py()) if len(over) else chosen


def fit(docs: DataFrame, labels: DataFrame, k: int, max_examples: int = 2_000, max_bytes: int = 8 << 20) -> tuple[Broadcast, Curve]:
    """The index of a bounded sample of labelled texts, and the curve that calibrates its votes.

    The examples come from :func:`choose_examples`; being so few, they are
    broadcast. All their terms are kept; how rare a term is counts over all of
    ``docs``. For the curve, every example is scored by the others.
    """
    context = docs.sparkSession.sparkContext
    chosen = choose_examples(docs, labels, max_examples, max_bytes)
    n, n_toxic = chosen.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    counted = chosen.select("text", "toxic").mapInArrow(_count_terms, "term long, n long, n_toxic long")
    counted = counted.groupBy("term").agg(F.sum("n").alias("n"), F.sum("n_toxic").alias("a")).toArrow()
    vocabulary = counted["term"].to_numpy().view(np.uint64)
    order = np.argsort(vocabulary)
    vocabulary = vocabulary[order]
    weights = label_weights(counted["n"].to_numpy()[order], counted["a"].to_numpy()[order], n, n_toxic)
    if len(vocabulary):
        known = docs.select("text").mapInArrow(_count_known(context.broadcast(vocabulary)), "number long, n long")
        known = known.groupBy("number").agg(F.sum("n").alias("n")).toArrow()
        held = np.ones(len(vocabulary) + 1)
        held[known["number"].to_numpy()] = known["n"].to_numpy()
        weights *= np.log((held[-1] + 1) / held[:-1])
    shared = context.broadcast((vocabulary, weights))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column("text"))
            for low, high in chunks(offsets):
                text, term, weight = vectors(data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low], *shared.value)
                at = np.searchsorted(text, np.arange(high - low + 1)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(at, pa.array(x)) for x in (term.astype(np.int32), weight.astype(np.float32))]
                yield pa.RecordBatch.from_arrays([*(batch.column(c)[low:high] for c in ("doc_id", "toxic")), *lists], ["doc_id", "toxic", "term", "weight"])

    rows = chosen.select("doc_id", "text", "toxic").mapInArrow(encode, "doc_id long, toxic double, term array<int>, weight array<float>").toArrow()
    sizes = pc.list_value_length(rows["term"]).to_numpy()
    term, weight = (pc.list_flatten(rows[c]).to_numpy() for c in ("term", "weight"))
    example = np.repeat(np.arange(len(sizes)), sizes)
    index = context.broadcast(Index.build(vocabulary, weights, rows["doc_id"].to_numpy(), rows["toxic"].to_numpy(), example, term, weight))
    votes = chosen.select("doc_id", "text").mapInArrow(_score_batches(index, k), SCORED)
    votes = votes.filter(F.size("evidence") > 0).join(chosen.select("doc_id", "toxic"), "doc_id").select("score", "toxic").toArrow()
    return index, Curve.fit(votes["score"].to_numpy(), votes["toxic"].to_numpy())


SCORED = "doc_id long, score double, evidence array<long>"


def _score_batches(shared: Broadcast, k: int, curve: Curve | None = None):
    """Scores by ``curve``; without one, the votes of all examples but the text's own."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in batches:
            data, offsets = utf8(batch.column("text"))
            for low, high in chunks(offsets):
                text, term, weight = vectors(data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low], index.vocabulary, index.idf)
                ids, at = batch.column("doc_id")[low:high], np.searchsorted(text, np.arange(high - low + 1))
                own = [None] * len(ids) if curve else ids.to_pylist()
                known = at[1:] > at[:-1]
                voted = [index.vote(term[a:b], weight[a:b], k, i) if b > a else (index.empty, []) for a, b, i in zip(at, at[1:], own)]
                scores = np.array([vote for vote, _ in voted])
                if curve:
                    scores[known] = curve(scores[known])
                yield pa.RecordBatch.from_arrays([ids, pa.array(scores), pa.array([e for _, e in voted], pa.list_(pa.int64()))], ["doc_id", "score", "evidence"])

    return score


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", k: int = 15, **limits: int) -> DataFrame:
    """One row per document: ``score``, the probability of being toxic, and ``evidence``, the ids of its nearest labelled examples.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1) for some of the documents;
    rows without a label are left out, and ``limits`` go to :func:`fit`. A text
    that is null, empty or without a word of any example has no neighbours and gets the toxic share of the
    examples without known terms. Without examples every score is 0.5. Texts of
    any length are scored whole; equal texts get equal scores.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    labels = labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("double")).filter("toxic is not null and doc_id is not null")
    index, curve = fit(docs, labels, k, **limits)
    return docs.mapInArrow(_score_batches(index, k, curve), SCORED)
