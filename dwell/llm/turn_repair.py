"""Repair of conversations that lost, repeated or mislabelled turns, by their cheapest edits.

A sound conversation is empty, or an optional system turn and then user and
assistant turns in alternation that end with the assistant. Every turn is kept
(``K``), given the role that fits (``R``) or deleted (``D``); empty turns may be
inserted anywhere (``I``). Four states tell which role may come next: none yet,
after system, after user, after assistant.

The cheapest edits are found by divide and conquer: four costs of reaching the
middle from the front and four of going on from there to the end show through
which state the best repair passes, and each half is solved the same way. Only
vectors of four costs are kept, so memory grows with one byte for each turn.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwell.llm.conversations import each_conversation, in_batches, in_order

RELABEL, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1

START, SYSTEM, USER, ASSISTANT = range(4)
_AFTER = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
# The only user or assistant turn that may follow each state, and the edits that end a conversation there.
_NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
_TAIL = {START: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}
_ROLE = {USER: "user", ASSISTANT: "assistant"}

SOUND, CUT, BAD = range(3)


def _moves(kind: int) -> list[list[tuple[str, int, int]]]:
    """For each state: the edits up to and including one turn, the state after it, and their cost."""
    role, fault = divmod(kind, 3)
    moves = []
    for state in range(4):
        found = []
        for inserts in range(3):
            cost, edits = INSERT * inserts, "I" * inserts
            found.append((edits + "D", state, cost + DELETE))
            if fault != BAD:
                cost += CUT_OFF * (fault == CUT)
                found.append((edits + "R", _NEXT[state], cost + RELABEL))
                if role == _NEXT[state] or (role == SYSTEM and state == START):
                    found.append((edits + "K", role, cost))
            state = _NEXT[state]
        moves.append(found)
    return moves


MOVES = [_moves(kind) for kind in range(12)]


def _reach(kinds: bytes, low: int, high: int, state: int) -> list[tuple[float, int]]:
    """For each state after turn ``high``: the least cost of getting there, and how the edits rank among the four.

    Edits that end with the same turn are never the beginning of one another,
    so their order is settled whatever follows.
    """
    front = [(0 if s == state else math.inf, 0) for s in range(4)]
    for at in range(low, high):
        best = [(math.inf, 0, "")] * 4
        for s, (cost, rank) in enumerate(front):
            if cost < math.inf:
                for edits, after, price in MOVES[kinds[at]][s]:
                    best[after] = min(best[after], (cost + price, rank, edits))
        order = sorted(range(4), key=lambda s: best[s][1:])
        front = [(best[s][0], order.index(s)) for s in range(4)]
    return front


def _remain(kinds: bytes, low: int, high: int, state: int) -> list[float]:
    """For each state before turn ``low``: the least cost of being in ``state`` after turn ``high``."""
    back = [0 if s == state else math.inf for s in range(4)]
    for at in range(high - 1, low - 1, -1):
        back = [min(price + back[after] for _, after, price in moves) for moves in MOVES[kinds[at]]]
    return back


def _between(kinds: bytes, low: int, high: int, state: int, end: int) -> Iterator[str]:
    """The cheapest edits of turns ``low`` to ``high`` from one state to another; of several, the first in ASCII order."""
    if high - low == 1:
        yield min((price, edits) for edits, after, price in MOVES[kinds[low]][state] if after == end)[1]
    elif high > low:
        middle = (low + high) // 2
        front, back = _reach(kinds, low, middle, state), _remain(kinds, middle, high, end)
        cross = min(range(4), key=lambda s: (front[s][0] + back[s], front[s][1]))
        yield from _between(kinds, low, middle, state, cross)
        yield from _between(kinds, middle, high, cross, end)


def cheapest_edits(kinds: bytes) -> tuple[int, str]:
    """Cost and edits that repair turns of the given kinds (three times the role's state plus the fault)."""
    front = _reach(kinds, 0, len(kinds), START)
    end = min(range(4), key=lambda s: (front[s][0] + INSERT * len(_TAIL[s]), front[s][1]))
    return front[end][0] + INSERT * len(_TAIL[end]), "".join(_between(kinds, 0, len(kinds), START, end)) + _TAIL[end]


_short = lru_cache(1 << 14)(cheapest_edits)

AUDIT = pa.schema({"conv_id": pa.int64(), **{name: pa.int64() for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")}, "audit": pa.string()})


def _audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def audits() -> Iterator[tuple]:
        for conv_id, turns in each_conversation(batches):
            kinds, seen, count = bytearray(), set(), {"blank": 0, "duplicate": 0, "truncated": 0}
            illegal, before, first, last, distinct = 0, "", None, None, 0
            for turn in turns:
                if turn["marker"]:
                    continue
                fault = "blank" if turn["blank"] else "duplicate" if turn["key"] in seen else "truncated" if turn["cut"] else None
                seen.add(turn["key"])
                if fault:
                    count[fault] += 1
                role = turn["initial"]
                kinds.append(3 * _AFTER.get(role, START) + (SOUND if not fault else CUT if fault == "truncated" else BAD))
                illegal += len(kinds) > 1 and before + role not in ("su", "ua", "au")
                before = role
                if turn["turn"] is not None and turn["turn"] != last:
                    first, last, distinct = turn["turn"] if first is None else first, turn["turn"], distinct + 1
            cost, edits = (_short if len(kinds) <= 32 else cheapest_edits)(bytes(kinds))
            yield (conv_id, last - first + 1 - distinct if distinct else 0, *count.values(), illegal, cost, edits)

    return in_batches(audits(), AUDIT)


def _keyed(turns: DataFrame) -> DataFrame:
    """Turns with a key that tells apart role and text, which also orders turns of one number."""
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    key = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    return turns.select("conv_id", "turn", role.alias("role"), text.alias("text"), key.alias("key"))


def audit_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """What is wrong with each conversation and the cheapest edits that mend it, one row for each ``conv_id``.

    ``turns`` has conv_id, turn, role and text. ``gaps`` counts missing turn
    numbers. Each turn counts under its first fault: ``blank``, ``duplicate``
    (role and text seen before in the conversation) or ``truncated`` (no end
    mark); ``illegal`` counts neighbours whose roles may not follow each other.
    ``audit`` lists the edits, and of equally cheap ones the first in ASCII order.

    A null role or text counts as one space; turns without a number come first
    and turns of one number in an order set by their content. Ids that only
    ``conversations`` has get zeros and no edits. Other columns are ignored,
    very long texts count whole, and an empty table gives no rows.
    """
    rows = _keyed(turns).select(
        "conv_id", "turn", "key", F.substring("role", 1, 1).alias("initial"), F.lit(False).alias("marker"),
        (~F.col("text").rlike(r"[^\x20\x09-\x0D]")).alias("blank"), (~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")).alias("cut"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id", F.lit(True).alias("marker")).distinct(), allowMissingColumns=True)
    return in_order(rows, F.asc_nulls_first("turn"), "key").select("conv_id", "turn", "key", "initial", "marker", "blank", "cut").mapInArrow(
        _audit, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")


def _mended(edits: str, turns: Iterable[dict]) -> Iterator[tuple[str, str]]:
    """Role and text of each turn that the edits leave or insert."""
    state, turns = START, iter(turns)
    for edit in edits:
        turn = None if edit == "I" else next(turns)
        if edit == "K":
            state = _AFTER[turn["role"][:1]]
            yield turn["role"], turn["text"]
        elif edit != "D":
            state = _NEXT[state]
            yield _ROLE[state], turn["text"] if turn else ""


def _with_audits(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns of each conversation behind its audit."""
    rows = _keyed(turns).unionByName(audits, allowMissingColumns=True)
    return in_order(rows, F.col("audit").isNull(), F.asc_nulls_first("turn"), "key").drop("key", "turn")


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The repaired turns: conv_id, turn numbered from 0, role and text. See :func:`audit_conversations`."""
    schema = pa.schema({"conv_id": pa.int64(), "turn": pa.int64(), "role": pa.string(), "text": pa.string()})

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mended = ((conv_id, n, *turn) for conv_id, rows in each_conversation(batches) for n, turn in enumerate(_mended(next(rows)["audit"], rows)))
        return in_batches(mended, schema)

    return _with_audits(turns, audit_conversations(turns)).mapInArrow(repair, "conv_id long, turn long, role string, text string")


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """:func:`audit_conversations` with ``repaired_sha256``, a digest of the repaired ``role:text`` lines."""
    schema = AUDIT.append(pa.field("repaired_sha256", pa.string()))

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def reports() -> Iterator[tuple]:
            for _, rows in each_conversation(batches):
                audit, digest = next(rows), hashlib.sha256()
                for n, (role, text) in enumerate(_mended(audit["audit"], rows)):
                    digest.update(f"{chr(10) if n else ''}{role}:{text}".encode())
                yield (*(audit[name] for name in AUDIT.names), digest.hexdigest())

        return in_batches(reports(), schema)

    both = _with_audits(turns, audit_conversations(turns, conversations))
    return both.mapInArrow(report, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string")
