"""Chat records of many layouts to one training format, and back.

Records from different collections name and nest their turns differently. The
nested field paths of a record are hashed, and that fingerprint selects the
declared layout that turns it into roles and texts. The format marks every
turn, escapes such marks inside texts so that they can be restored, and says
which characters a model should learn from.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, combinations

import pyarrow as pa
from pyspark.sql import DataFrame

from dwell.llm.conversations import each_conversation, in_batches, in_order


@dataclass(frozen=True)
class TurnList:
    """A list of turns, each with its role and text in fields of its own; ``roles`` renames other names of roles."""

    name: str
    role: str
    text: str
    roles: tuple[tuple[str, str], ...] = ()

    def paths(self) -> Iterator[frozenset[str]]:
        yield frozenset({f"{self.name}[].{self.role}", f"{self.name}[].{self.text}"})

    def turns(self, record: dict) -> Iterator[tuple[str, str]]:
        for turn in record[self.name]:
            role = turn.get(self.role) or ""
            yield dict(self.roles).get(role, role), turn.get(self.text)


@dataclass(frozen=True)
class Fields:
    """One field or more for each turn, joined by line ends; any of the turns may be missing."""

    fields: tuple[tuple[str, tuple[str, ...]], ...]

    def paths(self) -> Iterator[frozenset[str]]:
        names = [name for _, group in self.fields for name in group]
        for n in range(1, len(names) + 1):
            yield from map(frozenset, combinations(names, n))

    def turns(self, record: dict) -> Iterator[tuple[str, str]]:
        for role, group in self.fields:
            if any(name in record for name in group):
                yield role, "\n".join(record[name] for name in group if record.get(name))


LAYOUTS = {
    "messages": TurnList("messages", "role", "content"),
    "conversations": TurnList("conversations", "from", "value", (("human", "user"), ("gpt", "assistant"))),
    "prompt": Fields((("user", ("prompt",)), ("assistant", ("completion",)))),
    "instruction": Fields((("system", ("system",)), ("user", ("instruction", "input")), ("assistant", ("output",)))),
}
UNMAPPED = "unmapped"


def fingerprint(paths: Iterable[str]) -> bytes:
    return hashlib.blake2b("\n".join(sorted(paths)).encode(), digest_size=16).digest()


_PATHS = frozenset(chain.from_iterable(paths for layout in LAYOUTS.values() for paths in layout.paths()))
_BY_FINGERPRINT = {fingerprint(paths): name for name, layout in LAYOUTS.items() for paths in layout.paths()}


def field_paths(value: object, path: str = "") -> Iterator[str]:
    """The nested path of every text or null in a JSON value, such as ``messages[].content``."""
    if isinstance(value, dict):
        for name, inner in value.items():
            yield from field_paths(inner, f"{path}.{name}" if path else name)
    elif isinstance(value, list):
        for inner in value:
            yield from field_paths(inner, f"{path}[]")
    elif value is None or isinstance(value, str):
        yield path


def turns_of(record: str | None) -> tuple[str | None, list[tuple[str, str]]]:
    """The name of a record's layout, and its turns as role and text."""
    try:
        value = json.loads(record or "", strict=False)
        name = _BY_FINGERPRINT[fingerprint(_PATHS.intersection(field_paths(value)))]
        return name, [(role, text or "") for role, text in LAYOUTS[name].turns(value)]
    except (ValueError, KeyError, AttributeError, TypeError, RecursionError):
        return None, [(UNMAPPED, record or "")]


def read_turns(records: DataFrame) -> DataFrame:
    """The turns of JSON records: conv_id, place, turn within the record, layout, role and text.

    ``records`` has conv_id, place (its order in the conversation) and record.
    Fields that no layout names are ignored. A null or empty text is an empty
    turn. A record that is null, no JSON or of no known layout is kept whole as
    one turn of the role ``unmapped``, with a null layout.
    """
    schema = pa.schema({"conv_id": pa.int64(), "place": pa.int64(), "turn": pa.int64(), "layout": pa.string(), "role": pa.string(), "text": pa.string()})

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for row in (row for batch in batches for row in batch.to_pylist()):
                name, turns = turns_of(row["record"])
                for n, (role, text) in enumerate(turns):
                    yield row["conv_id"], row["place"], n, name, role, text

        return in_batches(rows(), schema)

    plain = records.selectExpr("conv_id", "cast(place as long) as place", "record")
    return plain.mapInArrow(read, "conv_id long, place long, turn long, layout string, role string, text string")


BEGIN, END = "<|im_start|>", "<|im_end|>"
# Strings that mark turns here or in other common formats.
CONTROL = (BEGIN, END, "<s>", "</s>", "[INST]", "[/INST]")
_REST = "|".join(re.escape(mark[1:]) for mark in CONTROL)
_RAW = re.compile(rf"([<\[])(\\*)({_REST})")
_ESCAPED = re.compile(rf"([<\[])\\(\\*)({_REST})")


def escape(text: str) -> str:
    """The text with a backslash, or one more, behind the first character of each control string."""
    return _RAW.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """A marked turn, and where its text begins and ends."""
    head = f"{BEGIN}{escape(json.dumps(role, ensure_ascii=False)[1:-1])}\n"
    body = escape(text)
    return f"{head}{body}{END}\n", len(head), len(head) + len(body)


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Inverse of :func:`format_turn` for many turns in a row."""
    for turn in formatted.split(f"{END}\n")[:-1]:
        role, _, text = turn.removeprefix(BEGIN).partition("\n")
        yield json.loads(f'"{unescape(role)}"'), unescape(text)


CHATS = "conv_id long, part long, text string, loss array<struct<start:long,end:long>>"


def format_chats(turns: DataFrame, learned: str = "assistant", part_chars: int = 1 << 20) -> DataFrame:
    """Formatted conversations: conv_id, part, text, and in ``loss`` the characters that a model learns from.

    ``turns`` is as :func:`read_turns` returns it. A conversation is one row;
    one longer than ``part_chars`` continues in further parts, cut between
    turns. ``loss`` covers the texts of the role ``learned``, without marks.
    Nulls are empty; repeated rows repeat their turn.
    """
    schema = pa.schema({"conv_id": pa.int64(), "part": pa.int64(), "text": pa.string(), "loss": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))})

    def chats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def parts() -> Iterator[tuple]:
            for conv_id, rows in each_conversation(batches):
                part, texts, length, loss = 0, [], 0, []
                for row in rows:
                    text, start, end = format_turn(row["role"] or "", row["text"] or "")
                    if texts and length + len(text) > part_chars:
                        yield conv_id, part, "".join(texts), loss
                        part, texts, length, loss = part + 1, [], 0, []
                    if row["role"] == learned:
                        loss.append({"start": length + start, "end": length + end})
                    texts.append(text)
                    length += len(text)
                yield conv_id, part, "".join(texts), loss

        return in_batches(parts(), schema)

    ordered = in_order(turns.select("conv_id", "place", "turn", "role", "text"), "place", "turn", "role", "text")
    return ordered.mapInArrow(chats, CHATS)


def chat_report(chats: DataFrame) -> DataFrame:
    """What formatted conversations hold when read back: turns and learned text as counts and digests.

    One row for each conversation: ``turns_sha256`` covers role, line end, text
    and line end of every turn, ``loss_sha256`` all learned text in a row,
    both with their control strings restored.
    """
    schema = pa.schema({"conv_id": pa.int64(), "n_turns": pa.int64(), "turns_sha256": pa.string(), "loss_chars": pa.int64(), "loss_sha256": pa.string(), "formatted_chars": pa.int64()})

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def reports() -> Iterator[tuple]:
            for conv_id, parts in each_conversation(batches):
                n_turns, loss_chars, chars, turns, loss = 0, 0, 0, hashlib.sha256(), hashlib.sha256()
                for part in parts:
                    chars += len(part["text"])
                    for role, text in parse_turns(part["text"]):
                        n_turns += 1
                        turns.update(f"{role}\n{text}\n".encode())
                    for span in part["loss"]:
                        learned = unescape(part["text"][span["start"] : span["end"]])
                        loss_chars += len(learned)
                        loss.update(learned.encode())
                yield conv_id, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars

        return in_batches(reports(), schema)

    return in_order(chats, "part").mapInArrow(
        report, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
