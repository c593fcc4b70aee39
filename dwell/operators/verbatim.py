"""Upload elements with every field as it was sent.

Typed readers turn ``87.50`` into 87.5 and ``1e2`` into 100. To show a sender
what it sent, bodies are read here by a JSON parser that keeps the text of
numbers. Of a repeated key the last value counts, as in ingest.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Runs in Python workers: ship this code with the task so workers need not
# have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FIELDS = {"mac": "mac", "bateria": "bateria", "estatus": "estatus", "tiempoEncendido": "tiempo_encendido", "segundosExtra": "segundos_extra"}


class Number(str):
    """A number as written."""


def _refuse(name: str) -> None:
    raise ValueError(f"{name} is no JSON")


def render(value: object) -> str:
    """JSON text of a parsed value, numbers as written."""
    if isinstance(value, dict):
        return "{" + ",".join(f"{render(name)}:{render(inner)}" for name, inner in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(render, value)) + "]"
    return str(value) if isinstance(value, Number) else json.dumps(value, ensure_ascii=False)


def as_text(value: object) -> str | None:
    """A field as text: strings unquoted, null as None, all else as JSON."""
    text = None if value is None else str(value) if isinstance(value, str) else render(value)
    # Half of a surrogate pair has no UTF-8 form; readers show a replacement for it.
    return text and text.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def elements(body: str | None) -> list:
    """The elements of a body's ``eventos``, or none if it is no JSON object with such an array."""
    try:
        doc = json.loads(body or "", parse_int=Number, parse_float=Number, parse_constant=_refuse)
    except (ValueError, RecursionError):
        return []
    events = doc.get("eventos") if isinstance(doc, dict) else None
    return events if isinstance(events, list) else []


def upload_events(uploads: DataFrame) -> DataFrame:
    """One row per element of every ``eventos`` array, in order, with its five fields as sent."""
    schema = pa.schema([("batch_id", pa.int64()), ("pos", pa.int32()), ("is_object", pa.bool_()), *[(name, pa.string()) for name in FIELDS.values()]])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for batch_id, body in zip(batch["batch_id"].to_pylist(), batch["body"]):
                for pos, element in enumerate(elements(body.as_py())):
                    known = element if isinstance(element, dict) else {}
                    rows.append((batch_id, pos, isinstance(element, dict), *[as_text(known.get(name)) for name in FIELDS]))
            columns = zip(*rows) if rows else [[]] * len(schema)
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, schema.types)], schema=schema)

    return uploads.select("batch_id", "body").mapInArrow(
        read, "batch_id long, pos int, is_object boolean, " + ", ".join(f"{name} string" for name in FIELDS.values()))
