"""Ingest: a plain-Python model of the rules, hand-worked uploads, and reruns."""

from __future__ import annotations

import datetime as dt
import json
import re

import pytest
from conftest import  tables_dir

from dwell import schemas
from dwell.operators.verbatim import upload_events

_INT_TEXT = re.compile(r"^[+-]?[0-9]{1,18}$")


def _as_int(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, float):
        return int(v) if v.is_integer() else None
    if isinstance(v, str) and _INT_TEXT.match(v.strip()):
        return int(v.strip())
    return None


def _state(v):
    if isinstance(v, bool):
        return 1 if v else 0
    return _as_int(v)


def model(uploads):
    """The ingest rules applied one upload at a time in plain Python."""
    stored, rejects, receipts = [], [], []
    for batch_id, received_at, body in uploads:
        try:
            doc = json.loads(body)
        except ValueError:
            doc = None
        events = doc.get("eventos") if isinstance(doc, dict) else None
        if not isinstance(events, list) or not events:
            receipts.append((batch_id, "invalid", 0, 0, 0, 0))
            continue
        clock = received_at.replace(microsecond=0)
        offsets, stopped = 0, False
        n_stored = n_skipped = n_rejected = 0
        for pos, el in enumerate(events):
            if stopped:
                rejects.append((batch_id, pos, "after_error"))
                n_rejected += 1
                continue
            if el is not None and (not isinstance(el, dict) or el.get("mac") in (None, "")):
                n_skipped += 1
                continue
            reason = None
            if el is None:
                reason = "null_element"
            else:
                mac = el["mac"] if isinstance(el["mac"], str) else json.dumps(el["mac"])
                state, battery, uptime = _state(el.get("estatus")), _as_int(el.get("bateria")), _as_int(el.get("tiempoEncendido"))
                if len(mac) > 17:
                    reason = "mac_too_long"
                elif state is None or not -128 <= state <= 127:
                    reason = "bad_state"
                elif battery is None or not 0 <= battery <= 255:
                    reason = "bad_battery"
                elif uptime is None or not 0 <= uptime <= 4294967295:
                    reason = "bad_uptime"
            if reason:
                stopped = True
                rejects.append((batch_id, pos, reason))
                n_rejected += 1
                continue
            offsets += _as_int(el.get("segundosExtra")) or 0
            t = clock + dt.timedelta(seconds=offsets)
            stored.append((batch_id, pos, (batch_id << 23) + pos, t, t, mac.upper(), state, battery, uptime))
            n_stored += 1
        receipts.append((batch_id, "failed" if stopped else "ok", len(events), n_stored, n_skipped, n_rejected))
    return stored, rejects, receipts


# Made-up upload bodies for the test, one per rule of the ingest contract.
ELEMENT = {"mac": "02:00:00:00:00:01", "bateria": 87, "estatus": True, "tiempoEncendido": 7, "segundosExtra": 0}


def _el(**changes):
    out = dict(ELEMENT)
    for k, v in changes.items():
        if v is ...:
            out.pop(k)
        else:
            out[k] = v
    return out


GOLDEN = [
    (1, {"eventos": [_el(segundosExtra=0), _el(segundosExtra=3, estatus=False), _el(segundosExtra=2, estatus=1)]}),
    (2, {"eventos": [_el(segundosExtra=1), _el(segundosExtra=100, mac=""), _el(segundosExtra=...), _el(segundosExtra=2)]}),
    (3, {"eventos": [_el(segundosExtra=0), _el(segundosExtra=1, bateria=300), _el(segundosExtra=1)]}),
    (4, {"eventos": [_el(mac=...)]}),
    (5, {"eventos": []}),
    (6, {"eventos": {"mac": "x"}}),
    (7, {"eventos": [5, _el(), None, _el()]}),
]


def test_upload_events_reads_fields_as_sent(spark):
    # Made-up bodies for the test, with numbers in unusual forms and a repeated key.
    bodies = ['{"eventos": [{"mac": "ab", "bateria": "69", "estatus": true, "rssi": -50}, 5, null]}',
              '{"eventos": [{"mac": "x", "mac": "\\ud800é", "bateria": 87.50, "estatus": 1e2, "tiempoEncendido": -0, "segundosExtra": {"a" : [1.0, null]}}]}',
              '{"eventos": [{}]} x', '{"eventos": [NaN]}', "", '{"eventos": {}}']
    df = spark.createDataFrame([(i, dt.datetime(2024, 1, 1), b) for i, b in enumerate(bodies)], schemas.UPLOADS)
    rows = [tuple(r) for r in upload_events(df).orderBy("batch_id", "pos").collect()]
    assert rows == [
        (0, 0, True, "ab", "69", "true", None, None),
        (0, 1, False, None, None, None, None, None),
        (0, 2, False, None, None, None, None, None),
        (1, 0, True, "\ufffdé", "87.50", "1e2", "-0", '{"a":[1.0,null]}'),
    ]
