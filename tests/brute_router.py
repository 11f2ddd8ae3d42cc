"""Plain-Python version of the envelope rules, for checking the Spark router.

It reads the topic dump with pyarrow and applies the rules message by
message with the standard ``json`` module: slow, obvious, independent.
"""

from __future__ import annotations

import json
import re
from decimal import Decimal

import pyarrow.parquet as pq

NAME = re.compile(r"[a-z0-9_]+")
WS = " \t\n\r"


def _object(text):
    if text is None:
        return None
    t = text.strip(WS)
    if not (t.startswith("{") and t.endswith("}")):
        return None
    try:
        v = json.loads(t, object_pairs_hook=_last_wins, parse_float=Decimal, parse_constant=_reject)
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


def _reject(constant):
    """Strict JSON has no NaN or Infinity literals."""
    raise ValueError(constant)


class _Obj(dict):
    """A decoded JSON object that remembers it was one (even when empty)."""


def _last_wins(pairs):
    d = _Obj()
    for k, v in pairs:
        d.pop(k, None)
        d[k] = v
    return d


def cell_text(v):
    """A cell value as comparable data: strings as-is, everything else decoded JSON."""
    if isinstance(v, str):
        return ("s", v)
    return ("j", _canon(v))


def _canon(v):
    if isinstance(v, dict):
        return tuple(sorted((k, _canon(x)) for k, x in v.items()))
    if isinstance(v, list):
        return tuple(_canon(x) for x in v)
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, (int, Decimal)):
        return Decimal(v).normalize()
    if isinstance(v, float):
        return Decimal(repr(v)).normalize()
    return v


def parse_cell_text(text):
    """Decode a Spark cell value back into the form ``cell_text`` produces."""
    try:
        v = json.loads(text, object_pairs_hook=_last_wins, parse_float=Decimal)
    except ValueError:
        return ("s", text)
    if isinstance(v, str):
        return ("s", text)
    return ("j", _canon(v))


def classify(value):
    """(reason or None, project, table, cells dict) for one message value."""
    env = _object(value)
    if env is None:
        return "malformed", None, None, None
    if not all(k in env for k in ("project", "table", "data")):
        return "missing key", None, None, None
    p, t = env["project"], env["table"]
    if p is None or t is None:
        return "null name", None, None, None
    if not (isinstance(p, str) and isinstance(t, str) and NAME.fullmatch(p) and NAME.fullmatch(t)):
        return "invalid name", p, t, None
    d = env["data"]
    if isinstance(d, str):
        d = _object(d)
    if not isinstance(d, dict):
        return "bad payload", p, t, None
    cells = {k: v for k, v in d.items() if v is not None}
    if not cells:
        return "no cells", p, t, None
    return None, p, t, cells


def messages(path):
    """Distinct messages of a topic dump as dicts."""
    rows = pq.read_table(path).to_pylist()
    seen = {}
    for r in rows:
        seen[(r["topic"], r["part_no"], r["msg_offset"])] = r
    return list(seen.values())


def decode_fields(value):
    """(passes, project, table, data_text as comparable data) of one message value."""
    env = _object(value)
    if env is None or not all(k in env for k in ("project", "table", "data")):
        return False, None, None, None
    p = env["project"] if isinstance(env["project"], str) else None
    t = env["table"] if isinstance(env["table"], str) else None
    d = env["data"]
    text = None if d is None else (("s", d) if isinstance(d, str) else ("j", _canon(d)))
    return True, p, t, text


def payload_keys(value):
    """(project, table, {key: is_null}) when names are valid and data is an object, else None."""
    env = _object(value)
    if env is None or not all(k in env for k in ("project", "table", "data")):
        return None
    p, t, d = env["project"], env["table"], env["data"]
    if not (isinstance(p, str) and isinstance(t, str) and NAME.fullmatch(p) and NAME.fullmatch(t)):
        return None
    if isinstance(d, str):
        d = _object(d)
    if not isinstance(d, dict):
        return None
    return p, t, {k: v is None for k, v in d.items()}


def data_text_value(text):
    """Decode Spark's data_text the way ``decode_fields`` reports it."""
    if text is None:
        return None
    return parse_cell_text(text)
