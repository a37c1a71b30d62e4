"""Plain-Python statements of the parsing rules, used to check the Spark jobs
row by row on small tables."""

from __future__ import annotations

import json
import os
import unicodedata

import pyarrow.parquet as pq

from tidewater.schemas import PROFILE, leaves

NAMES = ["_".join(path) for path, _ in leaves(PROFILE)]

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def as_object(text):
    if text is None:
        return None
    try:
        obj = json.loads(text)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def leaf(obj, path, kind):
    """The declared reading of one leaf, or None."""
    node = obj
    for name in path[:-1]:
        if not isinstance(node, dict):
            return None
        node = node.get(name)
    if not isinstance(node, dict):
        return None
    v = node.get(path[-1])
    return read(v, kind)


def present(obj, path):
    node = obj
    for name in path[:-1]:
        if not isinstance(node, dict):
            return False
        node = node.get(name)
    return isinstance(node, dict) and node.get(path[-1]) is not None


def read(v, kind):
    if v is None:
        return None
    if kind == "int":
        return v if isinstance(v, int) and not isinstance(v, bool) and INT_MIN <= v <= INT_MAX else None
    if kind == "double":
        return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None
    return v if isinstance(v, str) else json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def flat(text):
    """The 17 declared leaves of one value, in schema order."""
    obj = as_object(text)
    out = []
    for path, dt in leaves(PROFILE):
        out.append(None if obj is None else leaf(obj, path, dt.simpleString()))
    return out


def fold(country):
    """A country name without its spelling: composed, trimmed, in lower case."""
    return (unicodedata.normalize("NFC", country).strip().lower() or None) if country else None


def log_rows(tables_dir):
    """The message log with each value as text and its declared leaves."""
    rows = pq.read_table(os.path.join(tables_dir, "user_messages.parquet")).to_pylist()
    text = lambda v: None if v is None else v.decode(errors="replace")
    return [{**r, "text": text(r["value"]), **dict(zip(NAMES, flat(text(r["value"]))))} for r in rows]
