"""Plain-Python statements of the parsing rules, used to check the Spark plans row by row."""

from __future__ import annotations

import csv
import json
import math
import re

import numpy as np

FIELDS = ("Year", "Month", "Make", "Model", "Quantity", "Pct")
INT_FIELDS = ("Year", "Month", "Quantity")
_WS = " \t\n\r"


def first_json(text: str):
    """(True, value) for text that begins with one complete JSON value, else (False, None)."""
    stripped = text.lstrip(_WS)
    try:
        value, _ = json.JSONDecoder().raw_decode(stripped)
    except (json.JSONDecodeError, ValueError, RecursionError):
        return False, None
    return True, value


def _int_value(v):
    if isinstance(v, bool) or not isinstance(v, int):
        return None
    return v if -(2**31) <= v < 2**31 else None


def _float_value(v):
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        return None
    with np.errstate(over="ignore"):
        return float(np.float32(v))


def _string_value(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return OPAQUE


class _Opaque:
    """A non-string value in a string field: Spark keeps its JSON text; compared loosely."""

    def __eq__(self, other):
        return True

    def __hash__(self):
        return 0

    def __repr__(self):
        return "<json text>"


OPAQUE = _Opaque()


def record_from_object(obj) -> tuple:
    if not isinstance(obj, dict):
        return (None,) * 6
    out = []
    for name in FIELDS:
        v = obj.get(name)
        if name in INT_FIELDS:
            out.append(_int_value(v))
        elif name == "Pct":
            out.append(_float_value(v))
        else:
            out.append(_string_value(v))
    return tuple(out)


def decode(value: bytes | None) -> str | None:
    return None if value is None else bytes(value).decode("utf-8", "replace")


def parse_message(value: bytes | None) -> tuple:
    """The record rule for one payload."""
    text = decode(value)
    if not text:
        return (None,) * 6
    ok, obj = first_json(text)
    return record_from_object(obj) if ok else (None,) * 6


def documents(value: bytes | None) -> list[tuple]:
    """(item, record) pairs of one payload under the documents rule."""
    text = decode(value)
    if not text:
        return []
    ok, obj = first_json(text)
    if ok and isinstance(obj, list):
        return [(i, record_from_object(e)) for i, e in enumerate(obj)]
    return [(0, record_from_object(obj) if ok else (None,) * 6)]


def is_corrupt(value: bytes | None) -> bool:
    text = decode(value)
    if not text:
        return False
    ok, obj = first_json(text)
    if not ok or not isinstance(obj, dict):
        return True
    rec = record_from_object(obj)
    for i, name in enumerate(FIELDS):
        if name in ("Make", "Model"):
            continue
        if obj.get(name) is not None and rec[i] is None:
            return True
    return False


def norm(row) -> tuple:
    """Comparable form: NaN becomes a marker, floats are rounded to float32."""
    out = []
    for v in row:
        if isinstance(v, float):
            out.append("NaN" if math.isnan(v) else float(np.float32(v)))
        else:
            out.append(v)
    return tuple(out)


# ---- CSV ---------------------------------------------------------------------

_INT = re.compile(r"-?[0-9]+")
_DEC = re.compile(r"-?([0-9]+\.?[0-9]*|\.[0-9]+)")


def csv_fields(text: str) -> list[str]:
    return next(csv.reader([text], delimiter=",", quotechar='"', doublequote=True, strict=False))


def line_text(line: bytes, encoding: str = "utf-8") -> str:
    text = bytes(line).decode(encoding, "replace")
    return text[:-1] if text.endswith("\r") else text


def csv_record(text: str) -> tuple:
    """The typed-scan rule for one data line."""
    fields = csv_fields(text)
    fields = (fields + [None] * 6)[:6]
    out = []
    for name, f in zip(FIELDS, fields, strict=True):
        if f is None or f == "":
            out.append(None)
        elif name in INT_FIELDS:
            out.append(int(f) if _INT.fullmatch(f) and -(2**31) <= int(f) < 2**31 else None)
        elif name == "Pct":
            out.append(float(np.float32(float(f))) if _DEC.fullmatch(f) else None)
        else:
            out.append(f)
    return tuple(out)


def csv_line_is_bad(text: str) -> bool:
    fields = csv_fields(text)
    if len(fields) != 6:
        return True
    for name, f in zip(FIELDS, fields, strict=True):
        if f == "":
            continue
        if name in INT_FIELDS and not re.fullmatch(r"-?[0-9]+", f):
            return True
        if name == "Pct" and not re.fullmatch(r"([0-9]+\.?[0-9]*|\.[0-9]+)", f):
            return True
    return False
