"""A plain-Python statement of the strict decoding rules, used as a test oracle."""

from __future__ import annotations

import datetime as dt
import json
import re

_SECONDS = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")
_ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?$")


class _Dup(Exception):
    pass


def _pairs(items):
    seen = {}
    for k, v in items:
        if k in seen:
            raise _Dup(k)
        seen[k] = v
    return seen


def _ts(text):
    if not isinstance(text, str):
        return None
    if _SECONDS.match(text):
        fmt = "%Y-%m-%d %H:%M:%S"
    elif _ISO.match(text):
        fmt = "%Y-%m-%dT%H:%M:%S.%f" if "." in text else "%Y-%m-%dT%H:%M:%S"
    else:
        return None
    try:
        return dt.datetime.strptime(text, fmt)
    except ValueError:
        return None


def decode(value: bytes | None, schema: list[tuple[str, str]]):
    """(error_type, {field: value}) for one payload."""
    if value is None or len(value) == 0:
        return "empty_payload", None
    try:
        text = value.decode("utf-8")
        obj = json.loads(text, object_pairs_hook=_pairs, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except (ValueError, _Dup, UnicodeDecodeError):
        return "malformed_json", None
    if not isinstance(obj, dict):
        return "malformed_json", None
    out = {}
    for name, kind in schema:
        v = obj.get(name)
        if v is None:
            out[name] = None
            continue
        if kind == "string":
            ok = isinstance(v, str)
        elif kind in ("int", "bigint"):
            lim = 2**31 if kind == "int" else 2**63
            ok = isinstance(v, int) and not isinstance(v, bool) and -lim <= v < lim
        elif kind == "double":
            ok = isinstance(v, (int, float)) and not isinstance(v, bool)
            v = float(v) if ok else v
        elif kind == "timestamp":
            parsed = _ts(v)
            ok = parsed is not None
            v = parsed
        else:
            raise ValueError(kind)
        if not ok:
            return "schema_mismatch", None
        out[name] = v
    return None, out
