"""Plain-Python statements of what jobs return, computed straight from the files."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from lakefeed.functions.topics import topic_matches_py
from tests.json_oracle import decode

__all__ = ["decode"]

SENSOR_SPEC = [("client_id", "string"), ("timestamp", "timestamp"), ("humidity", "int"), ("temperature", "int"),
               ("pressure", "int"), ("pitch", "string"), ("roll", "string"), ("yaw", "string"), ("count", "bigint")]
HEART_SPEC = [("heartRate", "int"), ("userId", "string"), ("rateType", "string"), ("dateTime", "timestamp")]
TICK_SPEC = [("EVENT_TIME", "timestamp"), ("TICKER", "string"), ("PRICE", "double")]


def table(source_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{source_dir}/{name}.parquet").to_pylist()


def utc(ts: dt.datetime) -> dt.datetime:
    return ts.astimezone(dt.timezone.utc).replace(tzinfo=None) if ts.tzinfo else ts


def decoded(source_dir: str, spec, pick) -> list[dict]:
    out = []
    for m in table(source_dir, "messages"):
        if not pick(m["topic"]):
            continue
        err, fields = decode(m["value"], spec)
        if err is None:
            fields = dict(fields)
            fields["__arrival"] = utc(m["timestamp"])
            fields["__raw"] = m["value"]
            fields["__partition"], fields["__offset"] = m["partition"], m["offset"]
            out.append(fields)
    return out


def heart_rows(source_dir: str) -> list[dict]:
    return decoded(source_dir, HEART_SPEC, lambda t: topic_matches_py("/health/#", t))


def sensor_rows(source_dir: str) -> list[dict]:
    return decoded(source_dir, SENSOR_SPEC, lambda t: t == "sensor-readings")


def tick_rows(source_dir: str) -> list[dict]:
    return decoded(source_dir, TICK_SPEC, lambda t: t == "tick-stream")


def window_start(ts: dt.datetime, seconds: int) -> dt.datetime:
    epoch = dt.datetime(1970, 1, 1)
    us = int((ts - epoch) / dt.timedelta(microseconds=1))
    return epoch + dt.timedelta(microseconds=us - us % (seconds * 1_000_000))


def tumbling(rows, item: str, seconds: int) -> Counter:
    c = Counter()
    for r in rows:
        if r[item] is not None:
            c[(window_start(r["__arrival"], seconds), r[item])] += 1
    return c


def top_k(rows, item: str, seconds: int, k: int) -> set:
    per = defaultdict(list)
    for (w, it), n in tumbling(rows, item, seconds).items():
        per[w].append((-n, it))
    out = set()
    for w, items in per.items():
        for rank, (neg, it) in enumerate(sorted(items)[:k], start=1):
            out.add((w, w + dt.timedelta(seconds=seconds), rank, it, -neg))
    return out


# -- CSV lines -------------------------------------------------------------------

def split_csv(line: str):
    """Fields of one line in the listing dialect, or None when quotes do not pair."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    break
                buf.append(line[j])
                j += 1
            fields.append(("q", "".join(buf)))
            i = j + 1
            if i < n and line[i] != ",":
                return None
        else:
            j = i
            while j < n and line[j] != ",":
                if line[j] == '"':
                    return None
                j += 1
            fields.append(("u", line[i:j]))
            i = j
        if i >= n:
            return fields
        i += 1  # the comma
        if i == n:
            fields.append(("u", ""))
            return fields


_INT = re.compile(r"^[+-]?[0-9]+$")
_DATE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
INTS = {"mileage", "engine_power", "price"}
DATES = {"registration_date", "sold_at"}


def load_listing_line(line: str, names: list[str]):
    """Typed row of one data line, or None when it is rejected."""
    if line.endswith("\r"):
        line = line[:-1]
    parts = split_csv(line)
    if parts is None or len(parts) != len(names):
        return None
    row = {}
    for name, (kind, text) in zip(names, parts):
        val = None if kind == "u" and text in ("", "NULL") else text
        if val is not None and name in INTS:
            if not _INT.match(val) or not -2**31 <= int(val) < 2**31:
                return None
            val = int(val)
        elif val is not None and name in DATES:
            if not _DATE.match(val):
                return None
            try:
                val = dt.datetime.strptime(val, "%Y-%m-%d")
            except ValueError:
                return None
        row[name] = val
    return row


# -- concatenated objects ----------------------------------------------------------

def top_level_objects(text: str) -> list[str]:
    """Top-level objects of a body in order; unusable rest as a final piece."""
    out, i, n = [], 0, len(text)
    while i < n:
        if text[i].isspace():
            i += 1
            continue
        if text[i] != "{":
            out.append(text[i:])
            break
        depth, j, in_str, esc = 0, i, False, False
        while j < n:
            ch = text[j]
            if in_str:
                if esc:
                    esc = False
                elif ch == "\\":
                    esc = True
                elif ch == '"':
                    in_str = False
            elif ch == '"':
                in_str = True
            elif ch in "{[":
                depth += 1
            elif ch in "}]":
                depth -= 1
                if depth == 0:
                    break
            j += 1
        if j >= n:
            out.append(text[i:])
            break
        out.append(text[i:j + 1])
        i = j + 1
    return out
