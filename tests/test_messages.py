"""Message jobs against plain-Python statements of their results."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lakefeed.functions.topics import topic_matches_py
from lakefeed.plans import messages
from tests import oracles
from tests.helpers import norm, spark_rows


@pytest.fixture(scope="module")
def heart(sf001):
    return oracles.heart_rows(sf001)


def test_count_by_keys(spark, sf001, heart):
    want = Counter()
    keys = Counter((r["userId"], r["rateType"]) for r in heart)
    for (u, t), n in keys.items():
        want[(u, t, n if u is not None else 0)] += 1
    assert spark_rows(messages.count_by_keys(spark, sf001)) == want


def test_record_counts(spark, sf001, heart):
    want = Counter()
    for u, n in Counter(r["userId"] for r in heart).items():
        want[("user", u, None, n)] += 1
    for (u, t), n in Counter((r["userId"], r["rateType"]) for r in heart).items():
        want[("user_rate", u, t, n)] += 1
    assert spark_rows(messages.record_counts(spark, sf001)) == want


def test_prepare_dataset(spark, sf001, heart):
    want = Counter((r["userId"], r["rateType"], r["heartRate"], r["dateTime"]) for r in heart
                   if r["userId"] is not None and r["heartRate"] is not None)
    assert spark_rows(messages.prepare_dataset(spark, sf001)) == want


def test_tumbling_counts(spark, sf001):
    ticks = oracles.tick_rows(sf001)
    want = Counter((w, w + dt.timedelta(seconds=60), item, n) for (w, item), n in oracles.tumbling(ticks, "TICKER", 60).items())
    assert spark_rows(messages.tumbling_counts(spark, sf001)) == want


def test_top_k_tumbling(spark, sf001, heart):
    got = set(spark_rows(messages.top_k_tumbling(spark, sf001)))
    assert got == oracles.top_k(heart, "userId", 86400, 3)


def test_ticker_top_k_batch(spark, sf001):
    got = set(spark_rows(messages.ticker_top_k_batch(spark, sf001)))
    assert got == oracles.top_k(oracles.tick_rows(sf001), "TICKER", 60, 5)


def test_approx_top_k_within_bounds(spark, sf001):
    ticks = oracles.tick_rows(sf001)
    exact = oracles.tumbling(ticks, "TICKER", 60)
    totals = Counter()
    for (w, _), n in exact.items():
        totals[w] += n
    got = messages.approx_top_k_tumbling(spark, sf001).collect()
    per_window = Counter(r["window_start"] for r in got)
    assert max(per_window.values()) <= 5
    for r in got:
        assert abs(r["estimated_count"] - exact[(r["window_start"], r["TICKER"])]) <= 0.01 * totals[r["window_start"]]


def test_rule_table_routing(spark, sf001):
    rules = [r for r in oracles.table(sf001, "topic_rules") if r["enabled"] is True]
    want = Counter()
    per_topic = Counter(m["topic"] for m in oracles.table(sf001, "messages"))
    for rule in rules:
        for topic, n in per_topic.items():
            if topic_matches_py(rule["topic_filter"], topic):
                want[(rule["rule_name"], rule["target"], topic, n)] += 1
    assert spark_rows(messages.rule_table_routing(spark, sf001)) == want


def test_redelivery_dedup(spark, sf001):
    rows = oracles.table(sf001, "messages")
    groups = {}
    for r in rows:
        groups.setdefault((r["topic"], r["key"], r["value"]), []).append(r)
    want = Counter()
    for rs in groups.values():
        rs.sort(key=lambda r: (r["timestamp"], r["partition"], r["offset"]))
        prev = None
        for r in rs:
            if prev is None or r["timestamp"] - prev > dt.timedelta(minutes=10):
                want[tuple(norm(r[c]) for c in ["key", "value", "topic", "partition", "offset", "timestamp", "sequence"])] += 1
            prev = r["timestamp"]
    assert spark_rows(messages.redelivery_dedup(spark, sf001)) == want


def test_decode_json_routes_every_message(spark, sf001):
    df = messages.decode_json(spark, sf001)
    total = sum(1 for m in oracles.table(sf001, "messages") if m["topic"] == "sensor-readings")
    assert df.count() == total
    assert df.where(F.col("error_type").isNotNull() & F.col("client_id").isNotNull()).count() == 0
    assert df.where(F.col("raw").isNull() & (F.col("error_type") != "empty_payload")).count() == 0


def test_parse_timestamps(spark, sf001):
    got = messages.parse_timestamps(spark, sf001).collect()
    for r in got:
        text = r["event_time_text"]
        fmt = "%Y-%m-%dT%H:%M:%S.%f" if "." in text else "%Y-%m-%dT%H:%M:%S"
        assert r["event_time"] == dt.datetime.strptime(text, fmt)


def test_discover_stream_schema(spark, sf001):
    got = {r["column_name"]: r["data_type"] for r in messages.discover_stream_schema(spark, sf001).collect()}
    assert got["TICKER"] == "string" and got["EVENT_TIME"] == "string" and got["PRICE"] == "double"


def test_stream_replay_is_each_record_once(spark, sf001):
    got = messages.stream_replay(spark, sf001)
    want = {(m["topic"], m["partition"], m["offset"]) for m in oracles.table(sf001, "messages") if m["topic"] == "sensor-readings"}
    keys = [(r["topic"], r["partition"], r["offset"]) for r in got.collect()]
    assert len(keys) == len(set(keys)) and set(keys) == want


def _flat(piece: str) -> bool:
    import json

    return all(not isinstance(v, (dict, list)) for v in json.loads(piece).values())


def test_replay_by_record_limit(spark, sf001):
    from lakefeed.sources.streams import record_limit

    env = spark.read.parquet(f"{sf001}/messages.parquet")
    got = record_limit(env, "tick-stream", 3).collect()
    per = {}
    for m in oracles.table(sf001, "messages"):
        if m["topic"] == "tick-stream":
            per.setdefault(m["partition"], set()).add(m["offset"])
    want = {(p, o) for p, offs in per.items() for o in sorted(offs)[:3]}
    assert {(r["partition"], r["offset"]) for r in got} == want and len(got) == len(want)
