"""Streaming jobs: the final sink content equals the batch statement."""

from collections import Counter

from lakefeed.plans import streams
from tests import oracles
from tests.helpers import norm, spark_rows


def _ingest(ts):
    return (ts.strftime("%Y"), ts.strftime("%m"), ts.strftime("%d"), ts.strftime("%H"))


def test_stream_etl_equals_batch(spark, sf001):
    want = Counter(tuple(norm(r[c]) for c, _ in oracles.SENSOR_SPEC) + _ingest(r["__arrival"]) for r in oracles.sensor_rows(sf001))
    assert spark_rows(streams.stream_etl(spark, sf001)) == want


def test_sensor_lake_counts_landed_rows(spark, sf001):
    assert streams.sensor_lake(spark, sf001).first()["landed_rows"] == len(oracles.sensor_rows(sf001))


def test_stream_json_sink_equals_batch(spark, sf001):
    want = Counter(tuple(norm(r[c]) for c, _ in oracles.SENSOR_SPEC) + _ingest(r["__arrival"]) for r in oracles.sensor_rows(sf001))
    assert spark_rows(streams.stream_json_sink(spark, sf001)) == want


def test_raw_archive_lines(spark, sf001):
    want = Counter((m["value"].decode("utf-8"),) for m in oracles.table(sf001, "messages")
                   if m["topic"] == "ops/log" and m["value"] is not None)
    assert spark_rows(streams.raw_archive(spark, sf001)) == want


def test_stream_aggregate_equals_batch(spark, sf001):
    per = {}
    for r in oracles.sensor_rows(sf001):
        per.setdefault(r["client_id"], []).append(r)
    want = {}
    for c, rs in per.items():
        temps = [r["temperature"] for r in rs if r["temperature"] is not None]
        hums = [r["humidity"] for r in rs if r["humidity"] is not None]
        want[c] = (len(rs), max(temps) if temps else None, round(sum(hums) / len(hums), 6) if hums else None)
    got = {r["client_id"]: (r["readings"], r["max_temperature"], norm(r["avg_humidity"])) for r in streams.stream_aggregate(spark, sf001).collect()}
    assert got == want


def test_ticker_top_k_stream_equals_batch(spark, sf001):
    got = set(spark_rows(streams.ticker_top_k(spark, sf001)))
    assert got == oracles.top_k(oracles.tick_rows(sf001), "TICKER", 60, 5)


def test_continuous_insert(spark, sf001):
    counts = oracles.tumbling(oracles.tick_rows(sf001), "TICKER", 60)
    want = Counter((t, n) for (_, t), n in counts.items() if len(t) <= 4)
    assert spark_rows(streams.continuous_insert(spark, sf001)) == want


def test_declare_stream_table(spark, sf001):
    want = Counter(tuple(norm(r[c]) for c, _ in oracles.SENSOR_SPEC) for r in oracles.sensor_rows(sf001))
    assert spark_rows(streams.declare_stream_table(spark, sf001)) == want


def test_stream_enrich(spark, sf001):
    wh = {w["w_warehouse_sk"]: w for w in oracles.table(sf001, "warehouse")}
    want = Counter()
    for s in oracles.table(sf001, "catalog_sales"):
        w = wh.get(s["cs_warehouse_sk"])
        want[(s["cs_order_number"], s["cs_item_sk"], s["cs_warehouse_sk"], w and w["w_warehouse_name"], w and w["w_city"])] += 1
    assert spark_rows(streams.stream_enrich(spark, sf001)) == want


def test_stream_relay(spark, sf001):
    want = Counter((m["key"], m["value"]) for m in oracles.table(sf001, "messages") if m["topic"] == "sensor-readings")
    assert spark_rows(streams.stream_relay(spark, sf001)) == want


def test_stream_to_delivery(spark, sf001):
    want = Counter()
    for m in oracles.table(sf001, "messages"):
        if m["topic"] == "tick-stream":
            t = oracles.utc(m["timestamp"])
            want[(t.strftime("%Y"), t.strftime("%m"), t.strftime("%d"), m["value"] or b"")] += 1
    assert spark_rows(streams.stream_to_delivery(spark, sf001)) == want


def test_kafka_source_each_record_once(spark, sf001):
    want = {}
    for m in oracles.table(sf001, "messages"):
        want[(m["topic"], m["partition"], m["offset"])] = m
    got = streams.kafka_source(spark, sf001).collect()
    assert len(got) == len(want)
    assert {(r["topic"], r["partition"], r["offset"]) for r in got} == set(want)


def test_starting_position(spark, sf001):
    got = {r["mode"]: r["records"] for r in streams.starting_position(spark, sf001).collect()}
    want = len({(m["partition"], m["offset"]) for m in oracles.table(sf001, "messages") if m["topic"] == "tick-stream"})
    assert got == {"earliest": want, "latest": 0}


def test_heart_rate_summary(spark, sf001):
    heart = oracles.heart_rows(sf001)
    want = Counter()
    for (u, t), n in Counter((r["userId"], r["rateType"]) for r in heart).items():
        want[(u, t, n, n if u is not None else 0)] += 1
    assert spark_rows(streams.heart_rate_summary(spark, sf001)) == want


def test_format_conversion(spark, sf001):
    want = Counter(tuple(norm(r[c]) for c, _ in oracles.HEART_SPEC) for r in oracles.heart_rows(sf001))
    assert spark_rows(streams.format_conversion(spark, sf001)) == want


def test_top_k_tumbling_stream_equals_batch(spark, sf001):
    got = set(spark_rows(streams.top_k_tumbling_stream(spark, sf001)))
    assert got == oracles.top_k(oracles.heart_rows(sf001), "userId", 86400, 3)


def test_start_delivery_on_an_interval(spark, sf001, tmp_path):
    from pyspark.sql import functions as F

    env = streams.message_stream(spark, sf001).where(F.col("topic") == "tick-stream")
    out = str(tmp_path / "ticks")
    query = streams.start_delivery(spark, env, out, str(tmp_path / "ckpt"), interval_seconds=1)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    lines = spark.read.schema("value string, year string, month string, day string, batch_id string").text(out)
    want = sum(1 for m in oracles.table(sf001, "messages") if m["topic"] == "tick-stream")
    assert lines.count() == want


def test_fresh_checkpoint_starts_afresh(spark, sf001, tmp_path):
    from pyspark.sql import functions as F

    from lakefeed.streaming import checkpoints

    log, out1, out2 = str(tmp_path / "log"), str(tmp_path / "a"), str(tmp_path / "b")
    spark.read.parquet(f"{sf001}/messages.parquet").where(F.col("topic") == "ops/log").write.parquet(log + "/part=1")
    kept = checkpoints.landing_checkpoint(spark, "fresh-test", resume=True)
    assert kept == checkpoints.landing_checkpoint(spark, "fresh-test", resume=True)
    checkpoints.land_envelope(spark, log, out1, kept)
    checkpoints.land_envelope(spark, log, out1, kept)
    fresh = checkpoints.landing_checkpoint(spark, "fresh-test", resume=False)
    assert fresh != kept
    checkpoints.land_envelope(spark, log, out2, fresh)
    n = spark.read.parquet(log).select("partition", "offset").distinct().count()
    assert spark.read.parquet(out1).count() == n and spark.read.parquet(out2).count() == n


def test_late_records_are_landed(spark, tmp_path):
    from lakefeed.streaming import checkpoints

    log, out = str(tmp_path / "log"), str(tmp_path / "out")
    checkpoint = checkpoints.landing_checkpoint(spark, "late-test", resume=False)
    for offset, time in ((1, "2026-03-02 12:00:00"), (2, "2026-03-02 13:00:00"), (3, "2026-03-01 06:00:00")):
        row = spark.range(1).selectExpr(
            "cast(null as binary) as key", "cast('x' as binary) as value", "'t' as topic", "0 as partition",
            f"{offset}L as offset", f"timestamp'{time}' as timestamp", "cast(null as string) as sequence",
        )
        row.write.mode("append").parquet(log)
        checkpoints.land_envelope(spark, log, out, checkpoint)
    assert spark.read.parquet(out).count() == 3
