"""Odd inputs, made up for the tests: stray text, very long fields, line breaks, later cutoffs."""

from datetime import datetime

import pyarrow.parquet as pq
from lakefeed.functions.json_codec import MALFORMED_JSON, decode_payload
from lakefeed.plans import lake, streams, tables
from lakefeed.schemas import ENVELOPE, TICK, WAREHOUSE

GOOD = b'{"EVENT_TIME": "2026-03-01T10:00:00", "TICKER": "ABC", "PRICE": 1.5}'


def messages(spark, folder, topic, values):
    rows = [(None, bytearray(v), topic, 0, i, datetime(2026, 3, 1, 10, 0, i), None) for i, v in enumerate(values)]
    pq.write_table(spark.createDataFrame(rows, ENVELOPE).toArrow(), f"{folder}/messages.parquet")
    return str(folder)


def test_text_after_an_object_is_malformed(spark):
    values = [GOOD, GOOD + b"]", GOOD + b"] junk", GOOD + b"," + GOOD, GOOD + b" \n"]
    rows = spark.createDataFrame([(i, bytearray(v)) for i, v in enumerate(values)], "n int, value binary")
    got = {r.n: r.error_type for r in decode_payload(rows, TICK, keep=["n"]).collect()}
    assert got == {0: None, 1: MALFORMED_JSON, 2: MALFORMED_JSON, 3: MALFORMED_JSON, 4: None}


def test_an_odd_tick_leaves_the_others_counted(spark, tmp_path):
    odd = [GOOD.replace(b"1.5", b'"n/a"'), GOOD[:-1] + b', "more": {"a": 1}}']
    source = messages(spark, tmp_path, "tick-stream", [GOOD] * 5 + odd)
    counts = [r.asDict() for r in streams.ticker_top_k(spark, source).collect()]
    assert len(counts) == 1 and 6 in counts[0].values()


def test_carriage_returns_stay_in_archived_lines(spark, tmp_path):
    source = messages(spark, tmp_path, "ops/log", [b"one\rtwo", b"three"])
    assert sorted(r.line for r in streams.raw_archive(spark, source).collect()) == ["one\rtwo", "three"]


def test_line_breaks_survive_csv(spark, tmp_path):
    row = {f.name: None for f in WAREHOUSE.fields} | {"w_warehouse_sk": 1, "w_warehouse_name": "a\nb"}
    spark.createDataFrame([row], WAREHOUSE).write.parquet(f"{tmp_path}/warehouse.parquet")
    assert [r.asDict() for r in lake.csv_sink(spark, str(tmp_path)).collect()] == [row]


def test_a_later_cutoff_returns_only_its_own_rows(spark, sf001, tmp_path):
    low, high = 2452800, 2452950
    tables.incremental_extract(spark, sf001, low, str(tmp_path))
    got = tables.incremental_extract(spark, sf001, high, str(tmp_path)).count()
    assert got == spark.read.parquet(f"{sf001}/catalog_sales.parquet").filter(f"cs_sold_date_sk >= {high}").count()
