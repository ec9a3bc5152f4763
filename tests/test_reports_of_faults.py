"""What jobs report about rows they cannot use, and small jobs without reference SQL."""

import json
import logging
from collections import Counter

from pyspark.sql import functions as F

from lakefeed.functions import payloads
from lakefeed.plans import listings, streams, tables
from lakefeed.schemas import CAR_LISTING_FIELDS, TICK
from tests import oracles
from tests.helpers import norm, spark_rows
from tests.json_oracle import decode


def test_schema_drift_names_other_keys_and_kinds(spark):
    # Made-up payloads.
    values = ['{"EVENT_TIME": "x", "TICKER": 5, "PRICE": 1}', '{"TICKER": 6, "more": {"a": 1}}', "no json"]
    rows = spark.createDataFrame([(bytearray(v.encode()),) for v in values], "value binary")
    assert payloads.schema_drift(rows, TICK) == {"TICKER": "bigint", "more": "struct"}


def test_preview_returns_stored_rows(spark, sf001):
    stored = Counter(tuple(norm(v) for v in r.values()) for r in oracles.table(sf001, "shipments"))
    got = spark_rows(tables.preview(spark, sf001))
    assert sum(got.values()) == 10 and not got - stored


def test_rejected_lines_per_file(spark, sf001, odd_dir):
    for source in (sf001, odd_dir):
        want = Counter(
            r["file_name"] for r in oracles.table(source, "car_listing_lines")
            if r["line_no"] > 1 and r["line"] not in ("", "\r") and oracles.load_listing_line(r["line"], CAR_LISTING_FIELDS) is None
        )
        assert dict(listings.rejected_lines_per_file(spark, source).collect()) == dict(want)


def nested(text):
    return any(isinstance(v, (dict, list)) for v in json.loads(text).values())


def test_landed_rows_per_hour_and_user_logic(spark, sf001):
    rows = oracles.sensor_rows(sf001)
    hours = Counter(tuple(r["__arrival"].strftime(p) for p in ("%Y", "%m", "%d", "%H")) for r in rows)
    assert {tuple(r)[:4]: r["rows"] for r in streams.stream_parquet_sink(spark, sf001).collect()} == dict(hours)
    kept = streams.batch_hook(spark, sf001, lambda df: df.where(F.col("humidity") > 50).withColumn("double", F.col("humidity") * 2))
    want = Counter(2 * r["humidity"] for r in rows if r["humidity"] is not None and r["humidity"] > 50)
    assert Counter(r["double"] for r in kept.collect()) == want
