"""Lake writes, discovery and CSV loading against plain-Python statements."""

import re
import time
from collections import Counter

from pyspark.sql import functions as F
from lakefeed.plans import lake, listings
from lakefeed.schemas import CAR_LISTING_FIELDS, CAR_LISTING_WIDTHS
from tests import oracles
from tests.helpers import norm, spark_rows


def _rows(source_dir, name):
    return Counter(tuple(norm(v) for v in r.values()) for r in oracles.table(source_dir, name))


def test_parquet_sink_round_trip(spark, sf001):
    assert spark_rows(lake.parquet_sink(spark, sf001)) == _rows(sf001, "shipments")


def test_csv_sink_round_trip(spark, odd_dir):
    assert spark_rows(lake.csv_sink(spark, odd_dir)) == _rows(odd_dir, "warehouse")


def test_partitioned_sink(spark, sf001):
    want = Counter()
    for r in oracles.table(sf001, "shipments"):
        want[str(r["quarter"]) if r["quarter"] is not None else None] += 1
    got = {r["quarter"]: r["rows"] for r in lake.partitioned_sink(spark, sf001).collect()}
    assert got == dict(want)


def _is_data(rel: str) -> bool:
    parts = rel.split("/")
    name = parts[-1]
    return not (name.startswith(("_", ".")) or name.endswith(".tmp") or name == ""
                or any(p in ("checkpoint", "_spark_metadata", "_temporary") for p in parts[:-1]))


def test_discover_partitions(spark, sf001):
    want = Counter()
    sizes = Counter()
    for r in oracles.table(sf001, "file_listing"):
        for root in (lake.LANDING_ROOT, lake.SHIPMENTS_ROOT):
            if r["path"].startswith(root) and _is_data(r["path"][len(root):]):
                folders = r["path"][len(root):].split("/")[:-1]
                part = "/".join(f for f in folders if "=" in f)
                want[(root, part)] += 1
                sizes[(root, part)] += r["size_bytes"]
    got = {(r["table_root"], r["partition"]): (r["files"], r["bytes"]) for r in lake.discover_partitions(spark, sf001).collect()}
    assert got == {k: (v, sizes[k]) for k, v in want.items()}


def test_discover_with_exclusions(spark, sf001):
    root = lake.LANDING_ROOT
    want = set()
    for r in oracles.table(sf001, "file_listing"):
        if not r["path"].startswith(root):
            continue
        rel = r["path"][len(root):]
        if any(p.startswith(("_", ".")) for p in rel.split("/")):
            continue
        if re.match(r"^checkpoint/.*$", rel) or re.match(r"^_spark_metadata/.*$", rel):
            continue
        want.add((r["path"], r["size_bytes"]))
    assert set(spark_rows(lake.discover_with_exclusions(spark, sf001))) == want


def test_discover_jdbc_tables(spark, sf001):
    want = {}
    for r in oracles.table(sf001, "source_columns"):
        if r["db_name"] == "testdb":
            want[(r["db_name"], r["table_name"], r["ordinal_position"])] = (r["column_name"], r["data_type"], r["is_nullable"] != "NO")
    got = {(r[0], r[1], r[2]): (r[3], r[4], r[5]) for r in lake.discover_jdbc_tables(spark, sf001).collect()}
    assert got == want
    assert any(t.tableType for t in spark.catalog.listTables("source_catalog"))


def _loaded_lines(source_dir):
    out = []
    by_file = {}
    for r in oracles.table(source_dir, "car_listing_lines"):
        by_file.setdefault(r["file_name"], {})[r["line_no"]] = r["line"]
    for f, lines in by_file.items():
        for no in sorted(lines):
            if no == 1 or lines[no].rstrip("\r") == "":
                continue
            row = oracles.load_listing_line(lines[no], CAR_LISTING_FIELDS)
            if row is not None:
                out.append((f, no, row))
    return out


def test_csv_bulk_load(spark, sf001):
    want = Counter((f, no, *[row[c] for c in CAR_LISTING_FIELDS]) for f, no, row in _loaded_lines(sf001))
    assert spark_rows(listings.csv_bulk_load(spark, sf001)) == want


def test_listing_width_violations(spark, sf001):
    want = Counter()
    for _, _, row in _loaded_lines(sf001):
        for c, w in CAR_LISTING_WIDTHS.items():
            if row[c] is not None and len(row[c]) > w:
                want[c] += 1
    got = {r["column_name"]: r["violations"] for r in listings.listing_width_violations(spark, sf001).collect()}
    assert got == dict(want)


def test_drop_null_fields_opt_in(spark):
    df = spark.createDataFrame([(1, None), (2, None)], "a int, b string").withColumn("c", F.lit(None))
    from lakefeed.operators.transforms import drop_null_fields

    assert drop_null_fields(df).columns == ["a", "b"]
    assert drop_null_fields(df, drop_all_null=True).columns == ["a"]
