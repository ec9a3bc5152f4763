"""Comparing Spark results with DuckDB results and with plain Python."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

TABLES = [
    "messages", "catalog_sales", "warehouse", "shipments", "car_listing_lines", "delivered_objects",
    "file_listing", "source_columns", "topic_rules",
]


def norm(v):
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def spark_rows(df) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def duck_rows(sql: str, source_dir: str) -> Counter:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return Counter(tuple(norm(x) for x in r) for r in con.execute(sql).fetchall())


def assert_same(df, sql: str, source_dir: str):
    got, want = spark_rows(df), duck_rows(sql, source_dir)
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"missing {list(missing.items())[:3]} extra {list(extra.items())[:3]}"


_DUCK_TO_SPARK = {
    "BIGINT": "bigint", "INTEGER": "int", "VARCHAR": "string", "DOUBLE": "double", "BLOB": "binary",
    "BOOLEAN": "boolean", "TIMESTAMP WITH TIME ZONE": "timestamp", "TIMESTAMP": "timestamp_ntz", "DATE": "date",
}


def duck_types(sql: str, source_dir: str) -> list[tuple[str, str]]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return [(c, _DUCK_TO_SPARK.get(str(t), str(t))) for c, t in zip(rel.columns, rel.types)]


def assert_same_schema(df, sql: str, source_dir: str):
    want = duck_types(sql, source_dir)
    got = [(c, t) for c, t in df.dtypes]
    assert got == want, f"{got} != {want}"
