"""Projections, retyping and row filters."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NullType


def select_all(df: DataFrame) -> DataFrame:
    """Every column of every row."""
    return df.select("*")


def resolve_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """The table's own spelling of each requested name, matched ignoring case."""
    by_lower: dict[str, list[str]] = {}
    for c in df.columns:
        by_lower.setdefault(c.lower(), []).append(c)
    out = []
    for name in names:
        found = by_lower.get(name.lower(), [])
        if len(found) != 1:
            raise ValueError(f"column {name!r} matches {len(found)} columns of {df.columns}")
        out.append(found[0])
    return out


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Pick and reorder columns; names match regardless of case."""
    return df.select(*[F.col(f"`{c}`") for c in resolve_columns(df, names)])


def apply_mapping(df: DataFrame, mapping: Sequence[tuple[str, str, str]]) -> DataFrame:
    """One projection of ``(source, target, type)`` triples; failed casts give null.

    Columns not named are dropped.
    """
    return df.select(*[F.col(f"`{src}`").try_cast(dtype).alias(dst) for src, dst, dtype in mapping])


def null_type_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NullType)]


def drop_null_fields(df: DataFrame, drop_all_null: bool = False) -> DataFrame:
    """Remove columns of null type, and optionally columns with no value at all.

    The opt-in mode costs one aggregation pass that counts the values of every
    column; only the one-row result reaches the driver.
    """
    out = df.drop(*null_type_columns(df))
    if drop_all_null and out.columns:
        counts = out.agg(*[F.count(F.col(f"`{c}`")).alias(c) for c in out.columns]).first()
        empty = [c for c in out.columns if counts[c] == 0]
        out = out.drop(*empty)
    return out


def filter_rows(df: DataFrame, predicate: Column) -> DataFrame:
    """Keep rows where the predicate is true; false and unknown drop out."""
    return df.where(predicate)


def incremental_extract(df: DataFrame, column: str, cutoff) -> DataFrame:
    """Rows at or after a cutoff; a null cutoff column leaves the row out.

    A plain column comparison, so the reader pushes it into the scan or the
    database query.
    """
    return df.where(F.col(column) >= F.lit(cutoff))


def python_row_filter(df: DataFrame, keep: Callable[[Row], bool]) -> DataFrame:
    """Filter with any Python function of the whole record.

    This is the slow path: each row crosses to a Python worker, in Arrow
    batches.  Prefer :func:`filter_rows` with a Column predicate, which the
    optimizer can push into the scan.
    """
    from lakefeed.session import ship_package

    ship_package(df.sparkSession)
    cols = df.columns

    def _keep(record: Row) -> bool:
        return bool(keep(record))

    udf = F.udf(_keep, BooleanType(), useArrow=True)
    return df.where(udf(F.struct(*[F.col(f"`{c}`") for c in cols])))


def prepare_heart_rate(heart: DataFrame) -> DataFrame:
    """Shape decoded heart-rate rows for charting: rename, retype, filter."""
    return heart.where(F.col("userId").isNotNull() & F.col("heartRate").isNotNull()).select(
        F.col("userId").alias("user"),
        F.col("rateType").alias("rate_type"),
        F.col("heartRate").cast("int").alias("heart_rate"),
        F.col("dateTime").alias("reading_time"),
    )
