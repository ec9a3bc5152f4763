"""Writing tables to the lake as Parquet, CSV or JSON.

Before a batch write the rows are rebalanced (an adaptive-execution hint that
coalesces small partitions and splits big ones) so each output file is near
the advisory partition size instead of one file per shuffle partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakefeed.operators.transforms import null_type_columns
from lakefeed.session import join_path


def _rebalance(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Hint adaptive execution to size output partitions evenly."""
    return df.hint("rebalance", *by) if by else df.hint("rebalance")


def write_parquet(
    df: DataFrame,
    root: str,
    table: str | None = None,
    mode: str = "append",
    partition_by: Sequence[str] = (),
    dynamic_overwrite: bool = False,
) -> str:
    """Write ``df`` to ``<root>/<table>`` (or ``root``) and return the folder.

    ``mode='append'`` adds files; ``'overwrite'`` replaces the folder's content.
    With ``dynamic_overwrite`` only the partitions present in ``df`` are
    replaced, so a rerun of an incremental extract adds no duplicates.
    """
    path = join_path(root, table) if table else root
    writer = _rebalance(df, partition_by).write.mode(mode)
    if dynamic_overwrite:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


# CSV dialect shared by the CSV writer and reader: a header line, comma,
# double-quote quoting with doubled inner quotes, no escape character, and
# spaces kept.  Empty strings are written quoted ("") and nulls as nothing, so
# the two read back apart.
CSV_DIALECT = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": '""',
    "nullValue": "",
}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write CSV with a header; columns of null type are dropped first."""
    clean = df.drop(*null_type_columns(df))
    _rebalance(clean, ()).write.mode(mode).options(**CSV_DIALECT).csv(path)
    return path


def land_partitioned_extract(df: DataFrame, root: str, table: str, partition_col: str, cutoff) -> DataFrame:
    """Land an extract partitioned by one column, replacing only the partitions it holds.

    Returns the landed rows from ``cutoff`` on, read back with the extract's
    column order and types; rows of earlier runs below it stay in the lake.
    """
    spark = df.sparkSession
    types = {f.name: f.dataType for f in df.schema.fields}
    path = write_parquet(df, root, table, mode="overwrite", partition_by=[partition_col], dynamic_overwrite=True)
    back = spark.read.parquet(path)
    kept = back.select(*[F.col(f"`{c}`").cast(types[c]).alias(c) for c in df.columns])
    return kept.where(F.col(f"`{partition_col}`") >= F.lit(cutoff))


def write_json(df: DataFrame, path: str, mode: str = "append", partition_by: Sequence[str] = ()) -> str:
    """JSON lines, one object per row, nulls written as null."""
    writer = _rebalance(df, partition_by).write.mode(mode).option("ignoreNullFields", "false").option(
        "timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.json(path)
    return path
