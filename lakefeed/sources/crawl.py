"""Crawling a lake: what was added since the last time, and registering new partitions.

The catalog is the crawl's memory.  A registered table has its partition columns
and one more, ``folder``, with the partition's path as written: two folders
may spell one partition differently, and both belong to the table.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from itertools import batched
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from lakefeed.session import join_path
from lakefeed.sources import catalog

FOLDER = "folder"
#: Partitions that one statement adds.
TOGETHER = 200
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def changed_partitions(listing: DataFrame, roots: Sequence[str], last_crawl: datetime) -> DataFrame:
    """Partitions with data files modified at or after ``last_crawl``.

    ``status`` is ``added`` if all of a partition's files are that new, else
    ``changed``; ``new_files`` and ``new_bytes`` count only the new ones.
    """
    new = F.col("modified_at") >= F.lit(last_crawl)
    found = catalog.partitioned_files(listing, roots).groupBy("table_root", "partition").agg(
        F.count(F.when(new, 1)).alias("new_files"), F.sum(F.when(new, F.col("size_bytes"))).cast("bigint").alias("new_bytes"),
        F.count(F.when(~new, 1)).alias("old_files"),
    )
    status = F.when(F.col("old_files") == 0, "added").otherwise("changed").alias("status")
    return found.where("new_files > 0").select("table_root", "partition", status, "new_files", "new_bytes")


def declare_table(spark: SparkSession, database: str, table: str, schema: StructType, keys: Sequence[str], location: str) -> str:
    """Declare an external Parquet table that partitions can be registered with; an existing one stays."""
    columns = StructType([f for f in schema.fields if f.name not in keys])
    for key in [*keys, FOLDER]:
        columns = columns.add(key, StringType())
    return catalog.external_table(spark, database, table, columns, location, partition_columns=[*keys, FOLDER], recover=False)


def registered_folders(spark: SparkSession, name: str) -> set[str]:
    """The folders whose partitions a table has."""
    return {unquote(r[0].rpartition(f"/{FOLDER}=")[2]) for r in spark.sql(f"SHOW PARTITIONS {name}").collect()}


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _added(folder: str, keys: Sequence[str], location: str) -> str:
    """One partition of an ``ADD PARTITION`` statement; key names match in any case."""
    values = {k.lower(): unquote(v) for k, _, v in (part.partition("=") for part in folder.split("/"))}
    spec = [f"{catalog.quote(k)} = {_text(values.get(k.lower(), NO_VALUE))}" for k in keys]
    return f"PARTITION ({', '.join(spec)}, {FOLDER} = {_text(folder)}) LOCATION {_text(join_path(location, folder))}"


def register_partitions(spark: SparkSession, name: str, keys: Sequence[str], location: str, partitions: DataFrame) -> int:
    """Add the folders of ``partitions`` that the table does not have yet; returns how many there were.

    Earlier registrations are never touched.  Only names of partitions reach
    the driver, as they do in every statement about them.
    """
    known = registered_folders(spark, name)
    fresh = sorted({r[0] for r in partitions.select("partition").distinct().toLocalIterator()} - known - {""})
    for some in batched(fresh, TOGETHER):
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS " + " ".join(_added(folder, keys, location) for folder in some))
    return len(fresh)
