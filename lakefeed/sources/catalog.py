"""The catalog: external tables, reading by name, schema and partition discovery."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def qualified(database: str, table: str) -> str:
    return f"{quote(database)}.{quote(table)}"


def create_database(spark: SparkSession, database: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(database)}")


def external_table(
    spark: SparkSession,
    database: str,
    table: str,
    schema: StructType,
    location: str,
    fmt: str = "parquet",
    partition_columns: Sequence[str] = (),
    recover: bool = True,
) -> str:
    """Declare a typed table over an existing folder, creating the database if needed.

    Declaring it again when both exist changes nothing; dropping the table
    leaves the files.  Partitioned tables get their folders registered, unless
    ``recover`` is false.
    """
    create_database(spark, database)
    name = qualified(database, table)
    cols = ", ".join(f"{quote(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
    parts = f" PARTITIONED BY ({', '.join(quote(c) for c in partition_columns)})" if partition_columns else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING {fmt}{parts} LOCATION '{location}'")
    if partition_columns and recover:
        recover_partitions(spark, f"{database}.{table}")
    return f"{database}.{table}"


def recover_partitions(spark: SparkSession, name: str) -> None:
    """Register partition folders found under a table's location.

    A folder written by a streaming file sink lists its own files in its
    metadata log, and Spark serves it as one unpartitioned relation; there is
    nothing to recover then.
    """
    try:
        spark.catalog.recoverPartitions(name)
    except AnalysisException as err:
        if "NOT_A_PARTITIONED_TABLE" not in str(err):
            raise


def catalog_scan(spark: SparkSession, name: str) -> DataFrame:
    """A registered table by its qualified ``database.table`` name (any case)."""
    return spark.table(name)


def recreate_table(
    spark: SparkSession, df: DataFrame, database: str, table: str, location: str, fmt: str = "parquet"
) -> str:
    """Drop the table if it exists, create it again over ``location`` and fill it with ``df``'s rows.

    The rows replace whatever the folder held, so running the job twice gives
    the same table.
    """
    create_database(spark, database)
    name = qualified(database, table)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    df.write.format(fmt).mode("overwrite").save(location)
    cols = ", ".join(f"{quote(f.name)} {f.dataType.simpleString()}" for f in df.schema.fields)
    spark.sql(f"CREATE TABLE {name} ({cols}) USING {fmt} LOCATION '{location}'")
    return f"{database}.{table}"


def register_folder(spark: SparkSession, database: str, table: str, path: str, fmt: str = "parquet") -> tuple[str, StructType]:
    """Infer a folder's schema and register it as an external table.

    An earlier registration under the same name is replaced (its files stay).
    """
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true").option("inferSchema", "true")
    schema = reader.load(path).schema
    spark.sql(f"DROP TABLE IF EXISTS {qualified(database, table)}")
    return external_table(spark, database, table, schema, path, fmt), schema


def schema_rows(table: str, schema: StructType) -> list[tuple[str, int, str, str]]:
    """(table, 1-based position, column, Spark type name) for each column."""
    return [(table, i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(schema.fields)]


# -- partitions and exclusions over a file listing ---------------------------

def _component_hidden(component: Column) -> Column:
    return component.startswith("_") | component.startswith(".")


def data_files(listing: DataFrame, root: str) -> DataFrame:
    """Listing rows under ``root`` that are data files.

    A data file's name does not start with ``_`` or ``.``, does not end in
    ``.tmp``, and no folder on its way is ``checkpoint``, ``_spark_metadata``
    or ``_temporary``.
    """
    root = root.rstrip("/") + "/"
    rel = F.substring(F.col("path"), len(root) + 1, 1 << 30)
    parts = F.split(rel, "/")
    name = F.element_at(parts, -1)
    folders = F.slice(parts, 1, F.size(parts) - 1)
    bad_folder = F.exists(folders, lambda d: d.isin("checkpoint", "_spark_metadata", "_temporary"))
    keep = ~_component_hidden(name) & ~name.endswith(".tmp") & ~bad_folder & (F.length(name) > 0)
    return listing.where(F.col("path").startswith(root)).withColumn("__folders", folders).where(keep)


def partitioned_files(listing: DataFrame, roots: Sequence[str]) -> DataFrame:
    """Data files under the table roots with their ``table_root`` and ``partition``.

    The partition is the ordered list of ``key=value`` folder names between
    the root and the file, joined by ``/``, as written.
    """
    partition = F.array_join(F.filter("__folders", lambda d: d.contains("=")), "/").alias("partition")
    found = [data_files(listing, root).select(F.lit(root).alias("table_root"), partition, "size_bytes", "modified_at") for root in roots]
    return reduce(DataFrame.unionByName, found)


def partition_values(listing: DataFrame, roots: Sequence[str]) -> DataFrame:
    """Per (table root, partition path) the data files and their summed bytes."""
    return partitioned_files(listing, roots).groupBy("table_root", "partition").agg(
        F.count(F.lit(1)).alias("files"), F.sum("size_bytes").cast("bigint").alias("bytes")
    )


def glob_regex(glob: str) -> str:
    """Anchored regex of a path glob: ``*`` within a folder name, ``**`` across folders."""
    out = []
    i = 0
    while i < len(glob):
        if glob.startswith("**", i):
            out.append(".*")
            i += 2
        elif glob[i] == "*":
            out.append("[^/]*")
            i += 1
        elif glob[i] == "?":
            out.append("[^/]")
            i += 1
        else:
            out.append(re.escape(glob[i]))
            i += 1
    return "^" + "".join(out) + "$"


def files_without_excluded(listing: DataFrame, root: str, exclude: Sequence[str]) -> DataFrame:
    """Paths under ``root`` that no exclusion glob matches and that are not hidden.

    Globs are matched against the path relative to the root, case-sensitively.
    Any path component starting with ``_`` or ``.`` hides the file.
    """
    root = root.rstrip("/") + "/"
    rel = F.substring(F.col("path"), len(root) + 1, 1 << 30)
    hidden = F.exists(F.split(rel, "/"), _component_hidden)
    excluded = F.lit(False)
    for g in exclude:
        excluded = excluded | rel.rlike(glob_regex(g))
    return listing.where(F.col("path").startswith(root) & ~hidden & ~excluded).select("path", "size_bytes")


# -- database catalog --------------------------------------------------------

def like_regex(pattern: str) -> str:
    """Anchored regex of a catalog pattern where only ``%`` is a wildcard."""
    return "^" + ".*".join(re.escape(p) for p in pattern.split("%")) + "$"


def matching_columns(columns: DataFrame, include: str) -> DataFrame:
    """Column rows of source tables matching an include path ``db/table``.

    Database and table parts are compared case-sensitively; ``%`` matches any
    run of characters and every other character, ``_`` included, matches
    itself.  Repeated catalog rows count once.
    """
    db_part, _, table_part = include.partition("/")
    cond = F.col("db_name").rlike(like_regex(db_part)) & F.col("table_name").rlike(like_regex(table_part or "%"))
    picked = columns.where(cond).dropDuplicates(["db_name", "table_name", "ordinal_position"])
    return picked.select(
        "db_name", "table_name", F.col("ordinal_position").cast("int"), "column_name", "data_type",
        (F.col("is_nullable") != F.lit("NO")).alias("nullable"),
    )


# Spark types of the source database's column types.
SOURCE_TYPES = {
    "bigint": "bigint",
    "int": "int",
    "integer": "int",
    "double": "double",
    "varchar": "string",
    "text": "string",
    "datetime": "timestamp_ntz",
}
