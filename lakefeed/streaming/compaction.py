"""Merging the small files of a landed table while its stream goes on.

The landing stream's folder and its log stay as they are.  Merged files lie in a
folder of their own, beside a list of swaps: files that no longer count and
files that count in their place.  A merge takes effect when its swaps are
added, as one file; a job stopped before that has changed nothing.  Readers take
the stream's files and the swaps together (:func:`read_compacted`).  Replaced
files are left for the lake's own retention rules, since readers may still use
them.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lakefeed.functions.timestamps import INGEST_COLUMNS
from lakefeed.session import join_path

MIB = 1024 * 1024
TARGET_BYTES = 64 * MIB
SWAPS = "file string, counts boolean"


def _swaps(spark: SparkSession, merged: str) -> DataFrame | None:
    try:
        return spark.read.schema(SWAPS).parquet(join_path(merged, "swaps"))
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def _plain(file: str) -> str:
    """A file's address with one slash after its scheme: Spark writes local ones with one or three."""
    scheme, _, path = file.partition(":")
    return f"{scheme}:/{path.lstrip('/')}"


def _table_files(spark: SparkSession, landed: str, merged: str) -> tuple[list[str], list[str]]:
    """The landed and the merged files that make up the table now."""
    swaps = _swaps(spark, merged)
    known = swaps.collect() if swaps is not None else []
    gone = {_plain(r.file) for r in known if not r.counts}
    return (
        [f for f in spark.read.parquet(landed).inputFiles() if _plain(f) not in gone],
        [r.file for r in known if r.counts and _plain(r.file) not in gone],
    )


def _read_files(spark: SparkSession, schema: StructType, base: str, files: Sequence[str]) -> DataFrame:
    """Rows of the given files, with the file each comes from and its size."""
    if not files:
        return spark.createDataFrame([], schema).select("*", F.lit("").alias("__file"), F.lit(0).cast("bigint").alias("__bytes"))
    rows = spark.read.schema(schema).option("basePath", base).parquet(*files)
    return rows.select(*schema.names, F.col("_metadata.file_path").alias("__file"), F.col("_metadata.file_size").alias("__bytes"))


def _table_rows(spark: SparkSession, landed: str, merged: str, schema: StructType) -> DataFrame:
    own, new = _table_files(spark, landed, merged)
    return _read_files(spark, schema, landed, own).unionByName(_read_files(spark, schema, join_path(merged, "files"), new))


def read_compacted(spark: SparkSession, landed: str, merged: str, schema: StructType) -> DataFrame:
    """The landed table's rows, each from the one file that counts."""
    return _table_rows(spark, landed, merged, schema).select(*schema.names)


def _folders(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows and files of every partition folder, its bytes, and whether it needs merging.

    It does if it has several files and either fits into one, or has more than
    one file under half the target.
    """
    files = rows.groupBy(*keys, "__file", "__bytes").agg(F.count(F.lit(1)).alias("rows"))
    small = F.sum((F.col("__bytes") < TARGET_BYTES // 2).cast("int"))
    folders = files.groupBy(*keys).agg(
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("files"), F.sum("__bytes").alias("bytes"), small.alias("small")
    )
    return folders.withColumn("needed", (F.col("files") > 1) & ((F.col("bytes") <= TARGET_BYTES) | (F.col("small") > 1)))


def _merge_once(spark: SparkSession, landed: str, merged: str, schema: StructType, keys: Sequence[str]) -> bool:
    rows = _table_rows(spark, landed, merged, schema)
    crowded = _folders(rows, keys).where("needed").withColumn("parts", F.greatest(F.lit(1), F.floor(F.col("bytes") / TARGET_BYTES)))
    chosen = crowded.select(*[F.col(k).alias(f"__{k}") for k in keys], "parts")
    inside = [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys]
    old = [r[0] for r in rows.join(chosen, inside).select("__file").distinct().collect()]
    if not old:
        return False
    # Equal rows share a part; which rows meet does not depend on the order they are read in.
    part = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in schema.names]), F.col("parts"))
    dealt = rows.join(chosen, inside).select(*schema.names, part.alias("part"))
    path = join_path(merged, "files", f"run={uuid.uuid4().hex[:12]}")
    dealt.repartition(*keys, "part").write.partitionBy(*keys, "part").parquet(path)
    new = spark.read.parquet(path).inputFiles()
    swaps = [(f, False) for f in old] + [(f, True) for f in new]
    spark.createDataFrame(swaps, SWAPS).coalesce(1).write.mode("append").parquet(join_path(merged, "swaps"))
    return True


def compact(
    spark: SparkSession, landed: str, merged: str, schema: StructType, keys: Sequence[str] = INGEST_COLUMNS
) -> DataFrame:
    """Merge each partition folder's files towards 64 MiB; rows and files of every folder, before and after.

    ``landed`` is the stream's table folder, ``merged`` the folder for merged
    files and swaps.  One merge may run at a time, beside any number of readers
    and the stream itself; what lands meanwhile is merged by a later run.
    A second run over the same files rewrites nothing.
    """
    schema = StructType([f if f.name not in keys else StructField(f.name, StringType()) for f in schema.fields])
    before = _folders(_table_rows(spark, landed, merged, schema), keys).select(*keys, F.col("files").alias("files_before"))
    # Merged files compress better, so a folder may fit into fewer of them than thought.
    while _merge_once(spark, landed, merged, schema, keys):
        pass
    after = _folders(_table_rows(spark, landed, merged, schema), keys).select(*keys, "rows", F.col("files").alias("files_after"))
    return after.join(before, list(keys)).select(*keys, "rows", "files_before", "files_after")
