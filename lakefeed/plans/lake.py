"""Jobs that write tables to the lake and discover what is stored there.

Each job takes the Spark session and the folder holding the source tables.
Written folders live under the session's shared root; a job that writes
returns what it wrote, read back from the files.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakefeed.functions.timestamps import INGEST_COLUMNS
from lakefeed.schemas import SENSOR, SHIPMENTS, WAREHOUSE
from lakefeed.session import join_path, read_source, run_folder
from lakefeed.sinks import files
from lakefeed.sources import catalog, crawl
from lakefeed.sources import files as lake_files

LANDING_ROOT = "lake/sensor_landing/"
SHIPMENTS_ROOT = "lake/shipments/"
LAST_CRAWL = datetime(2026, 3, 15, tzinfo=timezone.utc)
LANDING_EXCLUDES = ["checkpoint/**", "_spark_metadata/**"]


def parquet_sink(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """Append shipments to ``<root>/shipments`` and read the folder back."""
    root = output_root or run_folder(spark, "parquet_sink")
    path = files.write_parquet(read_source(spark, source_dir, "shipments"), root, "shipments", mode="append")
    return spark.read.parquet(path)


def partitioned_sink(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """Write shipments with one folder per quarter; rows per folder."""
    root = output_root or run_folder(spark, "partitioned_sink")
    ships = read_source(spark, source_dir, "shipments")
    path = files.write_parquet(ships, root, "shipments", mode="overwrite", partition_by=["quarter"])
    back = lake_files.partitioned_scan(spark, path, SHIPMENTS, ["quarter"])
    return back.groupBy("quarter").agg(F.count(F.lit(1)).alias("rows"))


PARQUET_SINK_SQL = "SELECT * FROM shipments"
PARTITIONED_SINK_SQL = "SELECT CAST(quarter AS VARCHAR) AS quarter, count(*) AS rows FROM shipments GROUP BY 1"


def csv_sink(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """Write warehouses as CSV and read them back with the declared types."""
    path = (output_root or run_folder(spark, "csv_sink")) + "/warehouse"
    files.write_csv(read_source(spark, source_dir, "warehouse"), path)
    return lake_files.csv_read(spark, path, WAREHOUSE)


CSV_SINK_SQL = "SELECT * FROM warehouse"


def lake_tables(spark: SparkSession, lake_root: str, database: str) -> dict[str, Callable[[DataFrame], int]]:
    """The landing and shipment tables by their root, declared in ``database``: each registers partitions with its table."""
    found = {}
    for root, schema, keys in ((LANDING_ROOT, SENSOR, INGEST_COLUMNS), (SHIPMENTS_ROOT, SHIPMENTS, ["quarter"])):
        location = join_path(lake_root, root)
        name = crawl.declare_table(spark, database, root.rstrip("/").rpartition("/")[2], schema, keys, location)
        found[root] = partial(crawl.register_partitions, spark, name, keys, location)
    return found


def discover_partitions(
    spark: SparkSession, source_dir: str, lake_root: str | None = None, database: str = "discovered_lake"
) -> DataFrame:
    """Partitions, data files and bytes of the landing and shipment tables, each registered with its table.

    ``lake_root`` is the folder that the listed paths start from.
    """
    found = catalog.partition_values(read_source(spark, source_dir, "file_listing"), [LANDING_ROOT, SHIPMENTS_ROOT])
    for root, register in lake_tables(spark, lake_root or run_folder(spark, "discovered"), database).items():
        register(found.where(F.col("table_root") == root))
    return found


def incremental_crawl(
    spark: SparkSession, source_dir: str, last_crawl: datetime = LAST_CRAWL, lake_root: str | None = None, database: str = "crawled_lake"
) -> DataFrame:
    """Partitions that were added or changed since the last crawl; added ones are registered with their table.

    A table that is new to the catalog first gets the partitions known before
    that crawl.
    """
    listing = read_source(spark, source_dir, "file_listing")
    roots = [LANDING_ROOT, SHIPMENTS_ROOT]
    known = catalog.partition_values(listing.where(F.col("modified_at") < F.lit(last_crawl)), roots)
    changes = crawl.changed_partitions(listing, roots, last_crawl)
    for root, register in lake_tables(spark, lake_root or run_folder(spark, "crawled"), database).items():
        register(known.where(F.col("table_root") == root))
        register(changes.where((F.col("table_root") == root) & (F.col("status") == "added")))
    return changes


_DATA_FILES = """
SELECT '{root}' AS table_root, path, size_bytes, string_split(substr(path, {start}), '/') AS parts
FROM file_listing WHERE starts_with(path, '{root}')
"""
DISCOVER_PARTITIONS_SQL = " UNION ALL ".join(
    f"""
    SELECT table_root, array_to_string(list_filter(parts[1:len(parts) - 1], lambda x: contains(x, '=')), '/') AS partition,
           count(*) AS files, CAST(sum(size_bytes) AS BIGINT) AS bytes
    FROM ({_DATA_FILES.format(root=root, start=len(root) + 1)})
    WHERE NOT (parts[len(parts)] LIKE '\\_%' ESCAPE '\\' OR parts[len(parts)] LIKE '.%')
      AND NOT parts[len(parts)] LIKE '%.tmp' AND parts[len(parts)] <> ''
      AND len(list_filter(parts[1:len(parts) - 1], lambda x: x IN ('checkpoint', '_spark_metadata', '_temporary'))) = 0
    GROUP BY table_root, partition
    """
    for root in (LANDING_ROOT, SHIPMENTS_ROOT)
)


INCREMENTAL_CRAWL_SQL = """
WITH found AS (
  SELECT regexp_extract(path, '^lake/(sensor_landing|shipments)/') AS table_root, string_split(path, '/') AS parts, size_bytes,
         modified_at >= TIMESTAMPTZ '2026-03-15 00:00:00+00' AS fresh
  FROM file_listing
  WHERE NOT regexp_matches(path, '/(checkpoint|_spark_metadata|_temporary)/') AND NOT regexp_matches(path, '(/[_.][^/]*|[.]tmp|/)$')
)
SELECT table_root, array_to_string(list_filter(parts[3:len(parts) - 1], lambda x: contains(x, '=')), '/') AS partition,
       CASE WHEN bool_and(fresh) THEN 'added' ELSE 'changed' END AS status, count(*) FILTER (WHERE fresh) AS new_files,
       CAST(sum(size_bytes) FILTER (WHERE fresh) AS BIGINT) AS new_bytes
FROM found WHERE table_root <> '' GROUP BY 1, 2 HAVING bool_or(fresh)
"""


def discover_with_exclusions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Data files of the landing table, skipping checkpoint and metadata folders."""
    listing = read_source(spark, source_dir, "file_listing")
    return catalog.files_without_excluded(listing, LANDING_ROOT, LANDING_EXCLUDES)


DISCOVER_WITH_EXCLUSIONS_SQL = f"""
SELECT path, size_bytes FROM file_listing
WHERE starts_with(path, '{LANDING_ROOT}')
  AND NOT regexp_matches(substr(path, {len(LANDING_ROOT) + 1}), '(^|/)[_.]')
  AND NOT regexp_matches(substr(path, {len(LANDING_ROOT) + 1}), '^checkpoint/')
  AND NOT regexp_matches(substr(path, {len(LANDING_ROOT) + 1}), '^_spark_metadata/')
"""


def discover_jdbc_tables(
    spark: SparkSession, source_dir: str, include: str = "testdb/%", database: str = "source_catalog"
) -> DataFrame:
    """Source tables matching an include path, registered in the catalog.

    ``source_columns`` is the source database's column catalog.  Each matched
    table is declared in ``database`` with its Spark column types, so it can be
    queried once its rows are extracted.
    """
    columns = catalog.matching_columns(read_source(spark, source_dir, "source_columns"), include)
    register_source_tables(spark, columns, database)
    return columns


DISCOVER_JDBC_TABLES_SQL = """
SELECT DISTINCT db_name, table_name, ordinal_position, column_name, data_type, is_nullable <> 'NO' AS nullable
FROM source_columns WHERE db_name = 'testdb'
"""


def register_source_tables(spark: SparkSession, columns: DataFrame, database: str, max_columns: int = 100_000) -> list[str]:
    """Declare one catalog table per matched source table.

    Only column metadata reaches the driver, and its size is checked.
    """
    rows = columns.orderBy("db_name", "table_name", "ordinal_position").limit(max_columns + 1).collect()
    if len(rows) > max_columns:
        raise ValueError("too many source columns to register at once; narrow the include path")
    tables: dict[tuple[str, str], list] = {}
    for r in rows:
        tables.setdefault((r["db_name"], r["table_name"]), []).append(r)
    catalog.create_database(spark, database)
    root = run_folder(spark, "source_catalog")
    names, seen = [], set()
    for (db, table), cols in tables.items():
        base = re.sub(r"[^a-z0-9_]", "_", f"{db}__{table}".lower())
        name, n = base, 1
        while name in seen:
            n += 1
            name = f"{base}_{n}"
        seen.add(name)
        ddl = ", ".join(
            f"{catalog.quote(c['column_name'])} {catalog.SOURCE_TYPES.get(c['data_type'].lower(), 'string')}" for c in cols
        )
        props = f"TBLPROPERTIES ('source_db' = '{db}', 'source_table' = '{table.replace(chr(39), '')}')"
        spark.sql(f"DROP TABLE IF EXISTS {catalog.qualified(database, name)}")
        spark.sql(
            f"CREATE TABLE {catalog.qualified(database, name)} ({ddl}) USING parquet "
            f"LOCATION '{root}/{len(names)}' {props}"
        )
        names.append(f"{database}.{name}")
    return names
