"""Database extraction jobs: whole tables, incremental extracts, onboarding and round trips.

Every job takes JDBC connection options (see :mod:`lakefeed.sources.jdbc`);
secrets in them are never logged.  Landed folders are ``<lake>/<table>``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakefeed.operators import keys, listings, quality, transforms
from lakefeed.schemas import CAR_LISTING_DDL_TYPES, CAR_LISTING_FIELDS, CAR_LISTING_WIDTHS, SHIPMENTS
from lakefeed.session import ensure_utc, join_path
from lakefeed.sinks import files
from lakefeed.sinks import jdbc as jdbc_sink
from lakefeed.sources import catalog, jdbc
from lakefeed.sources import files as lake_files

SOLD_DATE_CUTOFF = 2452539


def table_options(options: Mapping[str, str], table: str) -> dict[str, str]:
    out = dict(options)
    out["dbtable"] = jdbc_sink.quote(table)
    return out


def land_table(spark: SparkSession, options: Mapping[str, str], table: str, lake_root: str) -> DataFrame:
    """Copy a whole table to ``<lake>/<table>``; a rerun replaces the copy."""
    src = jdbc.read_table(spark, table_options(options, table))
    path = files.write_parquet(src, lake_root, table, mode="overwrite")
    return spark.read.parquet(path)


def land_incremental(
    spark: SparkSession,
    options: Mapping[str, str],
    table: str,
    lake_root: str,
    cutoff_col: str,
    cutoff,
    splits: int | None = None,
    split_col: str | None = None,
) -> DataFrame:
    """Rows at or after a cutoff, landed partitioned by the cutoff column.

    The cutoff is a plain comparison, so the database applies it.  Only the
    partitions present in this extract are replaced, so rerunning with the
    same cutoff leaves the landed data equal to one run.
    """
    opts = table_options(options, table)
    src = jdbc.read_numeric_splits(spark, opts, split_col, splits, None) if splits and split_col else jdbc.read_table(spark, opts)
    extract = transforms.incremental_extract(src, cutoff_col, cutoff)
    return files.land_partitioned_extract(extract, lake_root, table, cutoff_col, cutoff)


# -- used-car listings ---------------------------------------------------------

CAR_TABLE = "car_listings"


def onboard_car_listings(
    spark: SparkSession,
    lines: DataFrame,
    options: Mapping[str, str],
    lake_root: str,
    database: str = "cars",
) -> dict[str, DataFrame]:
    """Bulk-load listing CSV lines into a keyed table, then publish two lake layers.

    Steps, in order: parse the lines (header skipped, dialect as in
    :mod:`lakefeed.functions.csv_text`), report rejected lines, cut text to
    the declared widths and report what was cut, number the rows 1..n by
    (file, line), create the keyed table with its widths and load it, then
    read it back to write the raw CSV layer and the typed Parquet layer,
    register both, and preview the typed one.
    """
    ensure_utc(spark)
    parsed = listings.parse_listing_lines(lines)
    rejected = listings.rejected(parsed)
    rows = listings.loaded(parsed)
    cut_report = quality.width_violations(rows, CAR_LISTING_WIDTHS)
    cut = listings.cut_to_width(rows, CAR_LISTING_WIDTHS)
    numbered = keys.surrogate_key(cut, ["file_name", "line_no"]).select("id", *CAR_LISTING_FIELDS)
    types = {"id": "BIGINT", **CAR_LISTING_DDL_TYPES}
    jdbc_sink.load_table(numbered, options, CAR_TABLE, types, primary_key=["id"])
    stored = jdbc.read_table(spark, table_options(options, CAR_TABLE))
    stored = stored.select(*[F.col(c) for c in ["id", *CAR_LISTING_FIELDS]])
    typed = stored.select(
        F.col("id").cast("bigint"), *[F.col(c).cast(t) for c, t in _CAR_SPARK_TYPES.items()]
    )
    raw_path = files.write_csv(typed, join_path(lake_root, "raw", CAR_TABLE), mode="overwrite")
    typed_path = files.write_parquet(typed, join_path(lake_root, "semantic"), CAR_TABLE, mode="overwrite")
    for layer, path, fmt in (("raw", raw_path, "csv"), ("semantic", typed_path, "parquet")):
        spark.sql(f"DROP TABLE IF EXISTS {catalog.qualified(database + '_' + layer, CAR_TABLE)}")
        catalog.external_table(spark, f"{database}_{layer}", CAR_TABLE, typed.schema, path, fmt=fmt)
    published = spark.read.parquet(typed_path)
    return {
        "published": published,
        "preview": published.limit(10),
        "rejected": rejected,
        "cut": cut_report,
    }


_CAR_SPARK_TYPES = {
    "maker_key": "string", "model_key": "string", "mileage": "int", "engine_power": "int",
    "registration_date": "timestamp_ntz", "fuel": "string", "paint_color": "string", "car_type": "string",
    **{f"feature_{i}": "string" for i in range(1, 9)}, "price": "int", "sold_at": "timestamp_ntz",
}


# -- shipments round trip ------------------------------------------------------

SHIPMENTS_TABLE = "shipments"
SHIPMENT_TEXT_TYPES = {
    "orig_cfs_area": "VARCHAR(20)", "dest_cfs_area": "VARCHAR(20)", "sctg": "VARCHAR(10)",
    "temp_cntl_yn": "VARCHAR(1)", "export_yn": "VARCHAR(1)", "export_cntry": "VARCHAR(1)", "hazmat": "VARCHAR(1)",
}


def shipment_round_trip(
    spark: SparkSession, shipments: DataFrame, options: Mapping[str, str], lake_root: str, splits: int = jdbc.DEFAULT_SPLITS
) -> DataFrame:
    """Shipments through the database and a quarter-partitioned Parquet copy.

    Load the rows into a keyed table; read them back in parallel splits on
    ``shipmt_id``; drop columns that hold no value; write Parquet partitioned by
    quarter; register the copy and discover its quarter partitions; return the
    ten lowest ids of quarter 2.
    """
    jdbc_sink.load_table(shipments, options, SHIPMENTS_TABLE, SHIPMENT_TEXT_TYPES, primary_key=["shipmt_id"])
    back = jdbc.read_numeric_splits(spark, table_options(options, SHIPMENTS_TABLE), "shipmt_id", splits, None)
    back = back.select(*[F.col(f.name).cast(f.dataType) for f in SHIPMENTS.fields])
    cleaned = transforms.drop_null_fields(back, drop_all_null=True)
    path = files.write_parquet(cleaned, lake_root, SHIPMENTS_TABLE, mode="overwrite", partition_by=["quarter"])
    data_schema = cleaned.schema
    catalog.create_database(spark, "lake")
    spark.sql("DROP TABLE IF EXISTS lake.shipments_by_quarter")
    table_schema = StructType([f for f in data_schema.fields if f.name != "quarter"]).add("quarter", "string")
    catalog.external_table(spark, "lake", "shipments_by_quarter", table_schema, path, partition_columns=["quarter"])
    copy = lake_files.partitioned_scan(spark, path, data_schema, ["quarter"])
    q2 = copy.where(F.col("quarter") == F.lit("2")).orderBy("shipmt_id").limit(10)
    return q2.select(*[
        (F.col(f.name) if f.name in cleaned.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in SHIPMENTS.fields
    ])
