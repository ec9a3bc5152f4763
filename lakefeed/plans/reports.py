"""The warehouse report: extract, land, aggregate, publish.

Three steps run in order, each reading what the previous one landed:

1. the sales extract -- sales on or after the sold-date cutoff -- is landed
   as Parquet under ``<lake>/catalog_sales``;
2. the warehouse extract is landed as Parquet under ``<lake>/warehouse``;
3. counts and sums per warehouse name and city are computed from the landed
   copies and published under ``<lake>/warehouse_report``, replacing the
   previous report.

Reruns overwrite each landed folder, so they never add duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakefeed.operators import aggregates, transforms
from lakefeed.plans.tables import SOLD_DATE_CUTOFF
from lakefeed.session import ensure_utc, lake_folder, read_source
from lakefeed.sinks import files


def publish_warehouse_report(
    spark: SparkSession,
    sales: DataFrame,
    warehouse: DataFrame,
    lake_root: str,
    cutoff: int = SOLD_DATE_CUTOFF,
) -> DataFrame:
    """Run the three steps against any sales and warehouse sources."""
    ensure_utc(spark)
    extract = transforms.incremental_extract(sales, "cs_sold_date_sk", cutoff)
    sales_path = files.write_parquet(extract, lake_root, "catalog_sales", mode="overwrite")
    wh_path = files.write_parquet(warehouse, lake_root, "warehouse", mode="overwrite")
    report = aggregates.warehouse_totals(spark.read.parquet(sales_path), spark.read.parquet(wh_path))
    report_path = files.write_parquet(report, lake_root, "warehouse_report", mode="overwrite")
    return spark.read.parquet(report_path)


def warehouse_report(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """The report over the source tables in ``source_dir``."""
    root = lake_root or lake_folder(spark, "warehouse_report", source_dir)
    sales = read_source(spark, source_dir, "catalog_sales")
    warehouse = read_source(spark, source_dir, "warehouse")
    return publish_warehouse_report(spark, sales, warehouse, root)
