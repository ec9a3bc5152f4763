"""Jobs over the sales, warehouse and shipment tables.

Each job takes the Spark session and the folder that holds the source tables
(``<folder>/<table>.parquet``) and returns its result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakefeed.functions.json_codec import encode_payload
from lakefeed.operators import aggregates, joins, keys, quality, transforms
from lakefeed.session import lake_folder, read_source
from lakefeed.sinks import files

SOLD_DATE_CUTOFF = 2452539
SALES_KEY = ["cs_item_sk", "cs_order_number"]


def select_all(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every column of every warehouse row."""
    return transforms.select_all(read_source(spark, source_dir, "warehouse"))


SELECT_ALL_SQL = "SELECT * FROM warehouse"


def select_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Envelope columns picked by names spelled in any case."""
    return transforms.select_columns(read_source(spark, source_dir, "messages"), ["TOPIC", "Offset", "partition", "key"])


SELECT_COLUMNS_SQL = 'SELECT topic, "offset", "partition", "key" FROM messages'

SHIPMENT_MAPPING = [
    ("shipmt_id", "shipment_id", "bigint"),
    ("quarter", "quarter", "string"),
    ("sctg", "sctg_code", "int"),
    ("shipmt_value", "value", "double"),
    ("hazmat", "hazmat", "string"),
]


def apply_mapping(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shipments mapped to target names and types in one projection."""
    return transforms.apply_mapping(read_source(spark, source_dir, "shipments"), SHIPMENT_MAPPING)


APPLY_MAPPING_SQL = """
SELECT shipmt_id AS shipment_id, CAST(quarter AS VARCHAR) AS quarter, TRY_CAST(sctg AS INTEGER) AS sctg_code,
       CAST(shipmt_value AS DOUBLE) AS value, hazmat
FROM shipments
"""


def filter_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hazardous shipments worth at least 1000."""
    df = read_source(spark, source_dir, "shipments")
    return transforms.filter_rows(df, (F.col("hazmat") == "H") & (F.col("shipmt_value") >= 1000))


FILTER_ROWS_SQL = "SELECT * FROM shipments WHERE hazmat = 'H' AND shipmt_value >= 1000"


def incremental_extract(
    spark: SparkSession, source_dir: str, cutoff: int = SOLD_DATE_CUTOFF, lake_root: str | None = None
) -> DataFrame:
    """Sales on or after the sold-date cutoff, landed by sold date; the landed rows.

    Only the sold-date partitions present in this extract are replaced, so a
    rerun with the same cutoff leaves the landed data as one run left it.
    """
    root = lake_root or lake_folder(spark, "incremental_extract", source_dir)
    extract = transforms.incremental_extract(read_source(spark, source_dir, "catalog_sales"), "cs_sold_date_sk", cutoff)
    return files.land_partitioned_extract(extract, root, "catalog_sales", "cs_sold_date_sk", cutoff)


INCREMENTAL_EXTRACT_SQL = f"SELECT * FROM catalog_sales WHERE cs_sold_date_sk >= {SOLD_DATE_CUTOFF}"


def _sold_on_or_after_cutoff(record) -> bool:
    return record["cs_sold_date_sk"] is not None and record["cs_sold_date_sk"] >= SOLD_DATE_CUTOFF


def python_row_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    """The same cutoff as a Python function of the whole record."""
    return transforms.python_row_filter(read_source(spark, source_dir, "catalog_sales"), _sold_on_or_after_cutoff)


def order_limit(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """The first n shipments by ascending id (a top-n, not a full sort)."""
    return read_source(spark, source_dir, "shipments").orderBy(F.col("shipmt_id").asc()).limit(n)


ORDER_LIMIT_SQL = "SELECT * FROM shipments ORDER BY shipmt_id LIMIT 10"


def preview(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """Any n shipments for a quick look."""
    return read_source(spark, source_dir, "shipments").limit(n)


def count_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The number of messages, every repeated row counted."""
    return aggregates.count_rows(read_source(spark, source_dir, "messages"))


COUNT_ROWS_SQL = "SELECT count(*) AS row_count FROM messages"


def inner_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines with their warehouse's name and city."""
    sales = read_source(spark, source_dir, "catalog_sales")
    wh = read_source(spark, source_dir, "warehouse")
    return joins.sales_with_warehouse(sales, wh).select(*joins.SALES_WAREHOUSE_COLUMNS)


INNER_JOIN_SQL = """
SELECT cs_order_number, cs_item_sk, cs_warehouse_sk, cs_list_price, w_warehouse_name, w_city
FROM catalog_sales JOIN warehouse ON cs_warehouse_sk = w_warehouse_sk
"""


def grouped_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sale count and sums per warehouse name and city, over all sales."""
    sales = read_source(spark, source_dir, "catalog_sales")
    wh = read_source(spark, source_dir, "warehouse")
    return aggregates.warehouse_totals(sales, wh)


_TOTALS_SELECT = """
SELECT w_warehouse_name, w_city, count(*) AS cnt_sales,
       CAST(sum(CAST(cs_list_price AS DECIMAL(24,6))) AS DOUBLE) AS total_revenue,
       CAST(sum(CAST(cs_net_profit_double AS DECIMAL(24,6))) AS DOUBLE) AS total_net_profit,
       CAST(sum(CAST(cs_wholesale_cost AS DECIMAL(24,6))) AS DOUBLE) AS total_cost
FROM catalog_sales JOIN warehouse ON cs_warehouse_sk = w_warehouse_sk
"""
GROUPED_TOTALS_SQL = _TOTALS_SELECT + "GROUP BY w_warehouse_name, w_city"
WAREHOUSE_REPORT_SQL = (
    _TOTALS_SELECT + f"WHERE cs_sold_date_sk >= {SOLD_DATE_CUTOFF} GROUP BY w_warehouse_name, w_city"
)


def load_constraints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales rows breaking the primary key and not-null rules."""
    return quality.constraint_violations(read_source(spark, source_dir, "catalog_sales"), SALES_KEY)


LOAD_CONSTRAINTS_SQL = """
SELECT 'duplicate_key' AS rule, coalesce(sum(n), 0)::BIGINT AS violations
FROM (SELECT count(*) AS n FROM catalog_sales
      WHERE cs_item_sk IS NOT NULL AND cs_order_number IS NOT NULL
      GROUP BY cs_item_sk, cs_order_number HAVING count(*) > 1)
UNION ALL
SELECT 'null_key', count(*) FILTER (WHERE cs_item_sk IS NULL OR cs_order_number IS NULL) FROM catalog_sales
"""


def surrogate_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shipment ids numbered 1..n in id order."""
    ships = read_source(spark, source_dir, "shipments").select("shipmt_id")
    return keys.surrogate_key(ships, ["shipmt_id"]).select("shipmt_id", "id")


SURROGATE_KEY_SQL = "SELECT shipmt_id, row_number() OVER (ORDER BY shipmt_id) AS id FROM shipments"


def encode_json(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each shipment as a UTF-8 JSON payload, nulls written as null."""
    ships = read_source(spark, source_dir, "shipments")
    return ships.select("shipmt_id", encode_payload(ships.columns).alias("payload"))


def warehouse_totals_after_cutoff(sales: DataFrame, warehouse: DataFrame, cutoff: int = SOLD_DATE_CUTOFF) -> DataFrame:
    return aggregates.warehouse_totals(transforms.incremental_extract(sales, "cs_sold_date_sk", cutoff), warehouse)

