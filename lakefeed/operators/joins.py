"""Fact-to-dimension joins.

No join hint is given: Catalyst broadcasts the dimension when its size
statistics are under ``spark.sql.autoBroadcastJoinThreshold`` and adaptive
execution re-plans at runtime; otherwise the join is sort-merge, with adaptive
skew handling splitting hot keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def equi_join(
    fact: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    how: str = "inner",
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Join fact rows to dimension rows on one key; inner drops null and unmatched keys."""
    joined = fact.join(dim, fact[fact_key] == dim[dim_key], how)
    return joined if columns is None else joined.select(*[F.col(c) for c in columns])


SALES_WAREHOUSE_COLUMNS = [
    "cs_order_number", "cs_item_sk", "cs_warehouse_sk", "cs_list_price", "w_warehouse_name", "w_city",
]


def sales_with_warehouse(sales: DataFrame, warehouse: DataFrame, how: str = "inner") -> DataFrame:
    """Sales lines with their warehouse's name and city."""
    wh = warehouse.select("w_warehouse_sk", "w_warehouse_name", "w_city")
    return equi_join(sales, wh, "cs_warehouse_sk", "w_warehouse_sk", how).drop("w_warehouse_sk")


def enrich_sales(sales: DataFrame, warehouse: DataFrame, mode: str = "enrich") -> DataFrame:
    """Enrich keeps every line (left join); cleanse keeps matched lines (inner)."""
    if mode not in ("enrich", "cleanse"):
        raise ValueError("mode is 'enrich' or 'cleanse'")
    joined = sales_with_warehouse(sales, warehouse, "left" if mode == "enrich" else "inner")
    return joined.select("cs_order_number", "cs_item_sk", "cs_warehouse_sk", "w_warehouse_name", "w_city")
