"""Counts and sums per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Money is stored as double with two decimals.  Sums are taken exactly as
# decimals and turned back into double, so the result does not depend on the
# order in which partitions are added.
_MONEY = "decimal(24,6)"


def money_sum(c: str) -> Column:
    return F.sum(F.col(c).cast(_MONEY))


def count_rows(df: DataFrame) -> DataFrame:
    """One row: the number of rows, repeats included."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def warehouse_totals(sales: DataFrame, warehouse: DataFrame) -> DataFrame:
    """One count and three sums per warehouse name and city.

    Sales are first reduced per warehouse key -- a map-side partial
    aggregation, so a hot key never reaches one task as raw rows -- and only
    those partial totals meet the dimension.  The totals are then regrouped by
    name and city, so two warehouses sharing both merge into one row.  This is
    exact for counts and sums.
    """
    per_key = (
        sales.where(F.col("cs_warehouse_sk").isNotNull())
        .groupBy("cs_warehouse_sk")
        .agg(
            F.count(F.lit(1)).alias("cnt"),
            money_sum("cs_list_price").alias("revenue"),
            money_sum("cs_net_profit_double").alias("profit"),
            money_sum("cs_wholesale_cost").alias("cost"),
        )
    )
    wh = warehouse.select("w_warehouse_sk", "w_warehouse_name", "w_city")
    joined = per_key.join(wh, per_key["cs_warehouse_sk"] == wh["w_warehouse_sk"], "inner")
    return joined.groupBy("w_warehouse_name", "w_city").agg(
        F.sum("cnt").alias("cnt_sales"),
        F.sum("revenue").cast("double").alias("total_revenue"),
        F.sum("profit").cast("double").alias("total_net_profit"),
        F.sum("cost").cast("double").alias("total_cost"),
    )


def count_by_keys(heart: DataFrame) -> DataFrame:
    """Non-null user ids per user and rate type; a null-user group counts 0."""
    return heart.groupBy("userId", "rateType").agg(F.count("userId").alias("count_userid"))


def heart_rate_counts(heart: DataFrame) -> DataFrame:
    """Records and non-null user ids per user and rate type."""
    return heart.groupBy("userId", "rateType").agg(
        F.count(F.lit(1)).alias("records"), F.count("userId").alias("user_count")
    )


def record_counts(heart: DataFrame) -> DataFrame:
    """Records per user (level ``user``) and per user and rate type (``user_rate``).

    The finest level is computed once; the coarser one is rolled up from it.
    """
    fine = heart.groupBy("userId", "rateType").agg(F.count(F.lit(1)).alias("records"))
    by_user = fine.groupBy("userId").agg(F.sum("records").alias("records"))
    return by_user.select(
        F.lit("user").alias("level"), "userId", F.lit(None).cast("string").alias("rateType"), "records"
    ).unionByName(fine.select(F.lit("user_rate").alias("level"), "userId", "rateType", "records"))


def sensor_running_totals(sensor: DataFrame) -> DataFrame:
    """Readings, top temperature and mean humidity per device."""
    return sensor.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.max("temperature").alias("max_temperature"),
        F.avg("humidity").alias("avg_humidity"),
    )
