"""Tumbling-window counts and the most frequent items per window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def tumbling_counts(df: DataFrame, time_col: str, item_col: str, width: str = "60 seconds") -> DataFrame:
    """One row per (window, item) with its count; null items are ignored.

    Windows are epoch-aligned and half-open.  The count is a partial
    aggregation, so a hot item is combined on the map side.
    """
    return (
        df.where(F.col(item_col).isNotNull())
        .groupBy(F.window(time_col, width).alias("w"), F.col(item_col))
        .agg(F.count(F.lit(1)).alias("count"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), item_col, "count")
    )


def rank_top_k(counts: DataFrame, item_col: str, k: int, count_col: str = "count") -> DataFrame:
    """Keep the k highest counts per window: count descending, then item ascending.

    The ``rank <= k`` filter lets Spark insert a window group limit before the
    shuffle, so each map task sends at most k rows per window.
    """
    order = Window.partitionBy("window_start").orderBy(F.col(count_col).desc(), F.col(item_col).asc())
    ranked = counts.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select(
        "window_start", "window_end", F.col("rank").cast("int").alias("rank"), item_col,
        F.col(count_col).alias("most_frequent_values"),
    )


def top_k_tumbling(df: DataFrame, time_col: str, item_col: str, k: int, width: str = "60 seconds") -> DataFrame:
    """The k most frequent values of a column in each tumbling window (batch)."""
    return rank_top_k(tumbling_counts(df, time_col, item_col, width), item_col, k)


def approx_top_k_tumbling(
    df: DataFrame, time_col: str, item_col: str, k: int, width: str = "60 seconds", max_items: int = 1024
) -> DataFrame:
    """Estimated top-k per window from a mergeable frequent-items sketch.

    Memory per window is bounded by ``max_items`` whatever the number of
    distinct items; sketches are built per partition and merged.
    """
    sketched = (
        df.where(F.col(item_col).isNotNull())
        .groupBy(F.window(time_col, width).alias("w"))
        .agg(F.expr(f"approx_top_k(`{item_col}`, {int(k)}, {int(max_items)})").alias("top"))
    )
    exploded = sketched.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), F.explode("top").alias("t")
    ).select("window_start", "window_end", F.col("t.item").alias(item_col), F.col("t.count").alias("estimated_count"))
    order = Window.partitionBy("window_start").orderBy(F.col("estimated_count").desc(), F.col(item_col).asc())
    return (
        exploded.withColumn("rank", F.row_number().over(order).cast("int"))
        .where(F.col("rank") <= k)
        .select("window_start", "window_end", "rank", item_col, F.col("estimated_count").cast("bigint"))
    )
