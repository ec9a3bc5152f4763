"""Windowed counts and top-k on streams.

Counts per (window, item) are kept in the state store and emitted once, in
append mode, when the watermark passes the window's end; rows for a window
already emitted are dropped as late.  Spark refuses ranking functions on a
stream, so ranking happens on each emitted micro-batch (``foreachBatch``),
where every window appears complete.  When a bounded input ends, windows the
watermark has not yet passed are closed by the same batch logic over the
rows at or after the final watermark.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakefeed.operators.windows import rank_top_k, tumbling_counts


def windowed_counts_stream(
    df: DataFrame, time_col: str, item_col: str, width: str = "60 seconds", delay: str = "1 hour"
) -> DataFrame:
    """Streaming tumbling counts; each window is emitted once it closes."""
    return tumbling_counts(df.withWatermark(time_col, delay), time_col, item_col, width)


def rank_each_batch(item_col: str, k: int, sink: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function ranking the closed windows of each batch."""

    def _run(batch: DataFrame, batch_id: int) -> None:
        sink(rank_top_k(batch, item_col, k), batch_id)

    return _run


def still_open(ranked_or_counts: DataFrame, watermark) -> DataFrame:
    """Window rows whose end the final watermark has not passed.

    ``watermark`` is the query's last reported watermark (ISO text), or None
    when no event time was seen.
    """
    if watermark is None:
        return ranked_or_counts
    mark = F.to_timestamp(F.lit(watermark.replace("Z", "")))
    return ranked_or_counts.where(F.col("window_end") > mark)


def tail_after(source: DataFrame, time_col: str, watermark, width_seconds: int) -> DataFrame:
    """Source rows that can still fall in a window open at the final watermark.

    The bound is a plain comparison on the arrival time, so it reaches the
    scan and only the tail of the input is read again.
    """
    if watermark is None:
        return source
    mark = F.to_timestamp(F.lit(watermark.replace("Z", ""))) - F.expr(f"INTERVAL {int(width_seconds)} SECONDS")
    return source.where(F.col(time_col) >= mark)
