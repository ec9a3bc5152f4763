"""Unbroken spells in ordered series: neighbouring moments at which something holds.

A series is cut into days.  Each day finds its own spells, in parallel, and only
those that touch an end of their day -- at most two a day -- are brought
together to be joined with their neighbours.  So a long series, or a spell of
many days, never has to sit in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def unbroken_spells(moments: DataFrame, key: str, time: str, holds: str, value: str) -> DataFrame:
    """One row per spell: ``key``, ``started_at``, ``ended_at``, ``moments`` and the greatest ``value``.

    ``moments`` has one row per ``key`` and ``time``, neither of them null, and a
    boolean ``holds``.  A spell is a longest run of moments that hold, in the
    order of ``time``, without another moment of the same key in between.
    """
    day = F.unix_date(F.to_date(time))
    cut = moments.select(key, F.col(time).alias("__at"), holds, F.col(value).alias("__value"), day.alias("__day"))
    broken = F.when(F.col(holds), 0).otherwise(1)
    whole_day = Window.partitionBy(key, "__day")
    # A spell is known by the number of breaks before it: none at the start of the day, all at its end.
    counted = cut.withColumn("__before", F.sum(broken).over(whole_day.orderBy("__at"))).withColumn("__all", F.sum(broken).over(whole_day))
    spells = counted.where(holds).groupBy(key, "__day", "__before", "__all").agg(
        F.min("__at").alias("started_at"), F.max("__at").alias("ended_at"), F.count(F.lit(1)).alias("moments"),
        F.max("__value").alias("__value"),
    )
    at_start, at_end = F.col("__before") == 0, F.col("__before") == F.col("__all")
    series = Window.partitionBy(key).orderBy("__day")
    days = cut.select(key, "__day").distinct().withColumn("__number", F.row_number().over(series))
    outer = spells.where(at_start | at_end).join(days, [key, "__day"])
    in_order = Window.partitionBy(key).orderBy("started_at")
    goes_on = at_start & F.lag(at_end, 1, False).over(in_order) & (F.lag("__number").over(in_order) == F.col("__number") - 1)
    chained = outer.withColumn("__new", F.when(F.coalesce(goes_on, F.lit(False)), 0).otherwise(1))
    joined = chained.withColumn("__spell", F.sum("__new").over(in_order)).groupBy(key, "__spell").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("moments").alias("moments"),
        F.max("__value").alias("__value"),
    )
    columns = [key, "started_at", "ended_at", "moments", F.col("__value").alias(value)]
    return spells.where(~at_start & ~at_end).select(*columns).unionByName(joined.select(*columns))
