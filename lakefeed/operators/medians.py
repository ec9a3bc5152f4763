"""Exact medians of whole numbers per group, without bringing a group's rows together.

A group's middle rows are found by counting: first per range of values, then,
in the one or two ranges that hold them, per value.  Every count is summed
before the shuffle, so a group that holds most of all rows costs no more than
its ranges and the values of two of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: A range holds the values that differ only in their lowest bits.
RANGE_BITS = 12


def exact_medians(df: DataFrame, keys: Sequence[str], value: str, out: str = "median") -> DataFrame:
    """One row per group: the keys, ``n`` rows with a value, and their median as a double.

    With an even number of rows the median is the mean of the two middle ones.
    Null values do not count; a group without values has no row.  Null keys are
    a group of their own.
    """
    keys = list(keys)
    rows = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).cast("bigint").alias("__value"))
    ranged = rows.withColumn("__range", F.shiftright("__value", RANGE_BITS))
    sizes = ranged.groupBy(*keys, "__range").agg(F.count(F.lit(1)).alias("__rows"))
    group, order = Window.partitionBy(*keys), Window.partitionBy(*keys).orderBy("__range")
    placed = sizes.select(
        *keys, "__range", F.sum("__rows").over(group).alias("n"),
        (F.sum("__rows").over(order) - F.col("__rows")).alias("__before"), "__rows",
    )
    # The 1-based places of the two middle rows; they are the same one if n is odd.
    low, high = F.floor((F.col("n") + 1) / 2), F.floor(F.col("n") / 2) + 1
    middle = placed.where((F.col("__before") < high) & (F.col("__before") + F.col("__rows") >= low)).drop("__rows")
    same = [F.col(f"r.{k}").eqNullSafe(F.col(f"m.{k}")) for k in [*keys, "__range"]]
    near = ranged.alias("r").join(middle.alias("m"), same).select(*[f"m.{k}" for k in keys], "n", "__before", "__value")
    counts = near.groupBy(*keys, "n", "__before", "__value").agg(F.count(F.lit(1)).alias("__rows"))
    ends = F.col("__before") + F.sum("__rows").over(Window.partitionBy(*keys, "__before").orderBy("__value"))
    found = counts.withColumn("__end", ends).withColumn("__start", F.col("__end") - F.col("__rows"))
    holds = [(F.col("__start") < place) & (F.col("__end") >= place) for place in (low, high)]
    picked = [F.max(F.when(held, F.col("__value"))) for held in holds]
    return found.groupBy(*keys, "n").agg(((picked[0] + picked[1]) / 2).cast("double").alias(out))
