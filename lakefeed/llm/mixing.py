"""Mix sources to target weights with a low-discrepancy block schedule."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakefeed.llm.text import prepare, stored
from lakefeed.session import read_source

GOLDEN = 0.6180339887498949
CELLS = 1024
RUNS = 4096


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_repeats: int) -> DataFrame:
    """Share out the mix by weight; no source gives over ``max_repeats`` times its size.

    Sources below the common level ``total / weight`` keep their cap, so what
    they cannot give is shared again by weight among the others.  The windows
    here run over one row per source.
    """
    w = F.element_at(F.array(*[F.lit(float(x)) for x in weights]), (F.col("n") % len(weights) + 1).cast("int"))
    everything = Window.partitionBy(F.lit(1))
    by_name = everything.orderBy(F.col("source").asc_nulls_last())
    by_level = everything.orderBy(F.col("cap") / F.col("weight"), "n")
    upto = by_level.rowsBetween(Window.unboundedPreceding, -1)
    ranked = (
        sizes.withColumn("n", F.row_number().over(by_name) - 1)
        .withColumn("weight", w)
        .withColumn("cap", F.col("source_size") * float(max_repeats))
        .withColumn("total", F.sum("source_size").over(everything) * float(share))
        .withColumn("capped", F.coalesce(F.sum("cap").over(upto), F.lit(0.0)))
        .withColumn("open", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(upto), F.lit(0.0)))
        .withColumn("level", (F.col("total") - F.col("capped")) / F.col("open"))
    )
    holds = F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))
    level = F.first(holds, ignorenulls=True).over(by_level.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return ranked.withColumn("final", level).select(
        "source", "n", "source_size", "total",
        F.coalesce(F.least("cap", F.col("final") * F.col("weight")), F.col("cap")).alias("target"),
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    max_repeats: int = 2,
    slots: int = 65536,
    keep_columns: bool = True,
) -> DataFrame:
    """Every document with the words that the mix takes from it, repeats counted.

    The documents of a source are shuffled by hash, and its target is cut into
    as many equal blocks as it has slots.  Slot ``i`` of the schedule takes the
    next block of the source whose share of the targets covers the golden-ratio
    point ``i``; a source whose share covers none has one slot.  So every source
    gives its target to the word, however large the corpus is.  The result
    has all input columns plus ``size``, ``source_size``, ``target``, ``taken``
    and ``first_slot``, the document's place in the mix (null if not taken).
    Columns of those names in the input are replaced.  Null and empty texts
    have size 0 and are never taken; a null source is a source of its own.
    Equal rows share the source's words in either order.  Without
    ``keep_columns`` the result has ``doc_id`` and the added columns only, and
    texts are read once and never moved.
    """
    spark = docs.sparkSession
    added = ("size", "source_size", "target", "taken", "first_slot")
    keep = [c for c in docs.columns if c not in added]
    words = F.length(F.regexp_replace(F.regexp_replace("text", r"[^\x20\x09-\x0D]+", "x"), r"[\x20\x09-\x0D]+", ""))
    order = F.xxhash64(F.col("doc_id"), F.lit(17))
    sized = stored(
        docs.select(
            "doc_id", "source", F.coalesce(words, F.lit(0)).cast("long").alias("size"), order.alias("ord"),
            F.xxhash64("text").alias("text_key"),
        ).withColumn("run", F.pmod("ord", F.lit(RUNS))),
        "mix-sizes",
    )
    targets = stored(
        source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, max_repeats),
        "mix-targets",
    )
    by_source = Window.partitionBy("source")
    before = Window.unboundedPreceding
    runs = (
        sized.groupBy("source", "run").agg(F.sum("size").alias("run_size"))
        .withColumn("run_start", F.sum("run_size").over(by_source.orderBy("run").rowsBetween(before, 0)) - F.col("run_size"))
        .select(F.col("source").alias("s"), F.col("run").alias("r"), "run_start")
    )
    inside = Window.partitionBy("source", "run").orderBy("ord", "doc_id", "size", "text_key").rowsBetween(before, 0)
    placed = (
        sized.withColumn("inside", F.sum("size").over(inside) - F.col("size"))
        .join(runs, F.col("source").eqNullSafe(F.col("s")) & (F.col("run") == F.col("r")))
        .join(targets.select(F.col("source").alias("t"), "n", "source_size", "target", "total"), F.col("source").eqNullSafe(F.col("t")))
        .withColumn("start", F.col("run_start") + F.col("inside"))
    )
    total = F.sum("target").over(Window.partitionBy(F.lit(1)))
    upto = F.sum("target").over(Window.partitionBy(F.lit(1)).orderBy("n").rowsBetween(before, 0))
    bounds = targets.filter("target > 0").select("n", ((upto - F.col("target")) / total).alias("lo"), (upto / total).alias("hi"))
    shares = bounds.withColumn("cell", F.explode(F.sequence(F.floor(F.col("lo") * CELLS), F.floor(F.col("hi") * CELLS))))
    wanted = targets.agg(F.max("total")).first()[0] or 0.0
    count = min(slots, math.ceil(wanted))
    points = (
        spark.range(count).withColumnRenamed("id", "slot")
        .select("slot", F.expr(f"(slot + 0.5D) * {GOLDEN}D % 1.0D").alias("point"))
        .withColumn("cell", F.floor(F.col("point") * CELLS))
    )
    covered = points.join(shares, "cell").filter((F.col("point") >= F.col("lo")) & (F.col("point") < F.col("hi"))).select("n", "slot")
    single = bounds.join(covered.select("n").distinct(), "n", "left_anti").select("n", F.floor(F.col("lo") * count).alias("slot"))
    schedule = covered.union(single).select(
        "n", "slot", (F.row_number().over(Window.partitionBy("n").orderBy("slot")) - 1).cast("long").alias("turn")
    )
    schedule = stored(schedule, "mix-schedule")
    blocks = schedule.groupBy(F.col("n").alias("of")).agg(F.count("*").alias("blocks"))
    goal = F.ceil(F.col("target") - 1e-6)
    given = [
        F.greatest(F.lit(0), F.least(F.col("start") + copy * F.col("source_size") + F.col("size"), goal) - F.col("start") - copy * F.col("source_size"))
        for copy in range(max_repeats)
    ]
    taken = (
        placed.withColumn("taken", sum(given, F.lit(0)).cast("long")).join(blocks, F.col("n") == F.col("of"), "left")
        .withColumn("next", F.when(F.col("taken") > 0, F.floor(F.col("start") / goal * F.col("blocks"))))
    )
    turns = schedule.select(F.col("n").alias("of_n"), "turn", F.col("slot").alias("first_slot"))
    result = taken.join(turns, (F.col("n") == F.col("of_n")) & (F.col("next") == F.col("turn")), "left").select(
        "doc_id", "source", "size", "text_key", "start", "source_size", "target", "taken", "first_slot"
    )
    if not keep_columns:
        return result.select("doc_id", *added)
    twin = Window.partitionBy("doc_id", "source", "text_key").orderBy("start")
    # The input may have columns of any other name.
    full = docs.select(*keep).withColumn("__text_key", F.xxhash64("text"))
    full = full.withColumn("__twin", F.row_number().over(Window.partitionBy("doc_id", "source", "__text_key").orderBy("__text_key")))
    on = {"doc_id": "doc_id", "source": "source", "text_key": "__text_key", "twin": "__twin"}
    mixed = result.withColumn("twin", F.row_number().over(twin)).select(*[F.col(c).alias(f"__mixed_{c}") for c in on], *added)
    return full.join(mixed, [F.col(own).eqNullSafe(F.col(f"__mixed_{c}")) for c, own in on.items()]).select(*keep, *added)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that the mix takes from each document of the corpus."""
    prepare(spark)
    return mix_sources(read_source(spark, sf_dir, "documents"), keep_columns=False)
