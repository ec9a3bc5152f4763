"""Find benchmark items inside documents by SimHash of word windows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakefeed.llm.text import SHINGLE_WORDS, prepare, stored
from lakefeed.session import read_source

#: Window widths in words.  An item is read in the widest windows that fit into it twice.
WIDTHS = (5, 8, 12, 16, 24)
#: Index rows that are broadcast at once.  A larger benchmark is searched for in several parts.
BROADCAST_ROWS = 1_000_000
BLOCKS, BLOCK_BITS = 4, 14
#: The lowest and the highest bit of seven bytes.  The eighth would overflow a signed long.
LOW_BITS, HIGH_BITS = 0x01010101010101, 0x80808080808080


def words_of(text: str) -> str:
    return f"array_remove(split(lower({text}), '[^\\\\p{{L}}\\\\p{{N}}_]+'), '')"


def computed_once(table: DataFrame, name: str, value: str | Column) -> DataFrame:
    """Add a column that later lambdas may read without computing it again for every element."""
    value = F.expr(value) if isinstance(value, str) else value
    return table.withColumn(name, F.explode(F.array(value)))


def shingle_keys(words: str) -> str:
    """One hash for every five words that follow each other, of the first, third and fifth: equal runs have equal keys."""
    last = SHINGLE_WORDS - 1
    return f"transform(sequence(0, size({words}) - {SHINGLE_WORDS}), p -> xxhash64({words}[p], {words}[p + {last // 2}], {words}[p + {last}]))"


def simhash(hashes: str, width: str) -> str:
    """56 bits, each the majority of that bit in ``width`` hashes (127 at most).

    Eight sums count seven bits each, one in every byte.  An offset lifts counts
    over half of the width into the highest bit of their byte.
    """
    offset = f"{LOW_BITS}L * (127 - {width} div 2)"
    sums = [f"aggregate({hashes}, {offset}, (s, x) -> s + (shiftrightunsigned(x, {q}) & {LOW_BITS}L))" for q in range(8)]
    return " | ".join(f"shiftleft(shiftrightunsigned({s} & {HIGH_BITS}L, 7), {q})" for q, s in enumerate(sums))


def with_blocks(table: DataFrame) -> DataFrame:
    """One row for each block of the fingerprint ``sim``."""
    blocks = [f"shiftrightunsigned(sim, {q * BLOCK_BITS}) & {2**BLOCK_BITS - 1}L" for q in range(BLOCKS)]
    return table.select("*", F.posexplode(F.expr(f"array({', '.join(blocks)})")).alias("q", "block"))


def item_windows(items: DataFrame) -> DataFrame:
    """Windows of every item: its first and last ``width`` words and those at each third of a width between."""
    width = reduce(lambda narrower, w: F.when(F.size("iw") >= 2 * w, w).otherwise(narrower), WIDTHS[1:], F.lit(WIDTHS[0]))
    starts = "array_union(sequence(1, size(iw) - width + 1, greatest(1, width div 3)), array(size(iw) - width + 1))"
    placed = items.withColumn("width", width).withColumn("item_at", F.explode(F.expr(starts)))
    hashed = computed_once(placed, "h", "transform(slice(iw, item_at, width), x -> xxhash64(x))")
    return hashed.select("item", "width", "item_at", F.expr(simhash("h", "width")).alias("sim"))


def shingle_set(words: str) -> str:
    return f"array_distinct(transform(sequence(1, size({words}) - {SHINGLE_WORDS - 1}), p -> array_join(slice({words}, p, {SHINGLE_WORDS}), ' ')))"


def window_starts(worded: DataFrame, items: DataFrame, index: DataFrame) -> DataFrame:
    """Places where a document is to be read: ``at`` in ``dw``, the words around that place.

    A long document may have as many places as words.  So each carries only as
    many words as the longest item of its width needs on either side.
    """
    sized = items.join(index.select("item", "width").distinct(), "item")
    reach = sized.groupBy("width").agg(F.max(F.size("iw")).alias("reach"))
    keys = sized.select("width", F.explode(F.expr(shingle_keys("iw"))).alias("key")).distinct().join(F.broadcast(reach), "width")
    # The keys are a column of their own, so that exploding them runs in generated code and does not copy the words.
    keyed = computed_once(worded, "keys", shingle_keys("dw"))
    starts = keyed.select("doc_id", "dw", F.posexplode("keys").alias("at", "key")).join(F.broadcast(keys), "key")
    return starts.filter(F.col("at") + F.col("width") <= F.size("dw")).select(
        "doc_id", "width", F.expr("slice(dw, greatest(at + 2 - reach, 1), reach + least(at + 1, reach) - 1)").alias("dw"),
        F.expr("least(at, reach - 1)").alias("at"),
    )


def search(worded: DataFrame, items: DataFrame, index: DataFrame, similarity: float, radius: int) -> DataFrame:
    """Pairs found for items few enough to be broadcast; texts stay where they are read."""
    starts = window_starts(worded, items, index)
    hashed = computed_once(starts, "h", "transform(slice(dw, at + 1, width), x -> xxhash64(x))")
    windows = computed_once(hashed, "sim", simhash("h", "width")).select("doc_id", "dw", "at", "width", "sim")
    known = with_blocks(index).withColumnRenamed("sim", "item_sim")
    # Fingerprints that agree in several blocks meet in the first of these alone.
    differ = F.expr("sim ^ item_sim")
    first = reduce(
        lambda later, q: F.when(differ.bitwiseAND(F.lit((2**BLOCK_BITS - 1) << (q * BLOCK_BITS))) == 0, q).otherwise(later),
        reversed(range(BLOCKS - 1)), F.lit(BLOCKS - 1),
    )
    hits = with_blocks(windows).join(F.broadcast(known), ["width", "q", "block"]).filter(
        (F.bit_count(differ) <= radius) & (F.col("q") == first)
    )
    place = F.col("at") + 2 - F.col("item_at")
    there = hits.join(F.broadcast(items), "item").withColumn("place", place).withColumn(
        "there", F.expr("slice(dw, greatest(place, 1), size(iw) + least(place - 1, 0))")
    )
    sets = computed_once(there.filter(F.size("there") >= SHINGLE_WORDS), "a", shingle_set("there"))
    weight = "aggregate({0}, 0L, (s, x) -> s + length(x))"
    shared, union = weight.format("array_intersect(a, b)"), weight.format("array_union(a, b)")
    return sets.select("doc_id", "item_id", F.expr(f"({shared}) / ({union})").alias("similarity")).filter(F.col("similarity") >= similarity)


def find_items(docs: DataFrame, items: DataFrame, similarity: float = 0.8, radius: int = 3) -> DataFrame:
    """Pairs of ``doc_id`` and ``item_id`` where the document holds the item, and their best ``similarity``.

    An item is indexed by the SimHash of windows about half as long as itself
    (24 words at most), so that one changed word cannot hit all of them.  A
    document is read in windows of these widths from every word at which five
    words of some item begin; no other place can hold one.  Fingerprints of up
    to ``radius`` (under four) different bits agree in one of four blocks, so
    none within the radius is missed.  A hit is then read at the item's place in
    the document: the shared five-word shingles, weighted by length, must reach
    ``similarity`` of the union.  Items under five words are no evidence and
    never found.  Null and empty texts match nothing; repeated rows give one
    pair.  Documents are never shuffled: the index is broadcast, a large one in
    parts, each with its own pass over the documents.
    """
    if not 0 <= radius < BLOCKS:
        raise ValueError(f"radius must be from 0 to {BLOCKS - 1}")
    known = items.select("item_id", F.expr(words_of("text")).alias("iw")).filter(F.size("iw") >= SHINGLE_WORDS).distinct()
    known = computed_once(known.withColumn("item", F.xxhash64("item_id", "iw")), "b", shingle_set("iw"))
    known = stored(known, "benchmark-items")
    index = stored(item_windows(known), "benchmark-index")
    rows = known.agg(F.sum(F.size("iw"))).first()[0] or 0
    parts = 1 + rows // BROADCAST_ROWS
    worded = computed_once(docs.select("doc_id", "text").filter("text is not null"), "dw", words_of("text")).select("doc_id", "dw")
    worded = worded.filter(F.size("dw") >= SHINGLE_WORDS)
    found = [
        search(worded, known.filter(F.pmod("item", F.lit(parts)) == n), index.filter(F.pmod("item", F.lit(parts)) == n), similarity, radius)
        for n in range(parts)
    ]
    if parts > 1:
        # One after the other, or the broadcasts of all parts would be held at the same time.
        found = [stored(part, "benchmark-finds") for part in found]
    return reduce(DataFrame.union, found).groupBy("doc_id", "item_id").agg(F.max("similarity").alias("similarity"))


def without_benchmark(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, unchanged.

    Columns of any name are kept.  Repeated rows stay or go together, and so do
    all rows with one id and text.
    """
    # An id may be missing or stand for several texts, so the text is part of the key.
    key = F.concat_ws(" ", F.col("doc_id").cast("string"), F.md5("text"))
    leaked = find_items(docs.select(key.alias("doc_id"), "text"), items).select(F.col("doc_id").alias("__leaked")).distinct()
    return docs.join(leaked, key == F.col("__leaked"), "left_anti")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents of the corpus that hold an item of the benchmark."""
    prepare(spark)
    return find_items(read_source(spark, sf_dir, "documents"), read_source(spark, sf_dir, "benchmark"))
