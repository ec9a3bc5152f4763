"""What each text filter adds, whatever the order in which the filters run."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakefeed.llm.text import prepare, stored
from lakefeed.session import read_source

#: Few words, few different words, many capitals, signs of markup, text of an earlier document.
FILTERS = "ABCDE"
STATES = 1 << len(FILTERS)
NOT_CAPITALS = bytes(c for c in range(256) if not 65 <= c <= 90)
SIGNS = b"#$%&*|"
NOT_SIGNS = bytes(c for c in range(256) if c not in SIGNS)
REPORT = (
    "part string, filter_order string, step int, filter string, kept long, removed long, redundant long, "
    "unique_fails long, good_lost long, toxic_lost long, shapley long"
)


def text_failures(text: str | None) -> int:
    """One bit per filter that the text by itself fails, the first filter lowest.

    Words are runs of anything but ASCII white space, so they are split as bytes.
    """
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()
    return (
        (len(words) < 50)
        | (100 * len(set(words)) < 65 * len(words)) << 1
        | (100 * len(raw.translate(None, NOT_CAPITALS)) > 5 * len(text or "")) << 2
        | bool(raw.translate(None, NOT_SIGNS)) << 3
    )


def judged(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``part``, text digest and failed filters of every document; texts are read once."""

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({
                "doc_id": batch["doc_id"],
                "part": batch["part"],
                "digest": [xxhash.xxh3_128_digest((t or "").encode("utf-8", "surrogatepass")) for t in batch["text"]],
                "failed": [text_failures(t) for t in batch["text"]],
            })

    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), "text")
    return rows.mapInPandas(judge, f"doc_id {id_type}, part string, digest binary, failed int")


def failure_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents, good ones and toxic ones per ``part`` and set of failed filters.

    All documents are first counted as repeats; the first document of each text
    then moves to the cell without that failure.  So equal texts need no join,
    and of a text with many copies each task sends on only its first rows.
    """
    marks = labels.filter("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic")
    )
    marked = judged(docs).join(marks.filter("good = 1 OR toxic = 1"), "doc_id", "left").fillna(0, ["good", "toxic"])
    rows = stored(marked, "judged")
    first = F.rank().over(Window.partitionBy("digest").orderBy(F.col("doc_id").asc_nulls_last()))
    firsts = rows.withColumn("place", first).filter("place = 1")
    repeat = F.lit(1 << FILTERS.index("E"))

    def counted(some: DataFrame, sign: int, failed) -> DataFrame:
        sums = [F.sum(F.lit(sign) * c).alias(name) for name, c in (("n", F.lit(1)), ("good", F.col("good")), ("toxic", F.col("toxic")))]
        return some.groupBy("part", failed.alias("failed")).agg(*sums)

    own = F.col("failed")
    moved = counted(rows, 1, own + repeat).union(counted(firsts, -1, own + repeat)).union(counted(firsts, 1, own))
    return moved.groupBy("part", "failed").agg(*[F.sum(c).alias(c) for c in ("n", "good", "toxic")])


def survivors(cells: list[tuple[int, np.ndarray]]) -> np.ndarray:
    """Counts of the documents that pass, for every set of active filters.

    A Gray code visits all sets by switching one filter at a time.  Each cell
    keeps how many active filters it fails; it leaves the running counts when
    that number becomes one and returns to them when it is zero again.
    """
    states = np.zeros((STATES, 3), dtype=np.int64)
    running = sum((counts for _, counts in cells), np.zeros(3, dtype=np.int64))
    active, failures = 0, [0] * len(cells)
    states[0] = running
    for step in range(1, STATES):
        switched = step & -step
        active ^= switched
        change = 1 if active & switched else -1
        for i, (failed, counts) in enumerate(cells):
            if failed & switched:
                failures[i] += change
                if failures[i] == (change > 0):
                    running = running - change * counts
        states[active] = running
    return states


def order_rows(part: str, states: np.ndarray) -> list[tuple]:
    """The report of one part: differences between the stored states, for every order and step."""
    count, everything = len(FILTERS), STATES - 1
    shapley = {
        f: sum(
            factorial(s.bit_count()) * factorial(count - 1 - s.bit_count()) * int(states[s, 0] - states[s | 1 << f, 0])
            for s in range(STATES) if not s >> f & 1
        )
        for f in range(count)
    }
    rows = []
    for order in permutations(range(count)):
        before = 0
        for step, f in enumerate(order, 1):
            after = before | 1 << f
            removed, good, toxic = (int(x) for x in states[before] - states[after])
            rows.append((
                part, "".join(FILTERS[i] for i in order), step, FILTERS[f], int(states[after, 0]), removed,
                int(states[0, 0] - states[1 << f, 0]) - removed,
                int(states[everything ^ 1 << f, 0] - states[everything, 0]), good, toxic, shapley[f],
            ))
            before = after
    return rows


def filter_interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """For every source, order of the five filters and step, what the step's filter does.

    ``removed`` counts the documents that it takes out at this step,
    ``redundant`` those that it would have taken out had an earlier filter not
    done so, and ``unique_fails`` those that no other filter takes out.
    ``shapley`` is the sum of ``removed`` over all orders.

    Null texts are empty and null sources the empty string.  Of equal texts the
    smallest ``doc_id`` passes the last filter, on every row that repeats it;
    documents without ``doc_id`` come after all others and have no labels.
    Several labels of one document count as one that has all their marks.
    Without documents there is no row.  Other columns are not read.
    """

    def report(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [field.split()[0] for field in REPORT.split(", ")]
        for batch in batches:
            for part, cells in zip(batch["part"], batch["cells"]):
                counts = [(c["failed"], np.array([c["n"], c["good"], c["toxic"]], dtype=np.int64)) for c in cells]
                yield pd.DataFrame(order_rows(part, survivors(counts)), columns=names)

    cells = failure_cells(docs, labels).groupBy("part").agg(F.collect_list(F.struct("failed", "n", "good", "toxic")).alias("cells"))
    return cells.mapInPandas(report, REPORT)


def document_filter_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The filters' report on all documents of the corpus."""
    prepare(spark)
    return filter_interactions(read_source(spark, sf_dir, "documents"), read_source(spark, sf_dir, "labels"))
