"""Near-duplicate embeddings by cross-polytope hashing."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product
from math import ceil, log, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakefeed.llm.near_duplicates import components
from lakefeed.llm.text import mix, prepare, stored
from lakefeed.session import read_source

#: Buckets that a vector is put in, in every hash table.
PROBES = 4
#: Vectors that are compared with each other at once.
BLOCK = 4096
BATCH_ROWS = 4096


def unit_vectors(raw: np.ndarray) -> np.ndarray:
    """Rows scaled to length one, in double precision; rows that cannot be scaled become NaN."""
    rows = raw.astype(np.float64)
    with np.errstate(all="ignore"):
        rows = rows / np.abs(rows).max(axis=1, keepdims=True)
        return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def rotated(rows: np.ndarray, seed: int) -> np.ndarray:
    """A pseudo-random rotation: three times random signs and a fast Hadamard transform.

    The number of columns must be a power of two.
    """
    width, random = rows.shape[1], np.random.default_rng(seed)
    for _ in range(3):
        rows = rows * random.choice([-1.0, 1.0], width)
        half = 1
        while half < width:
            pairs = rows.reshape(-1, width // (2 * half), 2, half)
            rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(-1, width)
            half *= 2
    return rows / width**1.5


def bucket_keys(units: np.ndarray, hashes: int, tables: int) -> np.ndarray:
    """Keys of the ``PROBES`` best buckets of each table, best first, table after table.

    A hash is the vertex of the cross-polytope nearest to the rotated vector; a
    bucket joins ``hashes`` of them.  The other buckets swap vertices for the
    next nearest ones where that costs least.
    """
    width = max(4, 1 << (units.shape[1] - 1).bit_length())
    padded = np.pad(units, ((0, 0), (0, width - units.shape[1])))
    choices = np.array(list(product(range(PROBES), repeat=hashes)))
    keys = []
    for table in range(tables):
        cost, key = np.zeros((len(units), len(choices))), np.full((len(units), len(choices)), units.shape[1] * 1000 + table, dtype=np.uint64)
        for i in range(hashes):
            turned = rotated(padded, table * 100 + i)
            sides = np.concatenate([turned, -turned], axis=1)
            near = np.argsort(-sides, axis=1, kind="stable")[:, :PROBES]
            reach = np.take_along_axis(sides, near, axis=1)
            cost += ((reach[:, :1] - reach) ** 2)[:, choices[:, i]]
            key = mix(key * np.uint64(2 * width + 1) + near.astype(np.uint64)[:, choices[:, i]])
        best = np.argsort(cost, axis=1, kind="stable")[:, :PROBES]
        keys.append(np.take_along_axis(key, best, axis=1))
    return np.concatenate(keys, axis=1).view(np.int64)


def signed(vectors: DataFrame, hashes: int, tables: int) -> DataFrame:
    """``row``, ``embedding`` and bucket ``keys`` of the vectors that have a direction."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, alike in batch.groupby(batch["embedding"].map(len)):
                units = unit_vectors(np.stack(alike["embedding"].to_numpy()))
                sound = np.isfinite(units).all(axis=1)
                if sound.any():
                    keys = bucket_keys(units[sound], hashes, tables)
                    yield alike[sound].assign(keys=list(keys))

    kind = vectors.schema["embedding"].dataType.simpleString()
    return vectors.filter(F.size("embedding") > 0).mapInPandas(sign, f"row long, embedding {kind}, keys array<long>")


def balls(rows: DataFrame, similarity: float) -> DataFrame:
    """``row`` and ``ball`` of the vectors that lie in a dense place.

    A vector with the most common signature of a bucket leads it.  Two vectors
    that are both within half the allowed angle of one leader are similar, by the
    triangle inequality, so the members of a ball need no comparison.
    """
    bound = sqrt((1 + similarity) / 2) + 1e-9
    twins = rows.groupBy(F.col("keys")[0].alias("key"), F.xxhash64("keys").alias("signature")).agg(
        F.count("*").alias("n"), F.min_by("embedding", "row").alias("leader")
    )
    leaders = stored(
        twins.groupBy("key").agg(F.sum("n").alias("n"), F.max_by("leader", F.struct("n", "signature")).alias("leader")).filter("n > 1"), "leaders"
    )

    def near(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            cosine = [
                float(np.dot(*unit_vectors(np.stack([a, b])))) for a, b in zip(batch["embedding"], batch["leader"])
            ]
            yield batch.loc[np.array(cosine) >= bound, ["row", "n", "key"]]

    places = rows.select("row", "embedding", F.explode(F.slice("keys", 1, PROBES)).alias("key"))
    members = places.join(leaders, "key").select("row", "n", "key", "embedding", "leader").mapInPandas(near, "row long, n long, key long")
    return members.groupBy("row").agg(F.max(F.struct("n", "key")).alias("best")).select("row", F.col("best.key").alias("ball"))


def in_blocks(rows: DataFrame) -> DataFrame:
    """Every bucket's vectors in groups of at most about two blocks, which hold all pairs that must be compared.

    A bucket with more vectors than a block is dealt over blocks, and each
    vector goes to every pair of blocks that its own is part of.  A large ball in
    a bucket has blocks of its own, which never meet each other.
    """
    places = rows.withColumn("key", F.explode("keys"))
    counts = places.groupBy("key", "ball").agg(F.count("*").alias("n"))
    large = F.when(F.col("n") > BLOCK, F.col("ball"))
    parts = counts.withColumn("large", large).groupBy("key", "large").agg(F.ceil(F.sum("n") / BLOCK).alias("blocks"), F.sum("n").alias("n"))
    parts = stored(parts.withColumn("part", F.coalesce("large", F.lit(0))), "parts")
    blocks = parts.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    one = blocks.select("key", F.struct("part", "block").alias("one"), F.col("large").alias("large_one"), "n")
    two = blocks.select("key", F.struct("part", "block").alias("two"), F.col("large").alias("large_two"))
    together = one.join(two, "key").filter("one <= two AND (large_one IS NULL OR large_two IS NULL OR large_one != large_two)")
    together = together.filter("one != two OR n > 1").withColumn("pair", F.xxhash64("key", "one", "two"))
    meeting = together.select("key", "pair", F.explode(F.array_distinct(F.array("one", "two"))).alias("own"), (F.col("one") == F.col("two")).alias("single"))
    shares = parts.select("key", F.col("part").alias("own_part"), F.col("blocks").alias("own_blocks"))
    alone = places.join(shares.filter("own_part != 0").select("key", F.col("own_part").alias("ball"), "own_part"), ["key", "ball"], "left")
    dealt = alone.withColumn("own_part", F.coalesce("own_part", F.lit(0))).join(shares, ["key", "own_part"])
    own = F.struct(F.col("own_part").alias("part"), F.pmod(F.xxhash64("row"), F.col("own_blocks")).alias("block"))
    return dealt.withColumn("own", own).join(meeting, ["key", "own"]).select("pair", "key", "single", F.xxhash64("own").alias("side"), "row", "ball", "embedding", "keys")


def links_of_group(group: pd.DataFrame, similarity: float) -> pd.DataFrame | None:
    """Links of each vector with the group's others that no other group counts, and its smallest relative here."""
    units = unit_vectors(np.stack(group["embedding"].to_numpy()))
    row, keys, key = group["row"].to_numpy(), np.stack(group["keys"].to_numpy()), group["key"].iloc[0]
    ball, side, single = group["ball"].fillna(0).to_numpy(np.int64), group["side"].to_numpy(), group["single"].iloc[0]
    links, relative, found = np.zeros(len(row), dtype=np.int64), np.arange(len(row)), []
    for start in range(0, len(row), 512):
        i, j = np.nonzero(units[start : start + 512] @ units.T >= similarity)
        i += start
        wanted = (i < j) & ((ball[i] == 0) | (ball[i] != ball[j])) & (single | (side[i] != side[j]))
        i, j = i[wanted], j[wanted]
        found.append((i, j))
        for at in range(0, len(i), 8192):
            a, b = i[at : at + 8192], j[at : at + 8192]
            common = (keys[a][:, :, None] == keys[b][:, None, :]).any(axis=2)
            first = keys[a, common.argmax(axis=1)] == key
            links += np.bincount(np.concatenate([a[first], b[first]]), minlength=len(row))
    i, j = (np.concatenate(x) for x in zip(*found))
    if not len(i):
        return None
    while True:
        lowest = np.minimum(relative[i], relative[j])
        before = relative.copy()
        np.minimum.at(relative, i, lowest)
        np.minimum.at(relative, j, lowest)
        if (before == relative).all():
            break
    linked = np.unique(np.concatenate([i, j]))
    return pd.DataFrame({"row": row[linked], "relative": row[relative[linked]], "links": links[linked]})


def compared(grouped: DataFrame, similarity: float) -> DataFrame:
    """``row``, ``relative`` and ``links`` from every group of ``in_blocks``."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            pairs = batch["pair"].to_numpy()
            cuts = [0, *(np.flatnonzero(pairs[1:] != pairs[:-1]) + 1)]
            for start, end in zip(cuts, cuts[1:]):
                if end - start > 1 and (out := links_of_group(batch.iloc[start:end], similarity)) is not None:
                    yield out
            rest = batch.iloc[cuts[-1] :]
        if rest is not None and len(rest) > 1 and (out := links_of_group(rest, similarity)) is not None:
            yield out

    return grouped.repartition("pair").sortWithinPartitions("pair").mapInPandas(compare, "row long, relative long, links long")


def embedding_links(vectors: DataFrame, similarity: float = 0.9) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``vectors``.

    Two rows are linked if the cosine of their ``embedding`` is ``similarity`` or
    more, in double precision.  All links reported are exact; a pair of just that
    similarity is found with a probability of 0.99 or more in 64 dimensions, a
    closer one nearly always.  The number of hashes grows with the logarithm of
    the number of rows, so that buckets keep their size, and the number of
    tables with it, so that the probability stays.

    Embeddings that are null, empty, zero or hold null or non-finite components
    link with nothing, nor do those of different lengths with each other.  Rows
    that repeat a ``vec_id`` are vectors of their own.  A row without ``vec_id``
    counts as a link but never names a component, unless all of it lacks ids.
    Other columns are not read.
    """
    numbered = stored(vectors.select("vec_id", "embedding").withColumn("row", F.monotonically_increasing_id()), "vectors")
    size = numbered.agg(F.count("*"), F.max(F.size("embedding"))).first()
    hashes = max(1, ceil(log(max(size[0] * PROBES / BLOCK, 1)) / log(2 * max(size[1] or 0, 4))))
    rows = stored(signed(numbered.select("row", "embedding"), hashes, 2**hashes), "signed")
    dense = stored(balls(rows, similarity), "balls")
    found = stored(compared(in_blocks(rows.join(dense, "row", "left")), similarity), "links")
    sizes = dense.groupBy("ball").agg(F.count("*").alias("members"), F.min("row").alias("first"))
    inside = stored(dense.join(sizes, "ball").select("row", F.col("first").alias("relative"), (F.col("members") - 1).alias("links")), "inside")
    both = found.union(inside)
    edges = both.filter("row != relative").select(F.col("row").alias("a"), F.col("relative").alias("b"))
    labels = components(edges).withColumnRenamed("v", "row")
    counted = numbered.select("row", "vec_id").join(both.groupBy("row").agg(F.sum("links").alias("n_links")), "row", "left")
    labelled = stored(counted.join(labels, "row", "left").withColumn("label", F.coalesce("label", "row")), "labelled")
    named = labelled.groupBy("label").agg(F.min("vec_id").alias("component_id"))
    return labelled.join(named, "label").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), "component_id", F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept")
    )


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and component of every vector of the corpus."""
    prepare(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    return embedding_links(read_source(spark, sf_dir, "embeddings"))
