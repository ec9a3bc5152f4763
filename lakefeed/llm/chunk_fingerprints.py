"""Shift-resistant document fingerprints by content-defined chunking."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakefeed.llm.text import mix, prepare
from lakefeed.session import read_source

#: One random 64-bit number per byte value.
GEAR = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
NORMAL, LONGEST, REACH = 48, 256, 32


def boundaries(data: bytes) -> list[int]:
    """Chunk ends: the gear hash of the last 32 bytes must have enough zero bits.

    Up to the normal length the condition is stricter, after it looser, so that
    most chunks are near that length.
    """
    gear = GEAR[np.frombuffer(data, dtype=np.uint8)]
    rolled, span = gear.copy(), 1
    while span < REACH:
        shifted = rolled[:-span] << np.uint64(span)
        rolled = rolled.copy()
        rolled[span:] += shifted
        span *= 2
    top = rolled & np.uint64(0xFFFFFFFF)
    loose = np.flatnonzero(top >> np.uint64(28) == 0)
    strict = set(np.flatnonzero(top >> np.uint64(25) == 0).tolist())
    ends, start = [], 0
    for at in loose.tolist():
        while at + 1 - start > LONGEST:
            start += LONGEST
            ends.append(start)
        if at + 1 - start >= NORMAL or (at in strict and at + 1 - start >= NORMAL // 4):
            start = at + 1
            ends.append(start)
    while len(data) - start > LONGEST:
        start += LONGEST
        ends.append(start)
    return ends if ends and ends[-1] == len(data) else [*ends, len(data)]


def fingerprint(text: str | None) -> str:
    """Sorted ``digest:length`` of the chunks; equal chunks add up their lengths."""
    data, chunks, start = (text or "").encode("utf-8", "surrogatepass"), {}, 0
    if not data:
        return ""
    for end in boundaries(data):
        digest = xxhash.xxh3_64_hexdigest(data[start:end])[:12]
        chunks[digest] = chunks.get(digest, 0) + end - start
        start = end
    return " ".join(f"{digest}:{length}" for digest, length in sorted(chunks.items()))


def likeness(a: str, b: str) -> float:
    """Shared length over the length of the longer text; 1 for two empty texts."""
    x, y = (dict(part.split(":") for part in f.split()) for f in (a, b))
    longer = max(sum(map(int, x.values())), sum(map(int, y.values())))
    return sum(min(int(n), int(y[d])) for d, n in x.items() if d in y) / longer if longer else 1.0


def in_id_order(docs: DataFrame) -> DataFrame:
    """Each text with the one that follows it by ascending ``doc_id`` (after the last, the first).

    Null ids come first; rows of equal id follow each other by the digest of their
    text.  The order is cut into ranges by keys alone, one per shuffle
    partition.  Then texts are shuffled once: each goes to its range, and the first
    one of a range to the range before it as well.
    """
    id_type = docs.schema["doc_id"].dataType
    key = F.struct(F.col("doc_id").isNotNull().alias("known"), F.col("doc_id").alias("id"), F.md5("text").alias("digest"))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("key", key)
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = texts.select("key").repartitionByRange(ranges, "key")
    firsts = sorted((r[1] for r in ranged.groupBy(F.spark_partition_id()).agg(F.min("key")).collect()), key=lambda k: (k.known, k.id, k.digest))
    if not firsts:
        return texts.select("doc_id", "text", F.col("text").alias("following"))
    heads = F.array(*[
        F.struct(F.lit(k.known).alias("known"), F.lit(k.id).cast(id_type).alias("id"), F.lit(k.digest).alias("digest")) for k in firsts
    ])
    own = texts.withColumn("range", F.size(F.filter(heads, lambda head: head <= F.col("key"))))
    place = F.struct(F.col("range"), F.lit(False).alias("guest"))
    before = F.struct(F.when(F.col("range") == 1, len(firsts)).otherwise(F.col("range") - 1).alias("range"), F.lit(True).alias("guest"))
    places = F.when(F.element_at(heads, F.col("range")) == F.col("key"), F.array(place, before)).otherwise(F.array(place))
    dealt = own.select("doc_id", "text", "key", F.inline(places))
    following = F.lead("text").over(Window.partitionBy("range").orderBy("guest", "key"))
    return dealt.withColumn("following", following).filter(~F.col("guest")).select("doc_id", "text", "following")


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each text, the text with its last quarter replaced, and the next text.

    The replacement is the start of the next document.  Null texts count as
    empty; an empty table gives an empty result.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, following in batch.itertuples(index=False):
                cut = len(text) // 4
                edited = text[: len(text) - cut] + following[:cut]
                own, changed, other = fingerprint(text), fingerprint(edited), fingerprint(following)
                sha = hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest()
                rows.append((len(text), sha, own, changed, likeness(own, changed), likeness(own, other)))
            out = pd.DataFrame(rows, columns=["n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])
            yield pd.concat([batch[["doc_id"]], out], axis=1)

    return in_id_order(docs).mapInPandas(
        measure,
        f"doc_id {id_type}, n_chars long, edited_sha256 string, fingerprint string, "
        "edited_fingerprint string, near_edited double, near_next double",
    )


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of every document, with their likeness to an edited and to the next text."""
    prepare(spark)
    return compare_with_edits(read_source(spark, sf_dir, "documents"))
