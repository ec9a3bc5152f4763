"""Word and shingle helpers shared by the text operators."""

from __future__ import annotations

import re

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession

from lakefeed.session import run_folder, shared_root, ship_package

WORD, NO_WORD = re.compile(r"\w+"), re.compile(r"\W")
SHINGLE_WORDS = 5
_STEP = np.uint64(0x9E3779B97F4A7C15)


def prepare(spark: SparkSession) -> None:
    """Ship the library to the workers; keep Arrow batches small, since one text may be very long."""
    shared_root(spark)
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "256")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write an intermediate table to the shared folder and read it back.

    Later steps then survive the loss of an executor without redoing the work.
    """
    path = run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (the finaliser of splitmix64)."""
    x = values ^ (values >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def spaced(text: str) -> str:
    """The text with a space for every character that is in no word."""
    others = [c for c in set(text) if not (c.isalnum() or c in "_ ")]
    if len(others) > 40:
        return NO_WORD.sub(" ", text)
    for c in others:
        text = text.replace(c, " ")
    return text


def hash_all(spaced_text: str) -> np.ndarray:
    words = spaced_text.lower().split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))


def word_hashes(text: str | None) -> np.ndarray:
    """One hash per word, whatever its case."""
    return hash_all(spaced(text or ""))


def shingles(words: np.ndarray, width: int = SHINGLE_WORDS) -> np.ndarray:
    """One hash per run of ``width`` words; a shorter text is one shingle."""
    if len(words) == 0:
        return words
    width = min(width, len(words))
    out = np.zeros(len(words) - width + 1, dtype=np.uint64)
    for i in range(width):
        out = out * _STEP + words[i : i + len(out)]
    return mix(out)
