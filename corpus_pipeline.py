"""Turn a raw corpus into a training mix: five stages, each stored before the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakefeed.llm.decontamination import without_benchmark
from lakefeed.llm.mixing import mix_sources
from lakefeed.llm.near_duplicates import keep_one_of_each
from lakefeed.llm.quality import score_documents, train
from lakefeed.llm.repeated_passages import cut_repeats
from lakefeed.llm.text import prepare, stored
from lakefeed.session import read_source


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; all, if there are no labels to learn from."""
    prepare(spark)
    model = train(docs, read_source(spark, sf_dir, "labels"))
    if model is None:
        return docs
    return score_documents(docs, model).filter("predicted = 1").select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    prepare(spark)
    return keep_one_of_each(docs)


def distinct_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages that an earlier document has."""
    prepare(spark)
    return cut_repeats(docs)


def clean_of_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    prepare(spark)
    return without_benchmark(docs, read_source(spark, sf_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with the words that the mix takes from them and their place in it."""
    prepare(spark)
    return mix_sources(docs)


STAGES = [
    ("quality", good_quality),
    ("near_duplicates", distinct_documents),
    ("repeated_passages", distinct_passages),
    ("decontamination", clean_of_benchmark),
    ("mixing", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents and return the mix."""
    prepare(spark)
    docs = read_source(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
