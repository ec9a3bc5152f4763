"""Language of web pages by Bayesian fusion of text, markup, address and host."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakefeed.llm.text import prepare, stored
from lakefeed.session import read_source

BUCKETS = 16384
VISIBLE = r"(?is)<(script|style)[^>]*>.*?</\1>|<[^>]*>"
COUNTRY_LANGUAGES = {"de": "de", "at": "de", "fr": "fr", "es": "es", "mx": "es", "uk": "en", "us": "en", "au": "en"}


def word_buckets(text: Column) -> Column:
    words = F.filter(F.split(F.lower(text), r"[^\p{L}]+"), lambda w: w != "")
    return F.transform(words, lambda w: F.pmod(F.xxhash64(w), F.lit(BUCKETS)).cast("int"))


def text_model(docs: DataFrame, languages: list[str]) -> DataFrame:
    """Log-likelihood of each hashed word in each language, counted over all labelled texts."""
    counts = (
        docs.filter(F.col("lang").isin(languages)).select("lang", F.explode(word_buckets(F.col("text"))).alias("bucket"))
        .groupBy("bucket").agg(*[F.count(F.when(F.col("lang") == x, 1)).alias(x) for x in languages])
    )
    counts = stored(counts, "language-words")
    totals = counts.agg(*[F.sum(x).alias(x) for x in languages]).first()
    return counts.select("bucket", *[F.log((F.col(x) + 0.5) / ((totals[x] or 0) + 0.5 * BUCKETS)).alias(x) for x in languages])


def identify_languages(
    pages: DataFrame, docs: DataFrame, declared_trust: float = 0.9, suffix_trust: float = 0.7,
    smoothing: float = 5.0, text_weight: float = 0.5,
) -> DataFrame:
    """One row per page: ``page_id``, ``lang`` and its ``probability``.

    The text gives a likelihood per language from hashed words; the declared
    ``lang`` attribute and a country suffix each favour their language by the
    given trust.  Hosts add a prior: the languages found on the host's other pages,
    smoothed towards those of its registered domain and these towards the whole crawl.
    A page without text, markup and address gets the crawl's most frequent
    language.  Equal probabilities go to the first language by name.  Pages are
    told apart by id, address and markup, and repeated rows give one row each.
    Without labelled documents the result is empty.
    """
    docs = docs.select(F.lower("lang").alias("lang"), "text")
    languages = [r[0] for r in docs.filter("lang is not null and text is not null").select("lang").distinct().orderBy("lang").collect()]
    if not languages:
        return pages.select("page_id", F.lit(None).cast("string").alias("lang"), F.lit(None).cast("double").alias("probability")).limit(0)
    model = text_model(docs, languages)
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[^:]*://([^/?#:]*)", 1))
    facts = pages.select(
        "page_id", F.xxhash64("page_id", "url", "html").alias("page_key"), host.alias("host"),
        F.lower(F.regexp_extract(F.coalesce("html", F.lit("")), r"""(?i)<html[^>]*\slang=["']?([a-z]+)""", 1)).alias("declared"),
        F.regexp_replace(F.coalesce("html", F.lit("")), VISIBLE, " ").alias("body"),
    ).withColumn("domain", F.regexp_extract("host", r"([^.]+\.[^.]+)$", 1)).withColumn("suffix", F.regexp_extract("host", r"\.([a-z]+)$", 1))
    words = facts.select("page_key", F.explode(word_buckets(F.col("body"))).alias("bucket"))
    text = words.join(F.broadcast(model), "bucket").groupBy("page_key").agg(
        *[(F.sum(x) / F.count("*") * F.least(F.count("*"), F.lit(200)) * text_weight).alias(f"text_{x}") for x in languages]
    ).dropDuplicates(["page_key"])
    country = F.create_map(*[F.lit(v) for pair in COUNTRY_LANGUAGES.items() for v in pair])[F.col("suffix")]
    others = max(len(languages) - 1, 1)

    def favour(seen, language: str, trust: float):
        known = seen.isin(languages)
        return F.when(known & (seen == language), F.log(F.lit(trust))).when(known, F.log(F.lit((1 - trust) / others))).otherwise(0.0)

    evidence = facts.drop("body").join(text, "page_key", "left").select(
        "page_id", "host", "domain",
        *[
            (F.coalesce(f"text_{x}", F.lit(0.0)) + favour(F.col("declared"), x, declared_trust) + favour(country, x, suffix_trust)).alias(x)
            for x in languages
        ],
    )
    evidence = stored(evidence, "language-evidence")

    def shares() -> list[Column]:
        """Posterior of each language from its log evidence."""
        top = F.greatest(*[F.col(x) for x in languages]) if len(languages) > 1 else F.col(languages[0])
        total = reduce(lambda a, b: a + b, [F.exp(F.col(x) - top) for x in languages])
        return [(F.exp(F.col(x) - top) / total) for x in languages]

    soft = evidence.select("host", "domain", *[s.alias(x) for s, x in zip(shares(), languages)])
    hosts = soft.groupBy("host", "domain").agg(F.count("*").alias("n"), *[F.sum(x).alias(f"h_{x}") for x in languages])
    hosts = stored(hosts, "language-hosts")
    domains = hosts.groupBy("domain").agg(F.sum("n").alias("dn"), *[F.sum(f"h_{x}").alias(f"d_{x}") for x in languages])
    crawl = domains.agg(F.sum("dn").alias("n"), *[F.sum(f"d_{x}").alias(x) for x in languages]).first()
    whole = {x: ((crawl[x] or 0.0) + 1) / ((crawl["n"] or 0) + len(languages)) for x in languages}

    def prior(language: str, own: Column) -> Column:
        """Log share of a language among the other pages of the host."""
        domain = (F.col(f"d_{language}") - own + smoothing * whole[language]) / (F.col("dn") - 1 + smoothing)
        return F.log((F.col(f"h_{language}") - own + smoothing * domain) / (F.col("n") - 1 + smoothing))

    placed = evidence.drop("domain").join(hosts.join(domains, "domain").drop("domain"), "host")
    fused = placed.select("page_id", *[(F.col(x) + prior(x, own)).alias(x) for own, x in zip(shares(), languages)])
    ranked = F.array(*[F.struct((-s).alias("minus"), F.lit(x).alias("lang")) for s, x in zip(shares(), languages)])
    return fused.select("page_id", F.array_min(ranked).alias("best")).select("page_id", "best.lang", (-F.col("best.minus")).alias("probability"))


def page_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every crawled page."""
    prepare(spark)
    return identify_languages(read_source(spark, sf_dir, "pages"), read_source(spark, sf_dir, "documents"))
