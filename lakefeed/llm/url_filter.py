"""URL filter: path rules first, then a weighted vocabulary found by Aho-Corasick."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakefeed.llm.text import prepare
from lakefeed.session import read_source

#: One of these words rejects a URL: adult sites, then gambling and pharmacy spam.
STRICT_TERMS = (
    "porn", "porno", "pornhub", "xxx", "hentai", "camgirl", "camgirls", "camsex", "sexcam", "bdsm", "milf", "milfs",
    "xvideos", "xhamster", "redtube", "youporn", "escorts", "blowjob", "cumshot", "gangbang", "hardcoresex", "onlinecasino",
    "casinobonus", "sportsbetting", "buyviagra", "buycialis", "cheapviagra", "cheapcialis", "onlinepharmacy",
)
#: Several different ones of these reject a URL: adult, gambling and pharmacy words, then the words that sell them.
SOFT_TERMS = (
    "sex", "sexy", "nude", "nudes", "naked", "adult", "adults", "hot", "girls", "babes", "teen", "erotic", "erotica", "fetish", "escort",
    "webcam", "webcams", "cams", "dating", "hookup", "swingers", "lingerie", "stripper",
    "casino", "casinos", "poker", "betting", "bet", "bets", "bookmaker", "roulette", "blackjack", "baccarat", "slots", "jackpot",
    "gambling", "lottery", "wager",
    "viagra", "cialis", "levitra", "xanax", "valium", "tramadol", "ambien", "phentermine", "pills", "pharmacy", "prescription", "steroids",
    "cheap", "free", "win", "bonus", "discount",
)
#: Host and path prefix, and what happens to URLs below them.
RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))


def vocabulary_verdicts(urls: pd.Series, automaton, min_soft: int) -> pd.DataFrame:
    """Count whole-word hits of both term lists in each URL."""
    rows = []
    for url in urls:
        text = (url or "").lower()
        strict, soft = set(), set()
        for end, (term, is_strict) in automaton.iter(text):
            before, after = end - len(term), end + 1
            if (before < 0 or not text[before].isalnum()) and (after >= len(text) or not text[after].isalnum()):
                (strict if is_strict else soft).add(term)
        rows.append((len(strict), len(soft), "block" if strict or len(soft) >= min_soft else "allow"))
    return pd.DataFrame(rows, columns=["strict_hits", "soft_hits", "term_verdict"])


def judge_urls(
    pages: DataFrame,
    rules: Sequence[tuple[str, str]] = RULES,
    strict: Sequence[str] = STRICT_TERMS,
    soft: Sequence[str] = SOFT_TERMS,
    min_soft: int = 2,
    id_col: str = "page_id",
) -> DataFrame:
    """One row per page: host, path, the longest fitting rule and the verdict.

    A rule covers its host and all subdomains when the path starts with the
    rule's path.  Without a rule the vocabulary decides: one strict term or
    ``min_soft`` different soft terms, each standing as a whole word, block.
    A null URL, or one without ``://``, has an empty host and path; a null URL
    is allowed.  Repeated rows are judged one by one; other columns are ignored.
    """
    automaton = ahocorasick.Automaton()
    for terms, is_strict in ((soft, False), (strict, True)):
        for term in terms:
            automaton.add_word(term, (term, is_strict))
    automaton.make_automaton()

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.concat([batch, vocabulary_verdicts(batch["url"], automaton, min_soft)], axis=1)

    narrow = pages.select(F.col(id_col), F.col("url").cast("string").alias("url"))
    id_type = narrow.schema[id_col].dataType.simpleString()
    judged = narrow.mapInPandas(
        judge, f"`{id_col}` {id_type}, url string, strict_hits int, soft_hits int, term_verdict string"
    )
    rest = F.when(F.instr("url", "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    parts = judged.withColumn("rest", F.coalesce(rest, F.lit(""))).select(
        "*",
        F.translate(F.regexp_extract("rest", r"^([^/?#]*)", 1), upper, lower).alias("host"),
        F.regexp_extract("rest", r"^[^/?#]*([^?#]*)", 1).alias("path"),
    )
    rule, verdict = F.lit(None).cast("string"), F.col("term_verdict")
    for name, decision in sorted(rules, key=lambda r: len(r[0])):
        host, _, tail = name.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith("/" + tail)
        rule, verdict = F.when(fits, name).otherwise(rule), F.when(fits, decision).otherwise(verdict)
    return parts.select(
        id_col, "host", "path", rule.alias("rule"), verdict.alias("verdict"), "strict_hits", "soft_hits"
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Judge the URL of every crawled page."""
    prepare(spark)
    return judge_urls(read_source(spark, sf_dir, "pages"))
