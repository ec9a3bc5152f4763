"""Quality classifier learnt from trusted positives and unlabelled text."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakefeed.llm.text import WORD, prepare
from lakefeed.session import read_source

#: Most rows of each kind that the model is fitted on.
SAMPLE_ROWS = 20_000
ACCEPT = 0.7


def features(text: str | None) -> list[float]:
    """Shape of a text: length, repetition, case, punctuation and kinds of characters."""
    text = text or ""
    n = max(len(text), 1)
    tokens = text.split()
    words = [w.lower() for w in WORD.findall(text)]
    lines = [x for x in text.split("\n") if x.strip()]
    tokens_n, words_n, lines_n = max(len(tokens), 1), max(len(words), 1), max(len(lines), 1)
    pairs = set(zip(words, words[1:]))
    triples = set(zip(words, words[1:], words[2:]))
    letters = sum(map(len, re.findall(r"[^\W\d_]+", text)))
    upper = sum(map(len, re.findall(r"[A-ZÀ-ÖØ-Þ]+", text)))
    return [
        np.log1p(n), np.log1p(len(words)), np.log1p(len(lines)),
        letters / n, upper / max(letters, 1), len(re.findall(r"\d", text)) / n,
        text.count("!") / tokens_n, text.count("|") / tokens_n, text.count("?") / tokens_n,
        text.count(".") / tokens_n, text.count(",") / tokens_n, text.count("�") / n,
        len(re.findall(r"[^\w\s.,]", text)) / n, len(re.findall(r"[{}<>\[\]=;#$%&*@/\\]", text)) / n,
        len(set(words)) / words_n, len(pairs) / words_n, len(triples) / words_n,
        len(set(lines)) / lines_n, letters / words_n / 10, np.log1p(max(map(len, tokens), default=0)),
        sum(t.isupper() and len(t) > 1 for t in tokens) / tokens_n, len(re.findall(r"https?://|www\.", text)) / tokens_n,
        len(words) / lines_n / 100, float(not words),
    ]


def expand(x: np.ndarray, centre: np.ndarray, scale: np.ndarray) -> np.ndarray:
    return np.clip((x - centre) / scale, -6, 6)


def network(x: np.ndarray, p: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.tanh(x @ p[0] + p[1])
    return hidden, 1 / (1 + np.exp(-np.clip(hidden @ p[2] + p[3], -30, 30)))


def fit_non_negative(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 3000, seed: int = 5) -> list:
    """Minimise the non-negative unbiased risk of a small network.

    The risk of negatives is estimated as that of unlabelled rows less that of
    positives at the class prior.  Where a batch makes it negative, the step
    goes the other way, which keeps the model from fitting single rows.
    """
    rng = np.random.default_rng(seed)
    both = np.vstack([positive, unlabelled])
    centre, scale = both.mean(0), both.std(0) + 1e-3
    pos, unl = expand(positive, centre, scale), expand(unlabelled, centre, scale)
    width = 16
    p = [rng.normal(0, 0.3, (pos.shape[1], width)), np.zeros(width), rng.normal(0, 0.3, width), np.zeros(1)]
    m, v = [np.zeros_like(a) for a in p], [np.zeros_like(a) for a in p]
    for t in range(1, steps + 1):
        a, b = pos[rng.integers(0, len(pos), 512)], unl[rng.integers(0, len(unl), 512)]
        (ha, sa), (hb, sb) = network(a, p), network(b, p)
        negative_risk = -np.log(1 - sb + 1e-9).mean() + prior * np.log(1 - sa + 1e-9).mean()
        if negative_risk >= 0:
            ga, gb = (prior * (sa - 1) - prior * sa) / len(a), sb / len(b)
        else:
            ga, gb = prior * sa / len(a), -sb / len(b)
        grads = [np.zeros_like(q) for q in p]
        for x, h, g in ((a, ha, ga), (b, hb, gb)):
            back = np.outer(g, p[2]) * (1 - h * h)
            for i, part in enumerate((x.T @ back, back.sum(0), h.T @ g, np.array([g.sum()]))):
                grads[i] += part
        for i, g in enumerate(grads):
            g = g + 1e-4 * p[i]
            m[i], v[i] = 0.9 * m[i] + 0.1 * g, 0.999 * v[i] + 0.001 * g * g
            p[i] = p[i] - 0.005 * (m[i] / (1 - 0.9**t)) / (np.sqrt(v[i] / (1 - 0.999**t)) + 1e-8)
    return [centre, scale, p]


def held_out(column: str = "doc_id"):
    """Rows never learnt from: a quarter, by checksum of the id."""
    return F.coalesce(F.crc32(F.col(column).cast("string")) % 4 == 2, F.lit(False))


def sample_features(docs: DataFrame, rows: int) -> np.ndarray:
    """Features of at most ``rows`` documents, chosen by hash of the id."""

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"x": [features(t) for t in batch["text"]]})

    chosen = docs.select("doc_id", F.xxhash64("doc_id", F.lit(3)).alias("h")).orderBy("h", "doc_id").limit(rows)
    picked = docs.join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id", "left_semi").select("text")
    got = picked.mapInPandas(measure, "x array<double>").toPandas()["x"]
    return np.array(got.tolist(), dtype=float).reshape(len(got), -1)


def train(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> list | None:
    """Fit on up to ``rows`` trusted positives and ``rows`` documents taken as unlabelled.

    The class prior is the share of good documents among the labelled rows that
    may be learnt from.  Without any positive there is no model.
    """
    usable = labels.filter(~held_out()).filter("doc_id is not null and quality is not null").select("doc_id", "quality")
    prior = usable.agg(F.avg("quality")).first()[0]
    if not prior:
        return None
    texts = docs.select("doc_id", "text").filter("doc_id is not null").filter(~held_out())
    marked = usable.select("doc_id", F.xxhash64("doc_id", F.lit(4)).alias("h"), "quality").filter("quality = 1")
    good = marked.orderBy("h").limit(rows).select("doc_id").distinct()
    positive = sample_features(texts.join(F.broadcast(good), "doc_id", "left_semi"), rows)
    if len(positive) == 0:
        return None
    return fit_non_negative(positive, sample_features(texts, rows), min(float(prior), 0.99))


def score_documents(docs: DataFrame, model: list | None) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from 0.7 on) to every row.

    Only the text counts.  Null texts score like empty ones; without a model
    every score is 0.5.  Input columns of those two names are replaced.
    """
    docs = docs.drop("score", "predicted")

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if model is None:
            return pd.Series(0.5, index=texts.index)
        centre, scale, p = model
        x = np.array([features(t) for t in texts], dtype=float).reshape(len(texts), -1)
        return pd.Series(network(expand(x, centre, scale), p)[1], index=texts.index)

    return docs.withColumn("score", score("text")).withColumn("predicted", (F.col("score") >= ACCEPT).cast("int"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labelled ones."""
    prepare(spark)
    docs = read_source(spark, sf_dir, "documents").select("doc_id", "text")
    scored = score_documents(docs, train(docs, read_source(spark, sf_dir, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")
