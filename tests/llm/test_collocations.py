"""Collocations of made-up texts against a plain count of all phrases."""

import random
import re
from collections import Counter, defaultdict

import pytest

from lakefeed.llm import collocations, text

DOCS = "doc_id long, text string, lang string, n long, phrase string, words int"


@pytest.fixture(scope="module")
def ready(spark):
    text.prepare(spark)
    return spark


def plain_collocations(docs, least, top):
    """The same table from the statement of each column, with all phrases counted in one dictionary."""
    counts, totals = defaultdict(Counter), Counter()
    for _, t, lang in docs:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = tuple(re.findall(r"[^\x20\x09]+", piece))
            totals[lang] += len(words)
            for size in range(1, 5):
                counts[lang].update(words[i : i + size] for i in range(len(words) - size + 1))
    rows = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = defaultdict(int)
        for p, a in candidates.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    inside[p[i : i + size]] = max(a, inside[p[i : i + size]])
        scored = []
        for p, a in candidates.items():
            if 100 * inside[p] < 80 * a:
                score, _, left, right = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        rows += [
            (lang, i, p.decode(), -a, left, right, totals[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:top], 1)
        ]
    return sorted(rows)


def made_up_texts():
    rng, docs = random.Random(11), []
    vocabulary = ["a", "b", "c", "É", "é", "x\x1cy", "nbsp word", "New", "york", "\U0001f600", "z'"] + [f"w{i}" for i in range(40)]
    phrases = ["New York city hall", "b c", "É é", "a a a a a", "x\x1cy nbsp word z'"]
    for i in range(300):
        words = [rng.choice(phrases) if rng.random() < 0.2 else rng.choice(vocabulary) for _ in range(rng.choice([0, 3, 40, 90]))]
        docs.append((i, "".join(w + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\r\n"]) for w in words), rng.choice(["en", "de", None, "und"])))
    return docs + [(1, None, "en"), (None, "", "fr"), docs[2], docs[2], (400, "long text here " * 3000, "en")]


@pytest.mark.parametrize("together", [1 << 20, 700])
def test_collocations_equal_a_plain_count(ready, monkeypatch, together):
    # With 700 words at a time, texts are parted and languages are sorted in many turns.
    rows = made_up_texts()
    table = ready.createDataFrame([(*d, 1, "x", 2) for d in rows], DOCS)
    monkeypatch.setattr(collocations, "TOGETHER", together)
    got = sorted(tuple(r) for r in collocations.collocations(table, least=5, top=60).collect())
    assert got == plain_collocations(rows, 5, 60)


def test_parted_texts_keep_every_phrase(monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(collocations, "TOGETHER", 5)
    batch = pa.RecordBatch.from_pydict({"lang": ["en"], "text": ["a b c. d e f g h i j k"]})
    pairs = [
        (str(words[abs(x)]), str(words[abs(y)]))
        for _, words, numbers in collocations.numbered_texts([batch]) for x, y in zip(numbers, numbers[1:]) if x > 0 and y
    ]
    assert pairs == list(zip("abdefghij", "bcefghijk"))


def test_no_texts_give_no_rows(ready):
    assert collocations.collocations(ready.createDataFrame([], DOCS)).count() == 0
