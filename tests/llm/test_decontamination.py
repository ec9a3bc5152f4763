"""Benchmark items planted in documents made up for the tests, against a search by hand."""

import random

import pytest

from lakefeed.llm import decontamination, text


@pytest.fixture(scope="module")
def ready(spark):
    text.prepare(spark)
    return spark


def prose(rng, words):
    return ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(words)]


def shingles(words):
    return {" ".join(words[i : i + 5]) for i in range(len(words) - 4)}


def similarity(a, b):
    a, b = shingles(a), shingles(b)
    return sum(map(len, a & b)) / sum(map(len, a | b))


def test_whole_items_are_found_at_every_place(ready):
    rng = random.Random(1)
    items = {n: prose(rng, n) for n in (5, 6, 7, 8, 9, 10, 11, 15, 23, 40, 70)}
    texts, expected = [], set()
    for n, words in items.items():
        for place in range(24):
            texts.append((len(texts), " ".join(prose(rng, place) + words + prose(rng, 23 - place))))
            expected.add((len(texts) - 1, n))
    docs = ready.createDataFrame(texts, "doc_id long, text string")
    table = ready.createDataFrame([(n, " ".join(w)) for n, w in items.items()] + [(0, "four words only here"), (1, None)], "item_id long, text string")
    found = decontamination.find_items(docs, table).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected and all(r.similarity == 1 for r in found)


@pytest.mark.parametrize("rows_at_once", [decontamination.BROADCAST_ROWS, 2000])
def test_edited_items_are_found_down_to_the_similarity(ready, monkeypatch, rows_at_once):
    monkeypatch.setattr(decontamination, "BROADCAST_ROWS", rows_at_once)
    rng = random.Random(2)
    texts, items, expected = [], [], {}
    for n in range(120):
        words = prose(rng, rng.randint(15, 150))
        edited = list(words)
        for _ in range(1 + len(words) // 90):
            edited[rng.randrange(len(words))] = "changed"
        items.append((n, " ".join(words)))
        texts.append((n, " ".join(prose(rng, 30) + edited + prose(rng, 30))))
        expected[n] = similarity(words, edited)
    found = decontamination.find_items(
        ready.createDataFrame(texts, "doc_id long, text string"), ready.createDataFrame(items, "item_id long, text string")
    ).collect()
    alike = {n for n, value in expected.items() if value >= 0.8}
    assert len(alike) > 50 and {(r.doc_id, r.item_id) for r in found} == {(n, n) for n in alike}
    # A window one word further on may read an item with an edited end slightly better.
    assert all(0 <= round(r.similarity - expected[r.doc_id], 9) < 0.02 for r in found)


def test_a_long_document_that_repeats_an_item_fits_into_memory(ready):
    # Made up for the test: every word of the document is a place to be read.
    item = " ".join(prose(random.Random(3), 40))
    docs = ready.createDataFrame([(1, " ".join([item] * 500)), (2, item)], "doc_id long, text string")
    found = decontamination.find_items(docs, ready.createDataFrame([(7, item)], "item_id long, text string")).collect()
    assert sorted(tuple(r) for r in found) == [(1, 7, 1.0), (2, 7, 1.0)]
