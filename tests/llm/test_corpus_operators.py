"""Small tables, made up for the tests, against brute force, exact round trips and held-out labels."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakefeed.llm import chunk_fingerprints, decontamination, language_id, license_scan, mixing
from lakefeed.llm import quality, revisits, text, url_filter

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score string"


@pytest.fixture(scope="module")
def ready(spark):
    text.prepare(spark)
    return spark


def prose(seed, words):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(words))


def table(spark, texts, sources=None):
    rows = [(i, t, "en", (sources or {}).get(i, "a"), len(t or ""), "x") for i, t in texts]
    return spark.createDataFrame(rows, DOCS)


def odd_rows():
    return [(None, "lost id"), (90, None), (91, ""), (92, "word"), (93, prose(93, 30000)), (94, "same"), (94, "same")]


@pytest.mark.parametrize("words", [12, 20, 36, 70])
def test_benchmark_items_are_found_at_any_place(ready, words):
    item = prose(words, words)
    docs = table(ready, [(i, f"{prose(50 + i, i)} {item} {prose(80 + i, 30)}") for i in range(13)] + odd_rows())
    items = ready.createDataFrame([(1, item), (2, None), (None, "short"), (3, prose(3, 40))], "item_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in decontamination.find_items(docs, items).collect()) == [(i, 1) for i in range(13)]


def test_mix_reaches_targets(ready):
    rows = [(i, prose(i, 20 + i % 30)) for i in range(300)]
    docs = table(ready, rows + odd_rows(), {i: "abc"[i % 3] for i in range(300)})
    mixed = mixing.mix_sources(docs)
    assert mixed.count() == 307 and "score" in mixed.columns
    for r in mixed.groupBy("source").agg(F.sum("taken").alias("t"), F.first("target").alias("g")).collect():
        assert abs(r.t - r.g) <= 0.02 * r.g + 5
    assert mixed.filter("taken > 2 * size").isEmpty()


def test_a_small_source_meets_its_target_with_few_slots(ready):
    docs = table(ready, [(i, prose(i, 50)) for i in range(200)], {i: "c" if i < 2 else "a" for i in range(200)})
    for r in mixing.mix_sources(docs, slots=8).groupBy("source").agg(F.sum("taken").alias("t"), F.first("target").alias("g")).collect():
        assert abs(r.t - r.g) <= 1


def test_fingerprints_survive_shifts():
    whole = prose(9, 2000)
    a, b = chunk_fingerprints.fingerprint(whole), chunk_fingerprints.fingerprint("new start " + whole)
    assert chunk_fingerprints.likeness(a, b) > 0.95 and chunk_fingerprints.likeness(a, a) == 1.0
    data = whole.encode()
    ends = chunk_fingerprints.boundaries(data)
    assert ends == sorted(set(ends)) and ends[-1] == len(data)


def test_next_document_wraps_around(ready):
    docs = table(ready, [(3, "c"), (1, "a"), (2, None)])
    got = {r.doc_id: r.following for r in chunk_fingerprints.in_id_order(docs).collect()}
    assert got == {1: "", 2: "c", 3: "a"}


def test_every_document_meets_the_next_one(ready):
    texts = [(i * 3, prose(i, 5)) for i in range(300)] + [(None, "a"), (None, "b"), (30, "x"), (30, "x"), (0, None), (897, "z" * 200_000)]
    order = sorted(((i is not None, i or 0, hashlib.md5((t or "").encode()).hexdigest(), t or "") for i, t in texts))
    want = sorted((a[3], b[3]) for a, b in zip(order, order[1:] + order[:1]))
    docs = table(ready, random.Random(1).sample(texts, len(texts)))
    assert sorted((r.text, r.following) for r in chunk_fingerprints.in_id_order(docs).collect()) == want


def test_edited_texts_end_as_the_next_document_begins(ready):
    texts = [prose(i, 40 * i) for i in range(12)]
    got = {r.doc_id: r for r in chunk_fingerprints.compare_with_edits(table(ready, list(enumerate(texts)))).collect()}
    for i, own in enumerate(texts):
        following, cut, r = texts[(i + 1) % 12], len(own) // 4, got[i]
        edited = own[: len(own) - cut] + following[:cut]
        prints = [chunk_fingerprints.fingerprint(t) for t in (own, edited, following)]
        assert (r.n_chars, r.edited_sha256) == (len(own), hashlib.sha256(edited.encode()).hexdigest())
        assert (r.fingerprint, r.edited_fingerprint) == tuple(prints[:2])
        assert (r.near_edited, r.near_next) == tuple(chunk_fingerprints.likeness(prints[0], p) for p in prints[1:])


def test_url_rules_and_vocabulary(ready):
    urls = ["http://Sub.Example.com/de/x?q", "http://a.net", "http://a.net/b", "x://b.org/porn/", "x://b.org/essex", None, "nothing"]
    pages = ready.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages).collect()}
    assert got[0] == ("sub.example.com", "/de/x", "example.com/de/", "block")
    assert got[1] == ("a.net", "", None, "allow") and got[2][2:] == ("net/", "block")
    assert got[3][3] == "block" and got[4][3] == "allow" and got[5] == got[6] == ("", "", None, "allow")


def test_notices_are_found_at_any_place(ready):
    rows = [(i, name, f"{prose(i, i)} {wording} {prose(i + 80, 50)}") for i, (_, name, wording) in enumerate(license_scan.NOTICES * 3)]
    docs = table(ready, [(i, body) for i, _, body in rows] + odd_rows())
    got = license_scan.scan_notices(docs).collect()
    assert sorted((r.doc_id, r.notice) for r in got) == [(i, name) for i, name, _ in rows] and {r.containment for r in got} == {1.0}


def test_revisits_take_the_latest_earlier_response(ready):
    h = {"date": "1", "x": "1"}
    rows = [
        (1, "http://www.A.com/p/", 1, "response", "e1", h), (2, "https://a.com/p", 2, "revisit", "e1", {"date": "2", "x": "2"}),
        (3, "http://a.com/p", 3, "response", "e2", h), (4, "http://a.com/p#f", 4, "revisit", "e1", h),
        (5, "http://b.com", 1, "revisit", None, None), (6, None, 1, "revisit", None, None),
    ]
    records = ready.createDataFrame(rows, "record_id long, url string, captured_at long, kind string, etag string, headers map<string,string>")
    got = {r.record_id: r for r in revisits.resolve_revisits(records.withColumn("last_modified", F.lit(None).cast("string"))).collect()}
    assert (got[2].response_id, got[2].status, got[2].headers) == (1, "resolved", {"date": "2", "x": "1"})
    assert (got[4].response_id, got[4].status) == (3, "changed") and got[5].status == got[6].status == "missing"


def test_languages_follow_text_without_markup(ready):
    rows = [(i, "the and of with from " * 9, "en", "a", 1, "x") for i in range(5)] + [(9, "der die und mit von " * 9, "de", "a", 1, "x")]
    pages = [(1, "http://h.org", "<p>der und die mit</p>"), (2, "http://h.org", "<p>the of and</p>"), (3, None, None)]
    got = language_id.identify_languages(ready.createDataFrame(pages, "page_id long, url string, html string"), ready.createDataFrame(rows, DOCS))
    assert {r.page_id: r.lang for r in got.filter("page_id < 3").collect()} == {1: "de", 2: "en"} and got.count() == 3


def test_quality_on_held_out_rows(ready, sf001):
    docs, labels = (ready.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    scored = quality.score_documents(docs, quality.train(docs, labels)).filter(quality.held_out())
    right = scored.join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right > 0.93


def test_language_labels_in_any_case_are_one_language(ready):
    # Made-up pages and labelled texts.
    docs = ready.createDataFrame([("en", "the house and the sea"), ("EN", "the tree"), ("fr", "la mer et la maison")], "lang string, text string")
    pages = ready.createDataFrame([(1, "http://a.com", "<p>the sea and the house</p>"), (2, "http://b.com", "<p>la maison</p>")], "page_id long, url string, html string")
    assert {r.page_id: r.lang for r in language_id.identify_languages(pages, docs).collect()} == {1: "en", 2: "fr"}
