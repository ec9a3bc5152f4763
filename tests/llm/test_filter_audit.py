"""The filters' report against a plain run of every order; all texts are made up for the tests."""

import random
import re
from collections import defaultdict
from itertools import permutations

import pytest

from lakefeed.llm import filter_audit, text

DOCS = "doc_id long, text string, source string, failed int, part string, good int"
LABELS = "doc_id long, quality int, toxic int"
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


@pytest.fixture(scope="module")
def ready(spark):
    text.prepare(spark)
    return spark


def plain_failures(docs):
    """The failed filters of each row, by the plain statement of each filter."""
    first = {}
    for i, t, *_ in docs:
        if i is not None:
            first[t or ""] = min(i, first.get(t or "", i))
    out = []
    for i, t, *_ in docs:
        t = t or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", t)
        fails = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words)}
        fails["C"] = 100 * len(re.findall("[A-Z]", t)) > 5 * len(t)
        fails["D"] = re.search(r"[#$%&*|]", t) is not None
        fails["E"] = t in first and (i is None or i > first[t])
        out.append({f for f, x in fails.items() if x})
    return out


def plain_report(docs, labels):
    good, toxic = {i for i, q, _ in labels if q == 1}, {i for i, _, x in labels if x == 1}
    failures, report, shapley = plain_failures(docs), {}, defaultdict(int)
    for part in {d[2] or "" for d in docs}:
        own = [(d[0], f) for d, f in zip(docs, failures) if (d[2] or "") == part]
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                gone = [(i, f) for i, f in left if name in f]
                left = [(i, f) for i, f in left if name not in f]
                shapley[part, name] += len(gone)
                report[part, "".join(order), step] = [
                    len(left), len(gone), sum(name in f for _, f in own) - len(gone), sum(f == {name} for _, f in own),
                    sum(i in good for i, _ in gone), sum(i in toxic for i, _ in gone),
                ]
    return {(p, o, s): [*row, shapley[p, o[s - 1]]] for (p, o, s), row in report.items()}


def made_up_documents():
    rng, docs = random.Random(3), []
    vocabulary = ["".join(rng.choices("abcdefghé ", k=rng.randint(1, 6))) for _ in range(300)]
    for i in range(120):
        words = rng.choices(vocabulary[: rng.choice([20, 300])], k=rng.choice([0, 10, 49, 50, 80, 120]))
        if rng.random() < 0.3:
            words = [w.upper() if rng.random() < 0.3 else w for w in words]
        if rng.random() < 0.2:
            words.append(rng.choice("#$%&*|"))
        docs.append((i, rng.choice([" ", "\n", "\x0b"]).join(words), rng.choice(["a", "b", None, ""])))
    docs += [(200 + i, docs[i][1], "b") for i in range(0, 60, 3)]
    docs += [(300, None, "a"), (301, "", None), (None, docs[5][1], "a"), (None, docs[5][1], "b"), (7, docs[7][1], "a")]
    docs += [(302, "word " * 200_000, "c"), (None, "only without id", "c"), (None, "only without id", "c")]
    return docs


def test_report_equals_a_plain_run_of_every_order(ready):
    docs = made_up_documents()
    labels = [(i, i % 3 % 2, (i % 5 == 0) * 1) for i in range(0, 250, 2)] + [(4, 1, None), (None, 1, 1)]
    # The last three columns have the names of columns that the report makes itself.
    table = ready.createDataFrame([(*d, 99, "x", 5) for d in docs], DOCS)
    got = filter_audit.filter_interactions(table, ready.createDataFrame(labels, LABELS)).collect()
    wanted = plain_report(docs, [x for x in labels if x[0] is not None])
    assert len(got) == len(wanted) == 4 * 600
    assert {(r.part, r.filter_order, r.step): [r[c] for c in COUNTS] for r in got} == wanted


def test_no_documents_give_no_rows(ready):
    empty = filter_audit.filter_interactions(ready.createDataFrame([], DOCS), ready.createDataFrame([], LABELS))
    assert empty.count() == 0
