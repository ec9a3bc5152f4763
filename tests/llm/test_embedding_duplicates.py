"""Links between made-up vectors against a comparison of all pairs."""

import numpy as np
import pytest

from lakefeed.llm import embedding_duplicates, text

VECTORS = "vec_id long, embedding array<float>, label int, row string, keys int, ball int"


@pytest.fixture(scope="module")
def ready(spark):
    text.prepare(spark)
    return spark


def made_up_vectors():
    """Loose vectors, two dense clouds, a chain in which only neighbours are alike, and odd rows."""
    random = np.random.default_rng(5)
    loose = random.standard_normal((150, 24))
    clouds = [c + random.standard_normal((n, 24)) * 0.12 for c, n in ((loose[0], 120), (loose[1], 60))]
    one, two = np.eye(24)[:2]
    chain = [np.cos(a) * one + np.sin(a) * two for a in np.arange(6) * 0.4]
    rows = [list(map(float, v)) for v in np.concatenate([loose, *clouds, chain])]
    rows += [rows[3], [5 * x for x in rows[3]], None, [], [0.0] * 24, [float("nan")] + [1.0] * 23, [float("inf")] + [1.0] * 23]
    rows += [[None] + [1.0] * 23, [1.0, 2.0], [1.0, 2.0], [1.0] * 3000]
    return [(i * 7 % 1000, v) for i, v in enumerate(rows)] + [(21, rows[3]), (None, rows[3]), (None, [1.0, -9.0])]


def all_pairs(rows):
    """Number of links and smallest relative of every row, by comparing all pairs."""
    def unit(v):
        if not v or None in v or not np.isfinite(v).all() or not any(v):
            return None
        v = np.array(v, dtype=np.float32).astype(np.float64)
        return v / np.linalg.norm(v)

    units = [unit(v) for _, v in rows]
    near = [
        [j for j, b in enumerate(units) if i != j and a is not None and b is not None and len(a) == len(b) and a @ b >= 0.9]
        for i, a in enumerate(units)
    ]
    out = []
    for i, (vec_id, _) in enumerate(rows):
        seen, todo = {i}, [i]
        while todo:
            new = set(near[todo.pop()]) - seen
            seen |= new
            todo += new
        smallest = min((rows[j][0] for j in seen if rows[j][0] is not None), default=None)
        out.append((vec_id, len(near[i]), smallest, vec_id == smallest))
    return out


@pytest.mark.parametrize("block", [4096, 40])
def test_links_equal_those_of_all_pairs(ready, monkeypatch, block):
    # With small blocks, vectors have two hashes to a table and clouds are dealt over several blocks.
    monkeypatch.setattr(embedding_duplicates, "BLOCK", block)
    rows = made_up_vectors()
    table = ready.createDataFrame([(i, v, 1, "x", 2, 3) for i, v in rows], VECTORS)
    got = [tuple(r) for r in embedding_duplicates.embedding_links(table).select("vec_id", "n_links", "component_id", "kept").collect()]
    key = lambda r: tuple((x is None, x) for x in r)
    assert sorted(got, key=key) == sorted(all_pairs(rows), key=key)


@pytest.mark.parametrize("hashes", [1, 2, 3])
def test_pairs_at_the_threshold_share_a_bucket(hashes):
    random = np.random.default_rng(1)
    a = embedding_duplicates.unit_vectors(random.standard_normal((2000, 64)))
    b = random.standard_normal((2000, 64))
    b = embedding_duplicates.unit_vectors(b - (a * b).sum(axis=1, keepdims=True) * a)
    one, two = (embedding_duplicates.bucket_keys(x, hashes, 2**hashes) for x in (a, 0.9 * a + np.sqrt(0.19) * b))
    assert (one[:, :, None] == two[:, None, :]).any(axis=(1, 2)).mean() >= 0.99


def test_no_vectors_give_no_rows(ready):
    assert embedding_duplicates.embedding_links(ready.createDataFrame([], VECTORS)).count() == 0
