"""Near-duplicate texts and vectors against comparing all pairs."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from playmart.llm import minhash, vectors
from playmart.llm.components import components


def _components(ids, linked):
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_components_of_a_long_chain(spark):
    pairs = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7)]
    found = components(spark.createDataFrame(pairs, "a long, b long"))
    want = _components({x for p in pairs for x in p}, pairs)
    assert dict(found.collect()) == {i: low for i, low in want.items() if i != low}


@pytest.mark.parametrize("words", [2, 5])
def test_near_duplicates_equal_all_pairs(docs, words):
    rng = random.Random(words)
    texts = [None, "", "one", "One", "one two"]
    for _ in range(6):
        base = [f"w{rng.randrange(500)}" for _ in range(80)]
        for changes in (0, 0, 1, 2, 3, 5):
            copy = list(base)
            for _ in range(changes):
                copy[rng.randrange(80)] = f"new{rng.randrange(9999)}"
            texts.append(" ".join(copy))

    def shingles(text):
        w = (text or "").lower().split()
        return {tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set()

    sets = list(map(shingles, texts))
    linked = [
        (i, j) for i in range(len(sets)) for j in range(i) if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])
    ]
    want = _components(range(len(texts)), linked)
    for r in minhash.near_duplicates(docs(texts), words).collect():
        i = r["doc_id"]
        assert (r["n_shingles"], r["component_id"], r["kept"]) == (len(sets[i]), want[i], want[i] == i)


def test_no_documents(docs):
    assert minhash.near_duplicates(docs([])).collect() == []


def test_near_vectors_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK_ROWS", 16)  # so that the large group is compared in blocks
    rng = np.random.default_rng(1)
    x = rng.normal(size=(60, 16))
    x = np.vstack([x, x[0] + rng.normal(size=(60, 16)) * 0.12, x[1:9] * 3])
    rows = [(i, [float(v) for v in row], i % 2 if i < 60 else 0) for i, row in enumerate(x)]
    zero = [0.0] * 16
    rows += [(900, None, 0), (901, zero, 0), (902, [float("nan"), *zero[1:]], 0), (903, [None, *zero[1:]], 0), (904, rows[0][1], None)]
    rows += [(905, rows[0][1][:9], 0), (906, [v * 1e200 for v in rows[0][1][:9]], 0)]  # shorter than the others
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = [(i, j) for i in range(len(x)) for j in range(i) if rows[i][2] == rows[j][2] and unit[i] @ unit[j] >= 0.93]
    near.append((905, 906))
    want = _components([r[0] for r in rows], near)
    given = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r["vec_id"]: r for r in vectors.near_vectors(given).collect()}
    assert len(got) == len(rows)
    wrong = [i for i in want if got[i]["component_id"] != want[i]]
    links = sum(r["n_links"] for r in got.values()) / 2
    assert not wrong and 0.99 * len(near) <= links <= len(near)


def test_sets_compared_in_a_block_equal_all_pairs():
    rng = np.random.default_rng(8)
    for percent in (35, 60, 80):
        sets = [np.unique(rng.integers(0, 14 + 4 * (i % 5), 14)) for i in range(60)]
        linked = [
            (i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i])
            if len(np.intersect1d(a, b)) * 100 >= len(np.union1d(a, b)) * percent
        ]
        want = _components(range(len(sets)), linked)
        assert list(minhash.near_sets(sets, np.arange(len(sets)), percent)) == [want[i] for i in range(len(sets))]
        assert linked


@pytest.mark.parametrize("dimensions", [7, 64])
def test_codes_estimate_inner_products_without_bias(dimensions):
    rng = np.random.default_rng(5)
    x = vectors.unit(rng.normal(size=(4000, dimensions)))
    across = rng.normal(size=x.shape)
    across = vectors.unit(across - (across * x).sum(1, keepdims=True) * x)
    turn = vectors.halves(dimensions)
    for cosine in (0.2, 0.93):
        y = cosine * x + math.sqrt(1 - cosine**2) * across
        (a, noise), (b, _) = ((vectors.estimate(*coded, turn), vectors.spread(coded[1], turn)) for coded in (vectors.encode(v, turn) for v in (x, y)))
        found = ((a[:, 0] * b[:, 1]).sum(1) + (a[:, 1] * b[:, 0]).sum(1)) / 2
        assert abs(found.mean() - cosine) < 0.005
        bound = vectors.CONFIDENCE * np.sqrt((1 - cosine**2) * noise + dimensions * noise**2 / 2)
        assert (np.abs(found - cosine) <= bound).mean() > 0.999
