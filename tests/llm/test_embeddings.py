"""Near-duplicate vectors against all pairs. All vectors here are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from tidewater.llm import embeddings
from tidewater.llm.components import components

SCHEMA = "vec_id long, embedding array<float>, label int, copies string, cell int"


def expected(vectors):
    """Linked pairs, and per vector its number of links and component, from the cosines of all pairs."""
    x = np.array(vectors, np.float32).astype(np.float64)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= 0.95
    label = np.arange(len(x))
    while (least := np.where(near, label[None, :], len(x)).min(1)).tolist() != label.tolist():
        label = least
    return near.sum(1) - 1, label


def vectors(seed, rows, near):
    """Random directions, and groups around some of them; ``near`` is the noise of each group."""
    pick = np.random.default_rng(seed)
    x = pick.standard_normal((rows, 32))
    for k, noise in enumerate(near):
        group = slice(k * 40, k * 40 + 40)
        x[group] = x[k * 40] + noise * pick.standard_normal((40, 32))
    return x


@pytest.mark.parametrize("cell_rows", [10_000, 60])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, cell_rows):
    monkeypatch.setattr(embeddings, "CELL_ROWS", cell_rows)
    x = vectors(5, 1_200, (0.01, 0.05, 0.1, 0.12)).astype(np.float32)
    x[200:260] = x[200]
    order = np.random.default_rng(2).permutation(len(x))
    table = spark.createDataFrame([(int(i), x[i].tolist(), 1, "x", 2) for i in order], SCHEMA)
    links, label = expected(x)
    found = {r.vec_id: r for r in embeddings.near_duplicate_vectors(table, recall=0.999).collect()}
    assert [found[i].n_links for i in range(len(x))] == links.tolist()
    assert [(found[i].component_id, found[i].kept) for i in range(len(x))] == [(c, c == i) for i, c in enumerate(label)]


def test_pairs_near_the_limit_are_found_and_none_below_it(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "CELL_ROWS", 200)
    pick = np.random.default_rng(8)
    x = pick.standard_normal((2_000, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    side = pick.standard_normal(x.shape)
    side -= (side * x).sum(1, keepdims=True) * x
    side /= np.linalg.norm(side, axis=1, keepdims=True)
    cosine = np.where(np.arange(len(x)) % 2, 0.951, 0.949)[:, None]
    both = np.concatenate((x, cosine * x + np.sqrt(1 - cosine**2) * side))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(both)], "vec_id long, embedding array<double>")
    found = {r.vec_id: r.n_links for r in embeddings.near_duplicate_vectors(table).collect()}
    assert sum(found[i] for i in range(0, 2_000, 2)) == 0
    assert sum(found[i] for i in range(1, 2_000, 2)) >= 970


def test_odd_vectors_stand_alone(spark):
    one = [1.0, 2.0]
    rows = [(5, one), (3, one), (3, one), (9, [1e-30, 2e-30]), (1, None), (2, []), (4, [0.0, 0.0]), (6, [None, 1.0]), (7, [float("nan"), 1.0]), (8, [float("inf"), 1.0]), (10, [1.0, 2.0, 0.0]), (None, one)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = sorted(map(tuple, embeddings.near_duplicate_vectors(table).collect()), key=str)
    alone = [(i, 0, i, True) for i in (1, 2, 4, 6, 7, 8, 10, None)]
    assert found == sorted([(5, 2, 3, False), (3, 2, 3, True), (3, 2, 3, True), (9, 2, 3, False), *alone], key=str)
    assert embeddings.near_duplicate_vectors(table.limit(0)).count() == 0


def test_frequent_pairs_are_those_that_collide_often_enough():
    places = np.random.default_rng(4).standard_normal((150, 7))
    near = (np.abs(places[:, None] - places[None]) <= 0.7).sum(2)
    for least in (1, 4, 7):
        pairs = {(int(a), int(b)) for x, y in embeddings.frequent_pairs(places, 0.7, least) for a, b in zip(x, y)}
        assert pairs == {(i, j) for i in range(150) for j in range(i + 1, 150) if near[i, j] >= least}


def test_a_long_chain_is_one_component_after_few_rounds(spark, monkeypatch):
    seen, checkpoint = [], type(spark.range(0)).checkpoint
    monkeypatch.setattr(type(spark.range(0)), "checkpoint", lambda self, *a: seen.append(1) or checkpoint(self, *a))
    chain = spark.range(10_000).selectExpr("id a", "id + 1 b").union(spark.sql("SELECT 20001L, 20000L"))
    found = {r.node: r.component for r in components(chain).collect()}
    assert found == {i: 0 for i in range(10_001)} | {20_000: 20_000, 20_001: 20_000}
    assert len(seen) <= 1 + 3 * 20
