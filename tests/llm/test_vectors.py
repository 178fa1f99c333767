"""Vector operators against brute force; the vectors are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from nextoffer.llm.components import connected_components
from nextoffer.llm.forest import fit_forest
from nextoffer.llm.near_vectors import link_vectors
from nextoffer.llm.neighbours import nearest

SCHEMA = "vec_id long, embedding array<float>, label int, leaf int"


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(6)
    base = rng.standard_normal((900, 16))
    near = base[:150] + rng.standard_normal((150, 16)) * 0.05
    good = np.concatenate([base, near, base[:20], base[:1].repeat(40, axis=0)]).astype(np.float32)
    found = [(i, v.tolist(), i % 900 % 3 if i < 1050 else 0, 1) for i, v in enumerate(good)]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] + [0.0] * 15, [1.0], []]
    return found + [(5000 + 20 * i, v, 0, 1) for i, v in enumerate(odd)] + [(6000, good[0].tolist(), None, 1)]


def _usable(rows):
    return [r for r in rows if r[1] and len(r[1]) == 16 and all(x is not None and np.isfinite(x) for x in r[1]) and any(r[1])]


def test_nearest_finds_most_neighbours_with_exact_scores(spark, rows):
    got = {}
    for r in nearest(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0, k=5, leaf_rows=64).collect():
        got.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    good = _usable(rows)
    ids, values = np.array([r[0] for r in good]), np.array([r[1] for r in good])
    hits = total = 0
    assert set(got) == {i for i in ids.tolist() if i % 20 == 0}
    for query, found in got.items():
        found.sort()
        scores = (values * values[ids == query][0]).sum(axis=1)
        scores[ids == query] = -np.inf
        best = ids[np.lexsort((ids, -scores))[:5]]
        assert [f[0] for f in found] == [1, 2, 3, 4, 5]
        assert all(s == pytest.approx(scores[ids == v][0], abs=1e-12) for _, v, s in found)
        hits, total = hits + len({*best.tolist()} & {f[1] for f in found}), total + 5
    assert hits / total >= 0.9


def test_few_or_no_vectors(spark):
    one = spark.createDataFrame([(0, [1.0, 2.0], 1, 1), (1, [2.0, 1.0], 1, 1)], SCHEMA)
    assert [(r["query_id"], r["vec_id"], r["score"]) for r in nearest(one, F.col("vec_id") == 0).collect()] == [(0, 1, 4.0)]
    assert nearest(one.limit(0), F.lit(True)).count() == 0
    assert link_vectors(one.limit(0)).count() == 0


@pytest.mark.parametrize("block_rows", [16_384, 50])
def test_links_match_brute_force(spark, rows, block_rows):
    good = [r for r in _usable(rows) if r[2] is not None]
    ids, labels = np.array([r[0] for r in good]), np.array([r[2] for r in good])
    unit = np.array([r[1] for r in good])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.93) & (labels[:, None] == labels)
    first = ids.copy()
    for _ in range(10):
        first = np.array([first[row].min() for row in linked])
    want = {i: (0, i, True) for i, *_ in rows} | {
        i: (n - 1, f, i == f) for i, n, f in zip(ids.tolist(), linked.sum(axis=1).tolist(), first.tolist(), strict=True)}
    got = link_vectors(spark.createDataFrame(rows, SCHEMA), leaf_rows=256, block_rows=block_rows).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in got} == want


def test_components_of_chains_stars_and_nulls(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3), (200, 201)]
    got = {r["id"]: r["component_id"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(31)} | {i: 100 for i in range(100, 140)} | {200: 200, 201: 200}


def test_a_dense_group_is_filed_a_few_times_only_and_keeps_its_links(spark):
    rng = np.random.default_rng(8)
    center = rng.standard_normal(64)
    dense = center + rng.standard_normal((1_000, 64)) * 0.21
    values = np.concatenate([rng.standard_normal((2_000, 64)), dense])
    unit = values / np.linalg.norm(values, axis=1, keepdims=True)
    table = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(unit)], "vec_id long, embedding array<double>, label int")
    forest, _ = fit_forest(table.select("vec_id", F.col("embedding").alias("vector")), 4, 64, spill=0.25)
    row, _ = forest.place(unit, 0.25 / 8)
    assert forest.depth == 6 and np.bincount(row)[2_000:].mean() < 30
    linked = unit @ unit.T >= 0.93
    got = {r["vec_id"]: r["n_links"] for r in link_vectors(table, leaf_rows=64, block_rows=400).collect()}
    want = linked.sum(axis=1) - 1
    assert want.sum() > 100_000 and sum(got.values()) >= 0.999 * want.sum() and all(got[i] <= n for i, n in enumerate(want.tolist()))
