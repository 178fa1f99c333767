"""Whitening against numpy's eigenvectors; all vectors are made up for the tests."""

import numpy as np
import pytest

from nextoffer.llm import whitening

SCHEMA = "vec_id long, vector array<long>, whitened int"


def test_factors_of_a_matrix_without_full_rank():
    rng = np.random.default_rng(4)
    x = rng.standard_normal((40, 5)) * [1e3, 1, 1, 1e-3, 0] @ rng.standard_normal((5, 9))
    factor = whitening.pivoted_cholesky(x.T @ x)
    assert factor.shape[1] in (3, 4) and np.allclose(factor @ factor.T, x.T @ x, rtol=1e-9)
    columns = whitening.orthogonal_columns(factor)
    assert np.allclose(columns @ columns.T, factor @ factor.T, rtol=1e-9)
    unit = columns / np.linalg.norm(columns, axis=0)
    assert np.abs(unit.T @ unit - np.eye(unit.shape[1])).max() < 1e-14
    assert whitening.pivoted_cholesky(np.zeros((3, 3))).shape == (3, 0)


def test_whitened_vectors_match_numpy(spark):
    rng = np.random.default_rng(5)
    x = np.floor(rng.standard_normal((500, 7)) @ rng.standard_normal((7, 7)) * 50).astype(np.int64) + 10**9
    rows = [(i, v, 1) for i, v in enumerate(x.tolist())] + [(900 + i, x[0].tolist(), 1) for i in range(300)]
    odd = [(2000, None, 1), (2001, [1, None, 2, 3, 4, 5, 6], 1), (2002, [1, 2], 1), (2003, [], 1)]
    vectors = spark.createDataFrame(rows + odd, SCHEMA).repartition(3)
    distinct, width = whitening.distinct_vectors(vectors)
    model = whitening.fit_whitening(distinct, width)
    once = np.unique(x, axis=0)
    assert (model.n, model.sums, width) == (len(once), once.sum(axis=0).tolist(), 7)
    values, components = np.linalg.eigh(np.cov((once - 10**9).T, bias=True))
    assert np.allclose(model.eigenvalues, values[::-1], rtol=1e-12) and model.trace == pytest.approx(values.sum(), rel=1e-12)
    want = (x - once.mean(axis=0)) @ components[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    got = {r["vec_id"]: r["whitened"] for r in whitening.whiten(vectors, model, 4).collect()}
    found = np.array([got[i] for i in range(len(x))])
    assert np.abs(found * np.sign(found[0] * want[0]) - want).max() < 1e-6
    assert got[900] == got[0] and all(got[i] is None for i in range(2000, 2004))
    assert whitening.identity_error(distinct, width, model, 4) < 1e-10


def test_few_or_no_vectors(spark):
    same = spark.createDataFrame([(1, [5, 5], 1), (2, [5, 5], 1)], SCHEMA)
    distinct, width = whitening.distinct_vectors(same)
    model = whitening.fit_whitening(distinct, width)
    assert [r["whitened"] for r in whitening.whiten(same, model).collect()] == [[], []]  # nothing varies
    distinct, width = whitening.distinct_vectors(same.limit(0))
    assert whitening.fit_whitening(distinct, width) is None
    assert whitening.whiten(same, None).where("whitened is null").count() == 2
