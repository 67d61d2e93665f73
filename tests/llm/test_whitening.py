"""Components equal those of a dense eigenvalue solver, and whitened vectors have the identity as covariance."""

from __future__ import annotations

import numpy as np
import pytest

from roadrisk.llm.eigen import leading_eigenvectors
from roadrisk.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, x string"


@pytest.mark.parametrize("spectrum,count", [
    (np.linspace(1, 2, 64), 4), (np.linspace(1, 9, 300), 6), ([5.0, 5, 5, 1] + [0.5] * 40, 4), ([5.0, 3] + [0.0] * 20, 4), ([2.0], 4), ([3.0, 2, 1], 4)])
def test_eigenvectors_reach_double_precision(spectrum, count):
    rng, d = np.random.default_rng(2), len(spectrum)
    turn = np.linalg.qr(rng.normal(size=(d, d)))[0]
    matrix = turn @ np.diag(spectrum) @ turn.T
    values, vectors = leading_eigenvectors(lambda block: matrix @ block, d, count)
    assert np.allclose(values, np.sort(spectrum)[::-1][:count], atol=1e-13 * max(spectrum), rtol=0)
    assert np.abs(matrix @ vectors - vectors * values).max() < 3e-14 * max(spectrum)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)


def test_whitening_equals_a_dense_solver(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(300, 12)) * np.linspace(3, 0.2, 12) + 1).astype(np.float32)
    rows = [(i, v.tolist(), "own") for i, v in enumerate(vectors)]
    rows += [(900 + i, vectors[0].tolist(), None) for i in range(150)]  # copies carry no weight
    odd = [(2000, None, None), (2001, [None] * 12, None), (2002, [float("nan")] * 12, None), (2003, [float("inf")] * 12, None),
           (2004, [1.0] * 5, None), (2005, [], None), (2006, [1e30] * 12, None)]
    found = whiten(spark.createDataFrame(rows + odd, SCHEMA).repartition(5)).collect()
    assert sorted(r["vec_id"] for r in found) == sorted(r[0] for r in rows)
    x = np.floor(256 * vectors.astype(float))
    centred = x - x.mean(0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(x))
    values, directions = values[::-1][:4], directions[:, ::-1][:, :4]
    expected = centred @ directions / np.sqrt(values)
    by_id = {r["vec_id"]: r for r in found}
    whitened = np.array([by_id[i]["whitened"] for i in range(300)])
    signs = np.sign((whitened * expected).sum(0))
    assert np.allclose(whitened, expected * signs, atol=1e-10)
    assert by_id[901]["whitened"] == by_id[0]["whitened"] and by_id[0]["x"] == x[0].astype(int).tolist()
    assert by_id[5]["n"] == 300 and by_id[5]["sums"] == x.sum(0).astype(int).tolist() and by_id[5]["identity_error"] < 1e-12
    assert np.allclose(by_id[5]["explained"], values / centred.var(0).sum())


@pytest.mark.parametrize("rows,components", [([], None), ([(1, [1.0, 2.0], None)] * 3, 0), ([(1, [1.0, 2.0], None), (2, [3.0, 2.0], None)], 1),
                                             ([(i, [float(i * i)], None) for i in range(9)], 1)])
def test_few_directions_give_few_components(spark, rows, components):
    found = whiten(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(rows) and {len(r["whitened"]) for r in found} == ({components} if rows else set())
