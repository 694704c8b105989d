"""Whitening against the eigenvectors that numpy finds."""

import numpy as np

from rareclass.llm import whitening


def fitted(spark, rows, components=None):
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, steps string").repartition(3)
    vectors = whitening.whole_vectors(table)
    model = whitening.fit_whitening(vectors, components)
    return vectors, model, {r["vec_id"]: r for r in whitening.whiten(vectors, model).collect()}


def test_components_equal_eigenvectors(spark):
    rng = np.random.default_rng(1)
    values = rng.normal(size=(300, 7)) @ rng.normal(size=(7, 7)) + 3
    values[:, 6] = values[:, 0]
    odd = [(1000, None, ""), (1001, [1.0] * 6 + [None], ""), (1002, [float("nan")] * 7, ""), (1003, [float("inf")] * 7, ""), (1004, [], ""), (1005, [1.0], "")]
    vectors, model, got = fitted(spark, [(i, v.tolist(), "x") for i, v in enumerate(values)] + odd, 4)
    x = np.floor(1024 * values).astype(np.int64) + 100_000
    centred = x - x.mean(0)
    eigenvalues, eigenvectors = np.linalg.eigh(centred.T @ centred / len(x))
    expected = centred @ eigenvectors[:, ::-1][:, :4] / np.sqrt(eigenvalues[::-1][:4])
    assert sorted(got) == list(range(300)) and model.n == 300
    assert np.allclose(np.abs([got[i]["whitened"] for i in range(300)]), np.abs(expected), atol=1e-9)
    assert [got[i]["deviation"] for i in range(300)] == ((300 * x - x.sum(0)) ** 2).sum(1).tolist()
    assert np.allclose(model.eigenvalues / model.total, eigenvalues[::-1][:4] / eigenvalues.sum())
    assert whitening.whitening_error(vectors, model) < 1e-9


def test_factor_keeps_small_eigenvalues():
    basis, _ = np.linalg.qr(np.random.default_rng(3).normal(size=(9, 9)))
    spread = 10.0 ** -np.arange(0, 9)
    turned = whitening.orthogonal_columns(whitening.pivoted_cholesky(basis * spread @ basis.T))
    assert np.allclose(np.sort((turned ** 2).sum(0))[::-1], spread, rtol=1e-6)
    inner = turned.T @ turned
    assert np.abs(inner - np.diag(np.diag(inner))).max() < 1e-14


def test_equal_vectors_and_none_have_no_component(spark):
    _, model, got = fitted(spark, [(i, [1.0, 2.0], "") for i in range(5)])
    assert not len(model.eigenvalues) and [r["whitened"] for r in got.values()] == [[]] * 5 and got[0]["deviation"] == 0
    vectors, model, got = fitted(spark, [(1, None, "")])
    assert got == {} and whitening.whitening_error(vectors, model) == 0
