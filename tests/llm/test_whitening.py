"""Whitening against numpy's eigenvalues."""

import numpy as np
import pytest

from ledgerlake.llm import whitening


def _fit(rows, components):
    centred = rows - rows.mean(0)
    return whitening.Whitening.of_triangle(whitening._triangle(centred), len(rows), rows.sum(0), components)


def _tables():
    rng = np.random.default_rng(3)
    yield rng.normal(size=(400, 24)) @ rng.normal(size=(24, 24))
    yield rng.normal(size=(4, 24))  # fewer rows than entries
    yield np.vstack([np.eye(6), -np.eye(6)]) @ np.linalg.qr(rng.normal(size=(6, 6)))[0]  # all values equal
    yield np.linalg.qr(rng.normal(size=(300, 20)))[0] * np.logspace(0, -5, 20)
    yield np.hstack([rng.normal(size=(50, 3)), np.ones((50, 2)), np.zeros((50, 1))])
    yield np.repeat(rng.normal(size=(3, 9)), 7, 0)


def test_components_are_eigenvectors():
    for rows in _tables():
        centred = rows - rows.mean(0)
        covariance = centred.T @ centred / len(rows)
        want = np.linalg.eigvalsh(covariance)[::-1]
        model = _fit(rows, rows.shape[1])
        k = len(model.variances)
        assert k == np.linalg.matrix_rank(centred) and model.variances == pytest.approx(want[:k], rel=1e-6)
        assert np.abs(covariance @ model.axes - model.axes * model.variances).max() < 1e-13 * max(1, want[0])
        white = model.whiten(rows)
        assert np.abs(white.T @ white / len(rows) - np.eye(k)).max() < 1e-6


def test_vectors_that_do_not_differ_have_no_components():
    assert len(_fit(np.ones((9, 5)), 5).variances) == 0
    assert len(_fit(np.full((1, 5), 2.5), 5).variances) == 0


def test_whole_table(spark):
    rng = np.random.default_rng(4)
    data = (rng.normal(size=(500, 12)) @ rng.normal(size=(12, 12)) * 50 + 100_000).astype(int)
    odd = [None, [], [1] * 11 + [None]]
    rows = [(k, v.tolist(), "x") for k, v in enumerate(data)] + [(900 + k, v, "x") for k, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>, block string").repartition(7)
    model = whitening.fit_whitening(table, components=5)
    assert model.n == 500 and model.sums.tolist() == data.sum(0).tolist()
    kept = table.where(whitening.usable("vector"))
    white = kept.select("vec_id", whitening.whitened(model).alias("whitened"))
    assert whitening.identity_error(white, 5) < 1e-9
    got = {r["vec_id"]: r["whitened"] for r in white.collect()}
    assert np.allclose([got[k] for k in range(500)], model.whiten(data))
    assert np.allclose(model.variances, np.linalg.eigvalsh(np.cov(data.T, bias=True))[::-1][:5])


def test_fractions_and_empty_tables(spark):
    rows = spark.createDataFrame([([0.5, float("nan")],), ([float("inf"), 1.0],), ([1.5, 2.0],), ([2.5, 2.0],)], "vector array<double>")
    model = whitening.fit_whitening(rows)
    assert model.n == 2 and model.variances == pytest.approx([0.25]) and abs(model.axes[0, 0]) == pytest.approx(1)
    nothing = rows.limit(0)
    model = whitening.fit_whitening(nothing)
    white = nothing.select(whitening.whitened(model).alias("whitened"))
    assert model.n == 0 and white.count() == 0 and whitening.identity_error(white, 0) == 0
