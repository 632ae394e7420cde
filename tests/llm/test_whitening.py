"""Whitened components against a full decomposition in numpy."""

from __future__ import annotations

import numpy as np
import pytest

from logfold.llm import whitening
from logfold.sources.sinks import stored


def whitened(df, count):
    found = whitening.whiten(df, lambda x: stored(x, "vectors"), count).collect()
    return sorted(found, key=lambda r: (r.vec_id, r.component))


@pytest.mark.parametrize("width, count", [(40, 4), (5, 16)])
def test_components(spark, width, count):
    """Null, odd and repeated vectors and a clashing column; made-up numbers, some of them large."""
    draw = np.random.default_rng(3)
    vectors = (draw.normal(size=(300, width)) * np.linspace(0.2, 3, width)).astype(np.float32).astype(float)
    vectors[:3] *= 50
    rows = [(i, v, 1) for i, v in enumerate(vectors.tolist())]
    copies = [(1000 + i, vectors[7].tolist(), 1) for i in range(100)]
    bad = [(2000, None, 1), (2001, [None] * width, 1), (2002, [float("nan")] * width, 1), (2003, [float("inf")] * width, 1), (2004, [], 1), (2005, [1.0], 1)]
    df = spark.createDataFrame(rows + copies + bad, "vec_id bigint, embedding array<float>, x int")
    found = whitened(df, count)

    x = np.floor(64 * np.array([v for _, v, _ in rows + copies])).astype(np.int64)
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    covariance = np.cov((distinct - sums / n).T, bias=True)
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1][:count], axes[:, ::-1][:, :count]
    expected = (x - sums / n) @ axes / np.sqrt(values)
    got = np.array([r.whitened for r in found]).reshape(len(x), -1)
    assert got.shape == expected.shape
    assert np.abs(got * np.sign((got * expected).sum(axis=0)) - expected).max() < 1e-8
    assert [r.deviation for r in found[:: len(values)]] == [int(d) for d in ((n * x - sums).astype(object) ** 2).sum(axis=1)]
    assert np.allclose([r.explained for r in found[: len(values)]], values / np.trace(covariance), rtol=1e-9)
    assert {r.n for r in found} == {n} and max(r.identity_error for r in found) < 1e-9


def test_tables_without_variance(spark):
    schema = "vec_id bigint, embedding array<float>"
    for rows in ([], [(1, None)], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]):
        assert whitened(spark.createDataFrame(rows, schema), 4) == []
    found = whitened(spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0, 2.0])], schema), 4)
    assert [(r.vec_id, r.component) for r in found] == [(1, 1), (2, 1)]
    assert [abs(r.whitened) for r in found] == pytest.approx([1, 1]) and found[0].explained == pytest.approx(1)


def test_eigenvalues_far_apart():
    """Found from products alone, also where a few directions hold nearly everything."""
    draw = np.random.default_rng(8)
    axes = np.linalg.qr(draw.normal(size=(120, 120)))[0]
    spectrum = np.concatenate([[1e9, 3e8], np.linspace(100, 1, 118)])
    values, vectors = whitening.leading_eigenvectors(lambda block: axes @ (spectrum[:, None] * (axes.T @ block)), 120, 6)
    assert np.allclose(values, spectrum[:6], rtol=1e-6)
    assert np.allclose(np.abs((axes[:, :6] * vectors).sum(axis=0)), 1, atol=1e-6)
