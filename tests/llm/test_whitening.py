"""Whitening against a full eigendecomposition in NumPy."""

from __future__ import annotations

import numpy as np
import pytest

from segmenter.llm.whitening import whiten


def check(spark, x: np.ndarray, k: int, expected: int) -> None:
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(x)]
    found = whiten(spark.createDataFrame(rows, "id LONG, x ARRAY<LONG>, n STRING").repartition(5), k).toPandas()
    distinct = np.unique(x, axis=0)
    n, mean = len(distinct), distinct.mean(axis=0)
    values, vectors = np.linalg.eigh(np.cov(distinct.T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    assert len(found) == len(x) * expected
    if not expected:
        return
    assert (found.n == n).all() and found.identity_error.max() < 1e-9
    sums = distinct.sum(axis=0)
    far = {i: sum((n * int(a) - int(s)) ** 2 for a, s in zip(v, sums)) for i, v in enumerate(x)}
    assert all(far[i] == d for i, d in zip(found.id, found.deviation))
    for c in range(expected):
        part = found[found.component == c + 1].sort_values("id")
        own = (x - mean) @ vectors[:, c] / np.sqrt(values[c])
        sign = np.sign(own @ part.whitened.to_numpy())
        assert np.abs(sign * part.whitened.to_numpy() - own).max() < 1e-6
        assert part.explained.iloc[0] == pytest.approx(values[c] / values.sum(), rel=1e-9)


def test_equals_full_decomposition(spark):
    rng = np.random.default_rng(3)
    x = np.floor(rng.standard_normal((700, 40)) * np.linspace(9, 60, 40)).astype(np.int64) + 1_000_000
    check(spark, np.concatenate([x, x[:50], x[:1].repeat(300, axis=0)]), 6, 6)
    # As many directions as dimensions, and fewer than asked for.
    check(spark, x[:, :5], 5, 5)
    line = np.arange(100)[:, None] * np.array([[1, 2, 3, 4]]) + 1_000_000
    check(spark, line, 3, 1)


def test_equal_vectors_and_empty_table(spark):
    check(spark, np.full((4, 3), 7), 2, 0)
    assert whiten(spark.createDataFrame([], "id LONG, x ARRAY<LONG>")).count() == 0
