"""Vector column functions on pairs written for the test."""

import math

import pytest

from segmenter.functions import vectors as V

PAIRS = [
    ([1.0, 2.0, 3.0, 4.0], [1.0, 2.0, 3.0, 4.0], [2.0, 4.0, 6.0, 8.0], 30.0, 5.477226, 0.0),
    ([3.0, 4.0], [4.0, 3.0], [7.0, 7.0], 24.0, 5.0, 0.04),
    ([1.0, 0.0], [0.0, 1.0], [1.0, 1.0], 0.0, 1.0, 1.0),
    ([1.0, 0.0], [-1.0, 0.0], [0.0, 0.0], -1.0, 1.0, 2.0),
    ([0.0, 0.0], [1.0, 0.0], [1.0, 0.0], 0.0, 0.0, None),
]


@pytest.fixture
def pairs(spark):
    rows = [(str(i), a, b) for i, (a, b, *_) in enumerate(PAIRS)]
    return spark.createDataFrame(rows, "id string, a array<double>, b array<double>")


def test_arithmetic(pairs):
    out = pairs.select(
        "id",
        V.vec_add("a", "b").alias("s"),
        V.vec_dot("a", "b").alias("dot"),
        V.vec_norm("a").alias("norm"),
        V.cosine_distance("a", "b").alias("dist"),
    ).collect()
    for r in out:
        _, _, total, dot, norm, dist = PAIRS[int(r.id)]
        assert r.s == total
        assert r.dot == pytest.approx(dot)
        assert r.norm == pytest.approx(norm, abs=1e-6)
        assert (r.dist is None) if dist is None else r.dist == pytest.approx(dist, abs=1e-12)


def test_divide_and_odd_inputs(spark):
    df = spark.createDataFrame(
        [([1.0, 2.0, 3.0, 4.0], [1.0, 2.0]), ([1.0, None], [1.0]), (None, []), ([], [])],
        "a array<double>, b array<double>",
    )
    rows = df.select(
        V.vec_divide("a", 2).alias("half"),
        V.vec_divide("a", 0).alias("zero"),
        V.vec_add("a", "b").alias("s"),
        V.vec_dot("a", "b").alias("dot"),
        V.vec_norm("a").alias("norm"),
        V.is_usable("a").alias("ok"),
    ).collect()
    assert rows[0].half == [0.5, 1.0, 1.5, 2.0] and rows[0].zero is None
    assert rows[0].s == [2.0, 4.0] and rows[0].dot is None
    assert rows[1].half == [0.5, None] and rows[1].norm is None and rows[1].ok is False
    assert rows[2].s is None and rows[2].ok is False
    assert rows[3].dot == 0.0 and rows[3].norm == 0.0 and rows[3].s == []


def test_usable(spark):
    vals = [[1.0], [0.0, 0.0], [math.nan, 1.0], [math.inf], [-0.0, 2.0], [], None]
    df = spark.createDataFrame([(v,) for v in vals], "v array<double>")
    assert [r.ok for r in df.select(V.is_usable("v").alias("ok")).collect()] == [
        True, False, False, False, True, False, False
    ]
