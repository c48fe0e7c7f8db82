"""Nearest-center search: hand-made ties, and random data checked against a
brute-force NumPy search."""

import numpy as np
import pytest

from segmenter.operators.nearest import CenterModel, label_points

CENTERS = [[1.0, 0.0], [0.0, 1.0], [2.0, 0.0], [0.0, 0.0]]
EXPECTED = [
    ([5.0, 0.0], 0, 0.0),
    ([1.0, 1.0], 0, 0.292893),
    ([3.0, 4.0], 1, 0.2),
    ([-1.0, 0.0], 1, 1.0),
    ([0.0, 0.0], -1, None),
]


def test_ties_and_unusable(spark):
    model = CenterModel.from_arrays(range(4), CENTERS)
    pts = spark.createDataFrame([(str(i), v) for i, (v, _, _) in enumerate(EXPECTED)] + [("n", None)],
                                "id string, vector array<double>")
    got = {r.id: (r.cluster_id, r.distance) for r in label_points(pts, model).collect()}
    for i, (_, cid, dist) in enumerate(EXPECTED):
        assert got[str(i)][0] == cid
        if dist is None:
            assert got[str(i)][1] is None
        else:
            assert got[str(i)][1] == pytest.approx(dist, abs=1e-6)
    assert got["n"] == (-1, None)


def brute_force(x, c):
    out = []
    for v in x:
        best, bd = -1, np.inf
        if np.all(np.isfinite(v)) and np.any(v != 0):
            for j, cv in enumerate(c):
                if not (np.all(np.isfinite(cv)) and np.any(cv != 0)):
                    continue
                d = 1 - np.dot(v, cv) / (np.linalg.norm(v) * np.linalg.norm(cv))
                if d < bd:
                    best, bd = j, d
        out.append((best, bd if best >= 0 else None))
    return out


@pytest.mark.parametrize("max_block_bytes", [64 * 1024 * 1024, 8 * 5 * 7])
def test_random_against_brute_force(spark, max_block_bytes):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(300, 5))
    x[3] = 0.0
    x[4, 2] = np.nan
    c = rng.normal(size=(23, 5)) * rng.uniform(0.1, 3.0, size=(23, 1))
    c[5] = 0.0
    c[9] = c[2] * 2.5
    model = CenterModel.from_arrays(range(23), c, max_block_bytes=max_block_bytes)
    if max_block_bytes < 1000:
        assert len(model.blocks) > 1
    pts = spark.createDataFrame([(i, [float(v) for v in row]) for i, row in enumerate(x)], "i int, vector array<double>")
    got = {r.i: (r.cluster_id, r.distance) for r in label_points(pts, model).collect()}
    for i, (cid, dist) in enumerate(brute_force(x, c)):
        assert got[i][0] == cid or got[i][1] == pytest.approx(dist, abs=1e-12)
        assert (got[i][1] is None) == (dist is None)
        if dist is not None:
            assert got[i][1] == pytest.approx(dist, abs=1e-12)


def test_float32_search_is_near(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(400, 16))
    c = rng.normal(size=(50, 16))
    model = CenterModel.from_arrays(range(50), c)
    pts = spark.createDataFrame([(i, [float(v) for v in row]) for i, row in enumerate(x)], "i int, vector array<double>")
    exact = {r.i: r.distance for r in label_points(pts, model).collect()}
    fast = {r.i: r for r in label_points(pts, model, precision="float32").collect()}
    for i, row in fast.items():
        assert row.distance <= exact[i] + 1e-5
        cv = c[row.cluster_id]
        assert row.distance == pytest.approx(1 - x[i] @ cv / (np.linalg.norm(x[i]) * np.linalg.norm(cv)), abs=1e-12)


def test_exclude_own_center(spark):
    c = [[1.0, 0.0], [0.9, 0.1], [0.0, 1.0]]
    model = CenterModel(np.arange(3), np.array(c), merge_duplicates=False)
    pts = spark.createDataFrame([(i, v) for i, v in enumerate(c)], "self_id int, vector array<double>")
    got = {r.self_id: r.cluster_id for r in label_points(pts, model, exclude_col="self_id").collect()}
    assert got == {0: 1, 1: 0, 2: 1}


def test_very_long_and_very_short_vectors_are_usable(spark):
    pts = spark.createDataFrame([(0, [1e200, 1e200]), (1, [1e-170, 0.0]), (2, [0.0, 0.0])], "i int, vector array<double>")
    model = CenterModel.from_arrays([0, 1], np.array([[1.0, 1.0], [5e-200, 0.0]]))
    got = {r.i: (r.cluster_id, r.distance) for r in label_points(pts, model).collect()}
    assert got[0][0] == 0 and got[1][0] == 1 and got[2] == (-1, None)
    assert abs(got[0][1]) < 1e-12 and abs(got[1][1]) < 1e-12
