"""Training that skips distances against full passes, on made-up points."""

import numpy as np
import pytest

from segmenter.operators import bounds, kmeans
from segmenter.operators.nearest import CenterModel, label_points, nearest_in_block, usable_rows

SCHEMA = "id STRING, vector_text STRING, vector ARRAY<DOUBLE>"


def drifting(rng: np.random.Generator, k: int, step: float) -> tuple[np.ndarray, np.ndarray]:
    before = rng.normal(size=(k, 5)) * rng.uniform(0.1, 9, size=(k, 1))
    return before, before + step * rng.normal(size=before.shape)


@pytest.mark.parametrize("step", [0.0, 0.01, 0.3, 5.0])
def test_bounds_find_the_nearest_center(step):
    rng = np.random.default_rng(3)
    before, after = drifting(rng, 40, step)
    before[7], after[7] = 0, 0  # can never win
    after[20] = after[4]  # two centers meet: the lower id wins
    before[31] = before[12]  # two centers part
    ids = rng.permutation(60)[:40]
    old, new = CenterModel(ids, before), CenterModel(ids, after)
    group = bounds.similar_groups(old)
    turn = np.zeros(group.max() + 1)
    np.maximum.at(turn, group, bounds.turned(before, after))
    _, x, norms = usable_rows(np.vstack([rng.normal(size=(3000, 5)), before[[0, 1, 1]], after[[4, 4]]]))
    cluster, least = bounds.nearest_and_least(x, norms, bounds.GroupedCenters.at_rest(old, group))
    found, distance, calculated = bounds.nearest_by_bounds(x, norms, cluster, least, bounds.GroupedCenters.of(new, group, turn))
    expected, expected_distance = nearest_in_block(x, norms, new.blocks[0])
    assert (found == expected).all()
    assert np.allclose(distance, expected_distance, atol=1e-12)
    assert calculated >= len(x)
    if step <= 0.01:
        assert calculated < 0.5 * len(x) * 39


def test_training_equals_full_passes(spark):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(12, 6))[rng.integers(0, 12, 3000)] + 0.4 * rng.normal(size=(3000, 6))
    odd = [("zero", "0", [0.0] * 6), ("nan", "n", [float("nan")] * 6), ("none", "", None)]
    same = [(f"s{i}", "1", [1.0] * 6) for i in range(1000)]
    points = spark.createDataFrame([(f"p{i}", str(i), v.tolist()) for i, v in enumerate(x)] + same + odd, SCHEMA).repartition(5)
    full = kmeans.fit(points, 30)
    passes = bounds.BoundedPasses()
    found = kmeans.fit(points, 30, assign=passes)
    passes.close()
    assert found.passes == full.passes == len(passes.calculated)
    assert np.allclose(found.history, full.history, atol=1e-9)
    assert np.allclose(found.model.matrix, full.model.matrix, atol=1e-9)
    labels = [label_points(points, run.model, keep=["id"]).select("id", "cluster_id") for run in (found, full)]
    assert labels[0].exceptAll(labels[1]).isEmpty()
    assert passes.calculated[0] == 1.0 and min(passes.calculated) < 0.5
