"""Training: a worked run, edge cases, the embedding fixture and resume."""

import math
import os
import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F

from segmenter.operators import kmeans
from segmenter.operators.nearest import label_points

POINTS = {"a": [1.0, 0.0], "b": [4.0, 3.0], "c": [3.0, 4.0], "d": [0.0, 2.0], "e": [-6.0, 8.0]}
HISTORY = [(1, 1.44, 3.952847), (2, 0.604487, 2.121320), (3, 0.335961, 2.027588), (4, 0.419725, 0.0)]


def _points(spark, extra=()):
    rows = [(k, k, v) for k, v in POINTS.items()] + list(extra)
    return spark.createDataFrame(rows, "id string, vector_text string, vector array<double>")


def _centers(spark, rows):
    return spark.createDataFrame(list(enumerate(rows)), "cluster_id int, center array<double>")


def test_worked_run(spark):
    res = kmeans.fit(_points(spark), 2, initial_centers=_centers(spark, [POINTS["a"], POINTS["b"]]))
    assert [h[0] for h in res.history] == [1, 2, 3, 4]
    for (it, cost, shift, conv), (e_it, e_cost, e_shift) in zip(res.history, HISTORY):
        assert cost == pytest.approx(e_cost, abs=1e-6) and shift == pytest.approx(e_shift, abs=1e-6)
        assert conv == (it == 4)
    assert np.allclose(res.model.matrix, [[8 / 3, 7 / 3], [-3.0, 5.0]])
    labels = {r.id: r.cluster_id for r in label_points(_points(spark), res.model).collect()}
    assert labels == {"a": 0, "b": 0, "c": 0, "d": 1, "e": 1}


def test_max_iter_limits(spark):
    start = _centers(spark, [POINTS["a"], POINTS["b"]])
    zero = kmeans.fit(_points(spark), 2, max_iter=0, initial_centers=start)
    assert zero.history == [] and np.allclose(zero.model.matrix, [POINTS["a"], POINTS["b"]])
    two = kmeans.fit(_points(spark), 2, max_iter=2, initial_centers=start)
    assert len(two.history) == 2 and not two.history[-1][3]


def test_empty_cluster_and_zero_mean_keep_center(spark):
    pts = spark.createDataFrame([("p", "p", [1.0, 0.0]), ("q", "q", [3.0, 0.0])], "id string, vector_text string, vector array<double>")
    res = kmeans.fit(pts, 2, max_iter=1, initial_centers=_centers(spark, [[1.0, 0.0], [0.0, 1.0]]))
    assert np.allclose(res.model.matrix, [[2.0, 0.0], [0.0, 1.0]])
    pts = spark.createDataFrame([("p", "p", [1.0, 0.0]), ("q", "q", [-1.0, 0.0])], "id string, vector_text string, vector array<double>")
    res = kmeans.fit(pts, 1, max_iter=1, initial_centers=_centers(spark, [[1.0, 0.0]]))
    assert np.allclose(res.model.matrix, [[1.0, 0.0]])


def test_unusable_points_are_ignored(spark):
    extra = [("z", "z", [0.0, 0.0]), ("n", "n", [math.nan, 1.0])]
    start = _centers(spark, [POINTS["a"], POINTS["b"]])
    res = kmeans.fit(_points(spark, extra), 2, initial_centers=start)
    assert [round(h[1], 6) for h in res.history] == [round(h[1], 6) for h in HISTORY]
    labels = {r.id: r.cluster_id for r in label_points(_points(spark, extra), res.model).collect()}
    assert labels["z"] == -1 and labels["n"] == -1


def test_sampled_seeds_cap_at_n(spark):
    res = kmeans.fit(_points(spark), 10, max_iter=1)
    assert res.model.k == 5


def test_errors(spark):
    with pytest.raises(ValueError):
        kmeans.fit(_points(spark), 0)
    none = spark.createDataFrame([("z", "z", [0.0, 0.0])], "id string, vector_text string, vector array<double>")
    with pytest.raises(ValueError):
        kmeans.fit(none, 2)


def test_seeds_do_not_depend_on_partitioning(spark):
    pts = _points(spark)
    a = [r.id for r in kmeans.sample_centers(pts, 3).collect()]
    b = [r.id for r in kmeans.sample_centers(pts.repartition(5), 3).collect()]
    assert a == b


def test_resume_matches_uninterrupted(spark, scratch):
    rng = np.random.default_rng(11)
    rows = [(f"p{i}", f"p{i}", [float(v) for v in rng.normal(size=4)]) for i in range(200)]
    pts = spark.createDataFrame(rows, "id string, vector_text string, vector array<double>")
    whole = kmeans.fit(pts, 6, max_iter=8)
    state = os.path.join(scratch, f"state-{uuid.uuid4().hex}")
    with pytest.raises(kmeans.TrainingStopped):
        kmeans.fit(pts, 6, max_iter=8, state_dir=state, stop_after=2)
    resumed = kmeans.fit(pts, 6, max_iter=8, state_dir=state)
    assert np.array_equal(whole.model.matrix, resumed.model.matrix)
    assert whole.history == resumed.history


def test_incomplete_pass_falls_back_and_other_settings_are_refused(spark, scratch):
    pts = _points(spark)
    state = os.path.join(scratch, f"state-{uuid.uuid4().hex}")
    with pytest.raises(kmeans.TrainingStopped):
        kmeans.fit(pts, 2, state_dir=state, stop_after=2)
    whole = kmeans.fit(pts, 2)
    # The newest pass as a stop in mid-write leaves it: fewer centers than it had.
    last = f"{state}/pass-0002"
    part = [tuple(r) for r in spark.read.parquet(last).where("cluster_id = 0").collect()]
    spark.createDataFrame(part, kmeans.STATE_SCHEMA).write.mode("overwrite").parquet(last)
    resumed = kmeans.fit(pts, 2, state_dir=state)
    assert resumed.history == whole.history and np.array_equal(resumed.model.matrix, whole.model.matrix)
    with pytest.raises(ValueError, match="holds a training"):
        kmeans.fit(pts, 3, state_dir=state)


def test_center_of_another_length_stays_and_training_converges(spark):
    start = _centers(spark, [POINTS["a"], POINTS["b"], [1.0, 2.0, 3.0]])
    res = kmeans.fit(_points(spark), 3, initial_centers=start)
    assert res.history[-1][3] and len(res.history) == 4
    assert res.model.to_rows()[2] == (2, [1.0, 2.0, 3.0])


def test_first_rows_over_many_partitions(spark):
    rows = spark.range(5000).select(F.col("id"), F.md5(F.col("id").cast("string")).alias("h")).repartition(120)
    want = [r.id for r in rows.orderBy("h").limit(150).collect()]
    assert [r[0] for r in kmeans.first_rows(rows, [F.col("h")], 150)] == want


def test_centers_of_another_length_than_most_points_are_refused(spark):
    with pytest.raises(ValueError, match="do not match"):
        kmeans.fit(_points(spark), 2, initial_centers=_centers(spark, [[1.0, 2.0, 3.0], [3.0, 2.0, 1.0]]))
