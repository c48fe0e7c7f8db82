"""Device segments and training results against plain NumPy computations.

All ids and vectors are made up for these tests."""

import datetime as dt
import hashlib
import itertools

import numpy as np
import pytest

from segmenter.operators.nearest import CenterModel
from segmenter.plans import segment_jobs

LINES = "line STRING, day STRING, batch STRING, arrived_at TIMESTAMP"


@pytest.fixture
def points():
    rng = np.random.default_rng(5)
    return {f"device{i}": np.round(rng.normal(size=3), 3) for i in range(60)}


@pytest.fixture
def folder(spark, scratch, points):
    """Tables with one line per device, some bad lines and a candidate list."""
    at = dt.datetime(2024, 3, 5, 14)
    lines = [(f"{name}\t{','.join(map(str, v))}\t1", "20240305", "2024030514", at) for name, v in points.items()]
    lines += [("zero\t0,0,0\t1", "20240305", "2024030514", at), ("short\t1", "20240305", "2024030514", at), lines[0]]
    spark.createDataFrame(lines, LINES).write.parquet(f"{scratch}/vector_lines.parquet")
    listed = [(f"device{i}",) for i in range(0, 60, 2)] * 2 + [("zero",), ("unknown",)]
    spark.createDataFrame(listed, "device_id STRING").write.parquet(f"{scratch}/inactive_users.parquet")
    return scratch


def nearest(x, centers):
    cosine = x @ centers.T / np.linalg.norm(x, axis=1)[:, None] / np.linalg.norm(centers, axis=1)
    return (1 - cosine).argmin(axis=1), (1 - cosine).min(axis=1)


def trained(points, k, seed=10000):
    """Cosine k-means over ``points`` as plain loops: centers and passes."""
    names = sorted(points, key=lambda name: (hashlib.md5(f"{seed}:{name}".encode()).hexdigest(), name))
    x = np.array([points[name] for name in names])
    centers = x[:k].copy()
    for number in range(1, 21):
        labels, _ = nearest(x, centers)
        moved = np.array([x[labels == c].mean(axis=0) if (labels == c).any() else centers[c] for c in range(len(centers))])
        shift = np.linalg.norm(moved - centers, axis=1).max()
        centers = moved
        if shift < 1e-4:
            break
    return centers, number


def test_inactive_devices_train_alone(spark, folder, points, scratch):
    chosen = {name: v for name, v in points.items() if int(name[6:]) % 2 == 0}
    centers, passes = trained(chosen, 3)
    found, result = segment_jobs.fit_inactive_users(spark, folder, k=3)
    rows = {r.device_id: r for r in found.collect()}
    assert (rows.pop("zero").cluster_id, rows.pop("unknown").cluster_id) == (-1, -1)
    assert sorted(rows) == sorted(chosen) and result.passes == passes
    assert [r.cluster_id for r in rows.values()] == nearest(np.array([chosen[name] for name in rows]), centers)[0].tolist()
    segment_jobs.write_inactive_segments(spark, folder, f"{scratch}/segments", f"{scratch}/centers", on_pass=lambda row: None)
    assert spark.read.parquet(f"{scratch}/segments").count() == len(chosen) + 2
    with pytest.raises(FileExistsError):
        segment_jobs.write_inactive_segments(spark, folder, f"{scratch}/other", f"{scratch}/centers")


def test_run_quality_against_all_pairs(spark, points):
    x = np.array(list(points.values()))
    centers = x[:5]
    labels, distances = nearest(x, centers)
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    apart = 1 - unit @ unit.T
    scores = []
    for i, own in enumerate(labels):
        mates = (labels == own) & (np.arange(len(x)) != i)
        a = apart[i, mates].mean() if mates.any() else None
        b = min(apart[i, labels == c].mean() for c in set(labels.tolist()) - {own})
        scores.append(0 if a is None else (b - a) / max(a, b))
    df = spark.createDataFrame([(v.tolist(),) for v in x], "vector ARRAY<DOUBLE>")
    got = segment_jobs.run_quality(df, CenterModel(range(5), centers))
    assert got[:2] == (60, len(set(labels.tolist())))
    assert np.allclose(got[2:], [distances.sum(), distances.mean(), np.mean(scores)])


def test_updated_segments_equal_a_whole_run(spark, scratch):
    """Late lines of an earlier hour, ties and unusable lines included."""
    model = CenterModel([0, 1], [[1.0, 0.0], [0.0, 1.0]])

    def line(name, vector, hour, minute):
        return (f"{name}\t{vector}\t1", "20240305", f"20240305{hour}", dt.datetime(2024, 3, 5, 20, minute))

    first = [line("a", "1,0", "14", 1), line("b", "0,1", "14", 1), line("c", "0,0", "14", 1), line("d", "1,0", "14", 1)]
    later = [line("a", "0,1", "13", 5), line("b", "1,0", "15", 2), line("b", "0,2", "15", 2), line("c", "0,3", "12", 3), line("d", "0,0", "16", 4)]
    landed = [spark.createDataFrame(rows, LINES) for rows in (first, later)]
    segment_jobs.write_device_segments(landed[0], model, f"{scratch}/one")
    segment_jobs.write_device_segments(landed[1], model, f"{scratch}/two", earlier_path=f"{scratch}/one")
    updated = spark.read.parquet(f"{scratch}/two").orderBy("id").collect()
    assert updated == segment_jobs.device_segments(landed[0].union(landed[1]), model).orderBy("id").collect()
    assert [(r.id, r.vector_text, r.cluster_id) for r in updated] == [("a", "1,0", 0), ("b", "0,2", 1), ("c", "0,3", 1), ("d", "1,0", 0)]


@pytest.mark.parametrize("k", [1, 3])
def test_adjusted_rand_against_all_pairs(spark, k):
    rng = np.random.default_rng(k)
    labels = rng.integers(0, k, size=(40, 2)).tolist()
    pairs = list(itertools.combinations(labels, 2))
    in_first, in_second = (sum(p[i] == q[i] for p, q in pairs) for i in (0, 1))
    shared = sum(p == q for p, q in pairs)
    expected = in_first * in_second / len(pairs)
    spread = (in_first + in_second) / 2 - expected
    row = segment_jobs.adjusted_rand(spark.createDataFrame(labels, "first INT, second INT")).first()
    assert row.records == 40
    assert row.adjusted_rand == pytest.approx((shared - expected) / spread if spread else 1.0)


def test_adjusted_rand_without_records(spark):
    assert tuple(segment_jobs.adjusted_rand(spark.createDataFrame([], "first INT, second INT")).first()) == (0, 1.0)


@pytest.fixture
def mixed(spark, scratch, folder, points):
    """The tables with records whose vectors lack their last element. Their ids
    come first in seed order."""
    names = sorted((f"cut{i}" for i in range(4000)), key=lambda name: hashlib.md5(f"10000:{name}".encode()).hexdigest())[:3]
    lines = [(f"{name}\t0.5,{i}\t1", "20240305", "2024030514", dt.datetime(2024, 3, 5, 14)) for i, name in enumerate(names)]
    spark.createDataFrame(lines, LINES).write.mode("append").parquet(f"{scratch}/vector_lines.parquet")
    spark.createDataFrame([(name,) for name in names], "device_id STRING").write.mode("append").parquet(f"{scratch}/inactive_users.parquet")
    return scratch, names


def test_records_without_cluster_are_never_together(spark):
    row = segment_jobs.adjusted_rand(spark.createDataFrame([(0, 0), (0, 0), (1, 1), (-1, -1), (-1, -1)], "first INT, second INT")).first()
    apart = segment_jobs.adjusted_rand(spark.createDataFrame([(0, 0), (0, 0), (1, 1), (2, 2), (3, 3)], "first INT, second INT")).first()
    assert row == apart and row.records == 5
    mixed = segment_jobs.adjusted_rand(spark.createDataFrame([(0, 0), (0, 1), (1, 1), (-1, -1), (-1, -1)], "first INT, second INT")).first()
    assert mixed == segment_jobs.adjusted_rand(spark.createDataFrame([(0, 0), (0, 1), (1, 1), (2, 2), (3, 3)], "first INT, second INT")).first()


def test_inactive_devices_with_shorter_vectors_have_no_cluster(spark, mixed):
    folder, cut = mixed
    rows = {r.device_id: r for r in segment_jobs.fit_inactive_users(spark, folder, k=4)[0].collect()}
    assert all((rows[name].cluster_id, rows[name].distance) == (-1, None) for name in cut)
    assert sum(r.cluster_id >= 0 for r in rows.values()) == 30
