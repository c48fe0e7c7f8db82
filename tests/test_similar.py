"""Similar devices against exact search. Vectors and ids are made up."""

from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from segmenter.operators import similar
from segmenter.plans import similar_jobs

SCHEMA = "id STRING, vector ARRAY<DOUBLE>"


def exact(ids: list[str], x: np.ndarray, m: int) -> dict:
    """Distances and ids of the nearest others of each device."""
    units = x / np.linalg.norm(x, axis=1)[:, None]
    found = {}
    for i, unit in enumerate(units):
        away = np.round(1 - units @ unit, 12) + 0.0
        order = [j for j in np.lexsort((ids, away)) if j != i][:m]
        found[ids[i]] = [(ids[j], away[j]) for j in order]
    return found


def result(frame) -> dict:
    found: dict = {}
    for r in frame.orderBy("id", "rank").collect():
        found.setdefault(r.id, []).append((r.similar_id, r.distance))
        assert r.rank == len(found[r.id])
    return found


@pytest.mark.parametrize("shape", ["spread", "grouped"])
def test_close_to_exact_search(spark, monkeypatch, shape):
    monkeypatch.setattr(similar, "CELL", 60)
    rng = np.random.default_rng(8)
    x = rng.normal(size=(2500, 12))
    if shape == "grouped":
        x = rng.normal(size=(40, 12))[rng.integers(0, 40, 2500)] + 0.1 * x
    ids = [f"d{i:04}" for i in range(len(x))]
    found = result(similar.similar(spark.createDataFrame(list(zip(ids, x.tolist())), SCHEMA).repartition(6)))
    expected = exact(ids, x, 10)
    assert {i: len(rows) for i, rows in found.items()} == {i: 10 for i in ids}
    excess = np.array([[a[1] - b[1] for a, b in zip(found[i], expected[i])] for i in ids])
    assert excess.min() > -1e-9 and (excess < 0.05).mean() >= 0.95
    # Distances are those of the two devices named.
    units = dict(zip(ids, x / np.linalg.norm(x, axis=1)[:, None]))
    assert all(abs(1 - units[i] @ units[other] - d) < 1e-9 for i in ids[:50] for other, d in found[i])


def test_vector_shared_by_many_devices(spark):
    x = np.array([[1.0, 0.0]] * 400 + [[0.0, 1.0]] * 3 + [[1.0, 1.0]])
    ids = [f"d{(i * 7) % len(x):03}" for i in range(len(x))]
    odd = [("null", None), ("zero", [0.0, 0.0]), ("nan", [1.0, float("nan")]), ("gap", [None, 1.0])]
    found = result(similar.similar(spark.createDataFrame(list(zip(ids, x.tolist())) + odd, SCHEMA)))
    expected = exact(ids, x, 10)
    assert {i: [n for n, _ in rows] for i, rows in found.items()} == {i: [n for n, _ in rows] for i, rows in expected.items()}


def test_few_devices(spark):
    assert result(similar.similar(spark.createDataFrame([], SCHEMA))) == {}
    assert result(similar.similar(spark.createDataFrame([("a", [1.0])], SCHEMA))) == {}
    few = spark.createDataFrame([("a", [1.0, 0.0]), ("b", [2.0, 0.0]), ("c", [0.0, 1.0])], SCHEMA)
    assert {i: [n for n, _ in rows] for i, rows in result(similar.similar(few)).items()} == {"a": ["b", "c"], "b": ["a", "c"], "c": ["a", "b"]}


def test_job_equals_exact_search_of_latest_vectors(spark, sf001):
    rows = similar_jobs.latest_vectors(spark, sf001).orderBy("id").collect()
    expected = exact([r.id for r in rows], np.array([r.vector for r in rows]), 10)
    found: dict = {}
    for r in similar_jobs.similar_devices(spark, sf001).orderBy("device_id", "rank").collect():
        found.setdefault(r.device_id, []).append(r.distance)
    assert found.keys() == expected.keys()
    assert all(np.allclose(found[i], [d for _, d in expected[i]], atol=1e-9) for i in found)


def test_entries_are_sent_no_more_often_with_more_cells():
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(50, 4))
    rows = pa.RecordBatch.from_arrays(
        [pa.array([f"n{i}" for i in range(50)]), pa.array([[f"d{i}"] for i in range(50)]), pa.array(vectors.tolist())], names=["node", "ids", "vector"]
    )
    for cells in (40, 400):
        centers = SimpleNamespace(value=rng.normal(size=(cells, 4)))
        placed = pa.Table.from_batches(similar._placed(centers, 4, cells, 10, similar.BLOCKS)(iter([rows])))
        assert len(placed) == 50 * (similar.BLOCKS + similar.SLICES)
