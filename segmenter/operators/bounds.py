"""Training passes that skip distances to centers that cannot be nearest.

Angles obey the triangle inequality, so a center that has turned by some angle
since a point was last compared with it is at most that much nearer to the point
now. Every point keeps its nearest center and, for each group of similar centers,
the smallest angle to any other center of the group. A later pass calculates the
distance to the point's own center, and then only to the groups that could hold a
nearer one. Labels, sums and costs are those of a full pass.

What points keep comes from one full pass and is cached with them. It is always
derived from the points themselves, so a lost executor repeats one pass at most and
the plan does not grow. It is renewed once the passes since have calculated as many
distances as a full pass does, so training never calculates notably more than
full passes do.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame

from segmenter.operators import packed
from segmenter.operators.kmeans import PassStats, add_members
from segmenter.operators.nearest import ROW_CHUNK, CenterModel, usable_rows, vectors_to_matrix
from segmenter.session import ship_package

KEPT = "vector ARRAY<DOUBLE>, cluster_id INT, least ARRAY<FLOAT>"
#: Angles closer than this count as equal when a group is ruled out; rounding
#: errors of an angle are far smaller.
MARGIN = 1e-6


def angles(distance: np.ndarray) -> np.ndarray:
    """The angles that belong to cosine distances."""
    return 2 * np.arcsin(np.sqrt(np.clip(distance / 2, 0, 1)))


def turned(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """The angle between the rows of two matrices; 0 where one has no direction."""
    (ok, a, a_norms), (fine, b, b_norms) = usable_rows(before), usable_rows(after)
    both = ok & fine
    chord = np.sqrt(((a[both] / a_norms[both, None] - b[both] / b_norms[both, None]) ** 2).sum(axis=1))
    out = np.zeros(len(before))
    out[both] = 2 * np.arcsin(np.minimum(1, chord / 2))
    return out


@dataclass
class GroupedCenters:
    """The centers that can win, in groups. Of equal centers the lowest id does;
    ``place`` finds it for every id. ``turn`` is how far a group has turned."""

    ids: np.ndarray
    matrix: np.ndarray
    norms: np.ndarray
    members: list[np.ndarray]
    place: np.ndarray
    turn: np.ndarray

    @classmethod
    def of(cls, model: CenterModel, group: np.ndarray, turn: np.ndarray) -> GroupedCenters:
        ids, matrix, norms = (np.concatenate([getattr(b, name) for b in model.blocks]) for name in ("ids", "matrix", "norms"))
        _, same = np.unique(model.matrix, axis=0, return_inverse=True)
        lowest = np.full(same.max() + 1, np.iinfo(np.int64).max)
        np.minimum.at(lowest, same.ravel(), model.ids)
        place = np.zeros(model.ids.max() + 1, dtype=np.int64)
        place[model.ids] = np.searchsorted(ids, lowest[same.ravel()])
        of_id = np.zeros(len(place), dtype=np.int64)
        of_id[model.ids] = group
        return cls(ids, matrix, norms, [np.flatnonzero(of_id[ids] == g) for g in range(len(turn))], place, turn)

    @classmethod
    def at_rest(cls, model: CenterModel, group: np.ndarray) -> GroupedCenters:
        """All centers, equal ones too: they may part in a later pass."""
        return cls.of(CenterModel.from_arrays(model.ids, model.matrix, merge_duplicates=False), group, np.zeros(group.max() + 1))

    def distances(self, x: np.ndarray, norms: np.ndarray, group: int) -> np.ndarray:
        members = self.members[group]
        return 1.0 - x @ self.matrix[members].T / (norms[:, None] * self.norms[members])


def similar_groups(model: CenterModel) -> np.ndarray:
    """A group for every center: about the square root of their number, each
    around one of them."""
    ok, matrix, norms = usable_rows(model.matrix)
    unit = np.where(ok[:, None], matrix, 0) / np.where(ok, norms, 1)[:, None]
    first = unit[:: max(1, int(np.sqrt(len(unit))))]
    return np.concatenate([(unit[at : at + ROW_CHUNK] @ first.T).argmax(axis=1) for at in range(0, len(unit), ROW_CHUNK)])


def nearest_and_least(x: np.ndarray, norms: np.ndarray, centers: GroupedCenters) -> tuple[np.ndarray, np.ndarray]:
    """Each point's nearest center, and the smallest angle to another one in
    every group, rounded down."""
    best, distance = np.full(len(x), -1), np.full(len(x), np.inf)
    least = np.full((len(x), len(centers.members)), np.inf)
    second = np.full_like(least, np.inf)
    rows = np.arange(len(x))
    for g, members in enumerate(centers.members):
        if not len(members):
            continue
        found = centers.distances(x, norms, g)
        at = found.argmin(axis=1)
        least[:, g] = found[rows, at]
        nearer = (least[:, g] < distance) | ((least[:, g] == distance) & (members[at] < best))
        best[nearer], distance[nearer] = members[at][nearer], least[nearer, g]
        found[rows, at] = np.inf
        second[:, g] = found.min(axis=1)
    own = np.zeros(len(centers.ids), dtype=np.int64)
    for g, members in enumerate(centers.members):
        own[members] = g
    least[rows, own[best]] = second[rows, own[best]]
    low = np.where(np.isfinite(least), angles(np.minimum(least, 2)), np.inf).astype(np.float32)
    return centers.ids[best], np.nextafter(low, np.float32(-np.inf), where=np.isfinite(low), out=low)


def nearest_by_bounds(
    x: np.ndarray, norms: np.ndarray, cluster: np.ndarray, least: np.ndarray, centers: GroupedCenters
) -> tuple[np.ndarray, np.ndarray, int]:
    """Each point's nearest center and its distance, given what the point has
    kept, and the number of distances calculated."""
    best = centers.place[cluster]
    distance = 1.0 - np.einsum("ij,ij->i", x, centers.matrix[best]) / (norms * centers.norms[best])
    reach, calculated = angles(distance) + MARGIN, len(x)
    for g, members in enumerate(centers.members):
        rows = np.flatnonzero(least[:, g] - centers.turn[g] <= reach)
        if not len(rows) or not len(members):
            continue
        found = centers.distances(x[rows], norms[rows], g)
        calculated += found.size
        at = found.argmin(axis=1)
        value, place = found[np.arange(len(rows)), at], members[at]
        nearer = (value < distance[rows]) | ((value == distance[rows]) & (place < best[rows]))
        rows = rows[nearer]
        best[rows], distance[rows] = place[nearer], value[nearer]
        reach[rows] = angles(distance[rows]) + MARGIN
    return centers.ids[best], distance, calculated


def _compared(shared, dim: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Usable points with their nearest center and smallest angles."""
        for batch in batches:
            vectors, _ = vectors_to_matrix(batch.column(0), dim)
            for at in range(0, len(vectors), ROW_CHUNK):
                part = vectors[at : at + ROW_CHUNK]
                ok, x, norms = usable_rows(part)
                if not ok.any():
                    continue
                cluster, least = nearest_and_least(x[ok], norms[ok], shared.value)
                columns = [_lists(part[ok]), pa.array(cluster, pa.int32()), _lists(least)]
                yield pa.RecordBatch.from_arrays(columns, names=["vector", "cluster_id", "least"])

    return run


def _lists(rows: np.ndarray) -> pa.ListArray:
    ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(rows.ravel()))


def _sums(shared, dim: int, k_max: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per task, counts, costs and vector sums of every cluster; the last
        row holds the number of points and of distances calculated."""
        centers = shared.value
        total = np.zeros((k_max + 1, dim + 2))
        for batch in batches:
            vectors, _ = vectors_to_matrix(batch.column(0), dim)
            cluster = batch.column(1).to_numpy()
            least, _ = vectors_to_matrix(batch.column(2), len(centers.members))
            for at in range(0, len(vectors), ROW_CHUNK):
                part = slice(at, at + ROW_CHUNK)
                _, x, norms = usable_rows(vectors[part])
                ids, distance, calculated = nearest_by_bounds(x, norms, cluster[part], least[part], centers)
                add_members(total, ids, distance, vectors[part])
                total[-1, :2] += len(x), calculated
        if total[-1, 0]:
            yield packed.packed(total)

    return run


@dataclass
class BoundedPasses:
    """Assignment passes for :func:`segmenter.operators.kmeans.fit`, one object
    for each training. ``calculated`` has, for every pass, the share of all
    distances between points and centers that was calculated. Call :meth:`close`
    after training."""

    calculated: list[float] = field(default_factory=list)
    _kept: DataFrame | None = None
    _model: CenterModel | None = None
    _group: np.ndarray | None = None
    _shared: object = None
    _spent: float = 0.0

    def __call__(self, points: DataFrame, model: CenterModel, vector_col: str = "vector", parts: int | None = None) -> PassStats:
        spark = points.sparkSession
        ship_package(spark)
        k_max = int(model.ids.max()) + 1 if model.k else 0
        usable = sum(len(block.ids) for block in model.blocks)
        if not usable:
            return PassStats(np.zeros(k_max, dtype=np.int64), np.zeros(k_max), np.zeros((k_max, model.dim)))
        renewed = self._kept is None or self._spent >= 1
        if renewed:
            self.close()
            self._model, self._group, self._spent = model, similar_groups(model), 0.0
            self._shared = spark.sparkContext.broadcast(GroupedCenters.at_rest(model, self._group))
            self._kept = points.select(vector_col).mapInArrow(_compared(self._shared, model.dim), KEPT).persist(StorageLevel.MEMORY_AND_DISK)
        turn = np.zeros(self._group.max() + 1)
        np.maximum.at(turn, self._group, turned(self._model.matrix, model.matrix))
        shared = spark.sparkContext.broadcast(GroupedCenters.of(model, self._group, turn))
        parts = points.rdd.getNumPartitions() if parts is None else parts
        shape = (k_max + 1, model.dim + 2)
        found = packed.total_of(self._kept.mapInArrow(_sums(shared, model.dim, k_max), packed.PACKED), parts, shape[0] * shape[1]).reshape(shape)
        shared.unpersist()
        share = 1.0 if renewed else found[-1, 1] / max(1.0, found[-1, 0] * usable)
        self.calculated.append(float(share))
        if not renewed:
            self._spent += share
        return PassStats(found[:-1, 0].astype(np.int64), found[:-1, 1], found[:-1, 2:])

    def close(self) -> None:
        """Frees what the points have kept."""
        if self._kept is not None:
            self._kept.unpersist()
            self._shared.unpersist()
            self._kept = None
