"""Nearest-center search under cosine distance.

Assigning n points to k centers costs O(n * k * d). Spark has no dense
matrix product, and a cross join with the centers would emit n * k rows, so
the search runs as an Arrow batch function (``mapInArrow``) that multiplies
each batch of points by the center matrix with NumPy. Points are never
shuffled: the work is one narrow stage over the point partitions.

The centers reach the tasks as broadcast NumPy matrices, cut into blocks of
bounded size. One Arrow stage goes through the list of blocks and keeps the
best center so far, so that no single broadcast grows with k and one block is
just the shortest list.

Distance is ``1 - a.c / (|a| |c|)``. A point is usable when it is non-NULL,
has the model's dimension, and is finite and not all zero; a center likewise.
Unusable points get ``cluster_id = -1`` and a NULL distance. On exact ties
the lowest ``cluster_id`` wins; identical centers are merged onto their
lowest id before the product so that their tie is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segmenter.session import ship_package

# Largest center block sent to tasks in one broadcast (bytes of float64).
DEFAULT_MAX_BLOCK_BYTES = 64 * 1024 * 1024
# Rows of points multiplied at once inside a task, bounding task memory to
# about ROW_CHUNK * k * 8 bytes for the distance block.
ROW_CHUNK = 2048


def vectors_to_matrix(arr: pa.Array | pa.ChunkedArray, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Dense ``(m, dim)`` float64 matrix of the list entries whose length is
    ``dim``, and their row positions. NULL elements become NaN."""
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    n = len(arr)
    lengths = pc.fill_null(pc.list_value_length(arr), -1).to_numpy(zero_copy_only=False).astype(np.int64)
    rows = np.nonzero(lengths == dim)[0]
    if dim == 0 or len(rows) == 0:
        return np.zeros((0, max(dim, 0))), rows
    values = pc.list_flatten(arr).to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
    if len(rows) == n and len(values) == n * dim:
        return values.reshape(n, dim), rows
    starts = np.concatenate([[0], np.cumsum(np.maximum(lengths, 0))[:-1]])
    gather = starts[rows][:, None] + np.arange(dim)[None, :]
    return values[gather], rows


def usable_rows(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Mask of finite, non-zero rows; the rows scaled so that their largest
    element is near one; and the lengths of the scaled rows.

    Scaling by a power of two is exact and keeps the squares of very large or
    very small elements in range; cosine distances do not depend on it."""
    with np.errstate(invalid="ignore"):
        largest = np.abs(x).max(axis=1, initial=0.0)
    ok = np.isfinite(largest) & (largest > 0)
    _, exponents = np.frexp(np.where(ok, largest, 1.0))
    scaled = np.ldexp(x, -exponents[:, None])
    with np.errstate(invalid="ignore", over="ignore"):
        norms = np.sqrt(np.einsum("ij,ij->i", scaled, scaled))
    return ok, scaled, norms


@dataclass
class CenterBlock:
    """Usable, de-duplicated centers of one block, in ascending id order."""

    ids: np.ndarray  # int32 cluster ids
    matrix: np.ndarray  # (u, d) float64
    norms: np.ndarray  # (u,)

    @classmethod
    def build(cls, ids: np.ndarray, matrix: np.ndarray, merge_duplicates: bool = True) -> "CenterBlock":
        order = np.argsort(ids, kind="stable")
        ids, matrix = ids[order], matrix[order]
        if len(ids) and merge_duplicates:
            _, first = np.unique(matrix, axis=0, return_index=True)
            first = np.sort(first)
            ids, matrix = ids[first], matrix[first]
        ok, matrix, norms = usable_rows(matrix)
        ids, matrix, norms = ids[ok], matrix[ok], norms[ok]
        return cls(ids.astype(np.int32), np.ascontiguousarray(matrix), norms)


def nearest_in_block(
    x: np.ndarray,
    x_norms: np.ndarray,
    block: CenterBlock,
    precision: str = "float64",
    exclude: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Best center id and distance for each row of ``x`` (all usable).

    With ``precision='float32'`` the search runs in single precision (about
    twice as fast) and only the chosen center's distance is recomputed in
    double precision; a near tie may then pick a center that is nearest only
    within float32 rounding. ``exclude`` holds, per row, a center id that
    must not be chosen (or -1)."""
    m = len(x)
    best_id = np.full(m, -1, dtype=np.int32)
    best_d = np.full(m, np.inf)
    if m == 0 or len(block.ids) == 0:
        return best_id, best_d
    if precision == "float32":
        unit_c = (block.matrix / block.norms[:, None]).astype(np.float32).T
        for lo in range(0, m, ROW_CHUNK):
            hi = min(lo + ROW_CHUNK, m)
            unit_x = (x[lo:hi] / x_norms[lo:hi, None]).astype(np.float32)
            j = np.argmax(unit_x @ unit_c, axis=1)
            chosen = block.matrix[j]
            dots = np.einsum("ij,ij->i", x[lo:hi], chosen)
            best_id[lo:hi] = block.ids[j]
            best_d[lo:hi] = 1.0 - dots / (x_norms[lo:hi] * block.norms[j])
        return best_id, best_d
    ct = block.matrix.T
    for lo in range(0, m, ROW_CHUNK):
        hi = min(lo + ROW_CHUNK, m)
        dots = x[lo:hi] @ ct
        dist = 1.0 - dots / (x_norms[lo:hi, None] * block.norms[None, :])
        if exclude is not None:
            ex = exclude[lo:hi]
            pos = np.clip(np.searchsorted(block.ids, ex), 0, len(block.ids) - 1)
            hit = np.flatnonzero(block.ids[pos] == ex)
            dist[hit, pos[hit]] = np.inf
        j = np.argmin(dist, axis=1)
        chosen = dist[np.arange(hi - lo), j]
        found = np.isfinite(chosen)
        best_id[lo:hi] = np.where(found, block.ids[j], -1)
        best_d[lo:hi] = np.where(found, chosen, np.inf)
    return best_id, best_d


class CenterModel:
    """A center set kept on the driver and broadcast to tasks in blocks.

    Build it with :meth:`from_dataframe` (collects k rows) or :meth:`from_arrays`.
    """

    def __init__(
        self,
        ids,
        matrix,
        max_block_bytes: int = DEFAULT_MAX_BLOCK_BYTES,
        merge_duplicates: bool = True,
        unfit: dict[int, list] | None = None,
    ):
        ids = np.asarray(ids, dtype=np.int32)
        matrix = np.asarray(matrix, dtype=np.float64)
        if matrix.ndim != 2 or len(ids) != len(matrix):
            raise ValueError("centers must be a k x d matrix with k ids")
        self.ids = ids
        self.matrix = matrix
        self.dim = matrix.shape[1]
        self.unfit = unfit or {}
        # Equal centers are merged over all blocks, so that ties stay exact.
        whole = CenterBlock.build(ids, matrix, merge_duplicates)
        rows = max(1, max_block_bytes // max(1, 8 * self.dim))
        self.blocks = [
            CenterBlock(whole.ids[i : i + rows], whole.matrix[i : i + rows], whole.norms[i : i + rows])
            for i in range(0, max(1, len(whole.ids)), rows)
        ]

    def broadcast(self, spark) -> list:
        """One broadcast for each block; unpersist them after use."""
        return [spark.sparkContext.broadcast(block) for block in self.blocks]

    @property
    def k(self) -> int:
        return len(self.ids)

    @classmethod
    def from_arrays(cls, ids, matrix, **kw) -> "CenterModel":
        return cls(ids, matrix, **kw)

    @classmethod
    def from_dataframe(
        cls,
        centers: DataFrame,
        id_col: str = "cluster_id",
        vector_col: str = "center",
        **kw,
    ) -> "CenterModel":
        """Collects the ``(cluster_id, center)`` rows.

        The model dimension is the most common center length; centers of
        another length can never win and are kept as they are (``unfit``).
        """
        rows = centers.select(id_col, vector_col).collect()
        if not rows:
            return cls(np.zeros(0, dtype=np.int32), np.zeros((0, 0)), **kw)
        lengths = [len(r[1]) if r[1] is not None else -1 for r in rows]
        values, counts = np.unique(np.array(lengths), return_counts=True)
        dim = int(values[np.argmax(counts)])
        dim = max(dim, 0)
        ids, mat, unfit = [], [], {}
        for r, n in zip(rows, lengths):
            ids.append(r[0])
            if n == dim:
                mat.append([np.nan if v is None else v for v in r[1]])
            else:
                mat.append([np.nan] * dim)
                unfit[int(r[0])] = r[1]
        matrix = np.array(mat, dtype=np.float64).reshape(len(ids), dim)
        return cls(np.array(ids, dtype=np.int32), matrix, unfit=unfit, **kw)

    def to_rows(self) -> list[tuple[int, list[float]]]:
        return [(int(i), self.unfit.get(int(i), [float(v) for v in row])) for i, row in zip(self.ids, self.matrix)]


def nearest_in_blocks(
    x: np.ndarray, norms: np.ndarray, shared: list, precision: str = "float64", exclude: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Best center id and distance over a list of broadcast blocks."""
    best_id = np.full(len(x), -1, dtype=np.int32)
    best_d = np.full(len(x), np.inf)
    for block in shared:
        found, distance = nearest_in_block(x, norms, block.value, precision, exclude)
        better = distance < best_d
        best_id[better], best_d[better] = found[better], distance[better]
    return best_id, best_d


def _label_batches(shared: list, dim: int, keep: list[str], vector_col: str, precision: str, exclude_col: str | None):
    """Arrow function labelling batches against the broadcast blocks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.schema.names
            x, rows = vectors_to_matrix(batch.column(names.index(vector_col)), dim)
            ok, x, norms = usable_rows(x)
            rows, x, norms = rows[ok], x[ok], norms[ok]
            exclude = None
            if exclude_col is not None:
                given = batch.column(names.index(exclude_col))
                exclude = pc.fill_null(given, -1).to_numpy(zero_copy_only=False).astype(np.int64)[rows]
            cluster = np.full(batch.num_rows, -1, dtype=np.int32)
            distance = np.zeros(batch.num_rows)
            cluster[rows], distance[rows] = nearest_in_blocks(x, norms, shared, precision, exclude)
            columns = [batch.column(names.index(name)) for name in keep]
            columns += [pa.array(cluster), pa.array(distance, mask=cluster < 0)]
            yield pa.RecordBatch.from_arrays(columns, names=[*keep, "cluster_id", "distance"])

    return run


def label_points(
    points: DataFrame,
    model: CenterModel,
    vector_col: str = "vector",
    precision: str = "float64",
    exclude_col: str | None = None,
    keep: list[str] | None = None,
) -> DataFrame:
    """``cluster_id`` (INT, -1 when unusable) and ``distance`` (DOUBLE, NULL
    when unusable) of every row, after the columns ``keep`` (default: all).

    Name the columns that are needed: Spark cannot drop others by itself, as
    they pass through Python. ``exclude_col`` names an INT column whose center
    id may not be chosen for that row (used to find each center's nearest
    *other* center)."""
    spark = points.sparkSession
    ship_package(spark)
    base = points.drop("cluster_id", "distance")
    keep = base.columns if keep is None else keep
    needed = list(dict.fromkeys([*keep, vector_col, *([exclude_col] if exclude_col else [])]))
    schema = T.StructType(
        [base.schema[name] for name in keep]
        + [T.StructField("cluster_id", T.IntegerType(), False), T.StructField("distance", T.DoubleType(), True)]
    )
    kernel = _label_batches(model.broadcast(spark), model.dim, keep, vector_col, precision, exclude_col)
    return base.select(*needed).mapInArrow(kernel, schema)
