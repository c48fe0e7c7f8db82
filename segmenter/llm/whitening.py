"""Whitens vectors with the leading eigenvectors of their covariance.

The eigenvectors come from Chebyshev-filtered subspace iteration. A pass over the
vectors multiplies their covariance V with a narrow block Q, as the sum of
(x - mean)(x - mean)'Q. A polynomial in V, made of such passes by its three-term
recurrence, stays small over the unwanted low part of the spectrum and grows
steeply above it. After each filter the block is made orthogonal, and a
Rayleigh-Ritz step turns it to the best eigenvectors it holds. The loop ends when
the residuals prove that these are exact to a given tolerance."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmenter.llm.scratch import written
from segmenter.operators import packed
from segmenter.session import ship_package

#: Vectors that are multiplied at once.
BLOCK_ROWS = 4096
DEGREE = 8
MAX_ROUNDS = 200
OUTPUT = "component INT, n LONG, deviation LONG, whitened DOUBLE, explained DOUBLE, identity_error DOUBLE"


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors as matrices of whole numbers, one row for each."""
    for batch in batches:
        for at in range(0, len(batch), BLOCK_ROWS):
            part = batch.column(0).slice(at, BLOCK_ROWS)
            data = part.flatten().to_numpy().astype("<i8").tobytes()
            yield pa.RecordBatch.from_arrays([pa.array([len(part)]), pa.array([data], pa.binary())], names=["n", "data"])


def _column_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per task, the number of vectors and their sums, as whole numbers."""
    n, total = 0, 0
    for batch in batches:
        for x in matrices(batch):
            n += len(x)
            total = total + x.sum(axis=0)
    if n:
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total) + 1)), pa.array(np.r_[n, total])], names=["place", "total"])


@dataclass
class Points:
    """Distinct vectors in blocks, their number and the sums of each dimension."""

    blocks: DataFrame
    n: int
    sums: np.ndarray

    @property
    def dim(self) -> int:
        return len(self.sums)

    def total(self, part: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
        """The sum over all blocks of centred vectors of what ``part`` makes of
        each: ``size`` numbers."""
        n, sums = self.n, self.sums

        def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield from packed.added(packed.packed(part(centred(x, n, sums))) for batch in batches for x in matrices(batch))

        return packed.total_of(self.blocks.mapInArrow(partial, packed.PACKED), self.blocks.rdd.getNumPartitions(), size)


def matrices(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    for rows, data in zip(batch.column(0).to_pylist(), batch.column(1)):
        yield np.frombuffer(data.as_buffer(), dtype="<i8").reshape(rows, -1)


def centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """Vectors less their mean; exact until the division."""
    return (x * n - sums) / n


def points_of(vectors: DataFrame) -> Points | None:
    """The distinct rows of ``vectors (x ARRAY<LONG>)``; None if there are none."""
    ship_package(vectors.sparkSession)
    blocks = written(vectors.select("x").distinct().mapInArrow(_blocks, "n LONG, data BINARY"), "blocks")
    found = dict(blocks.mapInArrow(_column_sums, "place LONG, total LONG").groupBy("place").agg(F.sum("total")).collect())
    return Points(blocks, found[0], np.array([found[i] for i in range(1, len(found))], dtype=np.int64)) if found else None


@dataclass
class Spectrum:
    """Leading eigenvalues (falling), their eigenvectors in columns, the trace
    of the covariance, and what the residuals prove: the largest possible
    error of a direction."""

    values: np.ndarray
    vectors: np.ndarray
    trace: float
    error: float


def leading(points: Points, k: int, tolerance: float = 1e-11) -> Spectrum:
    """The first ``k`` eigenvectors, or as many as the vectors span.

    The loop also ends when residuals are down to rounding, where close
    eigenvalues keep a direction from being told more exactly."""
    dim, n = points.dim, points.n
    trace = float(points.total(lambda x: np.array([np.einsum("ij,ij->", x, x)]), 1)[0]) / n
    if trace == 0:
        return Spectrum(np.zeros(0), np.zeros((dim, 0)), 0.0, 0.0)

    def times(q: np.ndarray) -> np.ndarray:
        return points.total(lambda x: x.T @ (x @ q), q.size).reshape(q.shape) / n

    width = min(dim, 3 * k)
    block, _ = np.linalg.qr(np.random.default_rng(16).standard_normal((dim, width)))
    for _ in range(MAX_ROUNDS):
        image = times(block)
        values, turn = np.linalg.eigh((block.T @ image + image.T @ block) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        residual = np.linalg.norm(image - block * values, axis=0)
        found = int((values[:k] > 1e-12 * trace).sum())
        gaps = np.abs(np.diff(values[: found + 1]))
        gaps = np.minimum(np.r_[np.inf, gaps], np.r_[gaps, np.inf])[:found]
        error = float((residual[:found] / np.maximum(gaps, 1e-300)).max())
        if width == dim or error <= tolerance or residual[:found].max() <= 1e-15 * dim * values[0]:
            return Spectrum(values[:found], block[:, :found], trace, error)
        block = np.linalg.qr(_filtered(times, block, image, max(values[-1], 1e-12 * trace), values[0]))[0]
    raise ArithmeticError(f"eigenvectors are not exact after {MAX_ROUNDS} rounds: error {error}")


def _filtered(times: Callable, block: np.ndarray, image: np.ndarray, cut: float, top: float) -> np.ndarray:
    """A Chebyshev polynomial of the covariance times ``block``, small from 0
    to ``cut`` and scaled to about 1 at ``top``. ``image`` is the first product."""
    half = cut / 2
    scale = first = half / (top - half)
    last, now = block, (image - half * block) * (first / half)
    for _ in range(DEGREE - 1):
        following = 1 / (2 / first - scale)
        last, now = now, (times(now) - half * now) * (2 * following / half) - scale * following * last
        scale = following
    return now


def whiten(vectors: DataFrame, k: int = 16) -> DataFrame:
    """Coordinates of every row of ``vectors (id, x ARRAY<LONG>)`` along the
    first ``k`` eigenvectors, each scaled to variance 1.

    Mean and covariance are those of the distinct vectors. Returns ``id,
    component`` (from 1), ``n`` (distinct vectors), ``deviation`` (squared
    distance from the mean times n squared, exact; null beyond a LONG), ``whitened``, ``explained``
    (the component's share of the variance) and ``identity_error`` (how far the
    covariance of the result is from the identity). There are fewer components
    if the vectors span less, and none if all are equal. All vectors must have
    the same length."""
    spark = vectors.sparkSession
    points = points_of(vectors)
    if points is None:
        return spark.createDataFrame([], f"id LONG, {OUTPUT}")
    found, n, sums = leading(points, k), points.n, points.sums
    axes = found.vectors / np.sqrt(found.values)
    parts, width = found.values / found.trace if found.trace else found.values, len(found.values)
    spread = points.total(lambda x: (x @ axes).T @ (x @ axes), width * width).reshape(width, width) / n
    error = float(np.abs(spread - np.eye(width)).max(initial=0.0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch) if width else 0, BLOCK_ROWS):
                part = batch.slice(at, BLOCK_ROWS)
                x = part.column(1).flatten().to_numpy().reshape(len(part), -1)
                far = ((x * n - sums) ** 2).sum(axis=1)
                beyond = ((x * float(n) - sums) ** 2).sum(axis=1) > 9e18
                columns = [
                    part.column(0).take(pa.array(np.repeat(np.arange(len(part)), width))),
                    pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), len(part))),
                    pa.array(np.full(len(part) * width, n)),
                    pa.array(np.repeat(far, width), mask=np.repeat(beyond, width)),
                    pa.array((centred(x, n, sums) @ axes).ravel()),
                    pa.array(np.tile(parts, len(part))),
                    pa.array(np.full(len(part) * width, error)),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["id", *[c.split()[0] for c in OUTPUT.split(", ")]])

    return vectors.select(F.col("id").cast("long").alias("id"), "x").mapInArrow(run, f"id LONG, {OUTPUT}")
