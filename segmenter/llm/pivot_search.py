"""Exact search for the largest inner products, with a pivot-distance index.

One more coordinate gives all vectors the same length; the largest inner
product with a query is then the smallest distance to it. Each vector is keyed
by its nearest pivot and its distance to that pivot, so vectors of similar
distance form rings around the pivots. For a query at distance D from a pivot,
the triangle inequality keeps every vector of a ring [low, high] at least
max(D - high, low - D) away: rings are visited from the nearest on, until none
left can hold a better score than the k-th found.

Vectors are spread by range of their key, so equal or crowded vectors are
split evenly. Queries come in blocks of bounded size, each of which is
broadcast to the index."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segmenter.llm.scratch import new_path, written
from segmenter.session import ship_package

#: Pivots, chosen by the hash of the vectors' ids.
PIVOTS = 64
#: Vectors in a ring at most, and queries in a block on average.
RING = 1024
QUERY_BLOCK = 8192
KEYED = "pivot INT, distance DOUBLE, id LONG, vector ARRAY<DOUBLE>"
FOUND = "query_id LONG, id LONG, score LONG"


def matrix(column: pa.ListArray, dim: int) -> np.ndarray:
    """Vectors as rows of ``dim`` numbers, filled up with zeros or cut."""
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), max(dim, sizes.max(initial=0))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out[:, :dim]


def lifted(vectors: np.ndarray, square: float) -> np.ndarray:
    """Vectors with the coordinate that makes their squared length ``square``."""
    rest = np.sqrt(np.maximum(0, square - (vectors**2).sum(axis=1)))
    return np.column_stack([vectors, rest])


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * a @ b.T
    return np.sqrt(np.maximum(0, squares))


def best(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` best of each query, ties to smaller ids."""
    order = np.lexsort((ids, -scores, query))
    starts = np.searchsorted(query[order], query[order])
    return order[np.arange(len(order)) - starts < k]


class Search:
    """The best scores of a block of queries over rings of vectors."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, pivots: np.ndarray, square: float, k: int, least: np.ndarray) -> None:
        self.ids, self.queries, self.k, self.least = ids, queries, k, least.copy()
        self.square = square + (queries**2).sum(axis=1)
        flat = np.column_stack([queries, np.zeros(len(queries))])
        self.to_pivot = distances(flat, pivots)
        self.found = [np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0)]

    def bound(self, pivot: int, low: float, high: float) -> np.ndarray:
        """The highest score that each query can reach in a ring."""
        own = self.to_pivot[:, pivot]
        gap = np.maximum(0, np.maximum(own - high, low - own) - 1e-6)
        return (self.square - gap**2) / 2 + 1e-6

    def visit(self, pivot: int, away: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        near = np.flatnonzero(self.bound(pivot, away.min(), away.max()) >= self.least)
        if not len(near):
            return
        scores = self.queries[near] @ vectors.T
        query, place = np.nonzero(scores >= self.least[near, None])
        value, query, own = scores[query, place], near[query], ids[place]
        other = own != self.ids[query]
        parts = [np.concatenate(x) for x in zip(self.found, (query[other], own[other], value[other]))]
        keep = best(parts[0], parts[1], parts[2], self.k)
        self.found = [x[keep] for x in parts]
        full = np.flatnonzero(np.bincount(self.found[0], minlength=len(self.ids)) == self.k)
        lowest = np.full(len(self.ids), np.inf)
        np.minimum.at(lowest, self.found[0], self.found[2])
        self.least[full] = np.maximum(self.least[full], lowest[full])


def rings(pivot: np.ndarray, away: np.ndarray) -> list[tuple[int, int]]:
    """Runs of one pivot and at most :data:`RING` vectors, in sorted keys."""
    cuts = np.flatnonzero(np.r_[True, pivot[1:] != pivot[:-1], True])
    return [(at, min(at + RING, hi)) for lo, hi in zip(cuts[:-1], cuts[1:]) for at in range(lo, hi, RING)]


def _keyed(dim: int, pivots: np.ndarray, square: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            away = distances(lifted(matrix(batch.column(1), dim), square), pivots)
            nearest = away.argmin(axis=1)
            columns = [pa.array(nearest.astype(np.int32)), pa.array(away[np.arange(len(away)), nearest]), *batch.columns]
            yield pa.RecordBatch.from_arrays(columns, names=["pivot", "distance", "id", "vector"])

    return run


def _searched(shared, dim: int, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Search(*shared.value)
        for batch in batches:
            pivot, away, ids = (batch.column(i).to_numpy() for i in range(3))
            vectors = matrix(batch.column(3), dim)
            # Of equal vectors, only those with the smallest ids can be among the best.
            _, same = np.unique(vectors, axis=0, return_inverse=True)
            keep = np.sort(best(same.ravel(), ids, np.zeros(len(ids)), k + 1))
            pivot, away, ids, vectors = pivot[keep], away[keep], ids[keep], vectors[keep]
            around = rings(pivot, away)
            hope = [-search.bound(pivot[lo], away[lo:hi].min(), away[lo:hi].max()).mean() for lo, hi in around]
            for at in np.argsort(hope):
                lo, hi = around[at]
                search.visit(pivot[lo], away[lo:hi], ids[lo:hi], vectors[lo:hi])
        query, ids, scores = search.found
        columns = [pa.array(search.ids[query]), pa.array(ids), pa.array(scores.astype(np.int64))]
        yield pa.RecordBatch.from_arrays(columns, names=["query_id", "id", "score"])

    return run


def largest_products(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """``(query_id, rank, id, score)``: for each query the ``k`` vectors with
    the largest inner products, ties to smaller ids; all, if there are fewer.

    Both tables have ``(id, vector)`` with whole numbers as components, small
    enough for inner products below 2**53. A query does not find the vector of
    its own id. Vectors that are null or hold a null or non-finite component
    take no part; shorter vectors count as filled up with zeros. Ids are taken
    to be unique."""
    spark = vectors.sparkSession
    ship_package(spark)
    finite = F.expr("vector IS NOT NULL AND forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('inf'))")
    typed = [F.col("id").cast("long").alias("id"), F.col("vector").cast("array<double>").alias("vector")]
    vectors, queries = (df.select(*typed).where(F.coalesce(finite, F.lit(False))) for df in (vectors, queries))
    length = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)
    dim, square = vectors.agg(F.max(F.size("vector")), F.max(length)).first()
    if dim is None:
        return spark.createDataFrame([], "query_id LONG, rank INT, id LONG, score LONG")

    # A bounded sample gives the pivots and, for each query, a first k-th score.
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(32 * PIVOTS).toArrow().combine_chunks()
    sample_ids = sample.column("id").to_numpy()
    sample_vectors = matrix(sample.column("vector").combine_chunks(), dim)
    pivots = np.unique(lifted(sample_vectors, square)[:PIVOTS], axis=0)

    keyed = vectors.mapInArrow(_keyed(dim, pivots, square), KEYED)
    index = written(keyed.repartitionByRange("pivot", "distance", "id").sortWithinPartitions("pivot", "distance", "id"), "pivot-index")
    blocks = -(-queries.count() // QUERY_BLOCK)
    path = new_path(spark, "products")
    for block in range(blocks):
        part = queries.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow()
        if not part.num_rows:
            continue
        ids, asked = part.column("id").to_numpy(), matrix(part.column("vector").combine_chunks(), dim)
        scores = np.where(sample_ids == ids[:, None], -np.inf, asked @ sample_vectors.T)
        least = np.sort(scores, axis=1)[:, -k] if len(sample_ids) > k else np.full(len(ids), -np.inf)
        shared = spark.sparkContext.broadcast((ids, asked, pivots, square, k, least))
        index.mapInArrow(_searched(shared, dim, k), FOUND).write.mode("append").parquet(path)
        shared.unpersist()
    if not blocks:
        return spark.createDataFrame([], "query_id LONG, rank INT, id LONG, score LONG")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = spark.read.schema(FOUND).parquet(path).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
