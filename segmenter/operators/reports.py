"""Reports over labelled records (``cluster_id``, ``distance``, ``vector``)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segmenter.operators.kmeans import merge_partials
from segmenter.operators.nearest import ROW_CHUNK, CenterModel, usable_rows, vectors_to_matrix
from segmenter.session import ship_package


def cluster_sizes(labelled: DataFrame) -> DataFrame:
    """Records per cluster, -1 (unusable) included; empty clusters absent."""
    return labelled.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("n"))


def member_sums(labelled: DataFrame, dim: int, vector_col: str = "vector") -> DataFrame:
    """Per usable cluster: ``n``, ``cost`` and the element-wise vector sum.

    A native hash aggregate over ``dim`` sum columns: partial sums per task,
    then one row per cluster, so a hot cluster costs no more than any other.
    """
    members = labelled.where(F.col("cluster_id") >= 0)
    aggs = [F.count(F.lit(1)).alias("n"), F.sum("distance").alias("cost")] + [
        F.sum(F.col(vector_col)[j]).alias(f"s{j}") for j in range(dim)
    ]
    sums = members.groupBy("cluster_id").agg(*aggs)
    return sums.select(
        "cluster_id", "n", "cost", F.array(*[F.col(f"s{j}") for j in range(dim)]).alias("vector_sum")
    )


def cluster_vector_sums(labelled: DataFrame, dim: int) -> DataFrame:
    return member_sums(labelled, dim).select("cluster_id", "vector_sum", "n")


def update_centers(labelled: DataFrame, model: CenterModel) -> DataFrame:
    """One plain-mean update: each center moves to the mean of its members;
    a center without members, or whose mean is zero, keeps its value.

    The merged sums are at most k rows, so they are collected and combined
    with the model on the driver, like the training loop does."""
    spark = labelled.sparkSession
    sums = {r["cluster_id"]: (r["n"], r["vector_sum"]) for r in member_sums(labelled, model.dim).collect()}
    rows = []
    for cid, old in zip(model.ids, model.matrix):
        n, total = sums.get(int(cid), (0, None))
        center = [float(v) for v in old]
        if n and total is not None:
            mean = [t / n for t in total]
            if any(v != 0 for v in mean) and all(np.isfinite(mean)):
                center = mean
        rows.append((int(cid), center, int(n)))
    return spark.createDataFrame(rows, "cluster_id INT, center ARRAY<DOUBLE>, n BIGINT")


def clustering_cost(labelled: DataFrame) -> DataFrame:
    """One row: summed distance, usable and unusable counts, mean distance."""
    usable = F.col("cluster_id") >= 0
    agg = labelled.agg(
        F.sum(F.when(usable, F.col("distance"))).alias("cost"),
        F.count(F.when(usable, 1)).alias("usable"),
        F.count(F.when(~usable, 1)).alias("unusable"),
    )
    return agg.select(
        F.coalesce("cost", F.lit(0.0)).alias("cost"),
        "usable",
        "unusable",
        F.try_divide(F.col("cost"), F.col("usable")).alias("mean_distance"),
    )


def cluster_profile(labelled: DataFrame) -> DataFrame:
    """Per usable cluster: records, distinct ids, mean and max distance."""
    members = labelled.where(F.col("cluster_id") >= 0)
    return members.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("id").alias("devices"),
        F.avg("distance").alias("mean_distance"),
        F.max("distance").alias("max_distance"),
    )


def members_by_rank(labelled: DataFrame, m: int, farthest: bool) -> DataFrame:
    """Top ``m`` members of each cluster by distance (then id, vector_text).

    The rank filter lets Spark insert a partial per-task group limit before
    the shuffle, so even a cluster holding a third of all records sends only
    m rows per task."""
    members = labelled.where(F.col("cluster_id") >= 0)
    dist = F.col("distance").desc() if farthest else F.col("distance").asc()
    w = Window.partitionBy("cluster_id").orderBy(dist, F.col("id").asc(), F.col("vector_text").asc())
    ranked = members.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= m).select("cluster_id", "rank", "id", "vector_text", "distance")


def score(unit: np.ndarray, own: np.ndarray, unit_sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Silhouettes of unit vectors in the clusters at positions ``own``."""
    dots = unit @ unit_sums.T
    place, n_own = np.arange(len(own)), counts[own].astype(np.float64)
    with np.errstate(invalid="ignore", divide="ignore"):
        a = (n_own - 1 - (dots[place, own] - np.einsum("ij,ij->i", unit, unit))) / (n_own - 1)
        others = 1.0 - dots / counts
        others[place, own] = np.inf
        b = others.min(axis=1)
        value = (b - a) / np.maximum(a, b)
    return np.where((n_own <= 1) | ~np.isfinite(b) | (np.maximum(a, b) == 0), 0.0, value)


def _silhouette_batches(sums_bc, dim: int):
    """Arrow function: silhouette of each member from per-cluster sums of
    unit vectors. For cosine distance the mean distance from r to a set C is
    ``1 - r_hat . S_C / |C|``, so no pairs are formed."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, unit_sums, counts = sums_bc.value
        for batch in batches:
            names = batch.schema.names
            cid = batch.column(names.index("cluster_id")).to_numpy(zero_copy_only=False).astype(np.int64)
            x, rows = vectors_to_matrix(batch.column(names.index("vector")), dim)
            s = np.zeros(batch.num_rows)
            _, x, norms = usable_rows(x)
            for lo in range(0, len(rows), ROW_CHUNK):
                part = slice(lo, lo + ROW_CHUNK)
                s[rows[part]] = score(x[part] / norms[part, None], np.searchsorted(ids, cid[rows[part]]), unit_sums, counts)
            yield pa.RecordBatch.from_arrays([pa.array(cid.astype(np.int32)), pa.array(s)], names=["cluster_id", "s"])

    return run


def _unit_sums(dim: int, k_max: int):
    """Arrow function: per task, member counts and sums of unit vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((k_max, dim))
        counts = np.zeros(k_max, dtype=np.int64)
        for batch in batches:
            cid = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            x, rows = vectors_to_matrix(batch.column(1), dim)
            if not len(rows):
                continue
            _, x, norms = usable_rows(x)
            ids = cid[rows]
            counts += np.bincount(ids, minlength=k_max)
            np.add.at(sums, ids, x / norms[:, None])
        present = np.flatnonzero(counts)
        cols = [pa.array(present.astype(np.int32)), pa.array(counts[present])]
        cols += [pa.array(sums[present, j]) for j in range(dim)]
        yield pa.RecordBatch.from_arrays(cols, names=["cluster_id", "n"] + [f"u{j}" for j in range(dim)])

    return run


def silhouette(members: DataFrame) -> DataFrame:
    """Per cluster: members and mean silhouette (members must be usable).

    Two passes over the cached members: per-cluster unit-vector sums (at
    most k rows per task, merged into k rows and broadcast), then an Arrow
    stage scoring each member against those sums."""
    spark = members.sparkSession
    ship_package(spark)
    members = members.select("cluster_id", "vector").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stats = members.agg(F.max(F.size("vector")), F.max("cluster_id")).first()
        dim, k_max = int(stats[0] or 0), int(stats[1] if stats[1] is not None else -1) + 1
        schema = T.StructType(
            [T.StructField("cluster_id", T.IntegerType()), T.StructField("n", T.LongType())]
            + [T.StructField(f"u{j}", T.DoubleType()) for j in range(dim)]
        )
        partials = members.mapInArrow(_unit_sums(dim, k_max), schema)
        cols = [f"u{j}" for j in range(dim)]
        table = merge_partials(partials, ["n", *cols])
        counts_all = np.zeros(k_max, dtype=np.int64)
        sums_all = np.zeros((k_max, dim))
        if table.num_rows:
            cid = table.column("cluster_id").to_numpy()
            np.add.at(counts_all, cid, table.column("n").to_numpy())
            np.add.at(sums_all, cid, np.column_stack([table.column(c).to_numpy() for c in cols]))
        ids = np.flatnonzero(counts_all)
        bc = spark.sparkContext.broadcast((ids, sums_all[ids], counts_all[ids]))
        out_schema = T.StructType([T.StructField("cluster_id", T.IntegerType()), T.StructField("s", T.DoubleType())])
        scored = members.mapInArrow(_silhouette_batches(bc, dim), out_schema)
        out = scored.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("members"), F.avg("s").alias("silhouette"))
        return spark.createDataFrame(out.collect(), out.schema)
    finally:
        members.unpersist()
