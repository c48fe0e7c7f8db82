"""Cosine k-means whose centers are plain means of the raw member vectors.

One pass assigns every usable point to its nearest center (lowest id on
ties) and moves each center to the element-wise mean of its members. An
empty cluster, or one whose mean is the zero vector, keeps its center. The
cost of a pass is the sum of the (unsquared) distances to the centers at the
start of the pass, so it may rise between passes. Training stops after
``max_iter`` passes or after a pass whose largest center shift (Euclidean)
is below ``threshold``.

Vectors of different lengths have no cosine distance. Training therefore takes
the points of the most common length; the others belong to no cluster.

Each pass is a single Spark job: a narrow Arrow stage assigns points and
sums them per cluster inside each task, the sums of groups of tasks are added up
in the cluster (:mod:`segmenter.operators.packed`), and only the k x d result is
collected to update the centers on the driver. Points are
cached once; the plan does not grow between passes.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segmenter.functions.vectors import is_usable
from segmenter.operators import packed
from segmenter.session import path_exists, ship_package
from segmenter.operators.nearest import (
    CenterModel,
    label_points,
    nearest_in_blocks,
    usable_rows,
    vectors_to_matrix,
)

HISTORY_SCHEMA = "iteration INT, cost DOUBLE, max_shift DOUBLE, converged BOOLEAN"
CENTERS_SCHEMA = "cluster_id INT, center ARRAY<DOUBLE>"


class TrainingStopped(RuntimeError):
    """Raised when training is stopped on purpose after a saved pass."""


def seed_order(seed: int, key_cols: list[str], tie_cols: list[str]) -> list:
    """Ordering of the seeding sample: lower-case hex md5 of
    ``'{seed}:' + key`` (key columns joined by ':'), then ``tie_cols``."""
    key = F.concat_ws(":", F.lit(str(seed)), *[F.col(c) for c in key_cols])
    return [F.md5(key)] + [F.col(c) for c in tie_cols]


def sample_centers(
    points: DataFrame,
    k: int,
    seed: int = 10000,
    key_cols: tuple[str, ...] = ("id",),
    tie_cols: tuple[str, ...] = ("id", "vector_text"),
    vector_col: str = "vector",
) -> DataFrame:
    """The first ``min(k, n)`` usable points in seed-hash order, numbered
    ``cluster_id`` 0 upward. Independent of partitioning; planned as a
    top-k (each task keeps k rows), never a full sort."""
    if k < 1:
        raise ValueError("k must be at least 1")
    order = seed_order(seed, list(key_cols), list(tie_cols))
    rows = first_rows(points.where(is_usable(F.col(vector_col))), order, k)
    data = [(i, *row) for i, row in enumerate(rows)]
    schema = T.StructType([T.StructField("cluster_id", T.IntegerType(), False)] + list(points.schema.fields))
    return points.sparkSession.createDataFrame(data, schema)


def first_rows(rows: DataFrame, order: list, k: int) -> list[tuple]:
    """The first ``k`` rows in ``order``. Each task keeps its first k; groups
    of tasks are merged down to k rows each, and those to k rows for the driver."""
    columns = rows.columns
    named = rows.withColumns({f"_o{i}": column for i, column in enumerate(order)})
    keys = [f"_o{i}" for i in range(len(order))]
    groups = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) // packed.MERGE

    def first(df: DataFrame) -> DataFrame:
        # The lower 33 bits of the id count the rows of a partition.
        place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
        return df.sortWithinPartitions(*keys).withColumn("_place", place).where(F.col("_place") < k).drop("_place")

    top = first(named)
    for parts in (groups, 1) if groups > 1 else (1,):
        top = first(top.withColumn("_part", F.spark_partition_id()).repartition(parts, "_part").drop("_part"))
    found = sorted(top.collect(), key=lambda row: tuple(row[key] for key in keys))
    return [tuple(row[column] for column in columns) for row in found[:k]]


def length_and_partitions(points: DataFrame, vector_col: str = "vector", number: Column | None = None) -> tuple[int | None, int]:
    """The most common length of the vectors (the longer one on a tie, None
    without rows) and the number of partitions up to the last that has rows.
    ``number`` is an aggregate that counts the points, by default the rows."""
    number = F.count(F.lit(1)) if number is None else number
    placed = points.withColumns({"_length": F.size(vector_col), "_part": F.spark_partition_id()})
    lengths = placed.groupBy("_length").agg(number.alias("_n"), F.max("_part").alias("_part"))
    most, part = lengths.agg(F.max(F.struct("_n", "_length")), F.max("_part")).first()
    return (most[1], part + 1) if most else (None, 1)


def add_members(total: np.ndarray, ids: np.ndarray, distances: np.ndarray, x: np.ndarray) -> None:
    """Adds points to the rows of their clusters: count, cost and vector sum."""
    if len(ids) == 0:
        return
    order = np.argsort(ids, kind="stable")
    sorted_ids = ids[order]
    starts = np.flatnonzero(np.r_[True, sorted_ids[1:] != sorted_ids[:-1]])
    total[sorted_ids[starts], 0] += np.diff(np.r_[starts, len(ids)])
    total[sorted_ids[starts], 1] += np.add.reduceat(distances[order], starts)
    total[sorted_ids[starts], 2:] += np.add.reduceat(x[order], starts, axis=0)


def _partial_sums(shared: list, dim: int, k_max: int):
    """Arrow function: per task, one array with a row for each cluster: count,
    cost and vector sum."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k_max, dim + 2))
        for batch in batches:
            x, _ = vectors_to_matrix(batch.column(0), dim)
            ok, scaled, norms = usable_rows(x)
            best_id, best_d = nearest_in_blocks(scaled[ok], norms[ok], shared)
            hit = best_id >= 0
            add_members(total, best_id[hit], best_d[hit], x[ok][hit])
        if total[:, 0].any():
            yield packed.packed(total)

    return run


@dataclass
class PassStats:
    """Merged per-cluster result of one assignment pass."""

    counts: np.ndarray
    costs: np.ndarray
    sums: np.ndarray

    @property
    def cost(self) -> float:
        return float(self.costs.sum())


def merge_partials(partials: DataFrame, value_cols: list[str]) -> pa.Table:
    """Per-task partial rows added up per ``cluster_id`` in the cluster."""
    spark = partials.sparkSession
    view = f"partials_{uuid.uuid4().hex}"
    partials.createOrReplaceTempView(view)
    merged = ", ".join(f"sum({c}) AS {c}" for c in value_cols)
    try:
        return spark.sql(f"SELECT cluster_id, {merged} FROM {view} GROUP BY cluster_id").toArrow()
    finally:
        spark.catalog.dropTempView(view)


def assign_pass(points: DataFrame, model: CenterModel, vector_col: str = "vector", parts: int | None = None) -> PassStats:
    """Runs one distributed assignment and returns per-cluster counts, costs
    and vector sums.

    Each task emits one packed array, and groups of tasks are merged. ``parts``
    is the number of partitions of ``points``, if it is known."""
    spark = points.sparkSession
    ship_package(spark)
    k_max = int(model.ids.max()) + 1 if model.k else 0
    parts = points.rdd.getNumPartitions() if parts is None else parts
    shared = model.broadcast(spark)
    partials = points.select(vector_col).mapInArrow(_partial_sums(shared, model.dim, k_max), packed.PACKED)
    found = packed.total_of(partials, parts, k_max * (model.dim + 2)).reshape(k_max, model.dim + 2)
    for block in shared:
        block.unpersist()
    return PassStats(found[:, 0].astype(np.int64), found[:, 1], found[:, 2:])


def updated_centers(model: CenterModel, stats: PassStats) -> tuple[np.ndarray, np.ndarray]:
    """New center matrix (rows in ``model.ids`` order) and per-center shift.
    Centers that cannot win stay as they are and do not shift."""
    old = model.matrix
    new = old.copy()
    ids = model.ids
    n = stats.counts[ids].astype(np.float64)
    with np.errstate(invalid="ignore", divide="ignore"):
        means = stats.sums[ids] / n[:, None]
    move = (n > 0) & (means != 0).any(axis=1) & np.isfinite(means).all(axis=1)
    new[move] = means[move]
    shift = np.where(move, np.sqrt(((new - old) ** 2).sum(axis=1)), 0.0)
    return new, shift


@dataclass
class FitResult:
    """Final centers, per-pass history and the number of passes run."""

    model: CenterModel
    history: list[tuple[int, float, float, bool]] = field(default_factory=list)

    @property
    def passes(self) -> int:
        return len(self.history)

    def centers_df(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.model.to_rows(), CENTERS_SCHEMA)

    def history_df(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.history, HISTORY_SCHEMA)


STATE_SCHEMA = (
    "cluster_id INT, center ARRAY<DOUBLE>, centers INT, settings STRING,"
    f" history ARRAY<STRUCT<{HISTORY_SCHEMA.replace(' INT', ': INT').replace(' DOUBLE', ': DOUBLE').replace(' BOOLEAN', ': BOOLEAN')}>>"
)


def _save_pass(spark: SparkSession, state_dir: str, settings: str, history: list, model: CenterModel) -> None:
    """Saves the centers and history after a pass in a folder of its own."""
    data = [(i, center, model.k, settings, history) for i, center in model.to_rows()]
    path = f"{state_dir}/pass-{history[-1][0]:04d}"
    spark.createDataFrame(data, STATE_SCHEMA).write.mode("overwrite").parquet(path)


def _load_state(spark: SparkSession, state_dir: str, settings: str, max_iter: int):
    """Centers and history of the newest pass that was saved whole, or None.
    A state of other settings is refused."""
    for number in range(max_iter, 0, -1):
        path = f"{state_dir}/pass-{number:04d}"
        if not path_exists(spark, f"{path}/_SUCCESS"):
            continue
        rows = spark.read.schema(STATE_SCHEMA).parquet(path).orderBy("cluster_id").collect()
        if not rows or len(rows) != rows[0].centers:
            continue
        if rows[0].settings != settings:
            raise ValueError(f"{state_dir} holds a training with {rows[0].settings}, not {settings}")
        centers = spark.createDataFrame([(r.cluster_id, r.center) for r in rows], CENTERS_SCHEMA)
        return CenterModel.from_dataframe(centers), [tuple(h) for h in rows[0].history]
    return None


def fit(
    points: DataFrame,
    k: int,
    max_iter: int = 20,
    threshold: float = 1e-4,
    seed: int = 10000,
    key_cols: tuple[str, ...] = ("id",),
    tie_cols: tuple[str, ...] = ("id", "vector_text"),
    vector_col: str = "vector",
    initial_centers: DataFrame | None = None,
    state_dir: str | None = None,
    stop_after: int | None = None,
    on_pass=None,
    partitions: int | None = None,
    source: str = "",
    assign: Callable[..., PassStats] = assign_pass,
) -> FitResult:
    """Trains cosine k-means on the usable rows of ``points`` whose vectors have
    the most common length. Centers given must have that length too.

    Seeds come from :func:`sample_centers` unless ``initial_centers``
    (``cluster_id, center``) is given. With ``state_dir`` every pass is saved
    and a rerun continues from the last pass saved whole; it must have the
    same k, seed, threshold and ``source`` (a name of the input).
    ``stop_after`` stops (raising :class:`TrainingStopped`) once that many
    passes are saved. ``on_pass`` is called with each history row.
    ``partitions`` spreads the points anew; by default they stay as they are.
    ``assign`` runs one pass; :class:`segmenter.operators.bounds.BoundedPasses`
    skips distances that earlier passes rule out.
    """
    spark = points.sparkSession
    history: list[tuple[int, float, float, bool]] = []
    if k < 1:
        raise ValueError("k must be at least 1")
    settings = json.dumps({"k": k, "seed": seed, "threshold": threshold, "source": source})
    usable = points.where(is_usable(F.col(vector_col)))
    vectors = usable.select(vector_col)
    if partitions:
        vectors = vectors.repartition(partitions)
    vectors = vectors.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        length, parts = length_and_partitions(vectors, vector_col)
        state = _load_state(spark, state_dir, settings, max_iter) if state_dir else None
        if state is not None:
            model, history = state
        elif initial_centers is not None:
            model = CenterModel.from_dataframe(initial_centers)
        else:
            order = seed_order(seed, list(key_cols), list(tie_cols))
            named = usable.where(F.size(vector_col) == F.lit(length)).select(*dict.fromkeys([*key_cols, *tie_cols]), F.col(vector_col).alias("_vector"))
            seeds = [(i, row[-1]) for i, row in enumerate(first_rows(named, order, k))]
            if not seeds:
                raise ValueError("no usable points to seed from")
            model = CenterModel.from_dataframe(spark.createDataFrame(seeds, CENTERS_SCHEMA))
        if length is not None and model.k and length != model.dim:
            raise ValueError(f"points of dimension {length} do not match centers of {model.dim}")
        converged = bool(history and history[-1][3])
        while len(history) < max_iter and not converged:
            stats = assign(vectors, model, vector_col, parts=parts)
            new, shift = updated_centers(model, stats)
            max_shift = float(shift.max()) if len(shift) else 0.0
            converged = max_shift < threshold
            row = (len(history) + 1, stats.cost, max_shift, converged)
            model = CenterModel.from_arrays(model.ids, new, unfit=model.unfit)
            history.append(row)
            if on_pass is not None:
                on_pass(row)
            if state_dir:
                _save_pass(spark, state_dir, settings, history, model)
                if stop_after is not None and row[0] >= stop_after and not converged and row[0] < max_iter:
                    raise TrainingStopped(f"stopped after pass {row[0]}")
    finally:
        vectors.unpersist()
    return FitResult(model, history)


def final_cost(points: DataFrame, model: CenterModel, vector_col: str = "vector") -> tuple[float, int]:
    """Sum of distances of usable points of the model's length to their nearest
    center, and the number of points counted."""
    usable = points.where(is_usable(F.col(vector_col))).select(vector_col)
    stats = assign_pass(usable, model, vector_col)
    return stats.cost, int(stats.counts.sum())
