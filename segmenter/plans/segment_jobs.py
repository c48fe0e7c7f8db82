"""Jobs that follow devices: their current segment, changes of segment,
segments of inactive devices, and checks before a model or export is used."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segmenter.functions.vectors import cosine_distance, is_usable
from segmenter.operators import kmeans, reports
from segmenter.operators.nearest import CenterModel, label_points
from segmenter.plans import ingest_jobs, label_jobs, model_jobs, snapshot_jobs
from segmenter.plans.common import NEW_RUN, point_partitions, records, saved_model, snapshots, vector_lines
from segmenter.session import path_exists, written
from segmenter.sources import sinks
from segmenter.sources.lines import ingest_records, kept_lines, split_vector_text
from segmenter.sources.tables import read_table


def device_segment_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot days on which a device is in another cluster than on its
    previous day with a usable vector."""
    labels = snapshot_jobs.labelled_snapshots(spark, data_dir, snapshots(spark, data_dir)).where("cluster_id >= 0")
    by_day = Window.partitionBy("device_id").orderBy("day")
    before = labels.withColumns(
        {"previous_day": F.lag("day").over(by_day), "previous_cluster_id": F.lag("cluster_id").over(by_day)}
    )
    changed = before.where("cluster_id <> previous_cluster_id")
    return changed.select("day", "device_id", "cluster_id", "previous_day", "previous_cluster_id")


def newest_per_id(lines: DataFrame) -> DataFrame:
    """One row per ``id``: usable lines first, then the latest batch, the
    latest arrival and the smallest vector text. Each task keeps one row per
    id before the shuffle, so an id with very many lines does no harm."""
    newest = Window.partitionBy("id").orderBy(F.desc("usable"), F.desc("batch"), F.desc("arrived_at"), "vector_text")
    return lines.withColumn("_rank", F.row_number().over(newest)).where("_rank = 1").drop("_rank")


def newest_lines(lines: DataFrame) -> DataFrame:
    """``id, batch, arrived_at, vector_text, usable`` of each id's newest line."""
    kept = kept_lines(lines, keep=("batch", "arrived_at"))
    usable = is_usable(split_vector_text(F.col("vector_text")), null_elements=False)
    return newest_per_id(kept.withColumn("usable", usable))


def device_segments(lines: DataFrame, model: CenterModel, earlier: DataFrame | None = None) -> DataFrame:
    """The newest line of each id with its cluster and distance.

    ``earlier`` is a result for lines that landed before, under the same
    model. With it, only the ids in ``lines`` are labelled, and the outcome
    equals that of a run over all lines."""
    newest = newest_lines(lines)
    vectors = newest.withColumn("vector", split_vector_text(F.col("vector_text")))
    labelled = label_points(vectors, model, keep=newest.columns)
    return labelled if earlier is None else newest_per_id(earlier.unionByName(labelled))


def write_device_segments(lines: DataFrame, model: CenterModel, path: str, earlier_path: str | None = None) -> None:
    """Writes :func:`device_segments` to a new table, brought up to date from
    the table at ``earlier_path`` if one is named."""
    earlier = lines.sparkSession.read.parquet(earlier_path) if earlier_path else None
    sinks.write_table(device_segments(lines, model, earlier), path)


def current_device_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each device's current segment; -1 for one without a usable vector."""
    found = device_segments(vector_lines(spark, data_dir), saved_model(spark, data_dir))
    shown = [F.when(F.col("usable"), F.col(name)).alias(name) for name in ("batch", "vector_text")]
    return found.select("id", *shown, "cluster_id", "distance")


def reconcile_lines_with_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device and day: distinct vector texts in the hourly exports,
    whether the daily snapshot has the device, and the smallest distance
    between the two sides.

    Each text is compared in a left join, whose large keys Spark can split,
    and both sides are then counted together, so neither loses a device."""
    texts = ingest_records(vector_lines(spark, data_dir), extra_keys=("day",))
    snaps = snapshots(spark, data_dir)
    known = snaps.select("day", F.col("device_id").alias("id"), F.col("vector").alias("saved"))
    compared = texts.join(known, ["day", "id"], "left").select(
        "day", F.col("id").alias("device_id"), F.lit(1).alias("texts"), F.lit(False).alias("saved"), cosine_distance("vector", "saved").alias("distance")
    )
    listed = snaps.select("day", "device_id", F.lit(0).alias("texts"), F.lit(True).alias("saved"), F.lit(None).cast("double").alias("distance"))
    return compared.union(listed).groupBy("day", "device_id").agg(
        F.sum("texts").alias("text_vectors"), F.bool_or("saved").alias("in_snapshot"), F.min("distance").alias("distance")
    )


def fit_inactive_users(spark: SparkSession, data_dir: str, k: int = model_jobs.MAIN_K, on_pass=None) -> tuple[DataFrame, kmeans.FitResult]:
    """Trains on the newest usable vector of each inactive device. Returns
    ``device_id, cluster_id, distance`` of every one, and the training."""
    listed = read_table(spark, data_dir, "inactive_users").select("device_id").distinct()
    newest = newest_lines(vector_lines(spark, data_dir)).where("usable").withColumnRenamed("id", "device_id")
    vectors = newest.join(listed, "device_id", "left_semi").select("device_id", split_vector_text(F.col("vector_text")).alias("vector"))
    points = written(vectors, "inactive-vectors")
    result = kmeans.fit(
        points,
        k,
        model_jobs.MAIN_MAX_ITER,
        model_jobs.THRESHOLD,
        model_jobs.SEED,
        key_cols=("device_id",),
        tie_cols=("device_id",),
        partitions=point_partitions(spark),
        on_pass=on_pass,
    )
    labels = label_points(points, result.model, keep=["device_id"])
    segments = listed.join(labels, "device_id", "left")
    return segments.select("device_id", F.coalesce("cluster_id", F.lit(-1)).alias("cluster_id"), "distance"), result


def cluster_inactive_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments trained on the inactive devices alone."""
    return fit_inactive_users(spark, data_dir)[0]


def write_inactive_segments(spark: SparkSession, data_dir: str, segments_path: str, centers_path: str, on_pass=print) -> None:
    """Trains on the inactive devices and writes their segments as a table and
    the centers as text numbered from 1. Each pass's number, cost, largest
    shift and convergence go to ``on_pass``. No target may exist yet."""
    for target in (segments_path, centers_path):
        if path_exists(spark, target):
            raise FileExistsError(f"{target} already exists")
    segments, result = fit_inactive_users(spark, data_dir, on_pass=on_pass)
    sinks.write_table(segments, segments_path)
    sinks.write_center_text(result.centers_df(spark), centers_path)


def run_quality_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost and mean silhouette of every saved run over the same records."""
    runs = read_table(spark, data_dir, "center_lines").select("run_day").distinct().collect()
    points = records(spark, data_dir).where(is_usable("vector", null_elements=False)).select("vector")
    points = points.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows = [(run.run_day, *run_quality(points, saved_model(spark, data_dir, run.run_day))) for run in runs]
    finally:
        points.unpersist()
    columns = "run_day STRING, records BIGINT, clusters BIGINT, cost DOUBLE, mean_distance DOUBLE, silhouette DOUBLE"
    return spark.createDataFrame(rows, columns)


def run_quality(points: DataFrame, model: CenterModel) -> tuple:
    """Records, clusters with a record, cost, mean distance and mean
    silhouette of the records under a model."""
    labelled = label_points(points, model, keep=["vector"]).where("cluster_id >= 0").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        cost = labelled.agg(F.coalesce(F.sum("distance"), F.lit(0.0))).first()[0]
        clusters = reports.silhouette(labelled)
    finally:
        labelled.unpersist()
    total = F.sum("members")
    n, used, silhouette = clusters.agg(
        F.coalesce(total, F.lit(0)), F.count(F.lit(1)), F.try_divide(F.sum(F.col("members") * F.col("silhouette")), total)
    ).first()
    return n, used, cost, cost / n if n else None, silhouette


def clustering_stability(spark: SparkSession, data_dir: str, k: int = model_jobs.MAIN_K, seeds: tuple[int, int] = (10000, 10001)) -> DataFrame:
    """How far two trainings from different seeds agree on which records
    belong together: their adjusted Rand index."""
    points = records(spark, data_dir).where(is_usable("vector", null_elements=False)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        first, second = (
            kmeans.fit(points, k, model_jobs.MAIN_MAX_ITER, model_jobs.THRESHOLD, seed, partitions=point_partitions(spark)).model
            for seed in seeds
        )
        one = label_points(points, first, keep=["vector"]).withColumnRenamed("cluster_id", "first").drop("distance")
        both = label_points(one, second, keep=["first"]).withColumnRenamed("cluster_id", "second")
        return written(adjusted_rand(both), "stability")
    finally:
        points.unpersist()


def adjusted_rand(labels: DataFrame) -> DataFrame:
    """``records`` and ``adjusted_rand`` of the labellings ``first`` and
    ``second``. Counts pairs from the sizes of the clusters and of their
    overlaps, never pair by pair. 1 if there is nothing to tell apart. Records
    labelled -1 are in no cluster, so no other record is with them."""
    overlaps = labels.groupBy("first", "second").agg(F.count(F.lit(1)).alias("n"))
    sizes = overlaps.cube("first", "second").agg(F.sum("n").alias("n"), F.grouping_id().alias("level"))
    alone = F.coalesce(F.least("first", "second") < 0, F.lit(False))
    pairs = F.when(alone, 0.0).otherwise(F.col("n").cast("double") * (F.col("n") - 1) / 2)
    names = ["shared", "in_first", "in_second", "every"]
    counted = sizes.agg(
        F.coalesce(F.max("n"), F.lit(0)).alias("records"),
        *[F.sum(F.when(F.col("level") == level, pairs)).alias(name) for level, name in enumerate(names)],
    )
    expected = F.try_divide(F.col("in_first") * F.col("in_second"), F.col("every"))
    index = F.try_divide(F.col("shared") - expected, (F.col("in_first") + F.col("in_second")) / 2 - expected)
    return counted.select("records", F.coalesce(index, F.lit(1.0)).alias("adjusted_rand"))


# DuckDB statements over the views of the tables.
_SNAPSHOT_LABELS_SQL = label_jobs.nearest_sql(label_jobs.SNAPSHOTS_SQL, "device_id, day", NEW_RUN)
_PARSED_TEXT_SQL = "list_transform(string_split(regexp_replace(vector_text, ',+$', ''), ','), lambda x: TRY_CAST(x AS DOUBLE))"

DEVICE_SEGMENT_CHANGES_SQL = f"""
WITH labels AS (
    SELECT device_id, day, cluster_id, lag(day) OVER w AS previous_day, lag(cluster_id) OVER w AS previous_cluster_id
    FROM {_SNAPSHOT_LABELS_SQL} WHERE cluster_id >= 0
    WINDOW w AS (PARTITION BY device_id ORDER BY day)
)
SELECT day, device_id, cluster_id, previous_day, previous_cluster_id FROM labels WHERE cluster_id <> previous_cluster_id
"""

_NEWEST_SQL = f"""(
    WITH {ingest_jobs.VECTOR_LINE_FIELDS_SQL},
    kept AS (
        SELECT DISTINCT c.id, c.vector_text, v.batch, v.arrived_at, {_PARSED_TEXT_SQL} AS v
        FROM classified c JOIN vector_lines v ON c.line = v.line AND c.batch = v.batch WHERE c.reason IS NULL
    ),
    ranked AS (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY batch DESC, arrived_at DESC, vector_text) AS place
        FROM kept WHERE {label_jobs.usable_sql('v')}
    )
    SELECT i.id, r.batch, r.vector_text, r.v
    FROM (SELECT DISTINCT id FROM kept) i LEFT JOIN ranked r ON i.id = r.id AND r.place = 1
)"""

CURRENT_DEVICE_SEGMENTS_SQL = f"""
SELECT id, batch, vector_text, cluster_id, distance
FROM {label_jobs.nearest_sql(_NEWEST_SQL, "id, batch, vector_text", NEW_RUN)}
"""

RECONCILE_LINES_WITH_SNAPSHOT_SQL = f"""
WITH {ingest_jobs.VECTOR_LINE_FIELDS_SQL},
texts AS (
    SELECT DISTINCT day, id AS device_id, vector_text, {_PARSED_TEXT_SQL} AS a FROM classified WHERE reason IS NULL
),
snaps AS (SELECT day, device_id, any_value(vector) AS b, true AS saved FROM user_vectors GROUP BY day, device_id)
SELECT day, device_id, count(vector_text) AS text_vectors, coalesce(bool_or(saved), false) AS in_snapshot,
       min(CASE WHEN {label_jobs.usable_sql('a')} AND {label_jobs.usable_sql('b')} AND len(a) = len(b)
                THEN 1 - list_dot_product(a, b) / (sqrt(list_dot_product(a, a)) * sqrt(list_dot_product(b, b))) END) AS distance
FROM texts FULL JOIN snaps USING (day, device_id) GROUP BY day, device_id
"""
