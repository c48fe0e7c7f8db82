"""Jobs over the daily vector snapshots and the inactive-device lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segmenter.functions.vectors import cosine_distance, is_usable, vec_add, vec_divide, vec_dot, vec_norm
from segmenter.operators.nearest import label_points
from segmenter.plans import label_jobs
from segmenter.plans.common import NEW_RUN, saved_model, snapshots
from segmenter.sources.tables import read_table


def consecutive_pairs(snaps: DataFrame) -> DataFrame:
    """Each ``(device_id, day)`` snapshot paired with the device's next later
    day: ``device_id, day, next_day, a, b``. A device has a few snapshot
    days, so the per-device window stays small."""
    w = Window.partitionBy("device_id").orderBy("day")
    paired = snaps.select(
        "device_id",
        "day",
        F.lead("day").over(w).alias("next_day"),
        F.col("vector").alias("a"),
        F.lead("vector").over(w).alias("b"),
    )
    return paired.where(F.col("next_day").isNotNull())


def add_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Element-wise sum of consecutive snapshot vectors."""
    pairs = consecutive_pairs(snapshots(spark, data_dir))
    return pairs.select("device_id", "day", "next_day", vec_add("a", "b").alias("total"))


def divide_vectors(spark: SparkSession, data_dir: str, divisor: int = 2) -> DataFrame:
    """Every snapshot vector divided by an integer (NULL for 0)."""
    snaps = snapshots(spark, data_dir)
    return snaps.select("device_id", "day", vec_divide("vector", divisor).alias("scaled"))


def dot_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner product of consecutive snapshot vectors."""
    pairs = consecutive_pairs(snapshots(spark, data_dir))
    return pairs.select("device_id", "day", "next_day", vec_dot("a", "b").alias("dot"))


def vector_norms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Euclidean length of every snapshot vector."""
    snaps = snapshots(spark, data_dir)
    return snaps.select("device_id", "day", vec_norm("vector").alias("norm"))


def cosine_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cosine distance between consecutive snapshot vectors."""
    pairs = consecutive_pairs(snapshots(spark, data_dir))
    return pairs.select("device_id", "day", "next_day", cosine_distance("a", "b").alias("distance"))


def device_vector_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device: number, mean and max of defined day-to-day drifts."""
    pairs = consecutive_pairs(snapshots(spark, data_dir))
    drift = pairs.select("device_id", cosine_distance("a", "b").alias("drift")).where(F.col("drift").isNotNull())
    return drift.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("pairs"), F.avg("drift").alias("mean_drift"), F.max("drift").alias("max_drift")
    )


def labelled_snapshots(spark: SparkSession, data_dir: str, snaps: DataFrame, run_day: str = NEW_RUN) -> DataFrame:
    """``device_id, day, cluster_id`` of the snapshots ``snaps`` under a saved
    run. Filter them before: no filter passes through the labelling."""
    labelled = label_points(snaps, saved_model(spark, data_dir, run_day), keep=["device_id", "day"])
    return labelled.select("device_id", "day", "cluster_id")


def normal_platform(col) -> F.Column:
    """Lower-cased, trimmed platform; NULL becomes 'unknown'."""
    return F.coalesce(F.lower(F.trim(col)), F.lit("unknown"))


def inactive_user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct inactive devices per day, platform and same-day cluster.

    The candidate list is made distinct before the join, so a device listed
    many times (such as the placeholder) joins once per day and platform."""
    inactive = read_table(spark, data_dir, "inactive_users")
    cand = inactive.select("day", normal_platform(F.col("platform")).alias("platform"), "device_id").distinct()
    listed = snapshots(spark, data_dir).join(cand, ["device_id", "day"], "left_semi")
    labels = labelled_snapshots(spark, data_dir, listed)
    joined = cand.join(labels, ["device_id", "day"], "left")
    seg = joined.select("day", "platform", "device_id", F.coalesce("cluster_id", F.lit(-1)).alias("cluster_id"))
    return seg.groupBy("day", "platform", "cluster_id").agg(F.count(F.lit(1)).alias("devices"))


def inactive_users_without_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inactive ``(day, device_id)`` with no usable vector that day or earlier.

    Each device's first usable snapshot day is one row per device, so the
    join carries no duplicated keys on that side."""
    inactive = read_table(spark, data_dir, "inactive_users").select("day", "device_id").distinct()
    uv = read_table(spark, data_dir, "user_vectors")
    first = uv.where(is_usable("vector")).groupBy("device_id").agg(F.min("day").alias("first_day"))
    joined = inactive.join(first, "device_id", "left")
    missing = F.col("first_day").isNull() | (F.col("first_day") > F.col("day"))
    return joined.where(missing).select("day", "device_id")


def push_audience_list(spark: SparkSession, data_dir: str, day: str = "20240317") -> DataFrame:
    """Push-enabled inactive devices of ``day`` with their same-day cluster.

    Write it as that day's partition with
    :func:`segmenter.sources.sinks.write_partition`."""
    inactive = read_table(spark, data_dir, "inactive_users")
    listed = inactive.where((F.col("day") == day) & F.col("push_enabled")).select("device_id").distinct()
    of_day = snapshots(spark, data_dir).where(F.col("day") == day)
    labels = labelled_snapshots(spark, data_dir, of_day).select("device_id", "cluster_id")
    joined = listed.join(labels, "device_id", "left")
    return joined.select("device_id", F.coalesce("cluster_id", F.lit(-1)).cast("int").alias("cluster_id"))


# DuckDB statements over views named ``user_vectors`` and ``inactive_users``.
SNAPSHOT_PAIRS_SQL = r"""
snaps AS (SELECT device_id, day, any_value(vector) AS vector FROM user_vectors GROUP BY device_id, day),
pairs AS (
    SELECT device_id, day, lead(day) OVER w AS next_day, vector AS a, lead(vector) OVER w AS b
    FROM snaps WINDOW w AS (PARTITION BY device_id ORDER BY day)
),
p AS (SELECT * FROM pairs WHERE next_day IS NOT NULL)"""

VECTOR_NORMS_SQL = r"""
WITH snaps AS (SELECT device_id, day, any_value(vector) AS vector FROM user_vectors GROUP BY device_id, day)
SELECT device_id, day,
       CASE WHEN vector IS NOT NULL THEN
            sqrt(list_reduce(list_prepend(0.0::DOUBLE, list_transform(vector, lambda x: x * x)), lambda s, x: s + x))
       END AS norm
FROM snaps
"""

DOT_PRODUCTS_SQL = f"""
WITH {SNAPSHOT_PAIRS_SQL}
SELECT device_id, day, next_day,
       CASE WHEN len(a) = len(b) THEN
            list_reduce(list_prepend(0.0::DOUBLE, list_transform(list_zip(a, b), lambda z: z[1] * z[2])), lambda s, x: s + x)
       END AS dot
FROM p
"""

INACTIVE_USERS_WITHOUT_VECTOR_SQL = r"""
WITH usable AS (
    SELECT device_id, min(day) AS first_day FROM user_vectors
    WHERE vector IS NOT NULL AND len(vector) > 0
      AND list_aggregate(list_transform(vector, lambda x: x IS NOT NULL AND isfinite(x)), 'bool_and')
      AND list_aggregate(list_transform(vector, lambda x: x <> 0), 'bool_or')
    GROUP BY device_id
)
SELECT DISTINCT i.day, i.device_id FROM inactive_users i LEFT JOIN usable u USING (device_id)
WHERE u.first_day IS NULL OR u.first_day > i.day
"""

_USABLE_A = label_jobs.usable_sql("a")
_USABLE_B = label_jobs.usable_sql("b")

ADD_VECTORS_SQL = f"""
WITH {SNAPSHOT_PAIRS_SQL}
SELECT device_id, day, next_day,
       CASE WHEN a IS NOT NULL AND b IS NOT NULL THEN
            list_transform(list_zip(a[1:least(len(a), len(b))], b[1:least(len(a), len(b))]), lambda z: z[1] + z[2])
       END AS total
FROM p
"""

DIVIDE_VECTORS_SQL = """
WITH snaps AS (SELECT DISTINCT device_id, day, vector FROM user_vectors)
SELECT device_id, day, list_transform(vector, lambda x: x / 2) AS scaled FROM snaps
"""

COSINE_DISTANCES_SQL = f"""
WITH {SNAPSHOT_PAIRS_SQL}
SELECT device_id, day, next_day,
       CASE WHEN {_USABLE_A} AND {_USABLE_B} AND len(a) = len(b) THEN
            1 - list_reduce(list_transform(list_zip(a, b), lambda z: z[1] * z[2]), lambda s, x: s + x)
              / (sqrt(list_reduce(list_transform(a, lambda x: x * x), lambda s, x: s + x))
                 * sqrt(list_reduce(list_transform(b, lambda x: x * x), lambda s, x: s + x)))
       END AS distance
FROM p
"""

DEVICE_VECTOR_DRIFT_SQL = f"""
WITH d AS ({COSINE_DISTANCES_SQL})
SELECT device_id, count(*) AS pairs, avg(distance) AS mean_drift, max(distance) AS max_drift
FROM d WHERE distance IS NOT NULL GROUP BY device_id
"""

_SNAPSHOT_LABELS_SQL = label_jobs.nearest_sql(label_jobs.SNAPSHOTS_SQL, "device_id, day", "20240317")

INACTIVE_USER_SEGMENTS_SQL = f"""
WITH cand AS (
    SELECT DISTINCT day, coalesce(lower(trim(platform)), 'unknown') AS platform, device_id FROM inactive_users
)
SELECT c.day, c.platform, coalesce(l.cluster_id, -1) AS cluster_id, count(*) AS devices
FROM cand c LEFT JOIN {_SNAPSHOT_LABELS_SQL} l ON c.device_id = l.device_id AND c.day = l.day
GROUP BY 1, 2, 3
"""

PUSH_AUDIENCE_LIST_SQL = f"""
WITH listed AS (SELECT DISTINCT device_id FROM inactive_users WHERE day = '20240317' AND push_enabled)
SELECT s.device_id, CAST(coalesce(l.cluster_id, -1) AS INTEGER) AS cluster_id
FROM listed s LEFT JOIN (SELECT * FROM {_SNAPSHOT_LABELS_SQL} WHERE day = '20240317') l USING (device_id)
"""
