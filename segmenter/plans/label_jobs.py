"""Jobs that label records with a saved model and report on the labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmenter.operators import reports
from segmenter.operators.nearest import label_points
from segmenter.plans import center_jobs, ingest_jobs
from segmenter.plans.common import (
    NEW_RUN,
    OLD_RUN,
    labelled_records,
    records,
    saved_model,
    snapshots,
    vector_lines,
)
from segmenter.sources.lines import ingest_records, kept_lines
from segmenter.sources.sinks import assignments_text
from segmenter.session import written


def label_with_saved_centers(spark: SparkSession, data_dir: str, run_day: str = NEW_RUN) -> DataFrame:
    """Every record with its nearest saved center (-1 / NULL if unusable)."""
    return labelled_records(spark, data_dir, run_day, keep=("id", "vector_text"))


def export_assignment_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(cluster,id)`` text lines of the labelled records."""
    return assignments_text(labelled_records(spark, data_dir, keep=("id",)))


def nearest_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest saved center of every daily snapshot vector."""
    snaps = snapshots(spark, data_dir)
    return label_points(snaps, saved_model(spark, data_dir), keep=["device_id", "day"])


def cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per cluster of the saved model, -1 included."""
    return reports.cluster_sizes(labelled_records(spark, data_dir, keep=()))


def cluster_vector_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Element-wise member sums and counts per cluster (usable records)."""
    model = saved_model(spark, data_dir)
    labelled = label_points(records(spark, data_dir), model)
    return reports.cluster_vector_sums(labelled, model.dim)


def update_centers(spark: SparkSession, data_dir: str, run_day: str = OLD_RUN) -> DataFrame:
    """One plain-mean update of a saved model: ``cluster_id, center, n``."""
    model = saved_model(spark, data_dir, run_day)
    labelled = label_points(records(spark, data_dir), model)
    return reports.update_centers(labelled, model)


def clustering_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total and mean distance of usable records to the saved model."""
    return reports.clustering_cost(labelled_records(spark, data_dir, keep=()))


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cluster: records, distinct ids, mean and max member distance."""
    return reports.cluster_profile(labelled_records(spark, data_dir, keep=("id",)))


def cluster_sizes_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per export day and cluster; records are distinct per day."""
    lines = vector_lines(spark, data_dir).select("day", "line")
    recs = ingest_records(lines, extra_keys=("day",))
    labelled = label_points(recs, saved_model(spark, data_dir))
    return labelled.groupBy("day", "cluster_id").agg(F.count(F.lit(1)).alias("records"))


def closest_members_per_cluster(spark: SparkSession, data_dir: str, m: int = 5) -> DataFrame:
    """Each cluster's m records nearest its center."""
    return reports.members_by_rank(labelled_records(spark, data_dir, keep=("id", "vector_text")), m, farthest=False)


def outlier_members_per_cluster(spark: SparkSession, data_dir: str, m: int = 5) -> DataFrame:
    """Each cluster's m records farthest from its center."""
    return reports.members_by_rank(labelled_records(spark, data_dir, keep=("id", "vector_text")), m, farthest=True)


def _old_and_new_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records labelled by the earlier and the later saved run, chained as
    two narrow Arrow stages over the same partitions (no join)."""
    recs = records(spark, data_dir)
    old = label_points(recs, saved_model(spark, data_dir, OLD_RUN))
    old = old.withColumnRenamed("cluster_id", "old_cluster_id").withColumnRenamed("distance", "old_distance")
    new = label_points(old, saved_model(spark, data_dir, NEW_RUN))
    return new.withColumnRenamed("cluster_id", "new_cluster_id")


def label_changes_between_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable records whose cluster differs between the two saved runs."""
    both = _old_and_new_labels(spark, data_dir)
    changed = both.where(
        (F.col("old_cluster_id") >= 0)
        & (F.col("new_cluster_id") >= 0)
        & (F.col("old_cluster_id") != F.col("new_cluster_id"))
    )
    return changed.select("id", "vector_text", "old_cluster_id", "new_cluster_id")


def cluster_migration_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record counts per (old, new) cluster pair, -1 for unusable records."""
    both = _old_and_new_labels(spark, data_dir)
    return both.groupBy("old_cluster_id", "new_cluster_id").agg(F.count(F.lit(1)).alias("records"))


def label_batch_increment(spark: SparkSession, data_dir: str, batch: str = "2024031012") -> DataFrame:
    """One export hour's records labelled with the saved model, tagged with
    the batch; the filter on ``batch`` reaches the Parquet scan. Write it
    with :func:`segmenter.sources.sinks.write_partition` on ``batch``."""
    lines = vector_lines(spark, data_dir).where(F.col("batch") == batch).select("line")
    labelled = label_points(ingest_records(lines), saved_model(spark, data_dir))
    return labelled.select(F.lit(batch).alias("batch"), "id", "vector_text", "cluster_id", "distance")


def silhouette_by_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean silhouette of each cluster's usable members (exact, O(n k d))."""
    labelled = labelled_records(spark, data_dir).where(F.col("cluster_id") >= 0)
    return reports.silhouette(labelled)


def approx_distinct_devices_per_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct ids per cluster (1% target error)."""
    labelled = labelled_records(spark, data_dir)
    return labelled.groupBy("cluster_id").agg(F.approx_count_distinct("id", rsd=0.01).alias("devices"))


def approx_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """p50, p90 and p99 of member distances per cluster from mergeable
    quantile sketches (rank error about 1e-4 of n)."""
    labelled = labelled_records(spark, data_dir).where(F.col("cluster_id") >= 0)
    q = F.percentile_approx("distance", [0.5, 0.9, 0.99], 10000)
    per = labelled.groupBy("cluster_id").agg(q.alias("q"))
    return per.select("cluster_id", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def approx_nearest_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels with a single-precision search and an exact distance to the
    chosen center; near ties may pick a center within float32 rounding."""
    model = saved_model(spark, data_dir)
    labelled = label_points(records(spark, data_dir), model, precision="float32")
    return labelled.select("id", "vector_text", "cluster_id", "distance")


def approx_top_devices(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Ids holding at least ``share`` of the kept lines, with their counts.

    Counting is partial per task before the shuffle, so a hot id costs one
    row per task. Lines are parsed once: the total that the threshold needs is
    added up from the counts, which are kept as a table."""
    kept = kept_lines(vector_lines(spark, data_dir).select("line"))
    per_id = written(kept.groupBy("id").agg(F.count(F.lit(1)).alias("lines")), "lines-per-id")
    total = per_id.agg(F.coalesce(F.sum("lines"), F.lit(0))).first()[0]
    return per_id.where(F.col("lines") >= F.lit(share * total))


# DuckDB statements over views ``vector_lines`` and ``center_lines`` (and
# ``user_vectors``): every usable record against every usable center of a
# run, keeping the smallest distance (lowest cluster_id on ties).


def usable_sql(v: str) -> str:
    """DuckDB predicate: non-empty, all elements non-NULL and finite, not all zero."""
    return (
        f"({v} IS NOT NULL AND len({v}) > 0"
        f" AND list_aggregate(list_transform({v}, lambda x: x IS NOT NULL AND isfinite(x)), 'bool_and')"
        f" AND list_aggregate(list_transform({v}, lambda x: x <> 0), 'bool_or'))"
    )


def centers_sql(run_day: str) -> str:
    return f"(SELECT cluster_id, center AS c FROM ({center_jobs.READ_CENTER_TEXT_SQL}) WHERE run_day = '{run_day}')"


def nearest_sql(points: str, keys: str, run_day: str) -> str:
    """``keys, cluster_id, distance`` for every row of ``points`` (columns
    ``keys`` and ``v``); -1 and NULL for unusable vectors."""
    cols = [k.strip() for k in keys.split(",")]
    on = " AND ".join(f"p.{k} IS NOT DISTINCT FROM b.{k}" for k in cols)
    pcols = ", ".join("p." + k for k in cols)
    return f"""(
    WITH pts AS (SELECT * FROM {points}),
    up AS MATERIALIZED (SELECT * FROM pts WHERE {usable_sql('v')}),
    cu AS MATERIALIZED (SELECT * FROM {centers_sql(run_day)} WHERE {usable_sql('c')}),
    scored AS (
        SELECT {pcols}, u.cluster_id,
               1 - list_dot_product(p.v, u.c) / (sqrt(list_dot_product(p.v, p.v)) * sqrt(list_dot_product(u.c, u.c))) AS distance
        FROM up p JOIN cu u ON len(p.v) = len(u.c)
    ),
    best AS (
        SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY distance, cluster_id) AS rn FROM scored
    )
    SELECT {pcols}, coalesce(b.cluster_id, -1) AS cluster_id, b.distance
    FROM pts p LEFT JOIN best b ON b.rn = 1 AND {on}
)"""


def records_sql(keys: str = "id, vector_text", where: str = "true") -> str:
    """Distinct records of the lines the ingest keeps (and ``where``
    selects), with parsed ``v``."""
    return f"""(
    WITH {ingest_jobs.VECTOR_LINE_FIELDS_SQL},
    records AS (SELECT DISTINCT {keys} FROM classified WHERE reason IS NULL AND {where})
    SELECT {keys},
           list_transform(string_split(regexp_replace(vector_text, ',+$', ''), ','), lambda x: CAST(x AS DOUBLE)) AS v
    FROM records
)"""


RECORDS_SQL = records_sql()
LABELS_NEW_SQL = nearest_sql(RECORDS_SQL, "id, vector_text", "20240317")
LABELS_OLD_SQL = nearest_sql(RECORDS_SQL, "id, vector_text", "20240310")

LABEL_WITH_SAVED_CENTERS_SQL = f"SELECT id, vector_text, cluster_id, distance FROM {LABELS_NEW_SQL}"

EXPORT_ASSIGNMENT_TEXT_SQL = f"SELECT '(' || cluster_id || ',' || id || ')' AS line FROM {LABELS_NEW_SQL}"

CLUSTER_SIZES_SQL = f"SELECT cluster_id, count(*) AS n FROM {LABELS_NEW_SQL} GROUP BY cluster_id"

CLUSTERING_COST_SQL = f"""
SELECT coalesce(sum(distance) FILTER (WHERE cluster_id >= 0), 0.0) AS cost,
       count(*) FILTER (WHERE cluster_id >= 0) AS usable,
       count(*) FILTER (WHERE cluster_id < 0) AS unusable,
       sum(distance) FILTER (WHERE cluster_id >= 0) / count(*) FILTER (WHERE cluster_id >= 0) AS mean_distance
FROM {LABELS_NEW_SQL}
"""

CLUSTER_PROFILE_SQL = f"""
SELECT cluster_id, count(*) AS records, count(DISTINCT id) AS devices,
       avg(distance) AS mean_distance, max(distance) AS max_distance
FROM {LABELS_NEW_SQL} WHERE cluster_id >= 0 GROUP BY cluster_id
"""

CLUSTER_VECTOR_SUMS_SQL = f"""
WITH l AS (SELECT l.cluster_id, r.v FROM {LABELS_NEW_SQL} l JOIN {RECORDS_SQL} r USING (id, vector_text)
           WHERE l.cluster_id >= 0),
e AS (SELECT cluster_id, generate_subscripts(v, 1) AS pos, unnest(v) AS x FROM l),
s AS (SELECT cluster_id, pos, sum(x) AS total FROM e GROUP BY cluster_id, pos),
n AS (SELECT cluster_id, count(*) AS n FROM l GROUP BY cluster_id)
SELECT s.cluster_id, list(total ORDER BY pos) AS vector_sum, any_value(n.n) AS n
FROM s JOIN n USING (cluster_id) GROUP BY s.cluster_id
"""

UPDATE_CENTERS_SQL = f"""
WITH l AS (SELECT l.cluster_id, r.v FROM {LABELS_OLD_SQL} l JOIN {RECORDS_SQL} r USING (id, vector_text)
           WHERE l.cluster_id >= 0),
e AS (SELECT cluster_id, generate_subscripts(v, 1) AS pos, unnest(v) AS x FROM l),
m AS (SELECT cluster_id, pos, sum(x) AS total FROM e GROUP BY cluster_id, pos),
n AS (SELECT cluster_id, count(*) AS n FROM l GROUP BY cluster_id),
means AS (SELECT m.cluster_id, list(m.total / n.n ORDER BY m.pos) AS mean FROM m JOIN n USING (cluster_id)
          GROUP BY m.cluster_id)
SELECT c.cluster_id,
       CASE WHEN means.mean IS NOT NULL AND list_aggregate(list_transform(means.mean, lambda x: x <> 0), 'bool_or')
            THEN means.mean ELSE c.c END AS center,
       coalesce(n.n, 0) AS n
FROM {centers_sql('20240310')} c LEFT JOIN means USING (cluster_id) LEFT JOIN n USING (cluster_id)
"""

MEMBERS_RANKED_SQL = f"""(
    SELECT cluster_id, id, vector_text, distance,
           CAST(row_number() OVER (PARTITION BY cluster_id ORDER BY distance, id, vector_text) AS INTEGER) AS near_rank,
           CAST(row_number() OVER (PARTITION BY cluster_id ORDER BY distance DESC, id, vector_text) AS INTEGER) AS far_rank
    FROM {LABELS_NEW_SQL} WHERE cluster_id >= 0
)"""

CLOSEST_MEMBERS_PER_CLUSTER_SQL = f"""
SELECT cluster_id, near_rank AS rank, id, vector_text, distance FROM {MEMBERS_RANKED_SQL} WHERE near_rank <= 5
"""

OUTLIER_MEMBERS_PER_CLUSTER_SQL = f"""
SELECT cluster_id, far_rank AS rank, id, vector_text, distance FROM {MEMBERS_RANKED_SQL} WHERE far_rank <= 5
"""

LABEL_CHANGES_BETWEEN_RUNS_SQL = f"""
SELECT o.id, o.vector_text, o.cluster_id AS old_cluster_id, n.cluster_id AS new_cluster_id
FROM {LABELS_OLD_SQL} o JOIN {LABELS_NEW_SQL} n USING (id, vector_text)
WHERE o.cluster_id >= 0 AND n.cluster_id >= 0 AND o.cluster_id <> n.cluster_id
"""

CLUSTER_MIGRATION_MATRIX_SQL = f"""
SELECT o.cluster_id AS old_cluster_id, n.cluster_id AS new_cluster_id, count(*) AS records
FROM {LABELS_OLD_SQL} o JOIN {LABELS_NEW_SQL} n USING (id, vector_text)
GROUP BY 1, 2
"""

SNAPSHOTS_SQL = "(SELECT DISTINCT device_id, day, vector AS v FROM user_vectors)"

NEAREST_CENTER_SQL = (
    f"SELECT device_id, day, cluster_id, distance FROM {nearest_sql(SNAPSHOTS_SQL, 'device_id, day', '20240317')}"
)

CLUSTER_SIZES_BY_DAY_SQL = f"""
SELECT day, cluster_id, count(*) AS records
FROM {nearest_sql(records_sql('day, id, vector_text'), 'day, id, vector_text', '20240317')}
GROUP BY day, cluster_id
"""

LABEL_BATCH_INCREMENT_SQL = f"""
SELECT '2024031012' AS batch, id, vector_text, cluster_id, distance
FROM {nearest_sql(records_sql('id, vector_text', "batch = '2024031012'"), 'id, vector_text', '20240317')}
"""

CENTER_MATCH_BETWEEN_RUNS_SQL = f"""
SELECT cluster_id AS cluster_id, matched AS matched_cluster_id, distance FROM (
    SELECT p.new_id AS cluster_id, p.cluster_id AS matched, p.distance
    FROM {nearest_sql(f"(SELECT cluster_id AS new_id, c AS v FROM {centers_sql('20240317')})", 'new_id', '20240310')} p
)
"""

REDUNDANT_CENTER_PAIRS_SQL = f"""
WITH c AS (SELECT * FROM {centers_sql('20240317')} WHERE {usable_sql('c')}),
scored AS (
    SELECT a.cluster_id, b.cluster_id AS other,
           1 - list_dot_product(a.c, b.c) / (sqrt(list_dot_product(a.c, a.c)) * sqrt(list_dot_product(b.c, b.c))) AS distance
    FROM c a JOIN c b ON a.cluster_id <> b.cluster_id AND len(a.c) = len(b.c)
)
SELECT cluster_id, other AS nearest_cluster_id, distance FROM (
    SELECT *, row_number() OVER (PARTITION BY cluster_id ORDER BY distance, other) AS rn FROM scored
) WHERE rn = 1
"""
