"""Jobs over saved models (center text lines of earlier runs)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmenter.functions.vectors import vec_norm
from segmenter.operators.nearest import CenterModel, label_points
from segmenter.plans.common import NEW_RUN, OLD_RUN, saved_model
from segmenter.sources.centers import load_centers, parse_center_lines
from segmenter.sources.sinks import centers_text
from segmenter.sources.tables import read_table


def center_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "center_lines")


def read_center_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """All saved runs as ``run_day, cluster_id, center_no, center, dim``."""
    return parse_center_lines(center_lines(spark, data_dir))


def export_center_text(spark: SparkSession, data_dir: str, run_day: str = NEW_RUN) -> DataFrame:
    """A saved run's centers as ``(n,List(...))`` lines numbered from 1."""
    return centers_text(load_centers(center_lines(spark, data_dir), run_day))


def center_convergence(spark: SparkSession, data_dir: str, old_run: str = OLD_RUN, new_run: str = NEW_RUN) -> DataFrame:
    """Euclidean shift of every center between two runs and whether it is
    below 1e-4; NULL when the lengths differ."""
    lines = center_lines(spark, data_dir)
    old = load_centers(lines, old_run).withColumnRenamed("center", "old")
    new = load_centers(lines, new_run).withColumnRenamed("center", "new")
    both = old.join(new, "cluster_id")
    diff = F.zip_with("old", "new", lambda a, b: (a - b) * (a - b))
    shift = F.when(F.size("old") == F.size("new"), F.sqrt(F.aggregate(diff, F.lit(0.0), lambda s, x: s + x)))
    out = both.select("cluster_id", shift.alias("shift"))
    return out.withColumn("settled", F.col("shift") < 1e-4)


def center_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: lines, centers, repeated lines, dimensions, zero centers and
    the range of center lengths."""
    lines = center_lines(spark, data_dir)
    line_counts = lines.groupBy("run_day").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("line").alias("_distinct_lines")
    )
    parsed = parse_center_lines(lines)
    is_zero = (F.size("center") > 0) & F.forall("center", lambda x: x == 0)
    per_run = parsed.groupBy("run_day").agg(
        F.count(F.lit(1)).alias("centers"),
        F.array_sort(F.collect_set("dim")).alias("dims"),
        F.count(F.when(is_zero, 1)).alias("zero_centers"),
        F.min(vec_norm("center")).alias("min_norm"),
        F.max(vec_norm("center")).alias("max_norm"),
    )
    joined = line_counts.join(per_run, "run_day", "left")
    return joined.select(
        "run_day",
        "lines",
        F.coalesce("centers", F.lit(0)).cast("bigint").alias("centers"),
        (F.col("lines") - F.col("_distinct_lines")).alias("repeated_lines"),
        F.col("dims").cast("array<int>").alias("dims"),
        F.coalesce("zero_centers", F.lit(0)).cast("bigint").alias("zero_centers"),
        "min_norm",
        "max_norm",
    )


def redundant_center_pairs(spark: SparkSession, data_dir: str, run_day: str = NEW_RUN) -> DataFrame:
    """For each usable center, its most similar other center of the run."""
    centers = load_centers(center_lines(spark, data_dir), run_day)
    model = saved_model(spark, data_dir, run_day)
    model = CenterModel(model.ids, model.matrix, merge_duplicates=False)
    points = centers.select(F.col("cluster_id").alias("self_id"), F.col("center").alias("vector"))
    labelled = label_points(points, model, exclude_col="self_id")
    out = labelled.select(
        F.col("self_id").alias("cluster_id"), F.col("cluster_id").alias("nearest_cluster_id"), "distance"
    )
    return out.where(F.col("nearest_cluster_id") >= 0)


def center_match_between_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest earlier-run center of each new center (-1 if unusable)."""
    new = load_centers(center_lines(spark, data_dir), NEW_RUN).withColumnRenamed("center", "vector")
    old_model = saved_model(spark, data_dir, OLD_RUN)
    new = new.withColumnRenamed("cluster_id", "new_id")
    matched = label_points(new, old_model)
    return matched.select(
        F.col("new_id").alias("cluster_id"), F.col("cluster_id").alias("matched_cluster_id"), "distance"
    )


# DuckDB statements over a view named ``center_lines``.
READ_CENTER_TEXT_SQL = r"""
WITH d AS (SELECT DISTINCT run_day, line FROM center_lines),
p AS (
    SELECT run_day, CAST(regexp_extract(line, '^\((-?[0-9]+),List\((.*)\)\)$', 1) AS INTEGER) AS center_no,
           list_transform(string_split(regexp_extract(line, '^\((-?[0-9]+),List\((.*)\)\)$', 2), ','),
                          lambda x: CAST(x AS DOUBLE)) AS center
    FROM d
)
SELECT run_day, center_no - 1 AS cluster_id, center_no, center, CAST(len(center) AS INTEGER) AS dim FROM p
"""

CENTER_CONVERGENCE_SQL = f"""
WITH c AS ({READ_CENTER_TEXT_SQL})
SELECT o.cluster_id,
       CASE WHEN len(o.center) = len(n.center) THEN
            sqrt(list_reduce(list_prepend(0.0::DOUBLE,
                 list_transform(list_zip(o.center, n.center), lambda z: (z[1] - z[2]) * (z[1] - z[2]))), lambda s, x: s + x))
       END AS shift,
       shift < 1e-4 AS settled
FROM c o JOIN c n ON o.cluster_id = n.cluster_id AND o.run_day = '20240310' AND n.run_day = '20240317'
"""

CENTER_HEALTH_REPORT_SQL = f"""
WITH raw AS (SELECT run_day, count(*) AS lines, count(DISTINCT line) AS distinct_lines FROM center_lines GROUP BY run_day),
c AS ({READ_CENTER_TEXT_SQL}),
per AS (
    SELECT run_day, count(*) AS centers, list_sort(list(DISTINCT dim)) AS dims,
           count(*) FILTER (WHERE len(center) > 0 AND list_aggregate(list_transform(center, lambda x: x = 0), 'bool_and'))
               AS zero_centers,
           min(sqrt(list_reduce(list_prepend(0.0::DOUBLE, list_transform(center, lambda x: x * x)), lambda s, x: s + x)))
               AS min_norm,
           max(sqrt(list_reduce(list_prepend(0.0::DOUBLE, list_transform(center, lambda x: x * x)), lambda s, x: s + x)))
               AS max_norm
    FROM c GROUP BY run_day
)
SELECT raw.run_day, raw.lines, coalesce(per.centers, 0) AS centers, raw.lines - raw.distinct_lines AS repeated_lines,
       per.dims, coalesce(per.zero_centers, 0) AS zero_centers, per.min_norm, per.max_norm
FROM raw LEFT JOIN per USING (run_day)
"""
