"""Writers for job outputs.

Every writer either refuses an existing target (``errorifexists``) or
replaces exactly one partition, so reruns never mix old and new rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmenter.sources.centers import format_assignment_line, format_center_line


def write_text_lines(lines: DataFrame, path: str, line_col: str = "line") -> None:
    """Writes one text line per row; fails if ``path`` exists."""
    lines.select(F.col(line_col).alias("value")).write.mode("errorifexists").text(path)


def write_center_text(centers: DataFrame, path: str) -> None:
    """Writes ``(n,List(...))`` lines numbered from 1; fails if ``path`` exists."""
    df = centers_text(centers)
    write_text_lines(df, path)


def centers_text(centers: DataFrame) -> DataFrame:
    """``center_no`` and ``line`` for 0-based ``(cluster_id, center)`` rows."""
    no = (F.col("cluster_id") + 1).cast("int")
    return centers.select(no.alias("center_no"), format_center_line(no, F.col("center")).alias("line"))


def assignments_text(assignments: DataFrame) -> DataFrame:
    """``(cluster,id)`` lines for labelled records."""
    return assignments.select(format_assignment_line(F.col("cluster_id"), F.col("id")).alias("line"))


def write_assignment_text(assignments: DataFrame, path: str) -> None:
    write_text_lines(assignments_text(assignments), path)


def write_table(df: DataFrame, path: str) -> None:
    """Writes Parquet; fails if ``path`` exists."""
    df.write.mode("errorifexists").parquet(path)


def write_partition(df: DataFrame, path: str, *partition_cols: str) -> None:
    """Replaces only the partitions present in ``df``; others stay untouched.

    Uses dynamic partition overwrite for this write alone, so a rerun of the
    same partition leaves the same table.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def read_partitioned(spark, path: str, schema: str):
    """Reads a table written by :func:`write_partition` with its schema given,
    so partition keys such as ``2024031012`` stay strings instead of being
    inferred as numbers."""
    return spark.read.schema(schema).parquet(path)
