"""Saved model centers as text lines ``(n,List(x1, x2, ..., xd))``.

``n`` is the 1-based center number; the 0-based ``cluster_id`` is ``n - 1``.
Repeated identical lines count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Center line: 1-based number, then the comma-separated numbers.
CENTER_LINE = r"^\((-?[0-9]+),List\((.*)\)\)\z"


def parse_center_lines(center_lines: DataFrame, line_col: str = "line", run_col: str = "run_day") -> DataFrame:
    """One row per distinct ``(run_day, center_no)``: ``run_day``,
    ``cluster_id``, ``center_no``, ``center`` (ARRAY<DOUBLE>) and ``dim``."""
    lines = center_lines.select(F.col(run_col).alias("run_day"), F.col(line_col).alias("line"))
    body = F.regexp_extract("line", CENTER_LINE, 2)
    numbers = F.when(F.trim(body) == "", F.array().cast("array<double>")).otherwise(
        F.split(F.trim(body), r"\s*,\s*", -1).try_cast("array<double>")
    )
    parsed = lines.where(F.col("line").rlike(CENTER_LINE)).select(
        "run_day",
        "line",
        F.regexp_extract("line", CENTER_LINE, 1).cast("int").alias("center_no"),
        numbers.alias("center"),
    )
    # Repeated lines collapse here; distinct lines sharing a number keep the
    # smallest line text. One aggregation, one shuffle.
    one = parsed.groupBy("run_day", "center_no").agg(F.min_by("center", "line").alias("center"))
    return one.select(
        "run_day",
        (F.col("center_no") - 1).alias("cluster_id"),
        "center_no",
        "center",
        F.size("center").alias("dim"),
    )


def load_centers(center_lines: DataFrame, run_day: str) -> DataFrame:
    """Centers of one saved run as ``(cluster_id, center)``."""
    runs = center_lines.where(F.col("run_day") == run_day)
    return parse_center_lines(runs).select("cluster_id", "center")


def format_center_line(center_no, center) -> F.Column:
    """``(n,List(x1, x2, ...))``; numbers print so they read back exactly."""
    as_text = F.transform(center, lambda x: x.cast("string"))
    return F.format_string("(%d,List(%s))", center_no, F.array_join(as_text, ", "))


def format_assignment_line(cluster_id, record_id) -> F.Column:
    """``(cluster,id)`` with the id as written."""
    return F.format_string("(%d,%s)", cluster_id, record_id)
