"""Inputs shared by the jobs: ingested records, saved models and labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from segmenter.operators.nearest import CenterModel, label_points
from segmenter.sources.centers import load_centers
from segmenter.sources.lines import ingest_records
from segmenter.sources.tables import read_table

NEW_RUN = "20240317"
OLD_RUN = "20240310"


def vector_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vector_lines")


def records(spark: SparkSession, data_dir: str, on_error: str = "drop") -> DataFrame:
    """Distinct ``(id, vector_text, vector)`` records of the vector lines."""
    return ingest_records(vector_lines(spark, data_dir).select("line"), on_error=on_error)


def saved_model(spark: SparkSession, data_dir: str, run_day: str = NEW_RUN) -> CenterModel:
    """Centers of a saved run, collected once (k rows) for broadcasting."""
    return CenterModel.from_dataframe(load_centers(read_table(spark, data_dir, "center_lines"), run_day))


def labelled_records(
    spark: SparkSession, data_dir: str, run_day: str = NEW_RUN, keep: tuple[str, ...] = ("id", "vector_text", "vector")
) -> DataFrame:
    """The columns ``keep`` of each record with ``cluster_id`` and
    ``distance`` under a saved run."""
    return label_points(records(spark, data_dir), saved_model(spark, data_dir, run_day), keep=list(keep))


def point_partitions(spark: SparkSession) -> int:
    """Partitions that training spreads its points over."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """User vector snapshots with repeated rows counted once: one row per
    ``(device_id, day)``. Rows equal in those two columns are whole copies,
    so a hash ``distinct`` on the three columns suffices (no sort-based
    aggregate over the array column)."""
    uv = read_table(spark, data_dir, "user_vectors")
    return uv.select("device_id", "day", "vector").distinct()
