"""Jobs that write their results: tables, partitions and text files.

Each writer refuses an existing target, except the partition writers, which
replace only their own partition so that a rerun leaves the same table.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from segmenter.operators import kmeans
from segmenter.plans import center_jobs, ingest_jobs, label_jobs, model_jobs, snapshot_jobs
from segmenter.plans.common import NEW_RUN, OLD_RUN
from segmenter.sources import sinks
from segmenter.sources.centers import load_centers
from segmenter.sources.tables import read_table


def write_quarantine(spark: SparkSession, data_dir: str, path: str) -> None:
    """Rejected raw lines with their reason, as a table."""
    sinks.write_table(ingest_jobs.quarantine_bad_lines(spark, data_dir), path)


def write_saved_labels(spark: SparkSession, data_dir: str, path: str, run_day: str = NEW_RUN) -> None:
    """Every record's nearest saved center, as a table."""
    sinks.write_table(label_jobs.label_with_saved_centers(spark, data_dir, run_day), path)


def write_batch_labels(spark: SparkSession, data_dir: str, path: str, batch: str = "2024031012") -> None:
    """One export hour's labels as that hour's partition of ``path``."""
    sinks.write_partition(label_jobs.label_batch_increment(spark, data_dir, batch), path, "batch")


def write_push_audience(spark: SparkSession, data_dir: str, path: str, day: str = "20240317") -> None:
    """The day's push target list as that day's partition of ``path``."""
    audience = snapshot_jobs.push_audience_list(spark, data_dir, day).withColumn("day", F.lit(day))
    sinks.write_partition(audience, path, "day")


def write_center_lines(spark: SparkSession, data_dir: str, path: str, run_day: str = NEW_RUN) -> None:
    """A saved run's centers as ``(n,List(...))`` text files."""
    sinks.write_text_lines(center_jobs.export_center_text(spark, data_dir, run_day), path)


def write_assignment_lines(spark: SparkSession, data_dir: str, path: str) -> None:
    """Labelled records as ``(cluster,id)`` text files."""
    sinks.write_text_lines(label_jobs.export_assignment_text(spark, data_dir), path)


def write_fit_from_saved(
    spark: SparkSession, data_dir: str, centers_path: str, history_path: str, run_day: str = OLD_RUN
) -> kmeans.FitResult:
    """Continues training from a saved run; writes final centers and the
    per-pass cost and shift."""
    start = load_centers(read_table(spark, data_dir, "center_lines"), run_day)
    result = model_jobs.train_records(spark, data_dir, initial_centers=start)
    sinks.write_table(result.centers_df(spark), centers_path)
    sinks.write_table(result.history_df(spark), history_path)
    return result


def write_resumable_training(
    spark: SparkSession,
    data_dir: str,
    state_dir: str,
    centers_path: str,
    history_path: str,
    stop_after: int | None = None,
) -> kmeans.FitResult:
    """The main training, saving centers and pass number after every pass
    under ``state_dir``; a rerun continues from the last saved pass. Final
    centers and history are written once, when training completes."""
    result = model_jobs.train_records(spark, data_dir, state_dir=state_dir, stop_after=stop_after)
    sinks.write_table(result.centers_df(spark), centers_path)
    sinks.write_table(result.history_df(spark), history_path)
    return result
