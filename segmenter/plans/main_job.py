"""The end-to-end clustering job over exported text files.

Reads the text export, ingests and deduplicates it, trains the cosine
k-means model, labels every record and writes both outputs: assignments as
Parquet (``cluster_id`` from 0) or as ``(cluster,id)`` text, and centers as
``(n,List(...))`` text numbered from 1. No target may exist
yet, which is checked before training begins.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import SparkSession

from segmenter.operators import kmeans
from segmenter.operators.nearest import label_points
from segmenter.plans.common import point_partitions
from segmenter.session import path_exists
from segmenter.sources import sinks
from segmenter.sources.lines import ingest_records, read_vector_text


@dataclass
class JobResult:
    history: list[tuple[int, float, float, bool]]
    passes: int
    centers: int


def run_clustering_job(
    spark: SparkSession,
    input_path: str,
    assignments_path: str,
    centers_path: str,
    day: str | None = None,
    batch: str | None = None,
    k: int = 1000,
    max_iter: int = 20,
    threshold: float = 1e-4,
    seed: int = 10000,
    on_error: str = "drop",
    assignments_format: str = "parquet",
    history_path: str | None = None,
    state_dir: str | None = None,
    log=print,
) -> JobResult:
    """Runs the whole job and returns its per-pass history.

    ``input_path`` may contain ``{day}`` and ``{batch}`` placeholders, which
    are filled from the arguments (an export folder per day or hour). Each
    pass's cost, largest shift and convergence are reported through ``log``
    and, with ``history_path``, written as a table.
    """
    for target in filter(None, (assignments_path, centers_path, history_path)):
        if path_exists(spark, target):
            raise FileExistsError(f"{target} already exists")
    path = input_path.format(day=day or "", batch=batch or "")
    lines = read_vector_text(spark, path)
    recs = ingest_records(lines, on_error=on_error).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        def report(row):
            log(f"pass {row[0]}: cost={row[1]:.6f} max_shift={row[2]:.6g} converged={row[3]}")

        result = kmeans.fit(
            recs,
            k,
            max_iter=max_iter,
            threshold=threshold,
            seed=seed,
            on_pass=report,
            state_dir=state_dir,
            partitions=point_partitions(spark),
            source=path,
        )
        labelled = label_points(recs, result.model).select("id", "vector_text", "vector", "cluster_id", "distance")
        if assignments_format == "text":
            sinks.write_assignment_text(labelled, assignments_path)
        else:
            sinks.write_table(labelled, assignments_path)
        sinks.write_center_text(result.centers_df(spark), centers_path)
        if history_path:
            sinks.write_table(result.history_df(spark), history_path)
        return JobResult(result.history, result.passes, result.model.k)
    finally:
        recs.unpersist()
