"""Streaming jobs run to completion over the files already landed.

Each call starts the continuous query with an available-now trigger on a
fresh output and checkpoint folder under the session's checkpoint dir,
waits for it to drain the input, and returns the resulting table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from segmenter.plans.common import saved_model
from segmenter.session import scratch_dir
from segmenter.streaming import jobs as S


def _paths(spark: SparkSession, name: str) -> tuple[str, str]:
    root = f"{scratch_dir(spark)}/{name}-{uuid.uuid4().hex}"
    return f"{root}/output", f"{root}/checkpoint"


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.read_line_stream(spark, f"{data_dir.rstrip('/')}/vector_lines*.parquet")


def stream_label_vector_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels every distinct record once as export files land."""
    output, checkpoint = _paths(spark, "stream-labels")
    S.start_labelling(_lines(spark, data_dir), saved_model(spark, data_dir), output, checkpoint).awaitTermination()
    return spark.read.parquet(output)


def stream_cluster_counts_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running labelled-line counts per export hour and cluster. Closed hours
    are published as partitions of ``published``, beside the running counts."""
    output, checkpoint = _paths(spark, "stream-counts")
    published = output.removesuffix("output") + "published"
    S.start_counts(_lines(spark, data_dir), saved_model(spark, data_dir), output, checkpoint, published=published).awaitTermination()
    return S.hourly_counts(spark, output)


def stream_line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running per-hour line quality counts."""
    output, checkpoint = _paths(spark, "stream-quality")
    S.start_quality(_lines(spark, data_dir), output, checkpoint).awaitTermination()
    return S.latest_counts(spark, output, ["batch"])


def stream_dedup_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct export records, each emitted once across the stream."""
    output, checkpoint = _paths(spark, "stream-dedup")
    S.start_dedup(_lines(spark, data_dir), output, checkpoint).awaitTermination()
    return spark.read.parquet(output)


def stream_moving_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """A saved model's centers moved by the lines that landed, newer export
    hours counting more."""
    output, checkpoint = _paths(spark, "stream-centers")
    model = saved_model(spark, data_dir)
    S.start_moving_centers(_lines(spark, data_dir), model, output, checkpoint).awaitTermination()
    return S.moving_centers(spark, output, model)
