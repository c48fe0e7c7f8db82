"""Jobs that compare devices with each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmenter.functions.vectors import is_usable
from segmenter.operators.similar import similar
from segmenter.sources.tables import read_table


def latest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, vector``: each device's vector of its latest day with a usable one."""
    usable = read_table(spark, data_dir, "user_vectors").where(is_usable("vector"))
    return usable.groupBy(F.col("device_id").alias("id")).agg(F.max_by("vector", "day").alias("vector"))


def similar_devices(spark: SparkSession, data_dir: str, m: int = 10) -> DataFrame:
    """For every device the ``m`` devices with the most similar embeddings."""
    found = similar(latest_vectors(spark, data_dir), m)
    return found.select(F.col("id").alias("device_id"), "rank", F.col("similar_id").alias("similar_device_id"), "distance")
