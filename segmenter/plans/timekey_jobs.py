"""Jobs deriving shifted time keys from the export keys (UTC)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmenter.functions import timekeys as TK
from segmenter.plans.common import vector_lines


def _distinct(spark: SparkSession, data_dir: str, key: F.Column) -> DataFrame:
    return vector_lines(spark, data_dir).select(key.alias("key")).distinct()


def hour_key_days_ago(spark: SparkSession, data_dir: str, days: int = 1) -> DataFrame:
    """Each batch key moved back by whole calendar days."""
    keys = _distinct(spark, data_dir, F.col("batch"))
    return keys.select("key", TK.hour_key_days_ago(F.col("key"), days).alias("shifted"))


def hour_key_hours_ago(spark: SparkSession, data_dir: str, hours: int = 120) -> DataFrame:
    """Each batch key moved back by elapsed hours."""
    keys = _distinct(spark, data_dir, F.col("batch"))
    return keys.select("key", TK.hour_key_hours_ago(F.col("key"), hours).alias("shifted"))


def minute_key_days_ago(spark: SparkSession, data_dir: str, days: int = 1) -> DataFrame:
    """Minute keys (landing folder without slashes) moved back by days."""
    keys = _distinct(spark, data_dir, F.regexp_replace("path_key", "/", ""))
    return keys.select("key", TK.minute_key_days_ago(F.col("key"), days).alias("shifted"))


def minute_path_shift(spark: SparkSession, data_dir: str, minutes: int = 15) -> DataFrame:
    """Landing-folder keys moved forward by minutes."""
    keys = _distinct(spark, data_dir, F.col("path_key"))
    return keys.select("key", TK.minute_path_shift(F.col("key"), minutes).alias("shifted"))


def split_day_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year, month and day strings of each export day key."""
    keys = _distinct(spark, data_dir, F.col("day"))
    return keys.select("key", *TK.split_day_key(F.col("key")))


# DuckDB statements of the key shifts, over a view named ``vector_lines``.
HOUR_KEY_DAYS_AGO_SQL = r"""
SELECT key, strftime(try_strptime(key, '%Y%m%d%H') - INTERVAL 1 DAY, '%Y%m%d%H') AS shifted
FROM (SELECT DISTINCT batch AS key FROM vector_lines)
"""

HOUR_KEY_HOURS_AGO_SQL = r"""
SELECT key, strftime(try_strptime(key, '%Y%m%d%H') - INTERVAL 120 HOUR, '%Y%m%d%H') AS shifted
FROM (SELECT DISTINCT batch AS key FROM vector_lines)
"""

MINUTE_KEY_DAYS_AGO_SQL = r"""
SELECT key, strftime(try_strptime(key, '%Y%m%d%H%M') - INTERVAL 1 DAY, '%Y%m%d%H%M') AS shifted
FROM (SELECT DISTINCT replace(path_key, '/', '') AS key FROM vector_lines)
"""

MINUTE_PATH_SHIFT_SQL = r"""
SELECT key, strftime(try_strptime(key, '%Y/%m/%d/%H/%M') + INTERVAL 15 MINUTE, '%Y/%m/%d/%H/%M') AS shifted
FROM (SELECT DISTINCT path_key AS key FROM vector_lines)
"""

SPLIT_DAY_KEY_SQL = r"""
SELECT key, substr(key, 1, 4) AS year, substr(key, 5, 2) AS month, substr(key, 7, 2) AS day_of_month
FROM (SELECT DISTINCT day AS key FROM vector_lines)
"""
