"""Landed text export files: their lines with the folder keys of their path.

A file lies at ``.../day=yyyyMMdd/batch=yyyyMMddHH/.../part-*.txt``; backfilled
files have no day or batch folder. Files whose name or one of whose folders
begins with ``.`` or ``_`` were left behind by a writer and are not read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def folder_value(path: Column, key: str) -> Column:
    """The value of the folder ``key=value`` in a path, NULL without one."""
    pattern = rf"(?:^|/){key}=([^/]*)/"
    return F.when(path.rlike(pattern), F.regexp_extract(path, pattern, 1))


def with_folder_keys(lines: DataFrame) -> DataFrame:
    """Adds ``day`` and ``batch`` to rows of ``file_path`` and ``line``, less
    the rows of files that a writer left behind."""
    path = F.col("file_path")
    finished = lines.where(~path.rlike(r"(?:^|/)[._]"))
    return finished.select("file_path", "line", folder_value(path, "day").alias("day"), folder_value(path, "batch").alias("batch"))


def export_path(root: str, day: str | None = None, batch: str | None = None) -> str:
    """The folder of a day or of one export hour below ``root``; without
    either, ``root`` itself, backfilled files included."""
    if batch:
        return f"{root}/day={day or '*'}/batch={batch}"
    return f"{root}/day={day}" if day else root


def _lines(reader, path: str) -> DataFrame:
    # A recursive read neither guesses types from folder names nor minds
    # files at different depths. It skips unfinished files by itself.
    text = reader.option("recursiveFileLookup", True).text(path)
    file_path = F.col("_metadata.file_path")
    return text.select(
        file_path.alias("file_path"),
        F.col("value").alias("line"),
        folder_value(file_path, "day").alias("day"),
        folder_value(file_path, "batch").alias("batch"),
    )


def read_export_files(spark: SparkSession, root: str, day: str | None = None, batch: str | None = None) -> DataFrame:
    """``file_path, line, day, batch`` of all text files below ``root``, or of
    one day or export hour."""
    return _lines(spark.read, export_path(root, day, batch))


def stream_export_files(spark: SparkSession, root: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """The same rows as :func:`read_export_files`, as files land."""
    return _lines(spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger), root)
