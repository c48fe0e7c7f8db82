"""Jobs over the landed text export files: ingest and delivery report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segmenter.plans.ingest_jobs import VECTOR_LINE_FIELDS_SQL
from segmenter.sources import exports, sinks
from segmenter.sources.lines import BAD_TAG, BAD_VECTOR, SHORT, classify, ingest_records, quarantine
from segmenter.sources.tables import read_table


def export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``file_path, line, day, batch`` of the finished export files."""
    return exports.with_folder_keys(read_table(spark, data_dir, "export_file_lines"))


def hourly_records(lines: DataFrame) -> DataFrame:
    """Distinct ``(day, batch, id, vector_text)`` with the parsed vector. A
    record that several files of one hour deliver counts once."""
    return ingest_records(lines, extra_keys=("day", "batch"))


def ingest_text_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct records per export hour of the landed files."""
    return hourly_records(export_lines(spark, data_dir))


def write_export_records(
    spark: SparkSession, root: str, records_path: str, quarantine_path: str, day: str | None = None, batch: str | None = None
) -> None:
    """Ingests the files below ``root``, or those of one day or export hour.

    Replaces the day and batch partitions it has records for, so that a rerun
    leaves the same table; rejected lines go to a new table with the path of
    their file and the reason."""
    lines = exports.read_export_files(spark, root, day, batch)
    sinks.write_table(quarantine(lines, keep=("file_path", "day", "batch")), quarantine_path)
    sinks.write_partition(hourly_records(lines), records_path, "day", "batch")


def export_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and rejected lines of each export file, and the first file with
    exactly the same lines in any order.

    Files are compared by their line count and the sums of two 64-bit hashes
    of each line, which do not depend on the order and count repeated lines.
    The window sees one row per file, never the lines."""
    lines = classify(export_lines(spark, data_dir))
    hashes = [F.sum(F.xxhash64(F.lit(seed), "line").cast("decimal(20,0)")).alias(f"_hash{seed}") for seed in (1, 2)]
    rejected = [F.count(F.when(F.col("reason") == reason, 1)).alias(reason) for reason in (SHORT, BAD_TAG, BAD_VECTOR)]
    files = lines.groupBy("file_path", "batch").agg(F.count(F.lit(1)).alias("lines"), *rejected, *hashes)
    same = Window.partitionBy("lines", "_hash1", "_hash2")
    return files.withColumn("first_copy", F.min("file_path").over(same)).drop("_hash1", "_hash2")


# DuckDB statements over the view ``export_file_lines``.
_EXPORT_FIELDS_SQL = rf"""
vector_lines AS (
    SELECT file_path, line,
           CASE WHEN regexp_matches(file_path, '(^|/)day=[^/]*/') THEN regexp_extract(file_path, '(^|/)day=([^/]*)/', 2) END AS day,
           CASE WHEN regexp_matches(file_path, '(^|/)batch=[^/]*/') THEN regexp_extract(file_path, '(^|/)batch=([^/]*)/', 2) END AS batch
    FROM export_file_lines WHERE NOT regexp_matches(file_path, '(^|/)[._]')
),
{VECTOR_LINE_FIELDS_SQL}"""

INGEST_TEXT_EXPORTS_SQL = f"""
WITH {_EXPORT_FIELDS_SQL},
records AS (SELECT DISTINCT day, batch, id, vector_text FROM classified WHERE reason IS NULL)
SELECT day, batch, id, vector_text,
       list_transform(string_split(regexp_replace(vector_text, ',+$', ''), ','), lambda x: CAST(x AS DOUBLE)) AS vector
FROM records
"""

EXPORT_FILE_REPORT_SQL = f"""
WITH {_EXPORT_FIELDS_SQL},
reasons AS (SELECT line, any_value(reason) AS reason FROM classified GROUP BY line),
files AS (
    SELECT file_path, any_value(batch) AS batch, count(*) AS lines,
           count(*) FILTER (reason = 'short') AS short,
           count(*) FILTER (reason = 'bad_tag') AS bad_tag,
           count(*) FILTER (reason = 'bad_vector') AS bad_vector,
           list(line ORDER BY line) AS content
    FROM vector_lines JOIN reasons USING (line) GROUP BY file_path
)
SELECT * EXCLUDE (content), min(file_path) OVER (PARTITION BY content) AS first_copy FROM files
"""
