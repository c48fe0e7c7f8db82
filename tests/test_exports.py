"""Text export files: folder keys, unfinished files, reruns and streaming.

The device ids, vectors and damaged lines are made up for these tests."""

import os

import pytest

from segmenter.plans import export_jobs
from segmenter.sources import exports
from segmenter.streaming import jobs as S

HOUR = "day=20240305/batch=2024030514/2024/03/05/14"
FILES = {
    f"{HOUR}/05/part-1.txt": ["a\t1,2\t7", "b\t3,4\t7", "short"],
    f"{HOUR}/10/part-2.txt": ["b\t3,4\t7", "short", "a\t1,2\t7"],
    f"{HOUR}/15/part-3.txt": ["a\t1,2\t7", "a\t1,2\t7", "short"],
    f"{HOUR}/15/.part-4.txt": ["hidden\t1,2\t7"],
    f"{HOUR}/_temporary/part-5.txt": ["hidden\t1,2\t7"],
    "day=20240305/batch=2024030515/2024/03/05/15/00/part-6.txt": ["a\t1,2\t7", "c\t1,x\t7", "c\t1,2\tx"],
    "backfill/2024/03/04/00/00/part-7.txt": ["a\t1,2\t7"],
}
RECORDS = [
    (None, None, "a", "1,2", [1.0, 2.0]),
    ("20240305", "2024030514", "a", "1,2", [1.0, 2.0]),
    ("20240305", "2024030514", "b", "3,4", [3.0, 4.0]),
    ("20240305", "2024030515", "a", "1,2", [1.0, 2.0]),
]
SCHEMA = "id STRING, vector_text STRING, vector ARRAY<DOUBLE>, day STRING, batch STRING"


@pytest.fixture
def landing(scratch):
    for name, lines in FILES.items():
        path = os.path.join(scratch, "landing", name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as out:
            out.write("\n".join(lines) + "\n")
    return os.path.join(scratch, "landing")


@pytest.fixture
def table(spark, scratch):
    """The same files as a table of lines, in the folder ``scratch``."""
    rows = [(name, line) for name, lines in FILES.items() for line in lines]
    spark.createDataFrame(rows, "file_path STRING, line STRING").write.parquet(f"{scratch}/export_file_lines.parquet")
    return scratch


def listed(records):
    rows = records.select("day", "batch", "id", "vector_text", "vector").collect()
    return sorted((tuple(r) for r in rows), key=repr)


def test_files_and_table_give_the_same_records(spark, landing, table):
    want = sorted(RECORDS, key=repr)
    assert listed(export_jobs.ingest_text_exports(spark, table)) == want
    assert listed(export_jobs.hourly_records(exports.read_export_files(spark, landing))) == want


def test_one_hour_is_read_alone(spark, landing):
    lines = exports.read_export_files(spark, landing, batch="2024030515")
    assert {r.batch for r in lines.collect()} == {"2024030515"}
    assert exports.read_export_files(spark, landing, day="20240305").count() == 12


def test_rerun_leaves_the_same_table_and_traces_rejected_lines(spark, landing, scratch):
    out = f"{scratch}/records"
    export_jobs.write_export_records(spark, landing, out, f"{scratch}/rejected1")
    export_jobs.write_export_records(spark, landing, out, f"{scratch}/rejected2", batch="2024030515")
    assert listed(spark.read.schema(SCHEMA).parquet(out)) == sorted(RECORDS, key=repr)
    rejected = spark.read.parquet(f"{scratch}/rejected2").collect()
    assert {(os.path.basename(r.file_path), r.reason) for r in rejected} == {("part-6.txt", "bad_vector"), ("part-6.txt", "bad_tag")}


def test_stream_ends_in_the_same_records(spark, landing, scratch):
    for _ in range(2):
        lines = exports.stream_export_files(spark, landing, max_files_per_trigger=2)
        S.start_export_ingest(lines, f"{scratch}/out", f"{scratch}/progress").awaitTermination()
    assert listed(spark.read.schema(SCHEMA).parquet(f"{scratch}/out")) == sorted(RECORDS, key=repr)


def test_files_are_equal_whatever_the_order_of_lines(spark, table):
    report = {os.path.basename(r.file_path): r for r in export_jobs.export_file_report(spark, table).collect()}
    assert sorted(report) == ["part-1.txt", "part-2.txt", "part-3.txt", "part-6.txt", "part-7.txt"]
    assert report["part-2.txt"].first_copy == report["part-1.txt"].file_path
    # The same distinct lines as part-1 but for a repeated one.
    assert report["part-3.txt"].first_copy == report["part-3.txt"].file_path
    six = report["part-6.txt"]
    assert (six.lines, six.short, six.bad_tag, six.bad_vector) == (3, 0, 1, 1)
    assert report["part-7.txt"].batch is None
