"""Saved center text: parsing, export round trip and the writers."""

import os

import pytest
from pyspark.sql import functions as F

from segmenter.sources import sinks
from segmenter.sources.centers import parse_center_lines

# Center lines written for the test.
LINES = [
    ("r1", "(2,List(-3.0, 5.0))"),
    ("r1", "(1,List(2.6666666666666665, 2.3333333333333335))"),
    ("r1", "(1,List(2.6666666666666665, 2.3333333333333335))"),
    ("r1", "(3,List(-4.2E-4, 0.0))"),
    ("r2", "(1,List(0.0, 0.0))"),
]


def test_parse(spark):
    df = spark.createDataFrame(LINES, "run_day string, line string")
    rows = {(r.run_day, r.center_no): r for r in parse_center_lines(df).collect()}
    assert len(rows) == 4
    assert rows[("r1", 3)].center == [-4.2e-4, 0.0] and rows[("r1", 3)].cluster_id == 2
    assert rows[("r2", 1)].dim == 2


def test_export_round_trip(spark, scratch):
    df = spark.createDataFrame(LINES, "run_day string, line string").where(F.col("run_day") == "r1")
    centers = parse_center_lines(df).select("cluster_id", "center")
    path = os.path.join(scratch, "centers")
    sinks.write_center_text(centers, path)
    back = spark.read.text(path).withColumnRenamed("value", "line").withColumn("run_day", F.lit("r1"))
    again = {r.cluster_id: r.center for r in parse_center_lines(back).collect()}
    assert again == {r.cluster_id: r.center for r in centers.collect()}
    with pytest.raises(Exception):
        sinks.write_center_text(centers, path)


def test_assignment_text(spark):
    df = spark.createDataFrame([("e", 1), ("e", 1), ("x y", -1)], "id string, cluster_id int")
    assert [r.line for r in sinks.assignments_text(df).collect()] == ["(1,e)", "(1,e)", "(-1,x y)"]


def test_partition_overwrite_is_rerunnable(spark, scratch):
    path = os.path.join(scratch, "labels")
    a = spark.createDataFrame([("b1", "x", 1), ("b2", "y", 2)], "batch string, id string, cluster_id int")
    sinks.write_partition(a, path, "batch")
    b = spark.createDataFrame([("b1", "z", 3)], "batch string, id string, cluster_id int")
    sinks.write_partition(b, path, "batch")
    sinks.write_partition(b, path, "batch")
    rows = sorted((r.batch, r.id) for r in spark.read.parquet(path).collect())
    assert rows == [("b1", "z"), ("b2", "y")]
