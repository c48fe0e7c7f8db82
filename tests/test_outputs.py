"""Writers of job results: refusal of existing targets, partition reruns
and resumable training."""

import os

import pytest
from segmenter.plans import outputs
from segmenter.sources.sinks import read_partitioned

HOURLY = "id string, vector_text string, cluster_id int, distance double, batch string"


def test_partition_writers_rerun(spark, sf001, scratch):
    path = os.path.join(scratch, "hourly")
    outputs.write_batch_labels(spark, sf001, path, "2024031012")
    outputs.write_batch_labels(spark, sf001, path, "2024031013")
    first = sorted(tuple(r) for r in read_partitioned(spark, path, HOURLY).collect())
    outputs.write_batch_labels(spark, sf001, path, "2024031012")
    assert sorted(tuple(r) for r in read_partitioned(spark, path, HOURLY).collect()) == first
    assert {r.batch for r in read_partitioned(spark, path, HOURLY).select("batch").distinct().collect()} == {
        "2024031012", "2024031013"
    }
    audience = os.path.join(scratch, "audience")
    outputs.write_push_audience(spark, sf001, audience)
    outputs.write_push_audience(spark, sf001, audience)
    assert spark.read.parquet(audience).count() == spark.read.parquet(audience).dropDuplicates(["device_id"]).count()


def test_table_and_text_writers_refuse_existing(spark, sf001, scratch):
    for fn in (outputs.write_quarantine, outputs.write_center_lines, outputs.write_assignment_lines):
        path = os.path.join(scratch, fn.__name__)
        fn(spark, sf001, path)
        with pytest.raises(Exception):
            fn(spark, sf001, path)
