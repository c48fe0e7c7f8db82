"""Jobs over time on small made-up tables and against exact counts."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from segmenter.operators.nearest import CenterModel
from segmenter.plans import common, history_jobs, label_jobs
from segmenter.sources import sinks

MODEL = CenterModel([0, 1], [[1.0, 0.0], [0.0, 1.0]])
SNAPS = "device_id STRING, day STRING, vector ARRAY<DOUBLE>"


def rows(frame) -> set:
    return {tuple(r) for r in frame.collect()}


def test_periods_day_by_day_equal_a_full_run(spark, scratch):
    rng = np.random.default_rng(4)
    days = ["20240228", "20240229", "20240301", "20240305"]
    data = [(f"d{i}", day, [1.0, 0.0] if rng.random() < 0.5 else [0.0, 1.0]) for i in range(40) for day in days if rng.random() < 0.8]
    data += [("odd", "20240229", None), ("odd", "20240301", [0.0, 2.0]), ("odd", "20240305", [0.0, 0.0])]
    snaps = spark.createDataFrame(data, SNAPS)
    whole = rows(history_jobs.periods(history_jobs.segment_rows(snaps, MODEL)))
    path = None
    for day in days:
        before, path = path, os.path.join(scratch, f"periods-{day}")
        history_jobs.write_segment_periods(snaps.where(F.col("day") == day), MODEL, path, before)
    assert rows(spark.read.parquet(path)) == whole
    assert ("odd", "20240301", None, 1, 1) in whole


def test_spells_that_overlap_or_touch_are_joined(spark):
    spells = [("a", 1, 3), ("a", 2, 2), ("a", 4, 5), ("a", 7, 9), ("a", 7, 9), ("b", 1, 1), ("a", 8, 12)]
    dates = spark.createDataFrame(spells, "device_id STRING, a INT, b INT").select(
        "device_id", F.date_from_unix_date("a").alias("start"), F.date_from_unix_date("b").alias("stop")
    )
    found = history_jobs.merged_spells(dates).select("device_id", F.unix_date("start"), F.unix_date("stop"))
    assert rows(found) == {("a", 1, 5), ("a", 7, 12), ("b", 1, 1)}


def test_numbers_are_carried_over_by_most_shared_records():
    shared = [(0, 5, 10), (1, 5, 9), (1, 4, 8), (0, 4, 10), (2, 6, 0)]
    found = history_jobs.carried_numbers(shared, [3, 4, 5, 6, 7], [0, 1, 2, 9])
    assert found == {4: (0, 10), 5: (1, 9), 6: (2, 0), 3: (10, 0), 7: (11, 0)}


def test_segment_numbers_and_center_text(spark, sf001, scratch):
    found = history_jobs.carry_over_segment_numbers(spark, sf001).toPandas()
    assert len(found) == found.segment_no.nunique() == 1000
    labels = label_jobs.cluster_sizes(spark, sf001).where("cluster_id >= 0").toPandas()
    assert found.records.sum() == labels.n.sum() and (found.shared_records <= found.records).all()
    path = os.path.join(scratch, "centers")
    history_jobs.write_renumbered_centers(spark, sf001, path)
    lines = [int(r.value[1 : r.value.index(",")]) for r in spark.read.text(path).collect()]
    assert sorted(lines) == sorted(found.segment_no + 1)


@pytest.mark.parametrize("new_day", ["20240310"])
def test_audience_overlaps_from_stored_summaries(spark, sf001, scratch, new_day):
    lines, model = common.vector_lines(spark, sf001).select("line", "day"), common.saved_model(spark, sf001)
    path = os.path.join(scratch, "summaries")
    history_jobs.write_audience_summaries(lines.where(F.col("day") != new_day), model, path)
    history_jobs.write_audience_summaries(lines.where(F.col("day") == new_day), model, path)
    stored = sinks.read_partitioned(spark, path, "cluster_id INT, devices BINARY, day STRING")
    found = rows(history_jobs.audience_overlaps(stored))
    assert found == rows(history_jobs.audience_overlap_by_day(spark, sf001))
    ids: dict = {}
    for r in history_jobs.label_points(history_jobs.ingest_records(lines, extra_keys=("day",)), model, keep=["day", "id"]).collect():
        ids.setdefault(r.cluster_id, {}).setdefault(r.day, set()).add(r.id)
    # Below a few thousand devices the estimates are exact.
    assert found == {
        (c, a, b, len(days[a] | days[b]), len(days[a] & days[b])) for c, days in ids.items() if c >= 0 for a in days for b in days if a < b
    }


def test_summaries_of_large_audiences(spark):
    days = {"a": (0, 60_000), "b": (40_000, 90_000)}
    parts = [spark.range(*ends).select(F.lit(day).alias("day"), F.lit(1).alias("cluster_id"), F.col("id").cast("string").alias("id")) for day, ends in days.items()]
    stored = parts[0].union(parts[1]).groupBy("day", "cluster_id").agg(F.theta_sketch_agg("id", history_jobs.SUMMARY_SIZE).alias("devices"))
    found = history_jobs.audience_overlaps(stored).first()
    assert abs(found.either_day - 90_000) < 4500 and abs(found.both_days - 20_000) < 4500
