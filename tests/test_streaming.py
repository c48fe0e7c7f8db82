"""Streaming jobs over export files landing one at a time, stopped and
restarted part-way: the final tables equal the batch jobs."""

import datetime as dt
import os
import shutil

import numpy as np
import pytest
from pyspark.sql import functions as F

from segmenter.operators.nearest import CenterModel, label_points
from segmenter.plans import ingest_jobs, label_jobs
from segmenter.plans.common import saved_model
from segmenter.sources.lines import ingest_records, kept_lines
from segmenter.streaming import jobs as S


@pytest.fixture(scope="module")
def staged(spark, data_root, tmp_path_factory):
    """The sf0.01 export lines split into six files in shuffled order."""
    src = os.path.join(data_root, "sf0.01", "vector_lines.parquet")
    folder = str(tmp_path_factory.mktemp("staging")) + "/files"
    df = spark.read.parquet(src)
    df.orderBy(F.xxhash64("line", "arrived_at")).repartition(6).write.mode("errorifexists").parquet(folder)
    files = sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))
    assert len(files) == 6
    return folder, files


def _run_twice(start, spark, staged, tmp_path, **kw):
    """Lands three files and runs the query one file per micro-batch, then
    stops; lands the other three and restarts from the same checkpoint."""
    folder, files = staged
    landing = tmp_path / "landing"
    landing.mkdir()
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    for wave, per_trigger in ((files[:3], 1), (files[3:], 2)):
        for name in wave:
            shutil.copy(os.path.join(folder, name), landing / name)
        lines = S.read_line_stream(spark, str(landing), max_files_per_trigger=per_trigger)
        start(lines, output=out, checkpoint=ckpt, available_now=True, **kw).awaitTermination()
    return out


def test_dedup_stream_matches_batch(spark, staged, sf001, tmp_path):
    out = _run_twice(S.start_dedup, spark, staged, tmp_path)
    got = sorted((r.id, r.vector_text) for r in spark.read.parquet(out).collect())
    want = sorted((r.id, r.vector_text) for r in ingest_jobs.dedup_vector_records(spark, sf001).collect())
    assert got == want


def test_label_stream_matches_batch(spark, staged, sf001, tmp_path):
    out = _run_twice(S.start_labelling, spark, staged, tmp_path, model=saved_model(spark, sf001))
    got = sorted((r.id, r.vector_text, r.cluster_id) for r in spark.read.parquet(out).collect())
    want = sorted(
        (r.id, r.vector_text, r.cluster_id) for r in label_jobs.label_with_saved_centers(spark, sf001).collect()
    )
    assert got == want


def test_quality_stream_matches_batch(spark, staged, sf001, tmp_path):
    out = _run_twice(S.start_quality, spark, staged, tmp_path)
    got = sorted(tuple(r) for r in S.latest_counts(spark, out, ["batch"]).collect())
    batch = ingest_jobs.line_quality_by_batch(spark, sf001)
    want = sorted(tuple(r) for r in batch.select(*S.latest_counts(spark, out, ["batch"]).columns).collect())
    assert got == want


def _landed(spark, folder, rows):
    """One file of invented lines ``(batch, arrived_at, vector)``."""
    data = [(f"id\t{vector}\t1", batch[:8], batch, "", dt.datetime.fromisoformat(at)) for batch, at, vector in rows]
    spark.createDataFrame(data, S.VECTOR_LINES_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


@pytest.mark.parametrize("fold", [2, 50])
def test_closed_hours_are_published_whole(spark, tmp_path, monkeypatch, fold):
    monkeypatch.setattr(S, "FOLD", fold)
    model = CenterModel.from_arrays([0, 1], np.array([[1.0, 0.0], [0.0, 1.0]]))
    landing, out, ckpt, published = (str(tmp_path / x) for x in ("landing", "out", "ckpt", "published"))

    def run():
        lines = S.read_line_stream(spark, landing, max_files_per_trigger=1)
        S.start_counts(lines, model, out, ckpt, published=published).awaitTermination()
        final = {(r.batch, r.cluster_id): r.lines for r in S.hourly_counts(spark, out).collect()}
        rows = spark.read.schema("cluster_id INT, lines LONG, batch STRING").parquet(published).collect()
        return final, {(r.batch, r.cluster_id): r.lines for r in rows}

    # Four files of equal arrival, the last moment that counts for hour 10.
    for _ in range(4):
        _landed(spark, landing, [("2024031010", "2024-03-11 09:59:59.999999", "1,0")] * 2)
    assert run() == ({("2024031010", 0): 8}, {})
    # 24 hours after the hour began: too late to count, and it closes the hour.
    _landed(spark, landing, [("2024031010", "2024-03-11 10:00:00", "1,0"), ("2024031011", "2024-03-11 10:00:00", "0,1")])
    assert run() == ({("2024031010", 0): 8, ("2024031011", 1): 1}, {("2024031010", 0): 8})
    # A file read out of order still changes the closed hour, which is put right.
    _landed(spark, landing, [("2024031010", "2024-03-10 10:05:00", "0,1"), ("2024031010", "2024-03-10 10:05:00", "bad")])
    assert run()[1] == {("2024031010", 0): 8, ("2024031010", 1): 1}
    assert len([name for name in os.listdir(out) if name.startswith("whole=")]) == (3 if fold == 2 else 0)


def test_counts_match_the_rule_stated_in_sql(spark, staged, sf001, tmp_path):
    model = saved_model(spark, sf001)
    out = _run_twice(S.start_counts, spark, staged, tmp_path, model=model)
    got = {r.batch: r.n for r in S.hourly_counts(spark, out).groupBy("batch").agg(F.sum("lines").alias("n")).collect()}
    lines = spark.read.parquet(os.path.join(sf001, "vector_lines.parquet"))
    on_time = lines.where("arrived_at < to_timestamp(batch, 'yyyyMMddHH') + INTERVAL 24 HOURS")
    want = {r.batch: r["count"] for r in kept_lines(on_time, keep=("batch",)).groupBy("batch").count().collect()}
    assert got == want


def test_moving_centers_after_a_restart_equal_weighted_means(spark, staged, sf001, tmp_path):
    model = saved_model(spark, sf001)
    out = _run_twice(S.start_moving_centers, spark, staged, tmp_path, model=model)
    lines = spark.read.parquet(f"{sf001}/vector_lines.parquet")
    labels = label_points(ingest_records(lines, extra_keys=("batch",)), model, keep=["batch", "vector"]).where("cluster_id >= 0").collect()
    hours = {r.batch: dt.datetime.strptime(r.batch, "%Y%m%d%H") for r in labels}
    newest = max(hours.values())
    weight, total = np.zeros(model.k), np.zeros((model.k, model.dim))
    for r in labels:
        w = 0.5 ** ((newest - hours[r.batch]).total_seconds() / 3600 / 24)
        weight[r.cluster_id] += w
        total[r.cluster_id] += w * np.array(r.vector)
    found = S.moving_centers(spark, out, model).orderBy("cluster_id").collect()
    assert np.allclose([r.weight for r in found], weight)
    saved = dict(model.to_rows())
    for r in found:
        want = total[r.cluster_id] / weight[r.cluster_id] if weight[r.cluster_id] else saved[r.cluster_id]
        assert np.allclose(r.center, want)
    # What was published after the last micro-batch is the same.
    last = max(os.listdir(f"{out}/centers"), key=lambda name: int(name.split("=")[1]))
    published = spark.read.parquet(f"{out}/centers/{last}").orderBy("cluster_id").collect()
    assert np.allclose([r.weight for r in published], weight)
