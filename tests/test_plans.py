"""Physical-plan properties the jobs rely on at scale: no pairs of rows are
formed, filters reach the Parquet scan, and top-m reports limit each task's
rows before the shuffle."""

import pytest

from segmenter.plans import center_jobs, ingest_jobs, label_jobs, snapshot_jobs, timekey_jobs

LAZY_JOBS = [
    ingest_jobs.ingest_vector_lines,
    ingest_jobs.quarantine_bad_lines,
    ingest_jobs.line_quality_by_batch,
    ingest_jobs.top_devices_by_lines,
    ingest_jobs.suspicious_id_variants,
    ingest_jobs.shared_vector_groups,
    ingest_jobs.dimension_stats,
    label_jobs.label_with_saved_centers,
    label_jobs.cluster_sizes,
    label_jobs.cluster_profile,
    label_jobs.cluster_vector_sums,
    label_jobs.closest_members_per_cluster,
    label_jobs.label_changes_between_runs,
    label_jobs.cluster_migration_matrix,
    label_jobs.nearest_center,
    center_jobs.center_convergence,
    center_jobs.redundant_center_pairs,
    center_jobs.center_match_between_runs,
    snapshot_jobs.cosine_distances,
    snapshot_jobs.inactive_user_segments,
    snapshot_jobs.inactive_users_without_vector,
    timekey_jobs.hour_key_hours_ago,
]


def _plan(df, capsys):
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("job", LAZY_JOBS, ids=[j.__name__ for j in LAZY_JOBS])
def test_no_pairs_of_rows(spark, sf001, job, capsys):
    plan = _plan(job(spark, sf001), capsys)
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_batch_filters_reach_the_scan(spark, sf001, capsys):
    plan = _plan(label_jobs.label_batch_increment(spark, sf001), capsys)
    assert "PushedFilters: [IsNotNull(batch), EqualTo(batch,2024031012)]" in plan
    assert "ReadSchema: struct<line:string,batch:string>" in plan
    plan = _plan(ingest_jobs.window_points_last_day(spark, sf001), capsys)
    assert "GreaterThanOrEqual(batch,2024031000)" in plan and "LessThanOrEqual(batch,2024031023)" in plan


def test_ingest_reads_only_the_line_column(spark, sf001, capsys):
    plan = _plan(ingest_jobs.ingest_vector_lines(spark, sf001), capsys)
    assert "ReadSchema: struct<line:string>" in plan


@pytest.mark.parametrize("job", [label_jobs.closest_members_per_cluster, label_jobs.outlier_members_per_cluster])
def test_top_members_limit_before_shuffle(spark, sf001, job, capsys):
    plan = _plan(job(spark, sf001), capsys)
    assert plan.count("WindowGroupLimit") >= 2
