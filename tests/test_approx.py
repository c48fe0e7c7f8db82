"""Approximate jobs checked against exact answers computed in the test, and
the silhouette against a brute-force pairwise computation."""

import math

import numpy as np
import pytest

from segmenter.plans import label_jobs
from segmenter.plans.common import labelled_records, saved_model


@pytest.fixture(scope="module")
def labels(spark, sf001):
    rows = labelled_records(spark, sf001).select("id", "vector_text", "vector", "cluster_id", "distance").collect()
    return rows


def test_distinct_devices_within_bounds(spark, sf001, labels):
    exact = {}
    for r in labels:
        exact.setdefault(r.cluster_id, set()).add(r.id)
    est = {r.cluster_id: r.devices for r in label_jobs.approx_distinct_devices_per_cluster(spark, sf001).collect()}
    assert set(est) == set(exact)
    for c, ids in exact.items():
        n = len(ids)
        assert abs(est[c] - n) <= (2 if n < 40 else 0.05 * n)


def test_distance_quantiles_rank_error(spark, sf001, labels):
    per = {}
    for r in labels:
        if r.cluster_id >= 0:
            per.setdefault(r.cluster_id, []).append(r.distance)
    got = {r.cluster_id: r for r in label_jobs.approx_distance_quantiles(spark, sf001).collect()}
    assert set(got) == set(per)
    for c, ds in per.items():
        ds = sorted(ds)
        n = len(ds)
        slack = max(1, math.ceil(0.01 * n))
        for q, v in ((0.5, got[c].p50), (0.9, got[c].p90), (0.99, got[c].p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, d in enumerate(ds) if d == v]
            assert ranks and min(abs(r - target) for r in ranks) <= slack


def test_approx_nearest_center_error(spark, sf001, labels):
    exact = {(r.id, r.vector_text): (r.cluster_id, r.distance) for r in labels}
    model = saved_model(spark, sf001)
    centers = dict(zip(model.ids.tolist(), model.matrix))
    approx = label_jobs.approx_nearest_center(spark, sf001).collect()
    assert len(approx) == len(exact)
    vectors = {(r.id, r.vector_text): r.vector for r in labels}
    close = 0
    usable = 0
    for r in approx:
        cid, dist = exact[(r.id, r.vector_text)]
        if cid < 0:
            assert r.cluster_id == -1 and r.distance is None
            continue
        usable += 1
        assert r.cluster_id in centers
        v, c = np.array(vectors[(r.id, r.vector_text)]), centers[r.cluster_id]
        assert r.distance == pytest.approx(1 - v @ c / (np.linalg.norm(v) * np.linalg.norm(c)), abs=1e-12)
        close += r.distance <= dist + 0.01
    assert close >= 0.99 * usable


def test_top_devices_bounds(spark, sf001):
    from segmenter.sources.lines import kept_lines

    kept = kept_lines(spark.read.parquet(f"{sf001}/vector_lines.parquet").select("line"))
    counts = {r.id: r["count"] for r in kept.groupBy("id").count().collect()}
    total = sum(counts.values())
    got = {r.id: r.lines for r in label_jobs.approx_top_devices(spark, sf001).collect()}
    for i, n in counts.items():
        if n >= 0.01 * total:
            assert i in got
        if n < 0.005 * total:
            assert i not in got
    for i, est in got.items():
        assert abs(est - counts[i]) <= 0.001 * total


def test_silhouette_matches_pairwise(spark, sf001, labels):
    members = [r for r in labels if r.cluster_id >= 0]
    x = np.array([r.vector for r in members])
    cid = np.array([r.cluster_id for r in members])
    xh = x / np.linalg.norm(x, axis=1, keepdims=True)
    dist = 1 - xh @ xh.T
    clusters = np.unique(cid)
    s = np.zeros(len(members))
    for i in range(len(members)):
        own = cid == cid[i]
        if own.sum() == 1:
            continue
        a = (dist[i, own].sum() - dist[i, i]) / (own.sum() - 1)
        b = min(dist[i, cid == c].mean() for c in clusters if c != cid[i])
        s[i] = 0.0 if max(a, b) == 0 else (b - a) / max(a, b)
    want = {c: s[cid == c].mean() for c in clusters}
    got = {r.cluster_id: r for r in label_jobs.silhouette_by_cluster(spark, sf001).collect()}
    assert set(got) == set(want)
    for c in clusters:
        assert got[c].members == (cid == c).sum()
        assert got[c].silhouette == pytest.approx(want[c], abs=1e-9)
