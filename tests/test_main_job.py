"""The end-to-end job: text in, assignments and center text out."""

import os

import pytest

from segmenter.plans.main_job import run_clustering_job
from segmenter.sources.centers import parse_center_lines

# Export lines made up for the test; "\t" is a TAB.
LINES = [
    "a\t1,0\t1", "b\t4,3\t1", "c\t3,4\t2", "d\t0,2\t3", "e\t-6,8\t4",
    "e\t-6,8\t5", "z\t0,0\t1", "short\t1,2", "bad\t1,x\t1",
]


def test_job_writes_both_outputs(spark, scratch):
    src = os.path.join(scratch, "20240317")
    os.makedirs(src)
    with open(os.path.join(src, "part-0.txt"), "w") as f:
        f.write("\n".join(LINES) + "\n")
    out_a, out_c = os.path.join(scratch, "assign"), os.path.join(scratch, "centers")
    logged = []
    res = run_clustering_job(spark, os.path.join(scratch, "{day}"), out_a, out_c, day="20240317", k=2,
                             log=logged.append)
    assert res.passes == len(logged) and res.centers == 2
    labels = {r.id: r.cluster_id for r in spark.read.parquet(out_a).collect()}
    assert labels["z"] == -1 and set(labels) == {"a", "b", "c", "d", "e", "z"}
    centers = spark.read.text(out_c).withColumnRenamed("value", "line").selectExpr("'x' AS run_day", "line")
    assert sorted(r.center_no for r in parse_center_lines(centers).collect()) == [1, 2]
    with pytest.raises(Exception):
        run_clustering_job(spark, os.path.join(scratch, "{day}"), out_a, out_c + "2", day="20240317", k=2)
