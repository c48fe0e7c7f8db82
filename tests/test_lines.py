"""Ingest rules on hand-written lines: splitting, tags, vector tokens and
deduplication, in both error modes."""

import pytest
from pyspark.sql import functions as F

from segmenter.sources import lines as L

# Lines written for the test; "\t" is a TAB.
CASES = [
    ("u1\t1,2\t3", "keep"),
    ("u1\t1,2\t9", "keep"),
    ("u1\t1.0,2.0\t3", "keep"),
    ("u1\t0,5\t3", "keep"),
    ("u2\t3,4\t1\textra", "keep"),
    ("u3\t3,4,\t1", "keep"),
    ("\t1e-3, 2\t+1", "keep"),
    ("u4\t1,2", "short"),
    ("u5\t1,2\t", "short"),
    ("", "short"),
    ("u6\t1,2\tx", "bad_tag"),
    ("u7\t1,2\t 3", "bad_tag"),
    ("u8\t1,2\t2147483648", "bad_tag"),
    ("u8b\t1,2\t3.0", "bad_tag"),
    ("u8c\t1,2\t3\r", "bad_tag"),
    ("u8d\t1,2\t-", "bad_tag"),
    ("u9\t1,,2\t1", "bad_vector"),
    ("u10\t\t1", "bad_vector"),
    ("u11\t1.2.3,4\t1", "bad_vector"),
    ("u12\t−0.5,1\t1", "bad_vector"),
    ("u13\t,,,\t1", "bad_vector"),
    ("u14\tNaN,Infinity\t１２", "keep"),
    ("u15\t-Infinity,+1\t-2147483648", "keep"),
    ("u16\t0,0\t1", "keep"),
]


@pytest.fixture
def lines(spark):
    return spark.createDataFrame([(l, "20240301", "2024030100") for l, _ in CASES], "line string, day string, batch string")


def test_reasons(lines):
    got = {r.line: r.reason for r in L.classify(lines).collect()}
    for line, outcome in CASES:
        assert got[line] == (None if outcome == "keep" else outcome), line


def test_quarantine_lists_only_rejected_rows(lines):
    rows = L.quarantine(lines).collect()
    assert sorted(r.line for r in rows) == sorted(l for l, o in CASES if o != "keep")


def test_ingest_drop_mode(lines):
    got = {(r.id, r.vector_text): r.vector for r in L.ingest_records(lines).collect()}
    assert got[("u1", "1,2")] == [1.0, 2.0]
    assert got[("u1", "1.0,2.0")] == [1.0, 2.0]
    assert got[("u3", "3,4,")] == [3.0, 4.0]
    assert got[("", "1e-3, 2")] == [0.001, 2.0]
    nan, inf = got[("u14", "NaN,Infinity")]
    assert nan != nan and inf == float("inf")
    assert len(got) == 9


def test_ingest_fail_mode(lines, spark):
    with pytest.raises(Exception):
        L.ingest_records(lines, on_error="fail").collect()
    good = lines.where(F.col("line").isin([l for l, o in CASES if o in ("keep", "short")]))
    assert L.ingest_records(good, on_error="fail").count() == 9


def test_parse_records_keeps_repeats(lines):
    rows = L.parse_records(lines).where(F.col("id") == "u1").collect()
    assert sorted(r.tag for r in rows) == [3, 3, 3, 9]
    assert {r.tag for r in L.parse_records(lines).where(F.col("id") == "u14").collect()} == {12}


def test_dedup_ignores_tag(lines):
    rows = L.dedup_records(lines).where(F.col("id") == "u1").collect()
    assert sorted(r.vector_text for r in rows) == ["0,5", "1,2", "1.0,2.0"]


def test_filter_malformed_keeps_empty_id(lines):
    kept = {r.line for r in L.filter_malformed(lines).collect()}
    assert "\t1e-3, 2\t+1" in kept and "u5\t1,2\t" not in kept
