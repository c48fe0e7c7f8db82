"""Line removal against a direct version in Python, and changes taken back."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pytest

from segmenter.llm.cuckoo import CuckooFilter
from segmenter.llm.line_store import LineStore

SPACES = " \t\n\x0b\x0c\r"
A, B = "a line that several have", "Another LINE of some length"


def key(line: str) -> str:
    bare = line.strip(SPACES)
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in bare)


def direct(docs: list[tuple[int, str | None]]) -> dict[int, tuple[str, int, list[int]]]:
    """Kept text, number of lines and dropped places of each document."""
    holders: dict[str, set[int]] = {}
    for i, text in docs:
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(i)
    found = {}
    for i, text in docs:
        lines = (text or "").split("\n")
        gone = [n for n, line in enumerate(lines) if len(key(line)) >= 10 and min(holders[key(line)]) < i]
        found[i] = ("\n".join(x for n, x in enumerate(lines) if n not in gone), len(lines), gone)
    return found


def result(store: LineStore, docs: list) -> dict:
    frame = store.spark.createDataFrame(docs, "id LONG, text STRING")
    return {r.id: (r.kept, r.n_lines, list(r.dropped)) for r in store.deduplicated(frame).collect()}


def new_store(spark) -> LineStore:
    return LineStore(spark, os.path.join(tempfile.mkdtemp(prefix="lines-"), "store"))


DOCS = [
    (1, f"{A}\nonly here, in the first one\n{A}"),
    (2, f"  {A.upper()}\t\nshort\n\n{B}"),
    (3, None),
    (4, ""),
    (5, f"short\n{B}\x0b\nÄÖÜ äöü are kept apart\n{A}"),
    (6, "äöü äöü are kept apart\r\nÄÖÜ äöü are kept apart"),
    (7, "\n".join(f"line number {i % 700} of a long text" for i in range(3000))),
    (8, f"{B}\n" * 500 + "line number 5 of a long text"),
    (9, "123456789\n 1234567890 "),
    (10, "123456789\n1234567890"),
]


def test_equals_direct_version_in_one_or_several_batches(spark):
    expected = direct(DOCS)
    for size in (len(DOCS), 3):
        store = new_store(spark)
        for at in range(0, len(DOCS), size):
            store.add(spark.createDataFrame(DOCS[at : at + size][::-1], "id LONG, text STRING"))
        assert result(store, DOCS) == expected


def test_removed_documents_leave_no_trace(spark):
    store = new_store(spark)
    store.add(spark.createDataFrame(DOCS, "id LONG, text STRING"))
    before = {tuple(r)[:5] for r in store.counts().collect()}
    extra = [(0, f"{A}\nnew in the smallest document\nline number 3 of a long text"), (20, B)]
    store.add(spark.createDataFrame(extra, "id LONG, text STRING"))
    assert result(store, DOCS + extra) == direct(DOCS + extra)
    store.remove(spark.createDataFrame([(0,), (20,), (99,)], "id LONG"))
    assert {tuple(r)[:5] for r in store.counts().collect()} == before
    assert result(store, DOCS) == direct(DOCS)
    # The first holder of a line goes; the next one keeps it then.
    store.remove(spark.createDataFrame([(1,), (7,)], "id LONG"))
    left = [d for d in DOCS if d[0] not in (1, 7)]
    assert result(store, left) == direct(left)
    # A document may come back with another text.
    store.add(spark.createDataFrame([(1, B)], "id LONG, text STRING"))
    assert result(LineStore(spark, store.path), [(1, B)] + left) == direct([(1, B)] + left)


def test_empty_tables_repeated_rows_and_missing_ids(spark):
    store = new_store(spark)
    store.add(spark.createDataFrame([], "id LONG, text STRING"))
    assert result(store, []) == {}
    docs = [(1, A), (1, A), (2, A), (None, A)]
    store.add(spark.createDataFrame([(*d, "x") for d in docs], "id LONG, text STRING, line STRING"))
    found = store.deduplicated(spark.createDataFrame(docs, "id LONG, text STRING")).collect()
    assert sorted((r.id or 0, r.kept) for r in found) == [(0, A), (1, A), (1, A), (2, "")]


def test_filter_finds_all_keys_until_they_are_removed():
    keys = np.random.default_rng(1).integers(-(1 << 62), 1 << 62, 200_000)
    filled = CuckooFilter(16)
    filled.add(keys)
    assert filled.contains(keys).all()
    other = np.random.default_rng(2).integers(-(1 << 62), 1 << 62, 200_000)
    assert filled.contains(other).mean() < 0.001
    filled.remove(keys[:150_000])
    again = CuckooFilter(16, filled.tobytes())
    assert again.contains(keys[150_000:]).all()
    assert again.contains(keys[:150_000]).mean() < 0.001
    again.remove(keys[150_000:])
    assert not again.slots.any()
    with pytest.raises(OverflowError):
        CuckooFilter(4).add(keys[:1000])
