"""Shuffles of many small integer records in packed form.

A shuffle of one row per shingle spends most of its time and space on rows.
Here each task sorts its records by key, cuts them into buckets and sends one
packed row per bucket; the receiving task joins the packs of a bucket. Buckets
follow the hash of the key, so they stay even however the keys repeat, and
their number follows ``spark.sql.shuffle.partitions``. Sorted keys are sent as
differences and all values byte plane by byte plane, which lets the shuffle's
compression drop their leading zeros."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from segmenter.llm.textscan import mix

PACKED = "bucket INT, kind INT, n LONG, keys BINARY, first BINARY, second BINARY"
ARROW = pa.schema(
    [
        ("bucket", pa.int32()),
        ("kind", pa.int32()),
        ("n", pa.int64()),
        ("keys", pa.binary()),
        ("first", pa.binary()),
        ("second", pa.binary()),
    ]
)
#: Records that a task gathers before it sends packs.
FLUSH = 1_500_000


def planes(values: np.ndarray) -> bytes:
    """64-bit integers as byte planes, lowest first."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8).T.tobytes()


def unplaned(data: bytes, n: int) -> np.ndarray:
    """The inverse of :func:`planes`."""
    if not n:
        return np.zeros(0, dtype=np.uint64)
    return np.ascontiguousarray(np.frombuffer(data, dtype=np.uint8).reshape(8, n).T).view(np.uint64).ravel()


def id_keys(ids: np.ndarray) -> np.ndarray:
    """Evenly spread keys that bring the records of an id together."""
    return mix(ids.astype(np.int64).view(np.uint64) + np.uint64(0x9E3779B97F4A7C15))


def bucket_count(spark: SparkSession) -> int:
    """Buckets of a packed shuffle: a few for each shuffle partition."""
    return 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def pack(
    keys: np.ndarray, first: np.ndarray, second: np.ndarray | None, buckets: int, kind: int = 0
) -> Iterator[pa.RecordBatch]:
    """Packs records by the leading bits of their (evenly spread) keys."""
    if not len(keys):
        return
    order = np.argsort(keys)
    keys, first = keys[order], first[order].astype(np.int64)
    second = None if second is None else second[order].astype(np.int64)
    of = ((keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
    cuts = np.flatnonzero(np.r_[True, of[1:] != of[:-1], True])
    rows: list[tuple] = []
    for lo, hi in zip(cuts[:-1], cuts[1:]):
        steps = np.diff(keys[lo:hi], prepend=np.uint64(0))
        rows.append(
            (int(of[lo]), kind, hi - lo, planes(steps), planes(first[lo:hi]), None if second is None else planes(second[lo:hi]))
        )
        if len(rows) == 256:
            yield batch_of(rows)
            rows = []
    if rows:
        yield batch_of(rows)


def batch_of(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), ARROW.types)], schema=ARROW)


def unpack(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray | None]:
    """Keys, first and second values of one packed row."""
    n = row["n"]
    keys = np.cumsum(unplaned(row["keys"], n), dtype=np.uint64)
    second = None if row["second"] is None else unplaned(row["second"], n).view(np.int64)
    return keys, unplaned(row["first"], n).view(np.int64), second


def gathered(packed: DataFrame) -> DataFrame:
    """Packed rows with those of a bucket next to each other in one task."""
    partitions = int(packed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return packed.repartition(partitions, "bucket").sortWithinPartitions("bucket")


def by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    """The packed rows of one bucket after another."""
    rows: list[dict] = []
    for batch in batches:
        for row in batch.to_pylist():
            if rows and rows[0]["bucket"] != row["bucket"]:
                yield rows
                rows = []
            rows.append(row)
    if rows:
        yield rows


def joined(rows: list[dict]) -> tuple[np.ndarray, np.ndarray, np.ndarray | None]:
    """All records of a bucket, sorted by key, then first value."""
    parts = [unpack(row) for row in rows]
    keys, first = (np.concatenate([p[i] for p in parts]) for i in (0, 1))
    second = None if parts[0][2] is None else np.concatenate([p[2] for p in parts])
    order = np.lexsort((first, keys))
    return keys[order], first[order], None if second is None else second[order]
