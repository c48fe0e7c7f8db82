"""Adds up arrays of one shape that tasks have computed, each sent as bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

PACKED = "data BINARY"
#: Tasks whose arrays are added up in one.
MERGE = 16
#: Bytes that the driver may get at once.
DRIVER_BYTES = 64 << 20


def packed(array: np.ndarray) -> pa.RecordBatch:
    """One row with the bytes of an array of doubles."""
    return pa.RecordBatch.from_arrays([pa.array([np.ascontiguousarray(array, dtype=np.float64).tobytes()], pa.binary())], names=["data"])


def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sum of a task's arrays; nothing if it has none."""
    total = None
    for batch in batches:
        for data in batch.column(0):
            own = np.frombuffer(data.as_buffer())
            total = own.copy() if total is None else np.add(total, own, out=total)
    if total is not None:
        yield packed(total)


def total_of(partials: DataFrame, parts: int, size: int) -> np.ndarray:
    """The sum over all rows of ``partials``, which has ``parts`` partitions
    with at most one array of ``size`` doubles each. Groups of tasks are merged
    until the driver can take the rest."""
    most = min(MERGE, max(1, DRIVER_BYTES // (8 * max(1, size))))
    while parts > most:
        parts = -(-parts // MERGE)
        partials = partials.repartition(parts).mapInArrow(added, PACKED)
    total = np.zeros(size)
    for row in partials.collect():
        total += np.frombuffer(row.data)
    return total
