"""The most similar devices of every device, by an index of cells.

Devices with equal vectors are one entry of the index, so a default vector that
very many devices share costs no more than any other. k-means centers trained on
a part of the entries cut the space into cells of about :data:`CELL` entries. An
entry is held in the cell of its nearest center and looks for neighbours in the
cells of its several nearest centers. How many, is measured: a sample of entries
is compared with all others, and enough cells are searched to hold the wanted
share of their true neighbours."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segmenter.functions.vectors import is_usable
from segmenter.operators import kmeans
from segmenter.operators.nearest import ROW_CHUNK, CenterModel, usable_rows, vectors_to_matrix
from segmenter.session import ship_package, written

#: Entries of a cell, on average, and entries that each center is trained on.
CELL = 1000
TRAINED_ON = 50
#: Entries whose true neighbours are measured.
MEASURED = 256
#: Share of the true neighbours that the searched cells shall hold.
RECALL = 0.97
#: Cells are searched in so many blocks at least, in more if a block would get
#: more entries than it may hold. An entry is sent once to each block, however many
#: of its cells it searches, so what is sent grows with the entries alone. Each
#: block is held several times, for a slice of the entries that search it.
BLOCKS = 8
BLOCK_ENTRIES = 200_000
SLICES = 4
PLACED = "place INT, cell INT, asks BOOLEAN, node STRING, ids ARRAY<STRING>, vector ARRAY<DOUBLE>"
FOUND = "node STRING, near ARRAY<STRUCT<distance: DOUBLE, id: STRING>>"
NEAR = pa.list_(pa.struct([("distance", pa.float64()), ("id", pa.string())]))


def unit_rows(column: pa.Array, dim: int) -> np.ndarray:
    """Usable vectors scaled to length one."""
    _, scaled, norms = usable_rows(vectors_to_matrix(column, dim)[0])
    return scaled / norms[:, None]


def entries(devices: DataFrame, m: int) -> DataFrame:
    """``node, ids, vector`` for each distinct vector of ``devices (node, id,
    vector)``, with the ``m + 1`` smallest ids that have it."""
    smallest = devices.withColumn("_place", F.row_number().over(Window.partitionBy("node").orderBy("id"))).where(F.col("_place") <= m + 1)
    return smallest.groupBy("node").agg(F.array_sort(F.collect_list("id")).alias("ids"), F.any_value("vector").alias("vector"))


def nearest_first(units: np.ndarray, centers: np.ndarray, most: int) -> np.ndarray:
    """Numbers of the ``most`` nearest centers of each row, nearest first."""
    away = -(units @ centers.T)
    if most < len(centers):
        some = np.argpartition(away, most - 1, axis=1)[:, :most]
        return np.take_along_axis(some, np.take_along_axis(away, some, axis=1).argsort(axis=1), axis=1)
    return away.argsort(axis=1)


def _neighbours(shared, dim: int, m: int):
    """Per task, the nearest entries of each measured one, with their cells."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, centers = shared.value
        best, cells = np.full((len(asked), 0), 0.0), np.zeros((len(asked), 0), dtype=np.int32)
        for batch in batches:
            for at in range(0, len(batch), ROW_CHUNK):
                units = unit_rows(batch.column(0).slice(at, ROW_CHUNK), dim)
                own = np.broadcast_to(nearest_first(units, centers, 1).ravel().astype(np.int32), (len(asked), len(units)))
                best, cells = np.hstack([best, 1 - asked @ units.T]), np.hstack([cells, own])
                keep = best.argsort(axis=1)[:, : m + 1]
                best, cells = np.take_along_axis(best, keep, axis=1), np.take_along_axis(cells, keep, axis=1)
        asks = np.repeat(np.arange(len(asked)), best.shape[1])
        yield pa.RecordBatch.from_arrays([pa.array(asks), pa.array(best.ravel()), pa.array(cells.ravel())], names=["asks", "distance", "cell"])

    return run


def cells_to_search(index: DataFrame, centers: np.ndarray, n: int, m: int) -> int:
    """The number of nearest cells that hold the share :data:`RECALL` of the
    true neighbours of a sample."""
    spark, dim = index.sparkSession, centers.shape[1]
    sample = index.select("vector").orderBy("node").limit(MEASURED).toArrow().column(0).combine_chunks()
    asked = unit_rows(sample, dim)
    shared = spark.sparkContext.broadcast((asked, centers))
    found = index.select("vector").mapInArrow(_neighbours(shared, dim, m), "asks LONG, distance DOUBLE, cell INT")
    place = F.row_number().over(Window.partitionBy("asks").orderBy("distance"))
    true = found.withColumn("_place", place).where(F.col("_place").between(2, m + 1)).select("asks", "cell").toArrow()
    if not true.num_rows:
        return 1
    order = nearest_first(asked, centers, len(centers))
    ranks = np.empty_like(order)
    np.put_along_axis(ranks, order, np.broadcast_to(np.arange(len(centers)), order.shape), axis=1)
    return int(np.quantile(ranks[true.column("asks").to_numpy(), true.column("cell").to_numpy()], RECALL, method="higher")) + 1


def _placed(shared, dim: int, most: int, m: int, blocks: int):
    """Each entry for its own block, once for every slice of it, and once for
    every block that it searches. Entries with more than ``m`` devices have their
    neighbours already."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), ROW_CHUNK):
                part = batch.slice(at, ROW_CHUNK)
                cells = nearest_first(unit_rows(part.column(2), dim), shared.value, most)
                own = cells[:, 0]
                searched = np.zeros((len(part), blocks), dtype=bool)
                np.put_along_axis(searched, cells % blocks, True, axis=1)
                searched &= (pc.list_value_length(part.column(1)).to_numpy() <= m)[:, None]
                held = np.repeat(np.arange(len(part)), SLICES)
                asking, block = np.nonzero(searched)
                rows = np.r_[held, asking]
                place = np.r_[own[held] % blocks, block] * SLICES
                place += np.r_[np.arange(len(held)), own[asking] // blocks] % SLICES
                columns = [pa.array(x) for x in (place.astype(np.int32), own[rows].astype(np.int32), np.arange(len(rows)) >= len(held))]
                yield pa.RecordBatch.from_arrays([*columns, *part.take(pa.array(rows)).columns], names=["place", "cell", "asks", "node", "ids", "vector"])

    return run


@dataclass
class Block:
    """Entries of some cells, in the order of their cells: cell ``c`` has those
    from ``first[c]`` up to ``first[c + 1]``."""

    first: np.ndarray
    units: np.ndarray
    ids: pa.Array
    bounds: np.ndarray
    names: dict[str, int]

    @classmethod
    def of(cls, held: list[pa.RecordBatch], dim: int, cells: int) -> Block:
        whole = pa.Table.from_batches(held).combine_chunks()
        lists = whole.column("ids").combine_chunks()
        names = {name: i for i, name in enumerate(whole.column("node").to_pylist())}
        bounds = np.r_[0, np.cumsum(pc.list_value_length(lists).to_numpy())]
        first = np.searchsorted(whole.column("cell").to_numpy(), np.arange(cells + 1))
        return cls(first, unit_rows(whole.column("vector").combine_chunks(), dim), lists.flatten(), bounds, names)


def _searched(shared, dim: int, most: int, m: int):
    """The ``m`` nearest entries in each block that an entry searches. The rows
    of a block come together, those that it holds first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, held, ready = None, [], None
        for batch in batches:
            places, asks = batch.column(0).to_numpy(), batch.column(2).to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero(np.r_[True, (places[1:] != places[:-1]) | (asks[1:] != asks[:-1]), True])
            for lo, hi in zip(cuts[:-1], cuts[1:]):
                if places[lo] != place:
                    place, held, ready = places[lo], [], None
                part = batch.slice(lo, hi - lo)
                if not asks[lo]:
                    held.append(part)
                    continue
                if ready is None:
                    if not held:
                        continue
                    ready, held = Block.of(held, dim, len(shared.value)), []
                for at in range(0, len(part), ROW_CHUNK):
                    yield _best(part.slice(at, ROW_CHUNK), ready, shared.value, dim, most, m)

    return run


def _best(asked: pa.RecordBatch, block: Block, centers: np.ndarray, dim: int, most: int, m: int) -> pa.RecordBatch:
    units = unit_rows(asked.column(5), dim)
    own = np.array([block.names.get(node, -1) for node in asked.column(3).to_pylist()])
    distance, entry = np.full((len(asked), m), np.inf), np.zeros((len(asked), m), dtype=np.int64)
    cells = nearest_first(units, centers, most)
    order = cells.argsort(axis=None, kind="stable")
    ends = np.searchsorted(cells.ravel()[order], np.arange(len(centers) + 1))
    for cell in np.flatnonzero(np.diff(block.first)):
        rows = order[ends[cell] : ends[cell + 1]] // cells.shape[1]
        if not len(rows):
            continue
        start, stop = block.first[cell], block.first[cell + 1]
        away = 1 - units[rows] @ block.units[start:stop].T
        itself = np.flatnonzero((own[rows] >= start) & (own[rows] < stop))
        away[itself, own[rows[itself]] - start] = np.inf
        chosen = np.argpartition(away, m - 1, axis=1)[:, :m] if m < away.shape[1] else np.broadcast_to(np.arange(away.shape[1]), away.shape)
        both = np.hstack([distance[rows], np.take_along_axis(away, chosen, axis=1)])
        keep = np.argpartition(both, m - 1, axis=1)[:, :m]
        distance[rows] = np.take_along_axis(both, keep, axis=1)
        entry[rows] = np.take_along_axis(np.hstack([entry[rows], chosen + start]), keep, axis=1)
    row, place = np.nonzero(np.isfinite(distance))
    found = entry[row, place]
    sizes = block.bounds[found + 1] - block.bounds[found]
    stops = np.cumsum(sizes)
    which = np.arange(sizes.sum()) + np.repeat(block.bounds[found] - (stops - sizes), sizes)
    values = pa.StructArray.from_arrays([pa.array(np.repeat(distance[row, place], sizes)), block.ids.take(pa.array(which))], names=["distance", "id"])
    cuts = np.r_[0, np.cumsum(np.bincount(row, weights=sizes, minlength=len(asked)))].astype(np.int32)
    near = pa.ListArray.from_arrays(pa.array(cuts), values)
    return pa.RecordBatch.from_arrays([asked.column(3), near], schema=pa.schema([("node", pa.string()), ("near", NEAR)]))


def similar(devices: DataFrame, m: int = 10) -> DataFrame:
    """``id, rank, similar_id, distance``: for each row of ``devices (id,
    vector)`` the ``m`` others (all, if there are fewer) whose vectors have the
    smallest cosine distance, ties by smaller id.

    Distances are exact; some true neighbours may be missed (:data:`RECALL`).
    Ids must be unique. Unusable vectors take no part, others must have one
    length."""
    spark = devices.sparkSession
    ship_package(spark)
    # The vector's own hash names its entry, so no join is needed to find it.
    node = F.concat_ws("-", F.hex(F.xxhash64("vector")), F.hex(F.xxhash64(F.lit(1), "vector")))
    devices = written(devices.where(is_usable("vector")).select(node.alias("node"), "id", "vector"), "similar-devices")
    index = written(entries(devices, m), "similar-index")
    n = index.count()
    if not n:
        return spark.createDataFrame([], "id STRING, rank INT, similar_id STRING, distance DOUBLE")
    k = -(-n // CELL)
    part = index.where(F.pmod(F.xxhash64("node"), F.lit(1 << 20)) < int(min(1.0, k * TRAINED_ON / n) * (1 << 20))) if k > 1 else index
    model: CenterModel = kmeans.fit(part, k, max_iter=5, key_cols=("node",), tie_cols=("node",)).model
    centers = np.concatenate([block.matrix / block.norms[:, None] for block in model.blocks])
    shared, dim = spark.sparkContext.broadcast(centers), model.dim
    wanted = min(m, devices.count() - 1)
    blocks = min(len(centers), max(BLOCKS, -(-n // BLOCK_ENTRIES)))

    def found(asking: DataFrame, most: int) -> DataFrame:
        place = _placed(shared, dim, most, m, blocks)
        placed = index.mapInArrow(place, PLACED)
        if asking is not index:
            placed = placed.where("NOT asks").union(asking.mapInArrow(place, PLACED).where("asks"))
        together = placed.repartition("place").sortWithinPartitions("place", "asks", "cell")
        best = together.mapInArrow(_searched(shared, dim, most, m), FOUND).groupBy("node").agg(F.flatten(F.collect_list("near")).alias("near"))
        # Devices with the entry's own vector come first.
        own = F.transform("ids", lambda x: F.struct(F.lit(0.0).alias("distance"), x.alias("id")))
        others = F.coalesce("near", F.array().cast("array<struct<distance: double, id: string>>"))
        return asking.select("node", "ids").join(best, "node", "left").select("node", F.slice(F.array_sort(F.concat(own, others)), 1, m + 1).alias("near"))

    lists = written(found(index, min(len(centers), cells_to_search(index, centers, n, m))), "similar-lists")
    # An entry whose cells hold too few others searches all cells.
    short = lists.where(F.size("near") <= wanted)
    if not short.isEmpty():
        again = written(found(index.join(short.select("node"), "node", "left_semi"), len(centers)), "similar-lists")
        lists = lists.where(F.size("near") > wanted).union(again)
    others = F.slice(F.filter("near", lambda x: x["id"] != F.col("id")), 1, m)
    rows = devices.select("node", "id").join(lists, "node").select("id", F.posexplode(others).alias("place", "near"))
    return rows.select("id", (F.col("place") + 1).alias("rank"), F.col("near.id").alias("similar_id"), F.col("near.distance").alias("distance"))
