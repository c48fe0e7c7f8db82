"""Removes lines that another document has too, and can take documents back.

A store lies in a folder of its own and remembers every line of its documents.
It has an exact table of how often each line is referred to, and cuckoo filters
(:mod:`segmenter.llm.cuckoo`) in shards, which tell cheaply whether a line may be
in that table. New documents look up only the lines that the filters do not rule
out. Removing a document takes its references back; a line that nobody has any
more leaves the filters, and one that a single document has left stays there.

Each change writes a new version. A version counts once it is whole, so a change
that was stopped can be repeated. Lines are told apart by 128 bits of hash and
aggregated before they are joined; a line of a third of all documents is one row
of a task's counts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segmenter.llm.cuckoo import MOST_FULL, SLOTS, CuckooFilter
from segmenter.llm.scratch import written
from segmenter.session import path_exists, ship_package

SPACES = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Shorter lines (in characters, without outer white space) always stay.
LEAST_LENGTH = 10
#: Buckets of one shard's filter, as a power of two: half a megabyte.
BITS = 16
KEY = ["key", "check"]
REFERENCES = "key LONG, check LONG, id LONG, place INT, version INT"
COUNTS = "key LONG, check LONG, n LONG, first LONG, last LONG, version INT"
FILTERS = "shard INT, shards INT, slots BINARY"
REMOVED = "id LONG, version INT"


def lines_of(text: Column) -> Column:
    """The lines of a text; null is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """A line without outer white space, A-Z as a-z."""
    bare = F.trim(line, F.lit(SPACES))
    return F.when(F.octet_length(bare) == F.char_length(bare), F.lower(bare)).otherwise(F.translate(bare, UPPER, LOWER))


def references(docs: DataFrame, version: int) -> DataFrame:
    """One row for each line of ``docs (id, text)`` that is long enough."""
    lines = docs.where("id IS NOT NULL").select(F.col("id").cast("long").alias("id"), F.posexplode(lines_of(F.col("text"))).alias("place", "line"))
    keyed = lines.select("id", "place", line_key(F.col("line")).alias("line")).where(F.char_length("line") >= LEAST_LENGTH)
    return keyed.select(
        F.xxhash64("line").alias("key"), F.xxhash64(F.lit(1), "line").alias("check"), "id", "place", F.lit(version).alias("version")
    )


def counted(refs: DataFrame, version: int) -> DataFrame:
    """How many lines refer to each key, and its smallest and largest document."""
    found = refs.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("first"), F.max("id").alias("last"))
    return found.withColumn("version", F.lit(version))


def shard_of(shards: int) -> Column:
    """The shard of a key: its leading bits."""
    bits = shards.bit_length() - 1
    return F.shiftrightunsigned("key", 64 - bits).cast("int") if bits else F.lit(0)


def _filter_of(rows: pa.Table) -> CuckooFilter:
    return CuckooFilter(BITS, rows.column("slots")[0].as_py() if rows.num_rows else None)


def _keys(rows: pa.Table) -> np.ndarray:
    return rows.column("key").to_numpy()


def _probed(lines: pa.Table, filters: pa.Table) -> pa.Table:
    """Lines of one shard, with whether the store may have them."""
    known = _filter_of(filters).contains(_keys(lines)) if lines.num_rows else np.zeros(0, dtype=bool)
    return lines.drop_columns("shard").append_column("known", pa.array(known))


def _changed(shards: int, taken_out: bool):
    def run(key: tuple, lines: pa.Table, filters: pa.Table) -> pa.Table:
        """The filter of one shard with its lines added or taken out."""
        content = _filter_of(filters)
        (content.remove if taken_out else content.add)(_keys(lines))
        return pa.table({"shard": pa.array([key[0].as_py()], pa.int32()), "shards": pa.array([shards], pa.int32()), "slots": [content.tobytes()]})

    return run


@dataclass
class LineStore:
    """The newest whole version of the store in ``path``; 0 if it is empty."""

    spark: SparkSession
    path: str

    def __post_init__(self) -> None:
        ship_package(self.spark)
        self.version = 0
        while path_exists(self.spark, f"{self._folder(self.version + 1)}/filters/_SUCCESS"):
            self.version += 1

    def _folder(self, version: int) -> str:
        return f"{self.path}/version-{version:06d}"

    def _read(self, name: str, schema: str, version: int | None = None) -> DataFrame:
        """A table of one version, or what all versions have added to it."""
        versions = range(1, self.version + 1) if version is None else [version]
        paths = [f"{self._folder(v)}/{name}" for v in versions]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def _write(self, rows: DataFrame, name: str, schema: str) -> DataFrame:
        """Writes a table of the next version. The filters come last."""
        path = f"{self._folder(self.version + 1)}/{name}"
        rows.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(schema).parquet(path)

    def counts(self) -> DataFrame:
        """``key, check, n, first, last`` of every line that documents have."""
        return self._read("counts", COUNTS, self.version) if self.version else self._read("counts", COUNTS)

    def _references(self) -> DataFrame:
        """Lines of the documents that were not removed since."""
        gone = self._read("removed", REMOVED).groupBy("id").agg(F.max("version").alias("until"))
        refs = self._read("references", REFERENCES)
        return refs.join(gone, (refs.id == gone.id) & (gone.until >= refs.version), "left_anti")

    def _filters(self, counts: DataFrame, changed: DataFrame, taken_out: bool) -> DataFrame:
        """The filters after keys were added or taken out. If the lines no
        longer fit, more shards are filled anew from the exact table."""
        room, shards = int((SLOTS << BITS) * MOST_FULL * 0.9), 1
        while shards * room < counts.count():
            shards *= 2
        old = self._read("filters", FILTERS, self.version) if self.version else None
        last = old.select("shards").first() if old is not None else None
        if last is None or last.shards < shards:
            changed, taken_out, old = counts, False, self.spark.createDataFrame([], FILTERS)
        else:
            shards = last.shards
        lines = changed.select("key", shard_of(shards).alias("shard"))
        return lines.groupBy("shard").cogroup(old.groupBy("shard")).applyInArrow(_changed(shards, taken_out), FILTERS)

    def add(self, docs: DataFrame) -> None:
        """Adds the documents ``docs (id, text)``. Their ids must be new to the
        store, or have been removed; rows without one are passed over."""
        now = self.version + 1
        lines = counted(self._write(references(docs, now), "references", REFERENCES), now)
        if self.version:
            filters = self._read("filters", FILTERS, self.version)
            shards = filters.select("shards").first()
            sharded = lines.withColumn("shard", shard_of(shards.shards if shards else 1)).groupBy("shard")
            probed = written(sharded.cogroup(filters.groupBy("shard")).applyInArrow(_probed, f"{COUNTS}, known BOOLEAN"), "lines")
            old, known = self.counts().alias("a"), probed.where("known").alias("b")
            both = old.join(known, [F.col(f"a.{c}") == F.col(f"b.{c}") for c in KEY], "full_outer").select(
                *[F.coalesce(f"a.{c}", f"b.{c}").alias(c) for c in KEY],
                (F.coalesce("a.n", F.lit(0)) + F.coalesce("b.n", F.lit(0))).alias("n"),
                F.least("a.first", "b.first").alias("first"),
                F.greatest("a.last", "b.last").alias("last"),
                F.coalesce("a.version", "b.version").alias("version"),
            )
            lines = both.union(probed.where("NOT known").drop("known"))
        counts = self._write(lines, "counts", COUNTS)
        self._write(self.spark.createDataFrame([], REMOVED), "removed", REMOVED)
        self._write(self._filters(counts, counts.where(F.col("version") == now), False), "filters", FILTERS)
        self.version = now

    def remove(self, ids: DataFrame) -> None:
        """Takes the documents ``ids (id)`` out again, as if they had never
        been added. Ids that the store does not have change nothing."""
        now = self.version + 1
        gone = self._write(ids.select(F.col("id").cast("long").alias("id")).distinct().withColumn("version", F.lit(now - 1)), "removed", REMOVED)
        refs = self._references()
        touched = written(refs.join(gone, "id", "left_semi").select(*KEY).distinct(), "touched")
        left = written(counted(refs.join(gone, "id", "left_anti").join(touched, KEY, "left_semi"), now), "left")
        counts = self._write(self.counts().join(touched, KEY, "left_anti").union(left), "counts", COUNTS)
        self._write(self.spark.createDataFrame([], REFERENCES), "references", REFERENCES)
        self._write(self._filters(counts, touched.join(left, KEY, "left_anti"), True), "filters", FILTERS)
        self.version = now

    def deduplicated(self, docs: DataFrame) -> DataFrame:
        """``(id, kept, n_lines, dropped)`` for every row of ``docs (id, text)``,
        whose documents the store must have.

        A line of at least :data:`LEAST_LENGTH` characters goes if a document
        with a smaller id has it. ``kept`` holds the other lines; ``dropped`` the
        places of those that went, from 0. A row without an id keeps all."""
        repeated = self.counts().where("first < last").select(*KEY, "first")
        lost = self._references().join(repeated, KEY).where("id > first").groupBy("id").agg(F.array_sort(F.collect_set("place")).alias("dropped"))
        lines = docs.select(F.col("id").cast("long").alias("id"), lines_of(F.col("text")).alias("lines")).join(lost, "id", "left")
        whole = lines.withColumn("dropped", F.coalesce("dropped", F.array().cast("array<int>")))
        edges = whole.withColumn("edges", F.concat(F.array(F.lit(-1)), "dropped", F.array(F.size("lines"))))
        between = F.expr("flatten(transform(slice(edges, 1, size(edges) - 1), (edge, i) -> slice(lines, edge + 2, edges[i + 1] - edge - 1)))")
        kept = F.when(F.size("dropped") > 0, between).otherwise(F.col("lines"))
        return edges.select("id", F.array_join(kept, "\n").alias("kept"), F.size("lines").cast("long").alias("n_lines"), "dropped")
