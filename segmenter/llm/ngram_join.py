"""Similarity join of texts on their word n-grams.

Two texts link when the Jaccard similarity of their n-gram sets reaches a
threshold. The join is exact:

1. Every distinct n-gram of every text goes, as a hash in packed form, to the
   task that counts it. An n-gram of one text only can be in no intersection,
   so only the others return to their texts, with their frequency. A text whose
   returned n-grams are fewer than the threshold asks for has no link.
2. The n-grams of the remaining texts are put in one global order, rare ones
   first. Similar texts share an n-gram in the first part of that order, which
   gives groups of texts outside which no link can lead.
3. The sets of each group meet in a trie (:mod:`segmenter.llm.ngram_trie`).
   Groups above a task's share of all sets are cut into chunks. Each chunk also
   holds the group's first text, which connects most of a large group of near
   copies; what stays unconnected is then held against the other chunks too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmenter.llm import exchange
from segmenter.llm.components import components
from segmenter.llm.ngram_trie import beginning, group_links
from segmenter.llm.scratch import written
from segmenter.llm.textscan import mix, shingles, slices, split_words
from segmenter.session import ship_package

#: Most bytes of n-gram keys that one chunk of a group holds on average.
CHUNK_BYTES = 16 << 20
TOKENS, SIZES = 0, 1


def _scan(size: int, buckets: int):
    """Texts to packed (n-gram, id) and (id, set size) records."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, owners, ids, counts, held = [], [], [], [], 0

        def flush() -> Iterator[pa.RecordBatch]:
            if keys:
                yield from exchange.pack(np.concatenate(keys), np.concatenate(owners), None, buckets, TOKENS)
            if ids:
                own = np.array(ids, dtype=np.int64)
                yield from exchange.pack(exchange.id_keys(own), own, np.array(counts, dtype=np.int64), buckets, SIZES)

        for batch in batches:
            doc_ids = batch.column(0).to_numpy()
            for first, end, data, offsets in slices(batch.column(1)):
                runs, bounds = shingles(split_words(data, offsets), size)
                for i in range(end - first):
                    own = np.unique(runs[bounds[i] : bounds[i + 1]])
                    keys.append(own)
                    ids.append(doc_ids[first + i])
                    counts.append(len(own))
                owners.append(np.repeat(doc_ids[first:end], counts[len(counts) - (end - first) :]))
                held += len(owners[-1])
                if held >= exchange.FLUSH:
                    yield from flush()
                    keys, owners, ids, counts, held = [], [], [], [], 0
        yield from flush()

    return run


def _shared(buckets: int):
    """Keeps n-grams of at least two texts, and sends them to their texts as
    ordered keys: eight bits for the frequency, the others from the hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        owners, ordered, held = [], [], 0

        def flush() -> Iterator[pa.RecordBatch]:
            if owners:
                own = np.concatenate(owners)
                yield from exchange.pack(exchange.id_keys(own), own, np.concatenate(ordered), buckets, TOKENS)

        for rows in exchange.by_bucket(batches):
            sizes = [tuple(r[name] for name in exchange.ARROW.names) for r in rows if r["kind"] == SIZES]
            if sizes:
                yield exchange.batch_of(sizes)
            rows = [r for r in rows if r["kind"] == TOKENS]
            if not rows:
                continue
            keys, ids, _ = exchange.joined(rows)
            new = np.r_[True, (keys[1:] != keys[:-1]) | (ids[1:] != ids[:-1])]
            keys, ids = keys[new], ids[new]
            starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
            frequency = np.diff(np.r_[starts, len(keys)])
            common = np.repeat(frequency >= 2, frequency)
            rank = np.minimum(255, 8 * np.log2(frequency)).astype(np.uint64)
            rank = np.repeat(rank, frequency)[common]
            owners.append(ids[common])
            ordered.append(((rank << np.uint64(56)) | (keys[common] >> np.uint64(8))).view(np.int64))
            held += len(owners[-1])
            if held >= exchange.FLUSH:
                yield from flush()
                owners, ordered, held = [], [], 0
        yield from flush()

    return run


def _sets(percent: int):
    """Packed records back to one row per text: its set size and, if links
    are possible, its ordered keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in exchange.by_bucket(batches):
            _, ids, sizes = exchange.joined([r for r in rows if r["kind"] == SIZES])
            ids, first = np.unique(ids, return_index=True)
            sizes = sizes[first]
            tokens = [r for r in rows if r["kind"] == TOKENS]
            keys: list[bytes | None] = [None] * len(ids)
            if tokens:
                parts = [exchange.unpack(r) for r in tokens]
                owner = np.concatenate([p[1] for p in parts])
                token = np.concatenate([p[2] for p in parts]).view(np.uint64)
                order = np.lexsort((token, owner))
                owner, token = owner[order], token[order]
                lo, hi = np.searchsorted(owner, ids), np.searchsorted(owner, ids, side="right")
                for i in np.flatnonzero((hi > lo) & (100 * (hi - lo) >= percent * sizes)):
                    keys[i] = token[lo[i] : hi[i]].tobytes()
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids), pa.array(sizes), pa.array(keys, pa.binary())], names=["id", "n_shingles", "keys"]
            )

    return run


def _prefixes(percent: int, buckets: int):
    """The first keys of each set, one of which any similar set shares."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, ids, held = [], [], 0
        for batch in batches:
            for doc_id, size, data in zip(*(batch.column(i).to_pylist() for i in range(3))):
                own = beginning(np.frombuffer(data, dtype=np.uint64), size, percent)
                keys.append(own)
                ids.append(np.full(len(own), doc_id, dtype=np.int64))
                held += len(own)
            if held >= exchange.FLUSH:
                yield from exchange.pack(mix(np.concatenate(keys)), np.concatenate(ids), None, buckets)
                keys, ids, held = [], [], 0
        if keys:
            yield from exchange.pack(mix(np.concatenate(keys)), np.concatenate(ids), None, buckets)

    return run


def _meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each n-gram, edges from its texts to the one with the least id."""
    for rows in exchange.by_bucket(batches):
        keys, ids, _ = exchange.joined(rows)
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        least = np.repeat(ids[starts], np.diff(np.r_[starts, len(keys)]))
        pairs = np.unique(np.stack([ids, least], axis=1)[ids != least], axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])


def _links(percent: int):
    """Links within each (group, part, chunk), whose rows come together."""

    def solve(rows: list[tuple]) -> list[tuple[int, int]]:
        rows.sort(key=lambda r: (not r[0], r[1]))  # the group's first text leads
        sizes = np.array([r[2] for r in rows], dtype=np.int64)
        sets = [np.frombuffer(r[3], dtype=np.uint64) for r in rows]
        stored = None if rows[0][4] is None else np.array([r[4] for r in rows])
        return [(rows[a][1], rows[b][1]) for a, b in group_links(sizes, sets, percent, stored)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, rows, links = None, [], []
        for batch in batches:
            for component, part, chunk, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if (component, part, chunk) != group:
                    if len(rows) > 1:
                        links += solve(rows)
                    group, rows = (component, part, chunk), []
                rows.append((row[0] == component, *row))
            yield _edges(links)
            links = []
        if len(rows) > 1:
            links += solve(rows)
        yield _edges(links)

    return run


def _edges(links: list[tuple[int, int]]) -> pa.RecordBatch:
    a, b = zip(*links) if links else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])


def _joined_links(members: DataFrame, percent: int) -> DataFrame:
    """``members``: component, part, chunk, id, n_shingles, keys, stored."""
    place = ["component_id", "part", "chunk"]
    partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    together = members.repartition(partitions, *place).sortWithinPartitions(*place)
    return together.mapInArrow(_links(percent), "a LONG, b LONG")


def similar_components(texts: DataFrame, id_col: str, text_col: str, size: int = 5, percent: int = 75) -> DataFrame:
    """``(id, n_shingles, component_id)`` for every row of ``texts``.

    ``n_shingles`` is the number of distinct runs of ``size`` words (the whole
    text, if it is shorter); ``component_id`` the smallest id that links reach,
    where a link means 100 * intersection >= ``percent`` * union. Only A-Z are
    lower-cased; words end at ASCII white space. A null or empty text, or one
    without words, has no n-gram and no link. Rows without an id are left out;
    a row that is repeated counts once. Other columns are ignored."""
    spark: SparkSession = texts.sparkSession
    ship_package(spark)
    buckets = exchange.bucket_count(spark)
    source = texts.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    packed = exchange.gathered(source.mapInArrow(_scan(size, buckets), exchange.PACKED))
    returned = exchange.gathered(packed.mapInArrow(_shared(buckets), exchange.PACKED))
    sets = written(returned.mapInArrow(_sets(percent), "id LONG, n_shingles LONG, keys BINARY"), "ngram-sets")

    possible = sets.where("keys IS NOT NULL")
    prefixes = exchange.gathered(possible.mapInArrow(_prefixes(percent, buckets), exchange.PACKED))
    groups = components(prefixes.mapInArrow(_meetings, "a LONG, b LONG"))

    weights = possible.select("id", F.length("keys").alias("bytes")).join(groups, "id")
    weights = written(weights.groupBy("component_id").agg(F.sum("bytes").alias("bytes")), "ngram-groups")
    total = weights.agg(F.sum("bytes")).first()[0] or 1
    share = min(CHUNK_BYTES, total / int(spark.conf.get("spark.sql.shuffle.partitions")))
    chunks = weights.select("component_id", F.ceil(F.col("bytes") / share).cast("int").alias("chunks"))
    members = groups.join(chunks, "component_id").join(possible, "id")
    members = members.withColumn("own", F.pmod(F.xxhash64("id"), F.col("chunks")).cast("int"))
    every = F.sequence(F.lit(0), F.col("chunks") - 1)
    columns = ["component_id", "part", "chunk", "id", "n_shingles", "keys", "stored"]
    first = members.withColumns({"part": F.lit(0), "stored": F.lit(None).cast("boolean")}).withColumn(
        "chunk", F.explode(F.when(F.col("id") == F.col("component_id"), every).otherwise(F.array("own")))
    )
    links = written(_joined_links(first.select(*columns), percent), "ngram-links")

    # Across the chunks of a large group: what its first text does not reach.
    final = components(links)
    large = members.where("chunks > 1")
    reached = final.withColumnRenamed("component_id", "near")
    apart = large.join(reached, "id", "left").where("coalesce(near, id) <> component_id").drop("near")
    parts = apart.groupBy("component_id").agg(F.ceil(F.sum(F.length("keys")) / share).cast("int").alias("parts"))
    parts = written(parts, "ngram-parts")
    if not parts.isEmpty():
        stored = apart.join(parts, "component_id").withColumns(
            {"part": F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"), "stored": F.lit(True)}
        )
        stored = stored.withColumn("chunk", F.explode(every))
        probes = large.join(parts, "component_id").withColumns({"chunk": F.col("own"), "stored": F.lit(False)})
        probes = probes.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        across = _joined_links(stored.select(*columns).union(probes.select(*columns)), percent)
        final = components(links.union(across))
    return sets.select("id", "n_shingles").join(final, "id", "left").withColumn(
        "component_id", F.coalesce("component_id", "id")
    )
