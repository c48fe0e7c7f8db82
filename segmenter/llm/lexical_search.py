"""Exact ranked search for words, over documents ordered by vector length.

A document's vector has, for each of its terms, the weight that a match adds to
its score; a query's vector marks its terms. Both are scaled by the root of the
term's rarity, so that their inner product is the score. Every task cuts its
documents into buckets of falling vector length. A query leaves a task as soon as
the longest vector of a bucket could not reach its k-th best score by the
Cauchy-Schwarz inequality. Within a bucket, the coordinates of the query's rarest
terms are looked up and the rest is bounded by the lengths that remain. What is
left is scored in whole numbers.

Texts are read once, for the counts of the terms that queries ask for. Queries go
through in blocks, so that what is broadcast does not grow with them."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segmenter.llm.scratch import written
from segmenter.llm.textscan import slices, split_words
from segmenter.session import ship_package

#: Bytes that separate terms: all ASCII characters but letters and digits.
BREAKS = np.ones(256, dtype=bool)
BREAKS[0x30:0x3A] = BREAKS[0x41:0x5B] = BREAKS[0x61:0x7B] = BREAKS[0x80:] = False
#: Terms of the queries that are searched together.
BLOCK_TERMS = 200_000
#: Documents of a bucket.
BUCKET = 2048
#: Share of a query's squared length that its looked-up terms have.
FOCUS = 0.6
#: Documents that give the first thresholds.
PREVIEW = 20_000
VECTORS = "id LONG, size LONG, terms BINARY, counts BINARY"
#: Slack for rounding in the bounds; scores themselves are whole numbers.
SLACK = 1 + 1e-9


@dataclass
class Queries:
    """A block of queries: ids, sorted hashes of all their terms, and the
    numbers of each one's terms."""

    ids: list[int]
    hashes: np.ndarray
    terms: list[np.ndarray]


def query_blocks(queries: DataFrame) -> Iterator[Queries]:
    """Rows that share an id are one query."""
    ordered = queries.where("id IS NOT NULL").select("id", F.coalesce("text", F.lit("")).alias("text")).orderBy("id")
    ids, found, held = [], [], 0
    for key, rows in groupby(ordered.toLocalIterator(), key=lambda row: row.id):
        data = np.frombuffer(" ".join(row.text for row in rows).encode(), dtype=np.uint8)
        own = np.unique(split_words(data, np.array([0, len(data)]), BREAKS).hashes)
        if len(own):
            ids.append(key)
            found.append(own)
            held += len(own)
        if held >= BLOCK_TERMS:
            yield _block(ids, found)
            ids, found, held = [], [], 0
    if ids:
        yield _block(ids, found)


def _block(ids: list[int], found: list[np.ndarray]) -> Queries:
    hashes = np.unique(np.concatenate(found))
    return Queries(ids, hashes, [np.searchsorted(hashes, own) for own in found])


def _vectors(shared):
    """The counts of the queries' terms in each text that has any term."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = shared.value.hashes
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for first, end, data, offsets in slices(batch.column(1)):
                words = split_words(data, offsets, BREAKS)
                sizes = np.diff(words.bounds)
                place = np.minimum(np.searchsorted(hashes, words.hashes), len(hashes) - 1)
                hit = np.flatnonzero(hashes[place] == words.hashes)
                text = np.repeat(np.arange(end - first), sizes)[hit]
                pairs, counts = np.unique(text * len(hashes) + place[hit], return_counts=True)
                cuts = np.searchsorted(pairs, np.arange(end - first + 1) * len(hashes))
                terms, counts = (pairs % len(hashes)).astype(np.int32), counts.astype(np.int32)
                some = np.flatnonzero(sizes)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[first:end][some]), pa.array(sizes[some])]
                    + [pa.array([x[cuts[i] : cuts[i + 1]].tobytes() for i in some], pa.binary()) for x in (terms, counts)],
                    names=["id", "size", "terms", "counts"],
                )

    return run


def _holders(n_terms: int):
    """Per task, the number of documents with each term."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(n_terms, dtype=np.int64)
        for batch in batches:
            held += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), dtype=np.int32), minlength=n_terms)
        seen = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(held[seen])], names=["term", "n"])

    return run


@dataclass
class Corpus:
    """Documents with a term, all their terms, and each query term's weight."""

    documents: int
    length: int
    weights: np.ndarray


def corpus_of(vectors: DataFrame, queries: Queries) -> Corpus:
    n, total = vectors.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    held = np.zeros(len(queries.hashes))
    counts = vectors.select("terms").mapInArrow(_holders(len(held)), "term LONG, n LONG").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    held[counts.column("term").to_numpy()] = counts.column("n").to_numpy()
    return Corpus(n, total, np.floor(1000 * np.log((2 * n + 2) / (2 * held + 1))).astype(np.int64))


class Bucket:
    """Documents of similar vector length, by document and by term."""

    def __init__(self, docs: np.ndarray, cuts: np.ndarray, terms: np.ndarray, parts: np.ndarray, weights: np.ndarray, norms: np.ndarray) -> None:
        sizes = np.diff(cuts)[docs]
        self.cuts = np.r_[0, np.cumsum(sizes)]
        inner = np.arange(self.cuts[-1]) + np.repeat(cuts[docs] - self.cuts[:-1], sizes)
        self.terms, self.norms = terms[inner], norms[docs]
        self.scores = weights[self.terms] * parts[inner]
        self.coordinates = np.sqrt(weights[self.terms]) * parts[inner]
        order = np.argsort(self.terms, kind="stable")
        self.sorted = self.terms[order]
        self.order = order
        self.owner = np.repeat(np.arange(len(docs)), sizes)

    def candidates(self, focus: np.ndarray, roots: np.ndarray, rest: float, least: float) -> np.ndarray:
        """Documents whose score can reach ``least``: the terms in ``focus``
        are looked up, and the other coordinates bounded by their length."""
        starts, ends = np.searchsorted(self.sorted, focus), np.searchsorted(self.sorted, focus, side="right")
        sizes = ends - starts
        at = self.order[np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)]
        own, n = self.coordinates[at], len(self.norms)
        known = np.bincount(self.owner[at], weights=own * np.repeat(roots, sizes), minlength=n)
        square = np.bincount(self.owner[at], weights=own * own, minlength=n)
        left = np.sqrt(np.maximum(self.norms**2 * SLACK - square, 0.0))
        return np.flatnonzero((known + rest * left) * SLACK >= least)

    def score(self, docs: np.ndarray, asked: np.ndarray) -> np.ndarray:
        """Exact scores of ``docs`` for the terms that ``asked`` marks."""
        sizes = self.cuts[docs + 1] - self.cuts[docs]
        ends = np.cumsum(sizes)
        at = np.arange(sizes.sum()) + np.repeat(self.cuts[docs] - (ends - sizes), sizes)
        sums = np.r_[0, np.cumsum(np.where(asked[self.terms[at]], self.scores[at], 0))]
        return sums[ends] - sums[ends - sizes]


def _best(shared, k: int):
    """Per task, each query's ``k`` best documents that reach its threshold."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, corpus, floors = shared.value
        weights = corpus.weights
        best = [(np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)) for _ in queries.ids]
        least = floors.copy()
        plans = []
        for terms in queries.terms:
            falling = terms[np.argsort(-weights[terms], kind="stable")]
            running = np.cumsum(weights[falling])
            n = int(np.searchsorted(running, FOCUS * running[-1])) + 1
            focus = np.sort(falling[:n])
            asked = np.zeros(len(weights), dtype=bool)
            asked[terms] = True
            plans.append((focus, np.sqrt(weights[focus]), np.sqrt(weights[falling[n:]].sum()), np.sqrt(running[-1]), asked))
        for batch in batches:
            ids, sizes = (batch.column(i).to_numpy() for i in (0, 1))
            terms, counts = (np.frombuffer(b"".join(batch.column(i).to_pylist()), dtype=np.int32).astype(np.int64) for i in (2, 3))
            own = np.array([len(x) // 4 for x in batch.column(2).to_pylist()], dtype=np.int64)
            cuts = np.r_[0, np.cumsum(own)]
            length = 50 + 50 * sizes * corpus.documents // corpus.length
            parts = 1_000_000_000 * counts // (1000 * counts + 20 * np.repeat(length, own))
            norms = np.sqrt(np.bincount(np.repeat(np.arange(len(ids)), own), weights=weights[terms] * parts.astype(float) ** 2, minlength=len(ids)))
            order = np.argsort(-norms, kind="stable")
            live = range(len(queries.ids))
            for at in range(0, len(order), BUCKET):
                docs = order[at : at + BUCKET]
                live = [q for q in live if plans[q][3] * norms[docs[0]] * SLACK >= least[q]]
                if not live:
                    break
                bucket = Bucket(docs, cuts, terms, parts, weights, norms)
                for q in live:
                    focus, roots, rest, _, asked = plans[q]
                    found = bucket.candidates(focus, roots, rest, least[q])
                    scores = bucket.score(found, asked)
                    good = scores >= least[q]
                    if not good.any():
                        continue
                    scores, names = np.r_[best[q][0], scores[good]], np.r_[best[q][1], ids[docs[found[good]]]]
                    top = np.lexsort((names, -scores))[:k]
                    best[q] = scores[top], names[top]
                    if len(top) == k:
                        least[q] = max(least[q], best[q][0][-1])
        rows = [np.repeat(queries.ids, [len(b[0]) for b in best]).astype(np.int64)] + [np.concatenate([b[i] for b in best]) for i in (1, 0)]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in rows], names=["query_id", "id", "score"])

    return run


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def search(docs: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``(query_id, rank, id, score)``: the ``k`` documents of ``docs (id,
    text)`` that score highest for each query of ``queries (id, text)``.

    Terms are runs of letters, digits and all characters beyond ASCII; A-Z
    count as a-z. A term weighs by its rarity, and its occurrences count the
    less the more there are and the longer the document is. Only scores above
    0 are given, ties by smaller id. Texts without a term, and rows without an
    id, take no part; a document row that is repeated is found repeatedly."""
    spark = docs.sparkSession
    ship_package(spark)
    source = docs.where("id IS NOT NULL AND text IS NOT NULL").select(F.col("id").cast("long").alias("id"), "text")
    results = [spark.createDataFrame([], "query_id LONG, rank INT, id LONG, score LONG")]
    for block in query_blocks(queries):
        asked = spark.sparkContext.broadcast(block)
        vectors = written(source.mapInArrow(_vectors(asked), VECTORS), "vectors")
        corpus = corpus_of(vectors, block)
        if not corpus.documents:
            continue
        # Scores that k documents of a sample reach are a lower bound for those of all.
        floors = np.ones(len(block.ids), dtype=np.int64)
        part = min(1.0, PREVIEW / corpus.documents)
        if part < 0.5:
            first = vectors.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(part * (1 << 30)))
            seen = first.mapInArrow(_best(spark.sparkContext.broadcast((block, corpus, floors)), k), "query_id LONG, id LONG, score LONG")
            number = {key: i for i, key in enumerate(block.ids)}
            for row in _ranked(seen, k).where(F.col("rank") == k).collect():
                floors[number[row.query_id]] = row.score
        found = vectors.mapInArrow(_best(spark.sparkContext.broadcast((block, corpus, floors)), k), "query_id LONG, id LONG, score LONG")
        results.append(written(_ranked(found, k), "ranked"))
    whole = results[0]
    for part in results[1:]:
        whole = whole.union(part)
    return whole
