"""Language identification: multinomial naive Bayes over hashed character
n-grams, scored in batches with NumPy."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segmenter.llm.textscan import LOWER, SEPARATOR, slices
from segmenter.session import ship_package

#: Hash buckets of the n-grams; the table has this many rows per language.
BUCKETS = 1 << 16
#: Lengths of the n-grams, in characters.
ORDERS = (2, 3)
FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype=np.uint64)
UNDETERMINED = "und"
#: Steps in which the part of a language's rows to learn from is set.
HASHES = 1 << 40


def characters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One number per character of UTF-8 ``data``, and where each begins.
    A-Z count as a-z, any white space as a blank."""
    data = np.where(SEPARATOR[data], np.uint8(0x20), LOWER[data])
    starts = np.flatnonzero((data & 0xC0) != 0x80)
    values = data[starts].astype(np.uint64)
    padded = np.r_[data, np.zeros(3, dtype=np.uint8)]
    more = np.flatnonzero(values >= 0xC0)
    at = starts[more]
    wide = values[more]
    for j, least in ((1, 0xC0), (2, 0xE0), (3, 0xF0)):
        wide += np.where(values[more] >= least, padded[at + j].astype(np.uint64) << np.uint64(8 * j), np.uint64(0))
    values[more] = wide
    return values, starts


def ngram_buckets(values: np.ndarray, order: int) -> np.ndarray:
    """Hash bucket of the n-gram that begins at each character."""
    n = len(values) - order + 1
    if n <= 0:
        return np.zeros(0, dtype=np.int64)
    hashed = values[:n] * FACTORS[0] + np.uint64(order)
    for j in range(1, order):
        hashed = (hashed ^ (hashed >> np.uint64(29))) * FACTORS[j] + values[j : n + j]
    hashed = (hashed ^ (hashed >> np.uint64(32))) * FACTORS[0]
    return (hashed >> np.uint64(48)).astype(np.int64) % BUCKETS


def _documents(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Slices as characters: first row, end row, characters, offsets."""
    for first, end, data, offsets in slices(column):
        values, starts = characters(data)
        yield first, end, values, np.searchsorted(starts, offsets)


def _counts(languages: list[str]):
    """Per task, the n-grams seen in each language."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(len(languages) * BUCKETS, dtype=np.int64)
        number = {name: i for i, name in enumerate(languages)}
        for batch in batches:
            labels = np.array([number[x] for x in batch.column(1).to_pylist()])
            for first, end, values, offsets in _documents(batch.column(0)):
                base = np.repeat(labels[first:end] * BUCKETS, np.diff(offsets))
                for order in ORDERS:
                    found = ngram_buckets(values, order)
                    cells += np.bincount(base[: len(found)] + found, minlength=len(cells))
        seen = np.flatnonzero(cells)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(cells[seen])], names=["cell", "n"])

    return run


@dataclass
class LanguageModel:
    """Languages, the log-probability of each (n-gram bucket, language), and
    the log prior of each language."""

    languages: list[str]
    weights: np.ndarray
    prior: np.ndarray


def equal_shares(sizes: dict[str, int], max_rows: int) -> dict[str, float]:
    """The part of each language's rows to learn from. Languages share
    ``max_rows`` equally; what small ones leave goes to the others."""
    rates, left = {}, max_rows
    for done, name in enumerate(sorted(sizes, key=lambda x: (sizes[x], x))):
        rows = min(sizes[name], left / (len(sizes) - done))
        rates[name] = rows / sizes[name]
        left -= rows
    return rates


def fit(texts: DataFrame, text_col: str, lang_col: str, max_rows: int = 50_000, smoothing: float = 0.5) -> LanguageModel:
    """Learns from about ``max_rows`` of the rows that have a text and a
    language, chosen by the hash of their text. Each language has an equal
    share, so that rare ones are learned from all their rows."""
    spark: SparkSession = texts.sparkSession
    ship_package(spark)
    known = texts.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    sizes = dict(known.groupBy("lang").count().collect())
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0), dtype=np.float32), np.zeros(0))
    total = sum(sizes.values())
    limits = [F.lit(x) for name, rate in equal_shares(sizes, max_rows).items() if rate < 1 for x in (name, int(rate * HASHES))]
    chosen = known
    if limits:
        limit = F.coalesce(F.create_map(*limits)[F.col("lang")], F.lit(HASHES))
        chosen = known.where(F.pmod(F.xxhash64("text"), F.lit(HASHES)) < limit)
    cells = chosen.mapInArrow(_counts(languages), "cell LONG, n LONG").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.full(len(languages) * BUCKETS, smoothing)
    counts[cells.column("cell").to_numpy()] += cells.column("n").to_numpy()
    counts = counts.reshape(len(languages), BUCKETS)
    weights = np.log(counts / counts.sum(axis=1, keepdims=True)).T
    prior = np.log(np.array([sizes[x] for x in languages]) / total)
    return LanguageModel(languages, np.ascontiguousarray(weights, dtype=np.float32), prior)


def score_texts(column: pa.Array, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Number of the most probable language of each text, and its posterior
    probability."""
    best, score = np.zeros(len(column), dtype=np.int64), np.zeros(len(column))
    for first, end, values, offsets in _documents(column):
        logs = np.tile(model.prior, (end - first, 1))
        for order in ORDERS:
            found = ngram_buckets(values, order)
            # n-grams that run on into the next text belong to neither
            starts, ends = np.minimum(offsets[:-1], len(found)), np.maximum(offsets[1:] - order + 1, offsets[:-1])
            some = np.flatnonzero(ends > starts)
            if len(some):
                cuts = np.stack([starts[some], ends[some]], axis=1).ravel()
                gathered = np.concatenate([model.weights[found], np.zeros((1, len(model.languages)), dtype=np.float32)])
                logs[some] += np.add.reduceat(gathered, cuts, axis=0, dtype=np.float64)[::2]
        top = logs.argmax(axis=1)
        best[first:end] = top
        score[first:end] = 1 / np.exp(logs - logs.max(axis=1, keepdims=True)).sum(axis=1)
    return best, score


def identify(text: Column, model: LanguageModel, spark: SparkSession) -> Column:
    """A struct ``lang STRING, score DOUBLE`` for each text.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text if the model has seen no language."""
    if not model.languages:
        return F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    def predict(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = pa.array(shared.value.languages)
        for part in parts:
            best, score = score_texts(part, shared.value)
            yield pa.StructArray.from_arrays([names.take(pa.array(best)), pa.array(score)], names=["lang", "score"])

    predict.__annotations__ = {"parts": Iterator[pa.Array], "return": Iterator[pa.Array]}
    found = F.arrow_udf(predict, "lang STRING, score DOUBLE")(text)
    none = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), found).otherwise(none)
