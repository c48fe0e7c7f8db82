"""Toxicity scores: gradient-boosted trees over dense features of a text,
calibrated with isotonic regression."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segmenter.llm.scratch import written
from segmenter.llm.textscan import BYTE_VALUES, LOWER, POWERS, SEPARATOR, Words, mix, slices, split_words
from segmenter.session import ship_package

#: Insults of common moderation lists. Training adds the words that its
#: labelled texts show to be typical.
INSULTS = ["idiot", "moron", "stupid", "loser", "pathetic", "worthless", "trash", "clown", "dumb", "scum"]
#: Second-person words of English, German, French and Spanish.
SECOND_PERSON = ["you", "your", "yours", "du", "dich", "dir", "dein", "tu", "te", "toi", "ton", "vous", "votre", "usted", "tus"]
#: Characters that stand for letters in disguised words.
DISGUISE = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "@": "a", "$": "s"}

FEATURES = [
    "insult_hits",
    "insult_rate",
    "typical_hits",
    "typical_rate",
    "near_second_person",
    "second_person_rate",
    "capital_rate",
    "exclamation_rate",
    "punctuation_rate",
    "disguise_rate",
    "disguised_hits",
    "log_words",
]
#: Characters of the word beginnings that training may find typical.
STEM = 4
#: Words on either side in which a second-person word counts as near.
WINDOW = 3

ASCII = np.arange(256)
LETTER = ((ASCII | 32) >= 97) & ((ASCII | 32) <= 122) & (ASCII < 128) | (ASCII >= 128)
CAPITAL = (ASCII >= 65) & (ASCII <= 90)
PLAIN = LOWER.copy()
for _sign, _letter in DISGUISE.items():
    PLAIN[ord(_sign)] = ord(_letter)
PUNCTUATION = (ASCII > 32) & (ASCII < 127) & ~LETTER & ~((ASCII >= 48) & (ASCII <= 57))


def word_hashes(words: list[str]) -> np.ndarray:
    """Sorted hashes of a word list."""
    data = " ".join(words).encode()
    found = split_words(np.frombuffer(data, dtype=np.uint8), np.array([0, len(data)]), ~LETTER)
    return np.sort(found.hashes)


def stem_hashes(data: np.ndarray, words: Words) -> np.ndarray:
    """Hash of the first :data:`STEM` characters of each word; 0 for words
    that have no more than those."""
    lead = np.r_[np.flatnonzero((data & 0xC0) != 0x80), np.full(STEM + 1, len(data) + 1)]
    first = np.searchsorted(lead, words.starts)
    cut = lead[first + STEM]
    longer = np.flatnonzero(cut < words.ends)
    up, down = POWERS.upto(len(data) + 1)
    sums = np.r_[np.uint64(0), np.cumsum(BYTE_VALUES[LOWER[data]] * up[:-1], dtype=np.uint64)]
    hashes = np.zeros(len(words.starts), dtype=np.uint64)
    starts = words.starts[longer]
    hashes[longer] = mix((sums[cut[longer]] - sums[starts]) * down[starts])
    return hashes


def among(hashes: np.ndarray, listed: np.ndarray) -> np.ndarray:
    if not len(listed):
        return np.zeros(len(hashes), dtype=bool)
    place = np.minimum(np.searchsorted(listed, hashes), len(listed) - 1)
    return listed[place] == hashes


def features(data: np.ndarray, offsets: np.ndarray, lists: tuple[np.ndarray, ...]) -> np.ndarray:
    """One row of :data:`FEATURES` for each text of a slice."""
    insults, typical, stems, persons = lists
    words: Words = split_words(data, offsets, ~LETTER)

    def per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return np.diff(np.r_[0, np.cumsum(flags)][bounds]).astype(np.float64)

    is_insult, is_typical, is_person = (among(words.hashes, x) for x in (insults, typical, persons))
    is_typical |= among(stem_hashes(data, words), stems)
    around = np.r_[0, np.cumsum(is_person)]
    position = np.flatnonzero(is_insult | is_typical)
    text = np.searchsorted(words.bounds, position, side="right") - 1
    low = np.maximum(position - WINDOW, words.bounds[text])
    high = np.minimum(position + WINDOW + 1, words.bounds[text + 1])
    near = np.zeros(len(words.hashes), dtype=bool)
    near[position] = around[high] > around[low]

    # Words with a sign or digit between letters, read with its letter.
    inner = np.zeros(len(data), dtype=bool)
    letter = LETTER[data]
    inner[1:-1] = ~letter[1:-1] & ~SEPARATOR[data[1:-1]] & letter[:-2] & letter[2:] & (data[1:-1] != 39) & (data[1:-1] != 45)
    starts = np.searchsorted(offsets, np.flatnonzero(inner), side="right") - 1
    hidden = np.zeros(len(offsets) - 1)
    disguised = np.flatnonzero(np.bincount(starts, minlength=len(offsets) - 1))
    for i in disguised:
        own = PLAIN[data[offsets[i] : offsets[i + 1]]]
        plain = split_words(own, np.array([0, len(own)]), ~LETTER)
        seen = np.count_nonzero(among(plain.hashes, insults) | among(plain.hashes, typical))
        known = np.count_nonzero((is_insult | is_typical)[words.bounds[i] : words.bounds[i + 1]])
        hidden[i] = max(0, seen - known)

    count = np.diff(words.bounds).astype(np.float64)
    size = np.maximum(np.diff(offsets), 1)
    some = np.maximum(count, 1)
    insult, usual = per_text(is_insult, words.bounds), per_text(is_typical, words.bounds)
    return np.stack(
        [
            insult,
            insult / some,
            usual,
            usual / some,
            per_text(near, words.bounds),
            per_text(is_person, words.bounds) / some,
            per_text(CAPITAL[data], offsets) / size,
            per_text(data == 33, offsets) / size,
            per_text(PUNCTUATION[data], offsets) / size,
            per_text(inner, offsets) / some,
            hidden,
            np.log1p(count),
        ],
        axis=1,
    )


def text_features(text: Column, typical: list[str], spark: SparkSession) -> Column:
    """The features of each text as ``ARRAY<DOUBLE>``; null counts as empty."""
    ship_package(spark)
    stems = word_hashes([term[:-1] for term in typical if term.endswith("*")])
    whole = word_hashes([term for term in typical if not term.endswith("*")])
    lists = (word_hashes(INSULTS), whole, stems, word_hashes(SECOND_PERSON))

    def run(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in parts:
            rows = [features(data, offsets, lists) for _, _, data, offsets in slices(part)]
            values = np.concatenate(rows).ravel() if rows else np.zeros(0)
            bounds = np.arange(len(part) + 1, dtype=np.int32) * len(FEATURES)
            yield pa.ListArray.from_arrays(pa.array(bounds), pa.array(values))

    run.__annotations__ = {"parts": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, "ARRAY<DOUBLE>")(F.coalesce(text, F.lit("")))


@dataclass
class ToxicityModel:
    """Typical words, trees and calibration; ``rate`` is the share of label 1,
    which is the score where only one label was seen."""

    typical: list[str]
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    rate: float


def typical_words(texts: DataFrame, share: float = 0.02, ratio: float = 5.0, most: int = 200) -> list[str]:
    """Words, and beginnings of words written as ``abcd*``, that mark label 1:
    found in at least ``share`` of its distinct texts (ten at least), and there
    ``ratio`` times as often as in the others. At most the ``most`` frequent."""
    texts = texts.groupBy(F.xxhash64("text")).agg(F.max("label").alias("label"), F.first("text").alias("text"))
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))
    stems = F.transform(F.filter(words, lambda w: F.length(w) > STEM), lambda w: F.concat(F.substring(w, 1, STEM), F.lit("*")))
    terms = texts.select("label", F.explode(F.array_union(words, stems)).alias("term")).where("term <> ''")
    sizes = texts.agg(F.sum("label").alias("n1"), F.sum(1 - F.col("label")).alias("n0")).first()
    counts = terms.groupBy("term").agg(F.sum("label").alias("c1"), F.sum(1 - F.col("label")).alias("c0"))
    n1, n0 = max(sizes.n1 or 0, 1), max(sizes.n0 or 0, 1)
    marked = (F.col("c1") >= max(10, share * n1)) & (F.col("c1") / n1 >= ratio * (F.col("c0") + 0.5) / n0)
    return [row.term for row in counts.where(marked).orderBy(F.desc("c1"), "term").limit(most).collect()]


def fit(texts: DataFrame, labels: DataFrame, max_rows: int = 20_000, trees: int = 15) -> ToxicityModel:
    """Learns from ``texts (id, text)`` and ``labels (id, label)``.

    At most about ``max_rows`` labelled rows are used, chosen by the hash of
    their id, so they can be broadcast to the texts and only their texts move.
    Rows without id, text or label are left out. A quarter of them only
    calibrates."""
    spark = texts.sparkSession
    labels = labels.where("id IS NOT NULL AND label IS NOT NULL").select("id", F.col("label").cast("int").alias("label"))
    share = int(min(1.0, max_rows / max(1, labels.count())) * (1 << 20))
    chosen = labels.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < share) if share < 1 << 20 else labels
    rows = texts.where("text IS NOT NULL").join(F.broadcast(chosen), "id").select("id", "text", "label")
    rows = written(rows, "toxicity-texts")
    typical = typical_words(rows)
    values = text_features(F.col("text"), typical, spark)
    sample = written(rows.select("id", F.col("label").cast("double").alias("label"), values.alias("values")).coalesce(4), "toxicity-rows")
    seen = {row.label: row["count"] for row in sample.groupBy("label").count().collect()}
    total = sum(seen.values())
    if len(seen) < 2:
        return ToxicityModel(typical, None, None, seen.get(1.0, 0) / max(total, 1))
    sample = assembled(sample, "values").withColumn("part", F.pmod(F.xxhash64("id", F.lit("calibrate")), F.lit(4))).cache()
    learner = GBTClassifier(featuresCol="features", labelCol="label", maxIter=trees, maxDepth=3, stepSize=0.3, seed=7)
    fitted = learner.fit(sample.where("part > 0") if total >= 200 else sample)
    scored = fitted.transform(sample.where("part = 0") if total >= 200 else sample)
    scored = scored.select("label", vector_to_array("probability")[1].alias("raw"))
    calibration = IsotonicRegression(featuresCol="raw", labelCol="label").fit(scored)
    sample.unpersist()
    return ToxicityModel(typical, fitted, calibration, seen[1.0] / total)


def assembled(rows: DataFrame, column: str) -> DataFrame:
    """Adds the vector column ``features`` from an array column."""
    named = rows.withColumns({f"f_{name}": F.col(column)[i] for i, name in enumerate(FEATURES)})
    vector = VectorAssembler(inputCols=[f"f_{name}" for name in FEATURES], outputCol="features")
    return vector.transform(named).drop(*[f"f_{name}" for name in FEATURES])


def score(texts: DataFrame, model: ToxicityModel) -> DataFrame:
    """``(id, score)`` of each row of ``texts (id, text)``: the calibrated
    probability of label 1. Null and empty texts are scored as empty ones."""
    if model.trees is None:
        return texts.select("id", F.lit(model.rate).alias("score"))
    values = text_features(F.col("text"), model.typical, texts.sparkSession)
    scored = model.trees.transform(assembled(texts.select("id", values.alias("values")), "values"))
    scored = scored.select("id", vector_to_array("probability")[1].alias("raw"))
    calibrated = model.calibration.setPredictionCol("calibrated").transform(scored)
    return calibrated.select("id", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "calibrated")).alias("score"))
