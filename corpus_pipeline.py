"""Turns raw documents into token sequences for training, stage by stage.

``run(spark, data_dir)`` reads the table ``documents (doc_id, text, lang,
source, n_chars)`` and applies :data:`STAGES` in order. Each stage is a function
of ``(spark, docs, data_dir)``; what it returns is written as Parquet below the
session's checkpoint folder and read again as the next stage's ``docs``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmenter.llm import language, personal_data, piece_sampling, source_mixing
from segmenter.llm.jobs import word_count
from segmenter.llm.ngram_join import similar_components
from segmenter.llm.scratch import written


def with_own_ids(docs: DataFrame) -> DataFrame:
    """Gives documents without an id a new one, and also those that share
    their id with another text. Equal rows keep the id that they have."""
    digest = F.xxhash64("text")
    ids = docs.groupBy("doc_id").agg(F.min(digest).alias("_first"), F.max(digest).alias("_last"))
    clash = F.col("doc_id").isNotNull() & (F.col("_first") != F.col("_last"))
    found = ids.agg(F.min("doc_id"), F.max("doc_id"), F.count_if(F.col("doc_id").isNull()), F.count_if(clash)).first()
    low, high, missing, clashes = found
    if not missing and not clashes:
        return docs
    # New ids follow the largest one, or go down from the smallest if that is too near the end of the range.
    number = F.monotonically_increasing_id()
    new = F.lit((high or 0) + 1) + number if (high or 0) < 1 << 62 else F.lit(low - 1) - number
    own = docs.join(ids.where(clash).select("doc_id", "_first"), "doc_id", "left")
    kept = F.col("doc_id").isNotNull() & (F.col("_first").isNull() | (F.col("_first") == digest))
    return own.withColumn("_new", new).withColumn("doc_id", F.when(kept, F.col("doc_id")).otherwise(F.col("_new"))).select(*docs.columns)


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents without a recognisable language (no text, or no letter
    in it) and sets ``lang`` of the others. Learns from the given ``lang``; if
    no document has one, none can be told and all with a letter stay. Later
    stages tell documents by their id, so each text gets one of its own here."""
    docs = with_own_ids(docs)
    model = language.fit(docs, "text", "lang")
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = docs.withColumn("_found", language.identify(F.col("text"), model, spark))
    return found.withColumn("lang", F.col("_found.lang")).where(F.col("lang") != language.UNDETERMINED).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group that links of
    similarity 0.75 or more over five-word shingles connect, and one row of
    each document that is repeated."""
    groups = similar_components(docs, "doc_id", "text", size=5, percent=75)
    copies = groups.where("component_id <> id").select(F.col("id").alias("doc_id"))
    kept = docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
    repeated = docs.groupBy("doc_id").count().where("doc_id IS NOT NULL AND count > 1")
    return kept if repeated.isEmpty() else kept.dropDuplicates(["doc_id"])


def remove_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces personal data by its kind, removes words that reveal it, and
    counts the characters anew."""
    found = personal_data.find(docs.select(F.col("doc_id").alias("id"), "text"))
    some = found.where(F.size("spans") > 0).select(F.col("id").alias("doc_id"), F.col("spans").alias("_spans"))
    joined = docs.join(some.dropDuplicates(["doc_id"]), "doc_id", "left")
    clean = joined.withColumn("text", personal_data.sanitised("text", "_spans"))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats or drops documents so that each source has its target number of
    words. A document of which the mix takes, say, 1.3 times its words occurs
    once or twice, by the hash of its id, so that sources meet their targets."""
    sized = docs.select(F.col("doc_id").alias("id"), "source", word_count("text").alias("size"))
    mixed = source_mixing.mix_sources(sized).documents.where("size > 0 AND taken > 0")
    part = F.pmod(F.xxhash64("id", F.lit("mix")), F.lit(1 << 20)) / float(1 << 20)
    times = mixed.select(F.col("id").alias("doc_id"), F.floor(F.col("taken") / F.col("size") + part).cast("int").alias("_times"))
    times = times.groupBy("doc_id").agg(F.max("_times").alias("_times")).where("_times > 0")
    return docs.join(times, "doc_id").withColumn("_copy", F.explode(F.sequence(F.lit(1), "_times"))).select(*docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document: a sampled SentencePiece segmentation that
    decodes to the exact text. The model file lies in ``TOKENIZER_DIR``."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    pieces = piece_sampling.encode(F.col("text"), F.col("doc_id"), spark, model)
    return docs.select("doc_id", "source", "lang", pieces.alias("piece_ids")).withColumn("n_pieces", F.size("piece_ids"))


STAGES = [
    ("identify_language", identify_language),
    ("drop_near_duplicates", drop_near_duplicates),
    ("remove_personal_data", remove_personal_data),
    ("mix_to_weights", mix_to_weights),
    ("encode_pieces", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name)
    return docs
