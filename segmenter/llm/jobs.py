"""Jobs of ``(spark, data_dir)`` that run the operators over whole tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segmenter.llm import language, lexical_search, personal_data, piece_sampling, pivot_search, quality_rules, repeat_removal, source_mixing
from segmenter.llm import toxicity, warc, whitening
from segmenter.llm.line_store import LineStore
from segmenter.llm.ngram_join import similar_components
from segmenter.llm.scratch import new_path

#: Rounding down would turn a component that is not finite into a number.
FINITE = "forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('inf'))"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def ngram_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's 5-word shingle count and the smallest document id that
    links of Jaccard similarity 0.75 or more reach."""
    found = similar_components(table(spark, data_dir, "documents"), "doc_id", "text", size=5, percent=75)
    return found.withColumnRenamed("id", "doc_id")


def held_out(parts: int, part: int) -> Column:
    """Rows kept from training: those whose id's CRC-32 leaves ``part``."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two of three folds."""
    docs = table(spark, data_dir, "documents")
    model = language.fit(docs.where(~held_out(3, 1)), "text", "lang")
    found = docs.select("doc_id", held_out(3, 1).alias("held_out"), language.identify(F.col("text"), model, spark).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """A sampled segmentation of every document, seeded by its id, and
    whether decoding gives its text back."""
    docs = table(spark, data_dir, "documents")
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    coded = docs.select("doc_id", "text", piece_sampling.encode(F.col("text"), F.col("doc_id"), spark, model).alias("piece_ids"))
    text = piece_sampling.decode(F.col("piece_ids"), spark, model)
    return coded.select(
        "doc_id", "piece_ids", F.size("piece_ids").alias("n_pieces"), (text == F.coalesce("text", F.lit(""))).alias("lossless")
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity score of every document, learned from three of four
    folds of the labelled ones."""
    docs = table(spark, data_dir, "documents").select(F.col("doc_id").alias("id"), "text")
    labels = table(spark, data_dir, "labels").where(~held_out(4, 2)).select(F.col("doc_id").alias("id"), F.col("toxic").alias("label"))
    scored = toxicity.score(docs, toxicity.fit(docs, labels)).withColumnRenamed("id", "doc_id")
    return scored.select("doc_id", held_out(4, 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    rules = quality_rules.cascade(docs)
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    kept = F.when(failed, False).otherwise(quality_rules.passes(rules))
    return quality_rules.measured(docs).select("doc_id", *measures, failed.alias("base_failed"), kept.alias("kept"))


def word_count(text: str) -> Column:
    """Number of words of a text column; null has none."""
    return F.size(F.array_remove(F.split(F.coalesce(F.col(text), F.lit("")), quality_rules.SPACE), "")).cast("long")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    docs = table(spark, data_dir, "documents").select(F.col("doc_id").alias("id"), "source", word_count("text").alias("size"))
    return source_mixing.mix_sources(docs).documents.withColumnRenamed("id", "doc_id")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document and the words that reveal it."""
    found = personal_data.find(table(spark, data_dir, "documents").select(F.col("doc_id").alias("id"), "text"))
    counts = [
        F.expr(f"cast(size(filter(base, s -> s.rank = {rank})) AS LONG)").alias(f"n_{kind}") for rank, kind in enumerate(personal_data.KINDS[:4])
    ]
    return found.select(
        F.col("id").alias("doc_id"),
        *counts,
        F.sha2(personal_data.listed("base"), 256).alias("base_sha256"),
        personal_data.listed("spans").alias("spans"),
    )


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all pages as web archives and reads the records back. The digest
    of a response is taken anew from the payload that was read."""
    warc.register(spark)
    pages = table(spark, data_dir, "pages").select(F.col("page_id").alias("id"), "url", "html")
    path = new_path(spark, "archive")
    warc.archive_records(pages).write.format("warc").mode("append").save(path)
    records = spark.read.format("warc").load(path)
    stored = F.regexp_replace("payload_digest", "^sha256:", "")
    return records.select(
        F.col("record_id").cast("long").alias("page_id"),
        "payload_bytes",
        F.when(F.col("record_type") == "response", F.sha2("payload", 256)).otherwise(stored).alias("payload_digest"),
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every twentieth vector, the 20 others with the largest inner
    products, over components in steps of 1/64."""
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64).cast("double"))
    vectors = table(spark, data_dir, "embeddings").where(FINITE).select(F.col("vec_id").alias("id"), steps.alias("vector"))
    found = pivot_search.largest_products(vectors, vectors.where(F.col("id") % 20 == 0), k=20)
    return found.withColumnRenamed("id", "vec_id")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document without strings of 50 bytes that a
    document with a smaller id has too."""
    found = repeat_removal.remove_repeats(table(spark, data_dir, "documents").select(F.col("doc_id").alias("id"), "text"))
    return found.select(
        F.col("id").alias("doc_id"),
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document without the lines that a document with a
    smaller id has too. Documents reach the store in two loads, by id."""
    docs = table(spark, data_dir, "documents").select(F.col("doc_id").alias("id"), "text")
    low, high = docs.agg(F.min("id"), F.max("id")).first()
    store = LineStore(spark, new_path(spark, "lines"))
    if low is not None:
        middle = low + (high - low) // 2
        store.add(docs.where(F.col("id") <= middle))
        store.add(docs.where(F.col("id") > middle))
    return store.deduplicated(docs).select(
        F.col("id").alias("doc_id"), "n_lines", F.size("dropped").cast("long").alias("n_dropped"), F.sha2("kept", 256).alias("kept_sha256")
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that score highest for the words of each benchmark item."""
    docs = table(spark, data_dir, "documents").select(F.col("doc_id").alias("id"), "text")
    items = table(spark, data_dir, "benchmark").select(F.col("item_id").alias("id"), "text")
    found = lexical_search.search(docs, items, k=50)
    return found.select(F.col("query_id").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector along the 16 main directions of all distinct vectors, over
    components in steps of 1/64, moved to be positive."""
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64).cast("long") + 1_000_000)
    vectors = table(spark, data_dir, "embeddings").where(FINITE).select(F.col("vec_id").alias("id"), steps.alias("x"))
    return whitening.whiten(vectors, k=16).withColumnRenamed("id", "vec_id")
