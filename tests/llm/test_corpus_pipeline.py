"""Stages of the corpus pipeline, and all of them together."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

import corpus_pipeline
from segmenter.llm import piece_sampling
from segmenter.llm.scratch import written


def test_repeated_and_missing_ids(spark):
    # Made-up documents: 1 is repeated, 2 stands for two texts, three have no id.
    one, two, other, lone = ("".join(f"{word}{chr(97 + i)} " for i in range(20)) for word in ("one", "two", "other", "lone"))
    rows = [(1, one), (1, one), (2, two), (2, other), (None, lone), (None, lone), (None, one)]
    docs = spark.createDataFrame([(i, text, "en", "web", len(text)) for i, text in rows], "doc_id LONG, text STRING, lang STRING, source STRING, n_chars LONG")
    named = written(corpus_pipeline.identify_language(spark, docs, ""), "named")
    kept = corpus_pipeline.drop_near_duplicates(spark, named, "").collect()
    assert sorted(r.text for r in kept) == sorted([one, two, other, lone])
    assert len({r.doc_id for r in kept} - {None}) == 4
    assert {r.text: r.doc_id for r in kept}[one] == 1


def test_personal_data_is_replaced(spark):
    # Made-up addresses.
    rows = [(1, "write to ann@example.org now", "en", "a", 0), (2, None, "en", "a", 0), (3, "", None, None, 0), (4, "clean", "en", "b", 5)]
    docs = spark.createDataFrame(rows, "doc_id LONG, text STRING, lang STRING, source STRING, n_chars LONG")
    found = {r.doc_id: (r.text, r.n_chars) for r in corpus_pipeline.remove_personal_data(spark, docs, "").collect()}
    assert found == {1: ("write to <email> now", 20), 2: (None, None), 3: ("", 0), 4: ("clean", 5)}


def test_mix_repeats_documents_of_small_sources(spark):
    rows = [(i, "word " * 10, "en", "a" if i < 90 else "b", 50) for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id LONG, text STRING, lang STRING, source STRING, n_chars LONG")
    found = corpus_pipeline.mix_to_weights(spark, docs, "").groupBy("source").count().collect()
    # The second source has twice the first one's weight, but at most three times its own words.
    sizes = dict(map(tuple, found))
    assert sizes["b"] == 30 and 60 <= sizes["a"] <= 80


def test_whole_run(spark, sf001):
    given = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    tokens = corpus_pipeline.run(spark, sf001)
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rows = tokens.withColumn("back", piece_sampling.decode(F.col("piece_ids"), spark, model)).collect()
    assert len({r.doc_id for r in rows}) > 0.5 * len(given)
    same = sum(r.back == given[r.doc_id] for r in rows)
    assert same > 0.9 * len(rows) and all(r.n_pieces == len(r.piece_ids) > 0 for r in rows)
