"""Learned operators on held-out rows, exact round trips and exact search."""

from __future__ import annotations

import glob
import gzip
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from segmenter.llm import language, piece_sampling, pivot_search, toxicity, warc
from segmenter.llm.scratch import new_path


def test_language_of_held_out_texts(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    fold = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language.fit(docs.where(~fold), "text", "lang")
    found = docs.where(fold).select("lang", language.identify(F.col("text"), model, spark).alias("found"))
    right = found.agg(F.avg((F.col("lang") == F.col("found.lang")).cast("int"))).first()[0]
    assert right > 0.97
    odd = spark.createDataFrame([(None,), ("",), ("12 !?",), ("é",)], "text STRING")
    results = [r.found for r in odd.select(language.identify(F.col("text"), model, spark).alias("found")).collect()]
    assert [r.lang == "und" for r in results] == [True, True, True, False]
    empty = language.fit(odd.withColumn("lang", F.lit(None).cast("string")), "text", "lang")
    assert odd.select(language.identify(F.col("text"), empty, spark)["lang"]).distinct().collect() == [("und",)]


def test_rare_languages_are_learned_from_all_their_rows(spark):
    rng = random.Random(3)

    def text(letters):
        return " ".join("".join(rng.choice(letters) for _ in range(5)) for _ in range(40))

    # Made-up languages, told apart by their letters.
    kinds = {"xa": ("abcdef", 3000), "xb": ("defghi", 3000), "xc": ("abcdgh", 12)}
    rows = [(text(letters), lang) for lang, (letters, n) in kinds.items() for _ in range(n)]
    model = language.fit(spark.createDataFrame(rows, "text STRING, lang STRING"), "text", "lang", max_rows=300)
    new = spark.createDataFrame([(text(letters), lang) for lang, (letters, _) in kinds.items() for _ in range(20)], "text STRING, lang STRING")
    assert new.where(language.identify(F.col("text"), model, spark)["lang"] != F.col("lang")).count() == 0
    assert language.equal_shares({"a": 10, "b": 1000, "c": 400}, 210) == {"a": 1.0, "b": 0.1, "c": 0.25}


def test_pieces_round_trip_and_repeat(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rng = random.Random(2)
    rows = ["", " ", "  two  blanks ", "a\n\tb\r\n", "▁ is not a blank", "日本語 emoji 🙂 \x00", "x" * 3000, "the the the", None]
    rows += ["".join(rng.choice("abc é\n") for _ in range(rng.randint(1, 200))) for _ in range(50)]
    frame = spark.createDataFrame(list(enumerate(rows)), "id LONG, text STRING")
    coded = frame.select("id", "text", piece_sampling.encode(F.col("text"), F.col("id"), spark, path).alias("ids"))
    found = {r.id: r for r in coded.withColumn("back", piece_sampling.decode(F.col("ids"), spark, path)).collect()}
    assert [found[i].back for i in range(len(rows))] == [text or "" for text in rows]
    again = {r.id: r.ids for r in coded.repartition(7).collect()}
    assert again == {i: r.ids for i, r in found.items()}
    many = spark.range(200).select(piece_sampling.encode(F.lit("internationalisation"), F.col("id"), spark, path).alias("ids"))
    assert many.distinct().count() > 5


def test_pieces_of_long_texts_without_blanks(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rng = random.Random(3)
    dense = "".join(rng.choice("日本語中文字é𝄞x") for _ in range(150_000))
    mixed = " ".join(dense[i : i + rng.randint(0, 3000)] for i in range(0, 150_000, 1000))
    frame = spark.createDataFrame([(1, dense), (2, mixed), (3, "short"), (4, "a b " * 100_000)], "id LONG, text STRING")
    coded = frame.select("id", "text", piece_sampling.encode(F.col("text"), F.col("id"), spark, path).alias("ids"))
    back = coded.select("text", piece_sampling.decode(F.col("ids"), spark, path).alias("back")).collect()
    assert len(back) == 4 and all(r.text == r.back for r in back)


def test_toxic_texts_of_held_out_rows(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select(F.col("doc_id").alias("id"), "text")
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet")).select(F.col("doc_id").alias("id"), F.col("toxic").alias("label"))
    fold = F.crc32(F.col("id").cast("string")) % 4 == 2
    model = toxicity.fit(docs, labels.where(~fold), trees=5)
    scored = toxicity.score(docs, model).join(labels.where(fold), "id").toPandas()
    assert scored.score.between(0, 1).all()
    assert ((scored.score >= 0.3) == (scored.label == 1)).mean() > 0.9
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "you 1d!ot")], "id LONG, text STRING")
    assert toxicity.score(odd, model).count() == 3
    one = toxicity.fit(docs, labels.where("label = 0"))
    assert toxicity.score(odd, one).distinct().count() == 3


def test_archive_round_trip_and_header_filters(spark):
    warc.register(spark)
    long = "<p>é</p>" * 900
    rows = [(1, "http://a/1", long), (2, "http://a/2\r\nx", long), (3, None, None), (4, "u", "short"), (5, "v", "short"), (6, "w", long + "!")]
    path = new_path(spark, "test-archive")
    records = warc.archive_records(spark.createDataFrame(rows, "id LONG, url STRING, html STRING"))
    records.write.format("warc").mode("append").save(path)
    read = spark.read.format("warc").load(path)
    found = {int(r.record_id): r for r in read.collect()}
    assert {i: r.record_type for i, r in found.items()} == {i: "revisit" if i == 2 else "response" for i in range(1, 7)}
    assert found[2].refers_to == "1" and found[2].payload_bytes == len(long.encode())
    assert {i: bytes(r.payload).decode() for i, r in found.items() if i != 2} == {i: h or "" for i, _, h in rows if i != 2}
    assert [r.record_id for r in read.where("record_type = 'revisit'").collect()] == ["2"]
    files = glob.glob(f"{path.removeprefix('file:')}/*.warc.gz")
    heads = b"".join(gzip.decompress(open(file, "rb").read()) for file in files)
    assert b"WARC-Record-ID: <urn:record:2>\r\n" in heads and b"WARC-Refers-To: <urn:record:1>\r\n" in heads
    assert heads.count(b"WARC-Profile: ") == 1
    heads = spark.read.format("warc").option("payload", "false").load(path).where("record_id IN ('4', '6')")
    assert sorted((r.record_id, r.payload) for r in heads.collect()) == [("4", None), ("6", None)]


def test_repeated_pages_give_as_many_records(spark):
    rows = [(1, "u", "x" * 200), (2, "u", "x" * 200), (2, "u", "x" * 200), (1, "u", "x" * 200)]
    records = warc.archive_records(spark.createDataFrame(rows, "id LONG, url STRING, html STRING")).collect()
    assert sorted((r.record_id, r.record_type) for r in records) == [("1", "response")] * 2 + [("2", "revisit")] * 2


@pytest.mark.parametrize("kind", ["spread", "equal"])
def test_largest_products(spark, kind):
    rng = np.random.default_rng(4)
    vectors = rng.integers(-20, 20, (3000, 8)) if kind == "spread" else np.repeat(rng.integers(-3, 3, (3, 8)), 400, axis=0)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(90_001, None), (90_002, [1.0, None]), (90_003, [float("nan")]), (90_004, [float("inf")])]
    frame = spark.createDataFrame(rows + odd, "id LONG, vector ARRAY<DOUBLE>")
    found = pivot_search.largest_products(frame, frame.where("id % 50 = 0"), k=7).orderBy("query_id", "rank").collect()
    expected = []
    for q in range(0, len(rows), 50):
        scores = vectors @ vectors[q]
        order = [i for i in np.lexsort((np.arange(len(rows)), -scores)) if i != q][:7]
        expected += [(q, n + 1, int(i), int(scores[i])) for n, i in enumerate(order)]
    assert [tuple(r) for r in found] == expected
    assert pivot_search.largest_products(frame.limit(0), frame.limit(0)).count() == 0
