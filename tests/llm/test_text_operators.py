"""The text operators against brute force, on small invented tables with odd rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from segmenter.llm import personal_data, quality_rules, repeat_removal, source_mixing, suffix_runs
from segmenter.llm import ngram_join
from segmenter.llm.components import components
from segmenter.llm.ngram_join import similar_components

WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def invented_texts() -> list[tuple[int, str | None]]:
    """Made-up texts: random words, copies, near copies and odd cases."""
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7))) for _ in range(400)]
    texts: list[str | None] = [None, "", " \t\n", "one", "ONE", "a b c", "a  b\nc", "É é", "\x00 nul \x00"]
    for _ in range(25):
        base = [rng.choice(words) for _ in range(rng.randint(5, 160))]
        texts.append(" ".join(base))
        for _ in range(rng.randint(0, 4)):
            other = list(base)
            for _ in range(rng.randint(0, 4)):
                other[rng.randrange(len(other))] = rng.choice(words)
            texts.append(" ".join(other).capitalize())
    texts += ["for " * 300, "for " * 200, "x" * 5000, "y" + "x" * 400, " ".join(rng.choice(words) for _ in range(20_000))]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def texts(spark):
    rows = [(i, t, "clash") for i, t in invented_texts()]
    return spark.createDataFrame(rows, "id LONG, text STRING, component_id STRING").repartition(3)


def expected_components(rows, size: int, percent: int) -> dict:
    lower = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
    sets = {}
    for i, text in rows:
        found = WORD.findall((text or "").encode().translate(lower))
        sets[i] = {tuple(found[j : j + size]) for j in range(max(1, len(found) - size + 1))} if found else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in sets:
        for j in sets:
            if j < i and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]) > 0:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (len(s), find(i)) for i, s in sets.items()}


@pytest.mark.parametrize("chunk_bytes", [16 << 20, 2000])
def test_similar_components(texts, monkeypatch, chunk_bytes):
    monkeypatch.setattr(ngram_join, "CHUNK_BYTES", chunk_bytes)
    found = {r.id: (r.n_shingles, r.component_id) for r in similar_components(texts, "id", "text").collect()}
    assert found == expected_components(invented_texts(), 5, 75)


def test_similar_components_of_repeated_and_missing_rows(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (4, "a b c d e f")]
    found = similar_components(spark.createDataFrame(rows, "id LONG, text STRING"), "id", "text").collect()
    assert sorted(map(tuple, found)) == [(1, 2, 1), (4, 2, 1)]
    empty = spark.createDataFrame([], "id LONG, text STRING")
    assert similar_components(empty, "id", "text").count() == 0


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(1, 60)] + [(70, 65), (65, 80), (90, 90)]
    found = dict(map(tuple, components(spark.createDataFrame(edges, "a LONG, b LONG")).collect()))
    assert found == {**{i: 1 for i in range(1, 61)}, 65: 65, 70: 65, 80: 65}


def test_remove_repeats(texts):
    seen: dict[bytes, int] = {}
    expected = {}
    for i, text in invented_texts():
        data = (text or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - 49):
            if seen.setdefault(data[p : p + 50], i) < i:
                gone[p : p + 50] = b"\x01" * 50
        kept = bytes(c for c, flag in zip(data, gone) if not flag)
        spans = [(m.start(), m.end()) for m in re.finditer(b"\x01+", bytes(gone))]
        expected[i] = (kept, len(data), spans)
    found = repeat_removal.remove_repeats(texts.select("id", "text"))
    assert {r.id: (bytes(r.kept), r.n_bytes, [tuple(s) for s in r.spans]) for r in found.collect()} == expected


def test_merge_of_sorted_runs():
    rng = random.Random(3)
    for _ in range(100):
        runs = [sorted(bytes(rng.choices(b"ab", k=rng.randint(0, 8))) for _ in range(rng.randint(0, 12))) for _ in range(rng.randint(1, 7))]

        def coded(run):
            last = b""
            for item in run:
                common = next((i for i, (a, b) in enumerate(zip(last, item)) if a != b), min(len(last), len(item)))
                yield common, item
                last = item

        merged = [item for _, item, _ in suffix_runs.LoserTree([coded(run) for run in runs])]
        assert merged == sorted(item for run in runs for item in run)


def test_quality_measures(texts):
    expected = {}
    for i, text in invented_texts():
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = [tuple(words[j : j + 3]) for j in range(len(words) - 2)]
        often = Counter(windows)
        covered = {k for j, w in enumerate(windows) if often[w] > 1 for k in (j, j + 1, j + 2)}
        symbols = sum(text.count(c) for c in "#*$%&|<>")
        expected[i] = (len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assert {r[0]: tuple(r)[1:] for r in quality_rules.measured(texts).select("id", *names).collect()} == expected


def test_quality_cascade_puts_rejecting_rules_first(spark):
    shouting = spark.createDataFrame([("ALL LOUD WORDS HERE " * 30,)] * 40, "text STRING")
    order = quality_rules.cascade(shouting, (quality_rules.Rule("never", "n_words < 0"), *quality_rules.RULES))
    assert order[-1].name != "capitals" and order.index(next(r for r in order if r.name == "capitals")) < 3
    assert quality_rules.measured(shouting).where(quality_rules.passes(order)).count() == 0
    assert quality_rules.cascade(shouting.limit(0)) == list(quality_rules.RULES)


# All of the personal data below is made up for the test.
PERSONAL = [
    (0, None),
    (1, ""),
    (2, "mail é.bob@x-y.org, +a@b.c_d@e.f and a@b@c.d."),
    (3, "ip 10.0.0.255 10.0.0.256 1.2.3.4.5.6.7.8 0001.2.3.4"),
    (4, "card 4111 1111-1111 1111, 4111111111111112, 000000000000"),
    (5, "call +1 (017) 555-7713 or +49-30-1234567. +1"),
    (6, "1" * 4000 + "@" + "a" * 4000),
]


def test_personal_data_positions(spark):
    def luhn(digits):
        return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0

    def digits(hit):
        return re.sub("[^0-9]", "", hit)

    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda h: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda h: all(int(x) <= 255 for x in h.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda h: 12 <= len(digits(h)) <= 19 and luhn(digits(h))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda h: 9 <= len(digits(h)) <= 15),
    }
    expected = {}
    for i, text in PERSONAL:
        spans = [
            (m.start(), rank, f"{kind}:{m.start()}:{m.end()}")
            for rank, (kind, (pattern, check)) in enumerate(kinds.items())
            for m in re.finditer(pattern, text or "")
            if check(m[0])
        ]
        expected[i] = ",".join(s for _, _, s in sorted(spans))
    found = personal_data.find(spark.createDataFrame(PERSONAL, "id LONG, text STRING"))
    assert {r.id: r.spans for r in found.select("id", personal_data.listed("spans").alias("spans")).collect()} == expected


def test_many_addresses_in_one_text(spark):
    # Made-up addresses.
    parts = [f"write to user{i}@example.org" + "é" * (i % 5) for i in range(3000)]
    found = personal_data.find(spark.createDataFrame([(1, "; ".join(parts))], "id LONG, text STRING")).first().base
    at, expected = 0, []
    for i, part in enumerate(parts):
        expected.append((at + 9, at + len(f"write to user{i}@example.org")))
        at += len(part) + 2
    assert [(b.start, b.end) for b in found] == expected


def test_equal_strings_despite_equal_hashes(monkeypatch):
    data = np.frombuffer(b"abcabcabdabcabd", dtype=np.uint8)
    places = np.array([0, 3, 6, 9, 12])
    monkeypatch.setattr(repeat_removal, "string_hashes", lambda data, size: np.zeros(len(data), dtype=np.uint64))
    order, starts = repeat_removal.equal_strings(data, places, 3)
    assert sorted(order[: starts[1]]) == [0, 1, 3] and sorted(order[starts[1] :]) == [2, 4]


def test_revealing_words_are_removed(spark):
    rows = [(i, f"text {i} of marlowe bob@example.org the end") for i in range(4)]
    rows += [(10 + i, f"text {i} of the end") for i in range(40)]
    frame = spark.createDataFrame(rows, "id LONG, text STRING")
    found = personal_data.find(frame).join(frame, "id")
    clean = {r.id: r.text for r in found.select("id", personal_data.sanitised("text", "spans").alias("text")).collect()}
    assert clean[2] == "text 2 of  <email> the end"
    assert clean[12] == "text 2 of the end"


def test_revealing_words_are_removed_anywhere_in_the_text(spark):
    # Made-up names and addresses. The name is near the address in 3 of 10 texts.
    far = "and so on " * 20
    rows = [(i, f"İnci {'' if i < 3 else far}bob@example.org {far}by İNCI, inci") for i in range(10)]
    rows += [(10 + i, f"{far}by {i}") for i in range(990)] + [(2000, "jo@example.org wrote a rareword")]
    frame = spark.createDataFrame(rows, "id LONG, text STRING")
    found = personal_data.find(frame).join(frame, "id").where("id < 11 OR id = 2000")
    clean = {r.id: r.text for r in found.select("id", personal_data.sanitised("text", "spans").alias("text")).collect()}
    assert clean[0] == f" <email> {far}by , "
    assert clean[9] == f" {far}<email> {far}by , "
    assert clean[10] == f"{far}by 0"
    assert clean[2000] == "<email> wrote a rareword"


def test_source_mix_meets_its_targets(spark):
    rows = [(i, f"s{i % 4}" if i % 4 else None, 1 + i % 97) for i in range(4000)]
    rows += [(5000, "s9", 30), (5001, "t", 0), (5002, "t", None)]
    mix = source_mixing.mix_sources(spark.createDataFrame(rows, "id LONG, source STRING, size INT"))
    by_source = mix.documents.groupBy("source").agg(
        F.first("source_size").alias("size"), F.first("target").alias("target"), F.sum("taken").alias("taken"), F.count("*").alias("n")
    )
    found = {r.source: r for r in by_source.collect()}
    assert sum(r.n for r in found.values()) == len(rows)
    assert sum(r.target for r in found.values()) == pytest.approx(sum(r.size for r in found.values()))
    # Weights by name, null last: s1 1, s2 2, s3 3, s9 1, t 2, null 3.
    assert found["s9"].target == 90 and found["t"].target == 0
    assert found["s3"].target == pytest.approx(3 * found["s1"].target) == pytest.approx(found[None].target)
    for row in found.values():
        assert row.taken == pytest.approx(row.target, abs=0.01 * row.target + 2)
    assert mix.documents.where("taken > 3 * size").count() == 0
    assert source_mixing.mix_sources(spark.createDataFrame([], "id LONG, source STRING, size INT")).documents.count() == 0


def test_small_sources_of_a_large_mix_meet_their_targets(spark):
    rows = [(i, f"s{i % 20:02}", 2_500_000) for i in range(2000)]
    rows += [(10_000 + i, "y", 100) for i in range(400)] + [(20_000 + i, "z", 100) for i in range(100)]
    mix = source_mixing.mix_sources(spark.createDataFrame(rows, "id LONG, source STRING, size INT"))
    found = {r.source: r for r in mix.documents.groupBy("source").agg(F.first("target").alias("target"), F.sum("taken").alias("taken")).collect()}
    assert sum(r.target for r in found.values()) == pytest.approx(2000 * 2_500_000 + 50_000)
    assert found["y"].taken == 120_000 and found["z"].taken == 30_000
    for row in found.values():
        assert row.taken == pytest.approx(row.target, abs=1)
    assert mix.documents.where("taken > 3 * size").count() == 0
    assert mix.schedule.count() > 130_000
