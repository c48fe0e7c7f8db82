"""Ranked word search against a direct scoring of every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from segmenter.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def direct(docs: list, queries: list, k: int) -> list[tuple]:
    counts = [(i, Counter(terms(text))) for i, text in docs]
    counts = [(i, c) for i, c in counts if c]
    n, total = len(counts), sum(sum(c.values()) for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    found = []
    for q, text in queries:
        asked, scored = set(terms(text)), []
        for i, c in counts:
            m = 50 + 50 * sum(c.values()) * n // total
            score = 0
            for t in asked & c.keys():
                score += math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * m))
            if score > 0:
                scored.append((-score, i))
        found += [(q, rank, i, -score) for rank, (score, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(found)


def result(spark, docs: list, queries: list, k: int) -> list[tuple]:
    frames = [spark.createDataFrame(rows, "id LONG, text STRING") for rows in (docs, queries)]
    return sorted(tuple(r) for r in lexical_search.search(frames[0].repartition(3), frames[1], k).collect())


@pytest.fixture(scope="module")
def docs() -> list:
    rng = random.Random(11)
    words = ["".join(rng.choice("abcdeé中9") for _ in range(rng.randint(1, 5))) for _ in range(300)]
    texts = [" ".join(words[min(int(rng.expovariate(0.02)), 299)] for _ in range(rng.choice([3, 30, 300]))) for _ in range(800)]
    texts += [texts[0]] * 60 + [None, "", " -- ", "one", "ONE two", "the " * 5000, " ".join(words * 40)]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_equals_direct_scores(spark, docs, monkeypatch):
    queries = [(i, docs[7 * i][1]) for i in range(40)] + [(50, "one, TWO"), (51, None), (52, "..."), (53, "nowhere")]
    expected = direct(docs, queries, 20)
    assert result(spark, docs, queries, 20) == expected
    # Small buckets and blocks, and thresholds from a part of the documents.
    monkeypatch.setattr(lexical_search, "BUCKET", 16)
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", 100)
    monkeypatch.setattr(lexical_search, "PREVIEW", 200)
    assert result(spark, docs, queries, 20) == expected


def test_empty_tables(spark):
    assert result(spark, [], [(1, "a")], 5) == []
    assert result(spark, [(1, "a b")], [], 5) == []
    assert result(spark, [(1, None), (2, "?")], [(1, "a")], 5) == []
    assert [r[:3] for r in result(spark, [(1, "a b")], [(1, "a")], 5)] == [(1, 1, 1)]
