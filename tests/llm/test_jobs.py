"""The jobs over whole tables against direct versions of their results."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest

from segmenter.llm import jobs
from tests.llm import test_lexical_search, test_line_store


def rows(folder: str, name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{folder}/{name}.parquet", columns=list(columns))
    return list(zip(*(table.column(c).to_pylist() for c in columns)))


WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_ngram_similar_documents(spark, sf001):
    sets, holders = {}, defaultdict(list)
    for i, text in rows(sf001, "documents", "doc_id", "text"):
        words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        sets[i] = {tuple(words[j : j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
        for shingle in sets[i]:
            holders[shingle].append(i)
    shared = Counter(pair for ids in holders.values() for pair in combinations(sorted(ids), 2))
    component = {i: i for i in sets}

    def root(i: int) -> int:
        while component[i] != i:
            i = component[i]
        return i

    for (a, b), both in shared.items():
        if 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both):
            low, high = sorted((root(a), root(b)))
            component[high] = low
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jobs.ngram_similar_documents(spark, sf001).collect()}
    assert found == {i: (len(own), root(i)) for i, own in sets.items()}


def test_document_repeats(spark, sf001):
    texts = {i: (text or "").encode() for i, text in sorted(rows(sf001, "documents", "doc_id", "text"))}
    first: dict[bytes, int] = {}
    expected = {}
    for i, data in texts.items():
        strings = [data[at : at + 50] for at in range(len(data) - 49)]
        gone = np.zeros(len(data) + 1, dtype=int)
        for at, string in enumerate(strings):
            if first.setdefault(string, i) < i:
                gone[at : at + 50] = 1
        kept = bytes(np.frombuffer(data, dtype=np.uint8)[gone[:-1] == 0])
        spans = int((np.diff(np.r_[0, gone]) == 1).sum())
        expected[i] = (len(data), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest())
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in jobs.document_repeats(spark, sf001).collect()}
    assert found == expected


def test_page_archive(spark, sf001):
    pages = sorted((i, (html or "").encode()) for i, html in rows(sf001, "pages", "page_id", "html"))
    first: dict[bytes, int] = {}
    expected = []
    for i, data in pages:
        earlier = first.setdefault(data, i) if len(data) >= 100 else i
        kind = "response" if earlier == i else "revisit"
        expected.append((i, len(data), hashlib.sha256(data).hexdigest(), kind, None if earlier == i else earlier))
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    assert sorted(tuple(r) for r in jobs.page_archive(spark, sf001).select(*columns).collect()) == expected


def test_nearest_embeddings(spark, sf001):
    given = {i: v for i, v in rows(sf001, "embeddings", "vec_id", "embedding") if v and np.isfinite(np.array(v, dtype=float)).all()}
    ids = np.array(sorted(given))
    x = np.floor(64 * np.array([given[i] for i in ids], dtype=float)).astype(np.int64)
    expected = []
    for at in np.flatnonzero(ids % 20 == 0):
        scores = x @ x[at]
        best = [j for j in np.lexsort((ids, -scores)) if j != at][:20]
        expected += [(ids[at], rank, ids[j], scores[j]) for rank, j in enumerate(best, 1)]
    found = jobs.nearest_embeddings(spark, sf001).select("query_id", "rank", "vec_id", "score").collect()
    assert sorted(tuple(r) for r in found) == expected


def test_document_quality(spark, sf001):
    found = {r.doc_id: r for r in jobs.document_quality(spark, sf001).collect()}
    texts = rows(sf001, "documents", "doc_id", "text")
    assert len(found) == len(texts)
    for i, text in texts:
        words = WORD.findall(text or "")
        windows = [tuple(words[j : j + 3]) for j in range(len(words) - 2)]
        times, repeated = Counter(windows), set()
        for j, window in enumerate(windows):
            if times[window] > 1:
                repeated |= {j, j + 1, j + 2}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        measures = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == measures
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (r.base_failed and r.kept)


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + place % 2) for place, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def test_document_personal_data(spark, sf001):
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m, digits: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m, digits: all(int(part) <= 255 for part in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m, digits: 12 <= len(digits) <= 19 and luhn(digits)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m, digits: 9 <= len(digits) <= 15),
    }
    found = {r.doc_id: r for r in jobs.document_personal_data(spark, sf001).collect()}
    seen = Counter()
    for i, text in rows(sf001, "documents", "doc_id", "text"):
        spans, counts = [], Counter()
        for place, (kind, (pattern, holds)) in enumerate(kinds.items()):
            for m in re.finditer(pattern, text or ""):
                if holds(m[0], re.sub(r"[^0-9]", "", m[0])):
                    spans.append((m.start(), place, f"{kind}:{m.start()}:{m.end()}"))
                    counts[kind] += 1
        seen += counts
        listed = [span for *_, span in sorted(spans)]
        r = found[i]
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [counts[kind] for kind in kinds]
        assert r.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(r.spans.split(",")) | {""}
    assert all(seen[kind] for kind in kinds)


def test_document_mix(spark, sf001):
    docs = rows(sf001, "documents", "doc_id", "source", "text")
    size = {i: len(WORD.findall(text or "")) for i, _, text in docs}
    of_source = Counter()
    for i, source, _ in docs:
        of_source[source] += size[i]
    names = sorted(of_source, key=lambda name: (name is None, name or ""))
    weight = {name: 1 + place % 3 for place, name in enumerate(names)}
    target, free, left = {}, set(names), float(sum(size.values()))
    while free:
        share = {name: left * weight[name] / sum(weight[other] for other in free) for name in free}
        full = {name for name in free if share[name] > 3 * of_source[name]}
        target |= {name: 3.0 * of_source[name] for name in full} if full else share
        left -= sum(3.0 * of_source[name] for name in full)
        free = free - full if full else set()
    found = {r.doc_id: r for r in jobs.document_mix(spark, sf001).collect()}
    taken = Counter()
    for i, source, _ in docs:
        r = found[i]
        assert (r.size, r.source_size) == (size[i], of_source[source]) and r.target == pytest.approx(target[source])
        assert 0 <= r.taken <= 3 * size[i]
        taken[source] += r.taken
    for name in names:
        assert taken[name] == pytest.approx(target[name], rel=0.02, abs=50)


def test_document_lines(spark, sf001):
    expected = test_line_store.direct(rows(sf001, "documents", "doc_id", "text"))
    found = jobs.document_lines(spark, sf001).collect()
    assert sum(r.n_dropped for r in found) > 0
    assert {tuple(r) for r in found} == {
        (i, n, len(gone), hashlib.sha256(kept.encode()).hexdigest()) for i, (kept, n, gone) in expected.items()
    }


def test_benchmark_matches(spark, sf001):
    docs, items = rows(sf001, "documents", "doc_id", "text"), rows(sf001, "benchmark", "item_id", "text")
    found = sorted(tuple(r) for r in jobs.benchmark_matches(spark, sf001).collect())
    assert found == test_lexical_search.direct(docs, items, 50)


def test_whitened_embeddings(spark, sf001):
    given = {i: v for i, v in rows(sf001, "embeddings", "vec_id", "embedding") if v and np.isfinite(np.array(v, dtype=float)).all()}
    x = np.floor(np.array(list(given.values())) * 64) + 1_000_000
    distinct = np.unique(x, axis=0)
    values = np.linalg.eigvalsh(np.cov(distinct.T, bias=True))[::-1]
    found = jobs.whitened_embeddings(spark, sf001).toPandas()
    assert len(found) == 16 * len(given) and (found.n == len(distinct)).all()
    assert found.identity_error.max() < 1e-8
    explained = found.groupby("component").explained.first().to_numpy()
    assert np.allclose(explained, values[:16] / values.sum(), rtol=1e-8)
    wide = found.pivot(index="vec_id", columns="component", values="whitened").loc[list(given)].to_numpy()
    # Each component is a projection on a unit vector, scaled to variance 1.
    axes, *_ = np.linalg.lstsq(x - distinct.mean(axis=0), wide * np.sqrt(values[:16]), rcond=None)
    assert np.allclose(axes.T @ axes, np.eye(16), atol=1e-8)
