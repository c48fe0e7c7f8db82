"""Removes byte strings that an earlier text already has.

A byte goes if some string of ``length`` bytes that covers it also occurs in a
text with a smaller id. Matches are judged on the texts as they came.

Suffixes are compared only where a repeat is possible. In every string of
``length`` bytes the piece of :data:`GRAM` bytes with the smallest hash is its
anchor, which is the same wherever the string occurs. A first, packed exchange
finds the anchors that several texts have. Around those, each task cuts the
text into the suffixes that belong to an anchor, sorts them and sends them as
front-coded runs; the receiving task merges the runs of a bucket with a loser
tree (:mod:`segmenter.llm.suffix_runs`). Of equal suffixes a task sends only
that of the smallest id, so what a common passage sends does not grow with the
number of its copies in a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmenter.llm import exchange
from segmenter.llm.suffix_runs import LoserTree, decoded, front_coded
from segmenter.llm.textscan import BYTE_VALUES, POWERS, mix, slices
from segmenter.session import ship_package

GRAM = 16
SUFFIXES, COVERED = 0, 1
RUNS = "bucket INT, kind INT, n LONG, shared BINARY, lengths BINARY, rests BINARY, ids BINARY, places BINARY"
RUN_NAMES = ["bucket", "kind", "n", "shared", "lengths", "rests", "ids", "places"]
RUN_TYPES = [pa.int32(), pa.int32(), pa.int64()] + [pa.binary()] * 5
#: Anchors are told apart by 48 bits of their hash, and by 40 within a text.
#: Two that look alike only bring some suffixes more together.
ANCHOR_BITS = np.uint64(0xFFFF_FFFF_FFFF_0000)
OWN_SHIFT = np.uint64(24)
#: Bytes of suffixes that a task gathers for one run.
RUN_BYTES = 48 << 20


def string_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` bytes from each position on."""
    n = len(data) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    up, down = POWERS.upto(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(BYTE_VALUES[data] * up[:-1], out=sums[1:])
    return mix((sums[size:] - sums[:n]) * down[:n])


def anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The anchor's hash for the string at each position, and which strings
    lie within one text."""
    least = string_hashes(data, GRAM)
    span, reach = length - GRAM + 1, 1
    while reach < span:
        step = min(reach, span - reach)
        least = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0]
        reach += step
    inside = np.zeros(len(data) + 1, dtype=np.int64)
    long = np.diff(offsets) >= length
    np.add.at(inside, offsets[:-1][long], 1)
    np.add.at(inside, offsets[1:][long] - length + 1, -1)
    return least, np.cumsum(inside)[: len(least)] > 0


def _first_pass(length: int, buckets: int):
    """Texts to packed (anchor, id) records."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, ids, held = [], [], 0
        for batch in batches:
            doc_ids = batch.column(0).to_numpy()
            for first, end, data, offsets in slices(batch.column(1)):
                least, inside = anchors(data, offsets, length)
                new = inside.copy()
                new[1:] &= (least[1:] != least[:-1]) | ~inside[:-1]
                at = np.flatnonzero(new)
                keys.append(mix(least[at]) & ANCHOR_BITS)
                ids.append(doc_ids[first:end][np.searchsorted(offsets, at, side="right") - 1])
                held += len(at)
                if held >= exchange.FLUSH:
                    yield from exchange.pack(np.concatenate(keys), np.concatenate(ids), None, buckets)
                    keys, ids, held = [], [], 0
        if keys:
            yield from exchange.pack(np.concatenate(keys), np.concatenate(ids), None, buckets)

    return run


def _repeated(buckets: int):
    """Returns anchors of at least two texts to their texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        owners, found, held = [], [], 0
        for rows in exchange.by_bucket(batches):
            keys, ids, _ = exchange.joined(rows)
            new = np.r_[True, (keys[1:] != keys[:-1]) | (ids[1:] != ids[:-1])]
            keys, ids = keys[new], ids[new]
            counts = np.diff(np.r_[np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]), len(keys)])
            several = np.repeat(counts > 1, counts)
            owners.append(ids[several])
            found.append((keys[several] >> OWN_SHIFT).view(np.int64))
            held += len(owners[-1])
            if held >= exchange.FLUSH:
                own = np.concatenate(owners)
                yield from exchange.pack(exchange.id_keys(own), own, np.concatenate(found), buckets)
                owners, found, held = [], [], 0
        if owners:
            own = np.concatenate(owners)
            yield from exchange.pack(exchange.id_keys(own), own, np.concatenate(found), buckets)

    return run


def _per_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per text with its values in ascending order."""
    for rows in exchange.by_bucket(batches):
        parts = [exchange.unpack(row) for row in rows]
        ids, values = (np.concatenate([part[i] for part in parts]) for i in (1, 2))
        order = np.lexsort((values.view(np.uint64), ids))
        ids, values = ids[order], values[order]
        cuts = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1], True])
        packed = [values[lo:hi].tobytes() for lo, hi in zip(cuts[:-1], cuts[1:])]
        yield pa.RecordBatch.from_arrays([pa.array(ids[cuts[:-1]]), pa.array(packed, pa.binary())], names=["id", "found"])


def _suffixes(length: int, buckets: int):
    """Texts with their repeated anchors to sorted, front-coded runs."""
    most = length - GRAM + 1  # strings that one suffix holds at most
    width = length + most - 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, of, sizes, ids, places, held = [], [], [], [], [], 0

        def flush() -> Iterator[pa.RecordBatch]:
            if rows:
                yield from _runs(*(np.concatenate(x) for x in (rows, of, sizes, ids, places)), buckets)

        for batch in batches:
            doc_ids, found = batch.column(0).to_numpy(), batch.column(2)
            for first, end, data, offsets in slices(batch.column(1)):
                least, inside = anchors(data, offsets, length)
                keys = mix(least) & ANCHOR_BITS
                short = keys >> OWN_SHIFT
                text = np.repeat(np.arange(end - first), np.diff(offsets))[: len(keys)]
                shared = np.zeros(len(keys), dtype=bool)
                for i in range(end - first):
                    lo, hi = offsets[i], min(offsets[i + 1] - length + 1, len(keys))
                    if hi > lo:
                        own = np.frombuffer(found[first + i].as_py(), dtype=np.uint64)
                        place = np.minimum(np.searchsorted(own, short[lo:hi]), len(own) - 1)
                        shared[lo:hi] = own[place] == short[lo:hi]
                at = np.flatnonzero(shared)
                if not len(at):
                    continue
                new = np.r_[True, (np.diff(at) > 1) | (keys[at[1:]] != keys[at[:-1]]) | (text[at[1:]] != text[at[:-1]])]
                starts = np.flatnonzero(new)
                rank = np.arange(len(at)) - np.repeat(starts, np.diff(np.r_[starts, len(at)]))
                starts = np.flatnonzero(rank % most == 0)
                counts = np.diff(np.r_[starts, len(at)])
                begin = at[starts]
                size = counts + length - 1
                padded = np.r_[data, np.zeros(width, dtype=np.uint8)]
                strings = np.lib.stride_tricks.sliding_window_view(padded, width)[begin].copy()
                strings[np.arange(width) >= size[:, None]] = 0
                rows.append(strings)
                of.append(((keys[begin] >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int32))
                sizes.append(size.astype(np.uint8 if width < 256 else np.uint16))
                ids.append(doc_ids[first:end][text[begin]])
                places.append(begin - offsets[text[begin]])
                held += len(begin) * width
                if held >= RUN_BYTES:
                    yield from flush()
                    rows, of, sizes, ids, places, held = [], [], [], [], [], 0
        yield from flush()

    def _runs(strings, of, sizes, ids, places, buckets: int) -> Iterator[pa.RecordBatch]:
        text = np.ascontiguousarray(strings).view(f"V{width}").ravel()
        order = _sorted(strings, sizes, ids)
        strings, text, of, sizes, ids, places = (x[order] for x in (strings, text, of, sizes, ids, places))
        same = np.r_[False, (text[1:] == text[:-1]) & (sizes[1:] == sizes[:-1])]
        leader = np.maximum.accumulate(np.where(same, 0, np.arange(len(same))))
        later = same & (ids > ids[leader])
        if later.any():
            yield from _covers(ids[later], places[later], sizes[later].astype(np.int64), buckets)
        kept = np.flatnonzero(~later)
        kept = kept[np.argsort(of[kept], kind="stable")]
        cuts = np.flatnonzero(np.r_[True, of[kept][1:] != of[kept][:-1], True])
        out = []
        for lo, hi in zip(cuts[:-1], cuts[1:]):
            own = kept[lo:hi]
            shared, rests = front_coded(strings[own], sizes[own].astype(np.int64))
            out.append(
                (int(of[own[0]]), SUFFIXES, len(own), exchange.planes(shared), exchange.planes(sizes[own].astype(np.int64)), rests)
                + (exchange.planes(ids[own].astype(np.int64)), exchange.planes(places[own].astype(np.int64)))
            )
        if out:
            yield run_batch(out)

    return run


def _sorted(strings: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Order by string, then size and id: eight bytes at a time."""
    width = -(-strings.shape[1] // 8) * 8
    padded = np.zeros((len(strings), width), dtype=np.uint8)
    padded[:, : strings.shape[1]] = strings
    words = padded.view(">u8").astype(np.uint64)
    return np.lexsort((ids, sizes, *words.T[::-1]))


def run_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), RUN_TYPES)], names=RUN_NAMES)


def _covers(ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray, buckets: int) -> Iterator[pa.RecordBatch]:
    """Byte runs to remove, packed by text, in the columns of a run."""
    for batch in exchange.pack(exchange.id_keys(ids), ids, starts << 16 | sizes, buckets, COVERED):
        columns = batch.columns
        empty = pa.nulls(len(batch), pa.binary())
        yield pa.RecordBatch.from_arrays([*columns[:4], empty, empty, *columns[4:]], names=RUN_NAMES)


def equal_strings(data: np.ndarray, places: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """An order that brings equal strings of ``length`` bytes together, and
    where each group begins. Hashes propose the groups, bytes confirm them."""
    hashes = string_hashes(data, length)[places]
    order = np.argsort(hashes)
    strings = np.lib.stride_tricks.sliding_window_view(data, length)

    def differs(order: np.ndarray) -> np.ndarray:
        parts = [np.ones(1, dtype=bool)]
        for at in range(1, len(order), 1 << 16):
            now = places[order[at - 1 : at + (1 << 16)]]
            parts.append((strings[now[1:]] != strings[now[:-1]]).any(axis=1))
        return np.concatenate(parts)

    new = differs(order)
    if (new[1:] & (hashes[order[1:]] == hashes[order[:-1]])).any():
        order = np.array(sorted(order.tolist(), key=lambda i: strings[places[i]].tobytes()))
        new = differs(order)
    return order, np.flatnonzero(new)


def _merged(length: int, buckets: int):
    """Merges the runs of a bucket and finds the strings that a text with a
    smaller id has too."""

    def covered(rows: list[dict]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        runs, ids, places = [], [], []
        for row in rows:
            shared, sizes = (exchange.unplaned(row[c], row["n"]).tolist() for c in ("shared", "lengths"))
            runs.append(decoded(shared, sizes, row["rests"]))
            ids.append(exchange.unplaned(row["ids"], row["n"]).view(np.int64))
            places.append(exchange.unplaned(row["places"], row["n"]).view(np.int64))
        base = np.r_[0, np.cumsum([len(x) for x in ids])]
        ids, places = np.concatenate(ids), np.concatenate(places)
        taken = [0] * len(runs)
        distinct, which, member, last = [], [], [], None
        for common, string, run in LoserTree(runs):
            if last is None or common < len(string) or len(string) != len(last):
                distinct.append(string)
                last = string
            which.append(len(distinct) - 1)
            member.append(base[run] + taken[run])
            taken[run] += 1
        which, member = np.array(which), np.array(member)
        ids, places = ids[member], places[member]
        sizes = np.array([len(x) for x in distinct])
        least = np.full(len(distinct), np.iinfo(np.int64).max)
        np.minimum.at(least, which, ids)

        # All strings of the distinct suffixes, each with its smallest id.
        data = np.frombuffer(b"".join(distinct), dtype=np.uint8)
        counts = sizes - length + 1
        first = np.r_[0, np.cumsum(counts)]
        inner = np.arange(first[-1]) - np.repeat(first[:-1], counts)
        order, starts = equal_strings(data, np.repeat(np.cumsum(sizes) - sizes, counts) + inner, length)
        smallest = np.minimum.reduceat(np.repeat(least, counts)[order], starts)
        owner = np.empty(len(order), dtype=np.int64)
        owner[order] = np.repeat(smallest, np.diff(np.r_[starts, len(order)]))

        # Back to every text: runs of strings that an earlier text has.
        counts = counts[which]
        begin = np.cumsum(counts) - counts
        place = np.arange(counts.sum()) - np.repeat(begin, counts)
        repeated = owner[np.repeat(first[which], counts) + place] < np.repeat(ids, counts)
        at = np.flatnonzero(repeated)
        suffix = np.repeat(np.arange(len(ids)), counts)[at]
        edge = np.r_[True, (np.diff(at) > 1) | (np.diff(suffix) > 0)] if len(at) else np.zeros(0, dtype=bool)
        starts = np.flatnonzero(edge)
        strings = np.diff(np.r_[starts, len(at)])
        return ids[suffix[starts]], places[suffix[starts]] + place[at[starts]], strings + length - 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held = [], 0
        for rows in exchange.by_bucket(batches):
            ready = [r for r in rows if r["kind"] == COVERED]
            if ready:
                yield exchange.batch_of([(r["bucket"], 0, r["n"], r["shared"], r["ids"], r["places"]) for r in ready])
            rows = [r for r in rows if r["kind"] == SUFFIXES]
            if rows:
                found.append(covered(rows))
                held += len(found[-1][0])
            if held >= exchange.FLUSH:
                ids, starts, sizes = (np.concatenate(x) for x in zip(*found))
                yield from exchange.pack(exchange.id_keys(ids), ids, starts << 16 | sizes, buckets)
                found, held = [], 0
        if found:
            ids, starts, sizes = (np.concatenate(x) for x in zip(*found))
            yield from exchange.pack(exchange.id_keys(ids), ids, starts << 16 | sizes, buckets)

    return run


def joined_spans(found: bytes | None) -> np.ndarray:
    """Disjoint ``(start, end)`` rows from packed byte runs in order."""
    if not found:
        return np.zeros((0, 2), dtype=np.int64)
    packed = np.frombuffer(found, dtype=np.int64)
    starts, ends = packed >> 16, (packed >> 16) + (packed & 0xFFFF)
    reach = np.maximum.accumulate(ends)
    new = np.r_[True, starts[1:] > reach[:-1]]
    last = np.r_[np.flatnonzero(new)[1:] - 1, len(starts) - 1]
    return np.column_stack([starts[new], reach[last]])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        kept, sizes, spans = [], [], []
        for text, found in zip(batch.column(1), batch.column(2)):
            text = memoryview(text.as_buffer())
            own = joined_spans(found.as_py()).tolist()
            edges = [0, *(x for span in own for x in span), len(text)]
            kept.append(b"".join(text[lo:hi] for lo, hi in zip(edges[::2], edges[1::2])))
            sizes.append(len(text))
            spans.append([{"start": lo, "end": hi} for lo, hi in own])
        columns = [batch.column(0), pa.array(kept, pa.binary()), pa.array(sizes, pa.int64()), pa.array(spans, kind)]
        yield pa.RecordBatch.from_arrays(columns, names=["id", "kept", "n_bytes", "spans"])


def remove_repeats(texts: DataFrame, length: int = 50) -> DataFrame:
    """``(id, kept, n_bytes, spans)`` for every row of ``texts (id, text)``.

    ``kept`` holds the bytes that stay, joined (a cut may fall within a
    character); ``spans`` the maximal byte runs removed. Null counts as an
    empty text; texts shorter than ``length`` stay whole. Ids are taken to be
    unique, and rows without one are left out."""
    if length <= GRAM:
        raise ValueError(f"length must exceed {GRAM}")
    spark = texts.sparkSession
    ship_package(spark)
    buckets = exchange.bucket_count(spark)
    source = texts.where("id IS NOT NULL").select(F.col("id").cast("long").alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    # Both joins below read this one shuffle of the texts.
    placed = source.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "id")
    first = exchange.gathered(source.mapInArrow(_first_pass(length, buckets), exchange.PACKED))
    shared = exchange.gathered(first.mapInArrow(_repeated(buckets), exchange.PACKED)).mapInArrow(_per_text, "id LONG, found BINARY")
    runs = exchange.gathered(placed.join(shared, "id").select("id", "text", "found").mapInArrow(_suffixes(length, buckets), RUNS))
    repeats = exchange.gathered(runs.mapInArrow(_merged(length, buckets), exchange.PACKED)).mapInArrow(_per_text, "id LONG, found BINARY")
    whole = placed.join(repeats, "id", "left").select("id", "text", "found")
    return whole.mapInArrow(_cut, "id LONG, kept BINARY, n_bytes LONG, spans ARRAY<STRUCT<start: LONG, end: LONG>>")
