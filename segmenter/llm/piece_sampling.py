"""Sampled SentencePiece segmentations and their exact decoding.

The pieces that match a word span a lattice. A forward pass sums the
probability of all segmentations up to each byte; sampling then walks back
from the end and draws each piece in proportion to what leads to it. Both run
in NumPy over all distinct words of a slice of texts at once.

Pieces never continue across the start of a run of blanks, so words (with the
blanks before them) can be segmented one by one. Characters without a piece
become byte pieces. A word of more than :data:`LONGEST` bytes, as in languages
without blanks, is cut into parts of that size, and long texts are cut between
words, so neither time nor memory depends on the length of a text. Random numbers come from a hash of the row's key and the
position in its text, so a text is segmented alike in any partition and run."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from segmenter.llm.textscan import BYTE_VALUES, POWERS, mix, slices
from segmenter.session import ship_package

BLANK = "▁"
TABLE_BITS = 18
#: Bytes of text segmented at once; the lattice takes some hundred times that.
WORK_BYTES = 1 << 18
#: Bytes of a word that are segmented as one.
LONGEST = 1 << 10


class PieceModel:
    """Surface bytes, ids and log-probabilities of a model's pieces.

    BPE models store merge ranks instead of probabilities; by Zipf's law a
    piece of rank r gets a log-probability of -log(r + 1). ``alpha`` flattens
    (below 1) or sharpens (above 1) the distribution of segmentations."""

    def __init__(self, content: bytes, alpha: float) -> None:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_proto=content)
        n = model.get_piece_size()
        scores = np.array([model.get_score(i) for i in range(n)])
        ranked = scores.min() < -1000
        weights = -np.log1p(np.minimum(-scores, n)) if ranked else scores
        self.surface = [b""] * n
        self.bytes = np.full(256, -1, dtype=np.int64)
        keys, ids = [], []
        for i in range(n):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.bytes[int(piece[1:-1], 16)] = i
                self.surface[i] = bytes([int(piece[1:-1], 16)])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                if BLANK in piece.lstrip(BLANK):
                    raise ValueError(f"piece {i} continues across a blank")
                self.surface[i] = piece.replace(BLANK, " ").encode()
                keys.append(self.surface[i])
                ids.append(i)
        if (self.bytes < 0).any():
            raise ValueError("the model has no byte pieces, which lossless decoding needs")
        self.weights = alpha * weights
        self.weights[self.bytes] = alpha * -np.log1p(n)
        self.longest = max(map(len, keys))
        self.lengths = np.array([len(x) for x in self.surface])
        self.pool = np.frombuffer(b"".join(self.surface), dtype=np.uint8)
        self.at = np.r_[0, np.cumsum(self.lengths)[:-1]]
        # Every beginning of a piece is listed too, so that a search can stop
        # where no piece goes on; those that are no piece have the id -1.
        listed = {k[:n]: -1 for k in keys for n in range(1, len(k))} | dict(zip(keys, ids))
        self.hashes = np.zeros(1 << TABLE_BITS, dtype=np.uint64)
        self.ids = np.full(1 << TABLE_BITS, -1, dtype=np.int32)
        for surface, i in listed.items():
            key = int(substring_hashes(np.frombuffer(surface, dtype=np.uint8), np.array([0]), len(surface))[0])
            slot = key >> (64 - TABLE_BITS)
            while self.hashes[slot]:
                slot = (slot + 1) % (1 << TABLE_BITS)
            self.hashes[slot], self.ids[slot] = key, i

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which hashes begin some piece, and the id of the piece with each
        hash, or -1."""
        slots = (hashes >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
        there = self.hashes[slots]
        begins = there == hashes
        open_ = np.flatnonzero(~begins & (there != 0))
        while len(open_):
            slots[open_] = (slots[open_] + 1) % (1 << TABLE_BITS)
            there = self.hashes[slots[open_]]
            begins[open_] = there == hashes[open_]
            open_ = open_[(there != 0) & ~begins[open_]]
        return begins, np.where(begins, self.ids[slots], -1)


def prefix_sums(data: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(BYTE_VALUES[data] * POWERS.upto(len(data) + 1)[0][:-1], out=sums[1:])
    return sums


def substring_hashes(data: np.ndarray, starts: np.ndarray, length, sums: np.ndarray | None = None) -> np.ndarray:
    """Hash of the bytes from each start on, over ``length`` bytes."""
    sums = prefix_sums(data) if sums is None else sums
    return mix((sums[starts + length] - sums[starts]) * POWERS.upto(len(data) + 1)[1][starts])


@lru_cache(maxsize=4)
def load(content: bytes, alpha: float) -> PieceModel:
    return PieceModel(content, alpha)


def lattice(data: np.ndarray, bounds: np.ndarray, model: PieceModel) -> tuple[np.ndarray, ...]:
    """Edges ``(start, end, piece)`` between byte positions of the words in
    ``data``, whose limits are ``bounds``."""
    n = len(data)
    limit = np.repeat(bounds[1:], np.diff(bounds))
    sums = prefix_sums(data)
    lead = np.flatnonzero((data & 0xC0) != 0x80)
    width = np.diff(np.r_[lead, n])
    known = np.zeros(len(lead), dtype=bool)
    starts, ends, pieces = [], [], []
    live = np.arange(len(lead))
    for length in range(1, model.longest + 1):
        live = live[lead[live] + length <= limit[lead[live]]]
        if not len(live):
            break
        at = lead[live]
        begins, found = model.find(substring_hashes(data, at, length, sums))
        hit = found >= 0
        known[live[hit & (width[live] == length)]] = True
        starts.append(at[hit])
        ends.append(at[hit] + length)
        pieces.append(found[hit])
        live = live[begins]
    loose = np.flatnonzero(np.repeat(~known, width))
    starts.append(loose)
    ends.append(loose + 1)
    pieces.append(model.bytes[data[loose]])
    return tuple(np.concatenate(x).astype(np.int64) for x in (starts, ends, pieces))


def filtered(data: np.ndarray, bounds: np.ndarray, model: PieceModel) -> tuple[np.ndarray, ...]:
    """Forward filtering. Returns edges sorted by end with, for sampling, each
    edge's end plus the cumulative share of the edges into that end."""
    starts, ends, pieces = lattice(data, bounds, model)
    order = np.argsort(ends, kind="stable")
    starts, ends, pieces = starts[order], ends[order], pieces[order]
    origin = np.repeat(bounds[:-1], np.diff(bounds))
    depth = ends - origin[ends - 1]
    if len(depth) and depth.max() < 1 << 16:
        depth = depth.astype(np.uint16)
    level = np.argsort(depth, kind="stable")
    sizes = np.bincount(depth)
    first = np.zeros(len(data) + 1, dtype=bool)
    first[bounds] = True
    logs, inner = model.weights[pieces], ~first[starts]
    # The log-probability of all segmentations up to each inner position.
    total = np.zeros(len(data) + 1)
    share = np.empty(len(starts))
    at = 0
    for size in sizes[sizes > 0]:
        edges = level[at : at + size]
        at += size
        score = logs[edges] + total[starts[edges]] * inner[edges]
        end = ends[edges]
        cuts = np.flatnonzero(np.r_[True, end[1:] != end[:-1]])
        counts = np.diff(np.r_[cuts, size])
        high = np.maximum.reduceat(score, cuts)
        mass = np.exp(score - np.repeat(high, counts))
        whole = np.add.reduceat(mass, cuts)
        total[end[cuts]] = high + np.log(whole)
        running = np.cumsum(mass / np.repeat(whole, counts))
        share[edges] = running - np.repeat(np.r_[0.0, running[cuts[1:] - 1]], counts)
    if len(ends):
        share[np.r_[ends[1:] != ends[:-1], True]] = 1.0
    return starts, pieces, ends + np.minimum(share, 1.0)


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where words begin: at runs of blanks, at each text, and within longer
    words at the first character after every :data:`LONGEST` bytes."""
    n = len(data)
    blank = data == 0x20
    first = np.zeros(n + 1, dtype=bool)
    first[1:n] = blank[1:] & ~blank[:-1]
    first[offsets] = True
    words = np.flatnonzero(first[:n])
    lengths = np.diff(np.r_[words, n])
    for i in np.flatnonzero(lengths > LONGEST):
        cuts = np.arange(words[i] + LONGEST, words[i] + lengths[i], LONGEST)
        for _ in range(3):
            inside = cuts < n
            cuts[inside] += (data[cuts[inside]] & 0xC0) == 0x80
        first[cuts[cuts < words[i] + lengths[i]]] = True
    return np.flatnonzero(first[:n])


def sample_text(data: np.ndarray, seeds: np.ndarray, model: PieceModel) -> tuple[np.ndarray, np.ndarray]:
    """As :func:`sample_slice` for one long text, a part at a time."""
    words = np.r_[word_starts(data, np.array([0, len(data)])), len(data)]
    ids, at = [], 0
    while at < len(words) - 1:
        end = max(at + 1, int(np.searchsorted(words, words[at] + WORK_BYTES, side="right")) - 1)
        low, high = words[at], words[end]
        ids.append(sample_slice(data[low:high], np.array([0, high - low]), seeds, model, words[at:end] - low, low)[0])
        at = end
    return np.concatenate(ids), np.array([sum(map(len, ids))])


def sample_slice(
    data: np.ndarray, offsets: np.ndarray, seeds: np.ndarray, model: PieceModel, words: np.ndarray | None = None, begin: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all texts of a slice, and how many each text has. A slice
    may also be a part of one text, from its byte ``begin`` on."""
    n = len(data)
    if not n:
        return np.zeros(0, dtype=np.int32), np.zeros(len(offsets) - 1, dtype=np.int64)
    words = word_starts(data, offsets) if words is None else words
    lengths = np.diff(np.r_[words, n])
    keys = substring_hashes(data, words, lengths)
    _, sample, which = np.unique(keys, return_index=True, return_inverse=True)
    sizes = lengths[sample]
    bounds = np.r_[0, np.cumsum(sizes)]
    inner = np.arange(bounds[-1]) - np.repeat(bounds[:-1] - words[sample], sizes)
    starts, pieces, cumulative = filtered(data[inner], bounds, model)

    seed = np.repeat(mix(seeds), np.diff(offsets)) if len(seeds) > 1 else None
    origin = np.repeat(offsets[:-1], np.diff(offsets)) if len(seeds) > 1 else None
    out = np.full(n, -1, dtype=np.int32)
    shift = words - bounds[which]
    # In the order of the distinct words, searches stay close to each other.
    order = np.argsort(which)
    which, shift = which[order], shift[order]
    at, low = bounds[which + 1], bounds[which]
    while len(at):
        place = at + shift - 1
        own = mix(seeds) if seed is None else seed[place]
        inside = place + begin if origin is None else place - origin[place]
        draw = (mix(own + inside.astype(np.uint64)) >> np.uint64(11)).astype(np.float64) / (1 << 53)
        # The edges into a position lie between it and the next one.
        edge = np.searchsorted(cumulative, at + draw, side="right")
        at = starts[edge]
        out[at + shift] = pieces[edge]
        more = at > low
        at, low, shift = at[more], low[more], shift[more]
    taken = out >= 0
    counts = np.diff(np.r_[0, np.cumsum(taken)][offsets])
    return out[taken], counts


def encode(text: Column, key: Column, spark: SparkSession, model_path: str, alpha: float = 1.0) -> Column:
    """Sampled piece ids (``ARRAY<INT>``) of each text, the same for equal
    text, ``key`` and ``alpha``. A null or empty text has no pieces; a null
    key counts as a key of its own. As SentencePiece does, a blank is put in
    front of each text, which decoding removes."""
    ship_package(spark)
    with open(model_path, "rb") as file:
        shared = spark.sparkContext.broadcast(file.read())

    def run(parts):
        model = load(shared.value, alpha)
        for texts, keys in parts:
            seeds = keys.to_numpy(zero_copy_only=False).view(np.uint64)
            ids, counts = [np.zeros(0, dtype=np.int32)], [np.zeros(1, dtype=np.int64)]
            for first, end, data, offsets in slices(texts, WORK_BYTES):
                if len(data) > WORK_BYTES:
                    found, sizes = sample_text(data, seeds[first:end], model)
                else:
                    found, sizes = sample_slice(data, offsets, seeds[first:end], model)
                ids.append(found)
                counts.append(sizes)
            bounds = np.cumsum(np.concatenate(counts)).astype(np.int32)
            yield pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(ids)))

    run.__annotations__ = {"parts": Iterator[tuple[pa.Array, pa.Array]], "return": Iterator[pa.Array]}
    padded = F.when(text != "", F.concat(F.lit(" "), text)).otherwise("")
    return F.arrow_udf(run, "ARRAY<INT>")(F.coalesce(padded, F.lit("")), F.xxhash64(key))


def decode(ids: Column, spark: SparkSession, model_path: str) -> Column:
    """The text that a sequence of piece ids spells. Null gives null, no
    pieces the empty text."""
    ship_package(spark)
    with open(model_path, "rb") as file:
        shared = spark.sparkContext.broadcast(file.read())

    def run(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = load(shared.value, 1.0)
        for part in parts:
            texts = []
            values = part.flatten().to_numpy(zero_copy_only=False)
            sizes = np.array([x or 0 for x in pa.compute.list_value_length(part).to_pylist()], dtype=np.int64)
            at = 0
            for size in sizes:
                own = values[at : at + size]
                at += size
                lengths = model.lengths[own]
                ends = np.cumsum(lengths)
                gather = np.arange(ends[-1] if size else 0) + np.repeat(model.at[own] - (ends - lengths), lengths)
                texts.append(model.pool[gather].tobytes()[1:])
            yield pa.array(texts, pa.binary()).cast(pa.string())

    run.__annotations__ = {"parts": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.when(ids.isNotNull(), F.arrow_udf(run, "STRING")(ids))
