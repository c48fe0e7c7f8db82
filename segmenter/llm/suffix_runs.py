"""Sorted runs of byte strings: front coding and a merge that knows prefixes.

A run is sent as, for each string, the length of the prefix that it shares with
the one before and the rest. The merge keeps these lengths: of two candidates,
the one that shares more with the last output is smaller, and only equal
lengths need bytes to be compared, from that length on."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def shared_prefixes(strings: np.ndarray) -> np.ndarray:
    """Length of each row's common prefix with the row before (0 for the
    first), for sorted rows of bytes of equal width."""
    out = np.zeros(len(strings), dtype=np.int64)
    if len(strings) > 1:
        differ = strings[1:] != strings[:-1]
        out[1:] = np.where(differ.any(axis=1), differ.argmax(axis=1), strings.shape[1])
    return out


def front_coded(strings: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, bytes]:
    """Shared prefix lengths and the concatenated rests of sorted strings,
    given as rows that are filled up with zeros."""
    shared = np.minimum(shared_prefixes(strings), lengths)
    shared[1:] = np.minimum(shared[1:], lengths[:-1])
    place = np.arange(strings.shape[1])
    rest = (place >= shared[:, None]) & (place < lengths[:, None])
    return shared, strings[rest].tobytes()


def decoded(shared: list[int], lengths: list[int], rests: bytes) -> Iterator[tuple[int, bytes]]:
    """The strings of a front-coded run, each with its shared length."""
    last, at = b"", 0
    for common, length in zip(shared, lengths):
        last = last[:common] + rests[at : at + length - common]
        at += length - common
        yield common, last


class LoserTree:
    """Merges sorted runs of ``(shared length, string)``. Yields ``(shared
    length with the output before, string, run)`` in order."""

    def __init__(self, runs: list[Iterator[tuple[int, bytes]]]) -> None:
        self.runs = runs
        self.size = max(1, len(runs))
        self.heads: list[bytes | None] = [None] * self.size
        self.shared = [0] * self.size
        for i in range(len(runs)):
            self.advance(i)
        self.losers = [-1] * self.size
        for i in range(self.size):
            self.winner = self.play(i, fill=True)

    def advance(self, i: int) -> None:
        self.shared[i], self.heads[i] = next(self.runs[i], (-1, None))

    def play(self, i: int, fill: bool = False) -> int:
        """Plays run ``i`` from its leaf up; returns who wins in the end."""
        heads, shared, losers = self.heads, self.shared, self.losers
        node = (i + self.size) >> 1
        while node:
            other = losers[node]
            if other < 0 and fill:
                losers[node] = i
                return -1
            if shared[i] < shared[other]:
                losers[node], i = i, other
            elif shared[i] == shared[other] and heads[i] is not None:
                # Both share this prefix with the last output, so only the rests are compared.
                a, b, at = heads[i][shared[i] :], heads[other][shared[i] :], 0
                if a == b:
                    at, larger = len(a), i > other
                else:
                    end, larger = min(len(a), len(b)), a > b
                    while at < end and a[at] == b[at]:
                        at += 1
                at += shared[i]
                if larger:
                    losers[node], i = i, other
                shared[losers[node]] = at
            node >>= 1
        return i

    def __iter__(self) -> Iterator[tuple[int, bytes, int]]:
        while self.winner >= 0 and self.heads[self.winner] is not None:
            i = self.winner
            yield self.shared[i], self.heads[i], i
            self.advance(i)
            self.winner = self.play(i)
