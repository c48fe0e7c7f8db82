"""Cuckoo filters over NumPy arrays: sets of 64-bit keys at two bytes a slot,
from which keys can be taken out again.

Each key has a 16-bit fingerprint and two buckets that it may lie in. A lookup
never misses a key that was added; about one in 8000 absent keys looks as if it
were there."""

from __future__ import annotations

import numpy as np

from segmenter.llm.textscan import mix

#: Fingerprints in a bucket; a bucket's slots are filled from the left.
SLOTS = 4
#: Part of the slots that may be taken, so that adding ends after few moves.
MOST_FULL = 0.8
MOVES = 2000


class CuckooFilter:
    """``2 ** bits`` buckets, in ``slots``; 0 is a free slot."""

    def __init__(self, bits: int, content: bytes | None = None) -> None:
        size = SLOTS << bits
        slots = np.zeros(size, dtype=np.uint16) if content is None else np.frombuffer(content, dtype=np.uint16).copy()
        if len(slots) != size:
            raise ValueError(f"a filter of {size} slots cannot be read from {len(slots)}")
        self.slots = slots.reshape(-1, SLOTS)
        self.mask = np.uint64((1 << bits) - 1)

    def tobytes(self) -> bytes:
        return self.slots.tobytes()

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Fingerprint and first bucket of each key."""
        hashed = mix(keys.view(np.uint64))
        return ((hashed >> np.uint64(32)) % np.uint64(65535) + np.uint64(1)).astype(np.uint16), hashed & self.mask

    def _other(self, prints: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The other bucket of each fingerprint."""
        return at ^ (mix(prints.astype(np.uint64)) & self.mask)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """Which keys may have been added; those that have are always told."""
        prints, at = self._places(keys)
        sought = prints[:, None]
        return (self.slots[at] == sought).any(axis=1) | (self.slots[self._other(prints, at)] == sought).any(axis=1)

    def add(self, keys: np.ndarray) -> None:
        """Adds distinct keys that are not in the set yet."""
        prints, at = self._places(keys)
        for turn in range(MOVES):
            if not len(at):
                return
            order = np.argsort(at, kind="stable")
            prints, at = prints[order], at[order]
            first = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
            rank = np.arange(len(at)) - np.repeat(first, np.diff(np.r_[first, len(at)]))
            slot = (self.slots[at] != 0).sum(axis=1) + rank
            fits = slot < SLOTS
            self.slots[at[fits], slot[fits]] = prints[fits]
            prints, at = prints[~fits], at[~fits]
            if turn and len(at):
                # One fingerprint for each full bucket takes the place of another, which moves on.
                one = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
                slot = (at[one] + np.uint64(turn)) % np.uint64(SLOTS)
                moved = self.slots[at[one], slot].copy()
                self.slots[at[one], slot] = prints[one]
                prints[one] = moved
            at = self._other(prints, at)
        raise OverflowError("the filter is too full")

    def remove(self, keys: np.ndarray) -> None:
        """Takes out distinct keys, all of which were added."""
        prints, at = self._places(keys)
        while len(at):
            here = (self.slots[at] == prints[:, None]).any(axis=1)
            at = np.where(here, at, self._other(prints, at))
            _, one = np.unique(at, return_index=True)
            bucket = at[one]
            found = self.slots[bucket] == prints[one, None]
            if not found.any(axis=1).all():
                raise KeyError("a key to remove was never added")
            last = (self.slots[bucket] != 0).sum(axis=1) - 1
            self.slots[bucket, found.argmax(axis=1)] = self.slots[bucket, last]
            self.slots[bucket, last] = 0
            left = np.ones(len(at), dtype=bool)
            left[one] = False
            prints, at = prints[left], at[left]
