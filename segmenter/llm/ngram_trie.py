"""A compact trie of globally ordered n-gram sets, searched for similar sets.

Sets are ascending arrays of n-gram keys, rare n-grams first, so that sets
with common beginnings share a path and their overlap with a probe is counted
once. A subtree is left as soon as its remaining length, or what remains of
the probe, cannot lift the overlap to what the similarity asks for. A probe
goes down all its branches at once, a few keys of each at a time."""

from __future__ import annotations

import numpy as np

#: Keys of a branch compared between two looks at the bounds.
STEP = 32


def beginning(keys: np.ndarray, size: int, percent: int) -> np.ndarray:
    """The first keys of a set, one of which it shares with any similar set."""
    return keys[: len(keys) - -(-percent * size // 100) + 1]


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one range after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


class NgramTrie:
    """Holds ``sets`` of small integers below ``universe``. ``sizes`` are their
    full sizes, which may exceed the keys where n-grams that occur in no other
    set were left out."""

    def __init__(self, sets: list[np.ndarray], sizes: np.ndarray, percent: int, universe: int) -> None:
        order = sorted(range(len(sets)), key=lambda i: sets[i].astype(">i8").tobytes())
        self.percent, self.numbers, self.sizes = percent, np.array(order), sizes[order]
        self.probed = np.zeros(universe, dtype=bool)
        sets = [sets[i] for i in order]
        lengths = np.array([len(s) for s in sets])
        self.keys = np.concatenate(sets)
        offsets = np.cumsum(lengths) - lengths
        common = np.zeros(len(sets), dtype=np.int64)
        for i in range(1, len(sets)):
            n = min(lengths[i - 1], lengths[i])
            differ = sets[i - 1][:n] != sets[i][:n]
            common[i] = differ.argmax() if differ.any() else n

        def split(lo: int, hi: int, depth: int) -> list[tuple[int, int, int]]:
            cuts = [lo, *(lo + 1 + np.flatnonzero(common[lo + 1 : hi] == depth)).tolist(), hi]
            return [(a, b, depth) for a, b in zip(cuts, cuts[1:])]

        # Each node is a range of the sorted sets with a common path.
        nodes, rows = split(0, len(sets), 0), []
        top = len(nodes)
        for lo, hi, start in nodes:
            end = int(common[lo + 1 : hi].min()) if hi - lo > 1 else int(lengths[lo])
            ended = lo + int(np.count_nonzero(lengths[lo:hi] == end))
            child = len(nodes)
            if ended < hi:
                nodes += split(ended, hi, end)
            rest = int(lengths[lo:hi].max()) - end
            rows.append((offsets[lo] + start, end - start, rest, self.sizes[lo:hi].min(), lo, ended - lo, child, len(nodes) - child))
        columns = np.array(rows, dtype=np.int64).T
        self.place, self.length, self.rest, self.smallest, self.member, self.members, self.child, self.children = columns

        # For each key in the beginning of a set, the top branch with that set.
        first = [beginning(s, int(size), percent) for s, size in zip(sets, self.sizes)]
        branch = np.repeat(np.arange(top), [hi - lo for lo, hi, _ in nodes[:top]])
        met = np.unique(np.stack([np.concatenate(first), np.repeat(branch, [len(f) for f in first])]), axis=1)
        self.met_keys, self.met_branches = met

    def similar(self, keys: np.ndarray, size: int) -> np.ndarray:
        """Numbers of the sets with 100 * intersection >= percent * union."""
        percent, found = self.percent, []
        first = beginning(keys, size, percent)
        lo, hi = np.searchsorted(self.met_keys, first), np.searchsorted(self.met_keys, first, side="right")
        node = np.unique(self.met_branches[ranges(lo, hi - lo)])
        at = overlap = np.zeros(len(node), dtype=np.int64)
        self.probed[keys] = True
        while len(node):
            width = np.minimum(STEP, self.length[node] - at)
            hits = self.probed[self.keys[ranges(self.place[node] + at, width)]]
            overlap = overlap + np.add.reduceat(hits, np.cumsum(width) - width, dtype=np.int64)
            at = at + width
            last = self.keys[self.place[node] + at - 1]
            left = np.minimum(self.length[node] - at + self.rest[node], len(keys) - np.searchsorted(keys, last, side="right"))
            alive = (100 + percent) * (overlap + left) >= percent * (size + self.smallest[node])
            node, at, overlap = node[alive], at[alive], overlap[alive]
            ended = at == self.length[node]
            done, count = node[ended], overlap[ended]
            member = ranges(self.member[done], self.members[done])
            near = (100 + percent) * np.repeat(count, self.members[done]) >= percent * (size + self.sizes[member])
            found.append(self.numbers[member[near]])
            below = ranges(self.child[done], self.children[done])
            node = np.concatenate([node[~ended], below])
            at = np.concatenate([at[~ended], np.zeros(len(below), dtype=np.int64)])
            overlap = np.concatenate([overlap[~ended], np.repeat(count, self.children[done])])
        self.probed[keys] = False
        return np.concatenate(found) if found else np.zeros(0, dtype=np.int64)


def overlaps(hub: np.ndarray, sets: list[np.ndarray]) -> np.ndarray:
    """Intersection size of ``hub`` with each of ``sets``."""
    lengths = np.array([len(s) for s in sets])
    keys = np.concatenate(sets) if len(sets) else np.zeros(0, dtype=np.uint64)
    if not len(keys) or not len(hub):
        return np.zeros(len(sets), dtype=np.int64)
    place = np.searchsorted(hub, keys)
    place[place == len(hub)] = 0
    counts = np.r_[0, np.cumsum(hub[place] == keys)]
    ends = np.cumsum(lengths)
    return counts[ends] - counts[ends - lengths]


def group_links(sizes: np.ndarray, sets: list[np.ndarray], percent: int, stored: np.ndarray | None) -> list[tuple[int, int]]:
    """Links that connect what is similar within a group, as pairs of
    positions: each set with the first one of its component, not every pair.

    All sets are first held against the first one. Those that it does not
    reach (or the ``stored`` ones, if given) go into a trie, which every set
    probes. Similar sets with the same keys are linked at once and go there as one."""
    root = np.arange(len(sets))
    if stored is None:
        near = (100 + percent) * overlaps(sets[0], sets) >= percent * (sizes + sizes[0])
        near[0] = True
        root[near] = 0
        stored = ~near

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    def link(i: int, j: int) -> None:
        a, b = find(i), find(j)
        root[max(a, b)] = min(a, b)

    if stored.any():
        copies: dict[tuple[int, bytes | int], int] = {}
        held = set()
        for i, own in enumerate(sets):
            # Equal keys alone do not make sets similar: n-grams may be left out.
            alike = (100 + percent) * len(own) >= 2 * percent * sizes[i]
            one = copies.setdefault((int(sizes[i]), own.tobytes() if alike else i), i)
            link(one, i)
            if stored[i]:
                held.add(one)
        known, ranks = np.unique(np.concatenate([sets[i] for i in copies.values()]), return_inverse=True)
        ranked = dict(zip(copies.values(), np.split(ranks, np.cumsum([len(sets[i]) for i in copies.values()])[:-1])))
        kept = sorted(held)
        trie = NgramTrie([ranked[i] for i in kept], sizes[kept], percent, len(known))
        for i, own in ranked.items():
            for other in trie.similar(own, int(sizes[i])).tolist():
                link(i, kept[other])
    return [(int(find(i)), i) for i in range(len(sets)) if root[i] != i]
