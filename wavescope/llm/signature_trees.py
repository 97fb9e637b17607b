"""Pairs of token sets with a high Jaccard similarity, found by signature trees.

A tree's leaves are sets in order of size; an inner node holds the OR of its
sets' token bitmaps and their range of sizes.  Two trees are walked together,
and a pair of nodes is left as soon as no two of their sets could overlap
enough.
"""

from __future__ import annotations

import numpy as np

FAN_OUT = 8
PAIRS_AT_ONCE = 4096


class Level:
    """Nodes of one height: bitmaps, sizes, and the most tokens of one set that
    share a bit with another token of the set (`lost`)."""

    def __init__(self, bits: np.ndarray, low: np.ndarray, high: np.ndarray, lost: np.ndarray):
        self.bits, self.low, self.high, self.lost = bits, low, high, lost

    def parents(self) -> Level:
        first = np.arange(0, len(self.low), FAN_OUT)
        return Level(
            np.bitwise_or.reduceat(self.bits, first, axis=0),
            np.minimum.reduceat(self.low, first),
            np.maximum.reduceat(self.high, first),
            np.maximum.reduceat(self.lost, first),
        )


def signature_tree(sets: list[np.ndarray]) -> list[Level]:
    """Levels from the leaves up to a level of at most FAN_OUT nodes."""
    size = np.array([len(x) for x in sets])
    width = 1 << min(14, max(6, int(2 * size.max()).bit_length()))
    flags = np.zeros((len(sets), width), np.uint8)
    flags[np.repeat(np.arange(len(sets)), size), (np.concatenate(sets) & np.uint64(width - 1)).astype(np.int64)] = 1
    bits = np.packbits(flags, axis=1).view(np.uint64)
    levels = [Level(bits, size, size, size - np.bitwise_count(bits).sum(axis=1, dtype=np.int64))]
    while len(levels[-1].low) > FAN_OUT:
        levels.append(levels[-1].parents())
    return levels


class Links:
    """Similar pairs that join sets not yet connected."""

    def __init__(self, sets: list[np.ndarray], numerator: int, denominator: int):
        self.sets, self.numerator, self.denominator = sets, numerator, denominator
        self.group = np.arange(len(sets))
        self.members = {i: [i] for i in range(len(sets))}
        self.found: list[tuple[int, int]] = []

    def similar(self, i: int, j: int) -> bool:
        a, b = self.sets[i], self.sets[j]
        both = np.concatenate([a, b])
        both.sort()
        common = int((both[1:] == both[:-1]).sum())
        return self.denominator * common >= self.numerator * (len(both) - common)

    def test(self, i: int, j: int) -> None:
        if self.group[i] != self.group[j] and self.similar(i, j):
            self.found.append((i, j))
            keep, gone = self.group[i], self.group[j]
            if len(self.members[keep]) < len(self.members[gone]):
                keep, gone = gone, keep
            self.group[self.members[gone]] = keep
            self.members[keep] += self.members.pop(gone)


def linking_pairs(sets: list[np.ndarray], numerator: int = 3, denominator: int = 4) -> list[tuple[int, int]]:
    """Pairs of indexes with Jaccard similarity >= numerator / denominator that
    connect the same groups of sets as all such pairs do.

    sets: arrays of distinct 64-bit token hashes, none of them empty.  A pair
    whose sets are connected already is not compared, so a group of many near
    copies costs about one comparison for each member."""
    if len(sets) < 2:
        return []
    order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    links = Links([sets[i] for i in order], numerator, denominator)
    for i in range(1, len(sets)):
        links.test(i - 1, i)
    levels = signature_tree(links.sets)
    top = len(levels) - 1
    count = len(levels[top].low)
    a, b = np.triu_indices(count)
    waiting = [(top, a, b)]
    while waiting:
        height, a, b = waiting.pop()
        if len(a) > PAIRS_AT_ONCE:
            waiting += [(height, a[PAIRS_AT_ONCE:], b[PAIRS_AT_ONCE:])]
            a, b = a[:PAIRS_AT_ONCE], b[:PAIRS_AT_ONCE]
        level = levels[height]
        # sets are in order of size, so those of b are the larger ones
        open_ = denominator * level.high[a] >= numerator * level.low[b]
        width = FAN_OUT**height
        last = len(sets) - 1
        lowest = np.minimum.reduceat(links.group, np.arange(0, len(sets), width))
        highest = np.maximum.reduceat(links.group, np.arange(0, len(sets), width))
        open_ &= (lowest[a] != highest[a]) | (lowest[b] != highest[b]) | (lowest[a] != lowest[b])
        a, b = a[open_], b[open_]
        overlap = np.bitwise_count(level.bits[a] & level.bits[b]).sum(axis=1, dtype=np.int64)
        overlap += np.minimum(level.lost[a], level.lost[b])
        open_ = (numerator + denominator) * overlap >= numerator * (level.low[a] + level.low[b])
        a, b = a[open_], b[open_]
        if height == 0:
            for i, j in zip(a.tolist(), b.tolist(), strict=True):
                if i < j:
                    links.test(i, j)
            continue
        step = np.arange(FAN_OUT)
        a, b = np.broadcast_arrays((a[:, None] * FAN_OUT + step)[:, :, None], (b[:, None] * FAN_OUT + step)[:, None, :])
        a, b = a.ravel(), b.ravel()
        real = (a <= b) & (b <= last // FAN_OUT ** (height - 1))
        waiting.append((height - 1, a[real], b[real]))
    return [(order[i], order[j]) for i, j in links.found]
