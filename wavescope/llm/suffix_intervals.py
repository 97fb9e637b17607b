"""Maximal repeats of a set of strings from an enhanced suffix array."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def prefix_classes(data: np.ndarray, left: np.ndarray, length: int) -> tuple[list[tuple[int, np.ndarray]], np.ndarray]:
    """For growing sizes h up to `length`, a number for each position that is
    equal where h bytes are equal and in their order; positions with fewer than
    h bytes left get a number of their own.  Also returns the last numbers."""
    positions = np.arange(len(data))

    def number(code: np.ndarray, whole: np.ndarray) -> np.ndarray:
        _, found = np.unique(code[whole], return_inverse=True)
        numbers = positions + len(data)
        numbers[whole] = found
        return numbers

    size = 8
    code = np.zeros(len(data), np.uint64)
    padded = np.concatenate([data, np.zeros(size, np.uint8)]).astype(np.uint64)
    for i in range(size):
        code = code << np.uint64(8) | padded[i : i + len(data)]
    levels = [(size, number(code, left >= size))]
    while size < length:
        step = min(size, length - size)
        whole = left >= size + step
        before = levels[-1][1]
        code = before << 32
        code[:-step] |= before[step:]
        size += step
        levels.append((size, number(code, whole)))
    return levels, levels[-1][1]


def common_prefix(levels: list[tuple[int, np.ndarray]], left: np.ndarray, data: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common prefix of the suffixes at a and b."""
    length = np.zeros(len(a), np.int64)
    most = np.minimum(left[a], left[b])
    last = len(data) - 1
    for size, numbers in reversed(levels):
        while True:
            same = (length + size <= most) & (numbers[np.minimum(a + length, last)] == numbers[np.minimum(b + length, last)])
            if not same.any():
                break
            length += size * same
    for _ in range(levels[0][0]):
        length += (length < most) & (data[np.minimum(a + length, last)] == data[np.minimum(b + length, last)])
    return length


def maximal_repeats(strings: list[bytes], shortest: int) -> Iterator[tuple[int, np.ndarray]]:
    """Repeats of at least `shortest` (8 or more) bytes that cannot be extended
    without losing an occurrence: their length, and all their places in the
    joined strings.  A repeat never crosses strings.

    Suffixes with a common prefix form intervals of the suffix array; a stack
    visits each interval as it closes.  One whose occurrences all follow the
    same byte could be extended to the left and is left out, with everything
    inside it."""
    data = np.frombuffer(b"".join(strings), np.uint8)
    size = np.array([len(x) for x in strings], np.int64)
    if not len(data):
        return
    end = np.cumsum(size)
    left = np.repeat(end, size) - np.arange(len(data))
    # the byte before each position; a string's first byte has one of its own
    before = np.concatenate([[0], data[:-1]]).astype(np.int64)
    first = (end - size)[size > 0]
    before[first] = -1 - np.arange(len(first))
    levels, numbers = prefix_classes(data, left, shortest)
    order = np.argsort(numbers, kind="stable")
    edges = np.flatnonzero(np.diff(numbers[order], prepend=-1, append=-1))
    begin, upto = edges[:-1], edges[1:]
    lowest, highest = np.minimum.reduceat(before[order], begin), np.maximum.reduceat(before[order], begin)
    keep = (upto - begin > 1) & (lowest != highest)
    for i, j in zip(begin[keep].tolist(), upto[keep].tolist(), strict=True):
        places = order[i:j]
        if len(places) > 2:  # within the interval, order by the bytes that follow
            follow = sorted(places.tolist(), key=lambda p: strings_at(data, p, left[p]))
            places = np.array(follow)
        lengths = common_prefix(levels, left, data, places[:-1], places[1:])
        open_: list[tuple[int, int]] = []  # length and first place of intervals not closed yet
        for k, length in enumerate([*lengths.tolist(), 0]):
            start = k
            while open_ and open_[-1][0] > length:
                depth, start = open_.pop()
                own = places[start : k + 1]
                if len(np.unique(before[own])) > 1:
                    yield depth, own
            if length and (not open_ or open_[-1][0] < length):
                open_.append((length, start))


def strings_at(data: np.ndarray, place: int, size: int) -> bytes:
    return data[place : place + size].tobytes()
