"""Words of whole texts as 64-bit hashes, computed on a text column's bytes.

A text column is handled in slices of half a megabyte, so memory is bounded
by the slice and by the longest single text. Two different words share a hash
with probability 2**-64.
"""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19

# Bytes that separate words: white space; or all ASCII but lower-case letters and
# digits (upper-case letters are lower-cased first).
WHITE_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
NOT_A_LETTER = np.isin(np.arange(256), [*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_VALUE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_powers = {}
_models = []


class Words(NamedTuple):
    """Words of a run of texts, in order: word i of text t is one of
    hashes[first[t]:first[t + 1]]; it covers data[start:end]."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    first: np.ndarray


def kept_in_worker(model):
    """Let `release_memory` drop what a cached function (functools.lru_cache) keeps."""
    _models.append(model)
    return model


def release_memory(but=None) -> None:
    """Give what earlier stages left in this worker process back to the system,
    models too, except that of the cached function `but`.

    Spark's Python workers live on from stage to stage, and their allocators keep
    freed memory for themselves."""
    _powers.clear()
    for model in _models:
        if model is not but:
            model.cache_clear()
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def powers(base: int, n: int) -> np.ndarray:
    """base**0 ... base**n modulo 2**64, kept between calls."""
    if len(_powers.get(base, ())) <= n:
        steps = np.full(max(n, SLICE_BYTES) + 1, base, dtype=np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base]


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running sums from which `span_hashes` takes the hash of any span."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUE[data] * powers(_BASE, len(data))[: len(data)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of the bytes start:end, the same wherever they stand."""
    return mix((sums[end] - sums[start]) * powers(_INVERSE, len(sums))[start])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, joined, and each text's offset in them;
    null counts as empty."""
    if pa.types.is_string(texts.type) or pa.types.is_binary(texts.type):
        kind = np.int32
    else:
        kind = np.int64
    if texts.null_count:
        texts = texts.fill_null("" if pa.types.is_string(texts.type) or pa.types.is_large_string(texts.type) else b"")
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, kind, len(texts) + 1, texts.offset * np.dtype(kind).itemsize).astype(np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[at[0] : at[-1]], at - at[0]


def slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows with about `size` bytes of text each; a longer
    text is a run of its own."""
    offsets = text_bytes(batch.column(column))[1]
    row = 0
    while row < batch.num_rows:
        upto = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield batch.slice(row, upto - row)
        row = upto


def words(texts: pa.Array, separators: np.ndarray = WHITE_SPACE) -> Words:
    """Words of every text after lower-casing A-Z; a word never crosses texts."""
    raw, offsets = text_bytes(texts)
    data = _LOWER[raw]
    inside = ~separators[data]
    full = offsets[:-1][offsets[1:] > offsets[:-1]]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[full] = inside[full]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    last = full[1:] - 1
    ends[last] = inside[last]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(data, start, end, span_hashes(prefix_hashes(data), start, end), np.searchsorted(start, offsets))


def shingles(hashes: np.ndarray, size: int = 5) -> np.ndarray:
    """Hashes of all runs of `size` words; fewer words count as one run."""
    n = len(hashes)
    if not n:
        return hashes
    width = min(size, n)
    total = np.full(n - width + 1, width, dtype=np.uint64)
    for i in range(width):
        total = total * np.uint64(_BASE) + hashes[i : n - width + 1 + i]
    return mix(total)
