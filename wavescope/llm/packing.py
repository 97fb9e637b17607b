"""Packing of tokenized documents into training sequences of one length.

Documents longer than a window fill whole windows of their own.  The rests are
dealt into windows by Karmarkar-Karp differencing: every rest starts as a
partial partition, and the two partitions whose windows differ most are merged,
the fullest window of one with the emptiest of the other, until one is left.
Its windows are near-equal; if one is over capacity, the rests are dealt again
into one window more.

Rests are packed in groups of GROUP_WINDOWS windows as the texts are read, so
nothing is shuffled and a task holds one group at a time.
"""

from __future__ import annotations

import functools
import heapq
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wavescope.llm.bpe import PLAIN, byte_characters
from wavescope.llm.tables import documents
from wavescope.llm.token_counts import PIECE, byte_model
from wavescope.llm.words import slices

WINDOW = 1024
END_OF_DOCUMENT = 0
GROUP_WINDOWS = 128
RUN_CHARACTERS = 1 << 18
# Byte-level BPE always starts a new piece at a space between letters.
BETWEEN_WORDS = regex.compile(r"(?<=\p{L}) (?=\p{L})")

SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class TokenIds:
    """Ids of texts under a byte-level BPE model, as the tokenizers library gives
    them.  Where the characters are plain and ids follow the order of merges, the
    tiktoken library finds the same ids in a fraction of the time."""

    def __init__(self, definition: str):
        self.library = Tokenizer.from_str(definition)
        model = json.loads(definition)["model"]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        made = [model["vocab"][a + b] for a, b in pairs]
        special = {t.content: i for i, t in self.library.get_added_tokens_decoder().items()}
        byte = {c: b for b, c in byte_characters().items()}
        ranks = {bytes(map(byte.__getitem__, t)): i for t, i in model["vocab"].items() if t not in special}
        self.ordered = made == sorted(made)
        self.quick = tiktoken.Encoding("packing", pat_str=PIECE.pattern, mergeable_ranks=ranks, special_tokens=special)

    def __call__(self, text: str) -> np.ndarray:
        if self.ordered and PLAIN.fullmatch(text):
            return self.quick.encode_to_numpy(text, allowed_special="all")
        return np.array(self.library.encode(text, add_special_tokens=False).ids, np.uint32)


@functools.lru_cache(maxsize=1)
def token_ids(definition: str) -> TokenIds:
    return TokenIds(definition)


def runs(text: str, size: int = RUN_CHARACTERS) -> Iterator[str]:
    """The text in runs of about `size` characters that are tokenized alike
    apart or joined; a text without spaces between letters is one run."""
    at = 0
    while len(text) - at > size and (border := BETWEEN_WORDS.search(text, at + size)):
        yield text[at : border.start()]
        at = border.start()
    yield text[at:]


def near_equal_windows(sizes: np.ndarray, windows: int) -> np.ndarray:
    """Deal items into `windows` windows with near-equal sums by Karmarkar-Karp
    differencing; returns the window of each item.

    A partial partition has each window's sum above its smallest one, and its
    items as a linked list for each window (-1: none)."""
    after = np.full(len(sizes), -1)
    heap = []
    for i, size in enumerate(sizes.tolist()):
        sums, head = np.zeros(windows, np.int64), np.full(windows, -1)
        sums[0], head[0] = size, i
        heap.append((-size if windows > 1 else 0, i, sums, head, head))
    heapq.heapify(heap)
    merged = len(sizes)
    while len(heap) > 1:
        _, _, sums, head, tail = heapq.heappop(heap)
        _, _, other, other_head, other_tail = heap[0]
        # both are in order of their sums, so the fullest meets the emptiest
        sums, other_head, other_tail = sums + other[::-1], other_head[::-1], other_tail[::-1]
        both = (head >= 0) & (other_head >= 0)
        after[tail[both]] = other_head[both]
        head, tail = np.where(head >= 0, head, other_head), np.where(other_head >= 0, other_tail, tail)
        order = np.argsort(-sums, kind="stable")
        sums = sums[order] - sums[order[-1]]
        heapq.heapreplace(heap, (-int(sums[0]), merged, sums, head[order], tail[order]))
        merged += 1
    window = np.zeros(len(sizes), np.int64)
    if heap:
        item, live = heap[0][3].copy(), np.arange(windows)
        while len(live := live[item[live] >= 0]):
            window[item[live]] = live
            item[live] = after[item[live]]
    return window


def pack(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The window of each item, none of which is larger than `capacity`, in as
    few near-equal windows as keep to it."""
    windows = max(1, -(-int(sizes.sum()) // capacity))
    while True:
        window = near_equal_windows(sizes, windows)
        if np.bincount(window, sizes, minlength=1).max(initial=0) <= capacity:
            return window
        windows += 1


class _Packer:
    """Packs the documents of one task; sequences are numbered from `number`."""

    def __init__(self, number: int, window: int):
        self.number, self.window = number, window
        self.rests: list[tuple] = []
        self.waiting = 0

    def add(self, doc_id: int, ids: bytes) -> Iterator[tuple]:
        total, at = len(ids) // 4, 0
        while total - at >= self.window:
            yield self.piece(doc_id, ids, at, self.window, self.number, 0)
            self.number += 1
            at += self.window
        while at < total:
            # a piece of half a window at most leaves others that fill the gaps
            length = min(total - at, max(1, self.window // 2))
            self.rests.append((doc_id, ids[4 * at : 4 * (at + length)], at, length, total))
            self.waiting += length
            at += length
        if self.waiting >= GROUP_WINDOWS * self.window:
            yield from self.flush()

    def piece(self, doc_id: int, ids: bytes, start: int, length: int, sequence: int, offset: int) -> tuple:
        return doc_id, start, length, ids[4 * start : 4 * (start + length)], len(ids) // 4, sequence, offset

    def flush(self) -> Iterator[tuple]:
        window = pack(np.array([length for _, _, _, length, _ in self.rests], np.int64), self.window)
        _, sequence = np.unique(window, return_inverse=True)
        filled = [0] * (int(sequence.max(initial=-1)) + 1)
        for (doc_id, ids, start, length, total), own in zip(self.rests, sequence.tolist(), strict=True):
            yield doc_id, start, length, ids, total, self.number + own, filled[own]
            filled[own] += length
        self.number += len(filled)
        self.rests, self.waiting = [], 0


def _rows(pieces_of_documents: list[tuple]) -> pa.RecordBatch:
    columns = zip(*pieces_of_documents, strict=True)
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)


def pack_documents(docs: DataFrame, definition: str, window: int = WINDOW, end: int = END_OF_DOCUMENT) -> DataFrame:
    """Pack all documents into sequences of at most `window` tokens.

    A document's tokens are its text's ids, as the tokenizers library gives them
    without begin or end tokens, and then `end`.  Documents are cut where a
    window is full, and their rests at half a window; each token is in exactly
    one piece.  Sequences are filled to within about one per cent.

    definition: a tokenizer file's JSON text, of a byte-level BPE model without a
    normalizer.  docs: doc_id, text; other columns are ignored.  Null counts as
    empty text, whose only token is `end`.  Rows with the same doc_id are packed
    each on its own.

    Returns one row per piece: doc_id; start, the document's tokens before it;
    length; ids (unsigned 32-bit little-endian integers, joined); doc_tokens, all
    of the document; sequence_id (unique, with gaps); offset, the tokens before
    it in its sequence.  An empty table gives an empty result."""
    closing = np.array([end], np.uint32)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = token_ids(definition)
        packer = _Packer(TaskContext.get().partitionId() << 40, window)
        for batch in batches:
            for part in slices(batch):
                out = []
                for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text"), strict=True):
                    ids = np.concatenate([*map(ids_of, runs(text.as_py() or "")), closing])
                    out += packer.add(doc_id, ids.astype("<u4").tobytes())
                if out:
                    yield _rows(out)
        if packer.rests:
            yield _rows(list(packer.flush()))

    return docs.select("doc_id", "text").mapInArrow(packed, SCHEMA)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document with its place in a sequence, and a checksum
    of its ids."""
    return pack_documents(documents(spark, folder), byte_model()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
