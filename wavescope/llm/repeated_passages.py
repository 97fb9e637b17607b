"""Removal of long passages that occur more than once in a corpus.

Every passage of `length` bytes is filed under one of the short strings in it,
the one with the smallest hash, so equal passages are filed alike and about one
string in a hundred and seventy bytes is kept.  The passages filed at one place
form a context.  Equal contexts are repeats as they are; where different
contexts share their string, a suffix array finds what else they have in common.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavescope.llm.suffix_intervals import maximal_repeats
from wavescope.llm.tables import documents, store, tasks_for
from wavescope.llm.words import prefix_hashes, slices, span_hashes, text_bytes

PASSAGE_BYTES = 400
KEY_BYTES = 64
CONTEXTS_PER_TASK = 3_000
# Contexts of one key beyond this number are compared passage by passage.
CONTEXTS_PER_KEY = 20_000
# A context that occurs more often is brought to its places by broadcast.
COMMON_PLACES = 10_000
SPANS = "array<struct<start:int,end:int>>"


def smallest_in_window(value: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of `width` values."""
    rows = -(-len(value) // width)
    padded = np.full(rows * width, np.iinfo(value.dtype).max, value.dtype)
    padded[: len(value)] = value
    table = padded.reshape(rows, width)
    ahead = np.minimum.accumulate(table, axis=1).ravel()
    behind = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: len(value) - width + 1], ahead[width - 1 : len(value)])


def contexts(texts: pa.Array, length: int, key: int):
    """Arrays over all contexts: text, first and last start of its passages,
    place of the key (all counted from the text's start), hash of the key and
    hash of the context."""
    data, offsets = text_bytes(texts)
    size = np.diff(offsets)
    count = np.maximum(size - length + 1, 0)
    if not count.sum():
        return [np.zeros(0, np.int64)] * 6
    sums = prefix_hashes(data)
    place = np.arange(len(data) - key + 1)
    keys = span_hashes(sums, place, place + key)
    # equal hashes are told apart by place: the first one counts
    value = (keys & np.uint64(0xFFFFFFFF00000000)) | place.astype(np.uint64)
    chosen = (smallest_in_window(value, length - key + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    text = np.repeat(np.arange(len(size)), count)
    start = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + offsets[text]
    at = chosen[start]
    edge = np.flatnonzero((np.diff(at, prepend=-1) != 0) | (np.diff(text, prepend=-1) != 0))
    first, last, at, text = start[edge], start[np.append(edge[1:], len(start)) - 1], at[edge], text[edge]
    base = offsets[text]
    return text, first - base, last - base, at - base, keys[at].view(np.int64), span_hashes(sums, first, last + length).view(np.int64)


def _find_contexts(length: int, key: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                text, first, last, at, keys, content = contexts(part.column("text"), length, key)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(text)), pa.array(first.astype(np.int32)), pa.array(last.astype(np.int32)),
                     pa.array((at - first).astype(np.int32)), pa.array(keys), pa.array(content)],
                    names=["doc_id", "first", "last", "lead", "key", "content"],
                )

    return find


def _cut_contexts(length: int):
    """The bytes of the contexts listed in `places`."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, places in zip(batch.column("text"), batch.column("places"), strict=True):
                data, places = text.as_py().encode(), places.as_py()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([p["key"] for p in places], pa.int64()), pa.array([p["content"] for p in places], pa.int64()),
                     pa.array([p["lead"] for p in places], pa.int32()),
                     pa.array([data[p["first"] : p["last"] + length] for p in places], pa.binary())],
                    names=["key", "content", "lead", "bytes"],
                )

    return cut


def _spans(covered: np.ndarray) -> list[dict]:
    edges = np.flatnonzero(np.diff(covered.astype(np.int8), prepend=0, append=0)).tolist()
    return [{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2], strict=True)]


def _shared_spans(length: int):
    def share(table: pa.Table) -> pa.Table:
        """What each context has in common with others, in bytes from its start."""
        strings = table.column("bytes").to_pylist()
        edges = np.zeros(sum(map(len, strings)) + 1, np.int64)
        for size, places in maximal_repeats(strings, length):
            np.add.at(edges, places, 1)
            np.add.at(edges, places + size, -1)
        covered = np.cumsum(edges) > 0
        at = np.cumsum([0, *map(len, strings)]).tolist()
        # neighbouring contexts are apart: a repeat never crosses strings
        spans = [_spans(covered[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)]
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        return pa.table({**{c: table.column(c) for c in ("key", "content", "lead")}, "spans": pa.array(spans, kind)})

    return share


def _passages(length: int):
    """Each passage of a context as a 128-bit hash."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, content, lead, data in zip(*(batch.column(c).to_pylist() for c in ("key", "content", "lead", "bytes")), strict=True):
                n = len(data) - length + 1
                digests = [hashlib.blake2b(data[i : i + length], digest_size=16).digest() for i in range(n)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([key] * n, pa.int64()), pa.array([content] * n, pa.int64()), pa.array([lead] * n, pa.int32()),
                     pa.array(range(n), pa.int32()), pa.array(digests, pa.binary())],
                    names=["key", "content", "lead", "start", "passage"],
                )

    return split


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            size, removed, spans, kept = [], [], [], []
            for text, places in zip(part.column("text"), part.column("spans").to_pylist(), strict=True):
                data = (text.as_py() or "").encode()
                edges = np.zeros(len(data) + 1, np.int64)
                for p in places or ():
                    edges[p["start"]] += 1
                    edges[p["end"]] -= 1
                covered = np.cumsum(edges[:-1]) > 0
                size.append(len(data))
                removed.append(int(covered.sum()))
                spans.append(_spans(covered))
                kept.append(np.frombuffer(data, np.uint8)[~covered].tobytes() if places else data)
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(size, pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, kind), pa.array(kept, pa.binary())],
                names=["doc_id", "n_bytes", "n_removed", "removed", "kept"],
            )


def remove_repeats(docs: DataFrame, length: int = PASSAGE_BYTES, key: int = KEY_BYTES) -> DataFrame:
    """Remove every byte covered by a string of `length` bytes that also starts
    anywhere else, in the same document or another; repeats may overlap, and all
    are judged on the texts as they come.

    docs: doc_id (unique), text; other columns are ignored.  Texts count as
    UTF-8 bytes, null as empty; texts shorter than `length` are left whole.
    Returns one row per document: doc_id, n_bytes, n_removed, removed (spans in
    bytes) and kept (the remaining bytes, joined)."""
    docs = docs.select("doc_id", "text")
    group = ["key", "content", "lead"]
    found = store(
        docs.mapInArrow(_find_contexts(length, key), "doc_id long, first int, last int, lead int, key long, content long"), "contexts"
    )
    alike = found.groupBy(*group).agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "first", "last")).alias("one"))
    keys = alike.groupBy("key").agg(F.count(F.lit(1)).alias("contexts"), F.sum("n").alias("places")).filter("places > 1")
    shared = store(alike.join(keys, "key"), "shared-contexts")
    places = (
        shared.filter("contexts > 1")
        .groupBy(F.col("one.doc_id").alias("doc_id"))
        .agg(F.collect_list(F.struct("key", "content", "lead", "one.first", "one.last")).alias("places"))
    )
    texts = docs.join(places, "doc_id").mapInArrow(
        _cut_contexts(length), "key long, content long, lead int, bytes binary"
    )
    crowded = shared.filter(F.col("contexts") > CONTEXTS_PER_KEY).select("key").distinct()
    texts = store(texts.join(crowded.withColumn("crowded", F.lit(True)), "key", "left"), "context-bytes")
    tasks = tasks_for(texts.count(), CONTEXTS_PER_TASK)
    common = (
        texts.filter("crowded is null")
        .withColumn("task", F.pmod(F.xxhash64("key"), F.lit(tasks)))
        .groupBy("task")
        .applyInArrow(_shared_spans(length), f"key long, content long, lead int, spans {SPANS}")
    )
    passages = texts.filter("crowded").mapInArrow(_passages(length), "key long, content long, lead int, start int, passage binary")
    repeated = passages.groupBy("passage").count().filter("count > 1").select("passage")
    crowded_common = (
        passages.join(repeated, "passage")
        .groupBy(*group)
        .agg(F.collect_list(F.struct("start", (F.col("start") + length).alias("end"))).alias("spans"))
    )
    partly = common.filter(F.size("spans") > 0).union(crowded_common)
    whole = F.array(F.struct(F.lit(0).alias("start"), (F.col("last") - F.col("first") + length).alias("end")))
    # There are few contexts with very many places; shuffled, all places of one
    # would be in one task.
    common_places = F.broadcast(shared.filter(F.col("n") > COMMON_PLACES).select(*group))
    others = (
        found.join(common_places, group, "left_anti")
        .join(shared.filter(F.col("n") <= COMMON_PLACES).select(*group, "n"), group)
        .join(partly, group, "left")
        .select("doc_id", "first", F.when(F.col("n") > 1, whole).otherwise(F.col("spans")).alias("spans"))
    )
    spans = (
        found.join(common_places, group)
        .select("doc_id", "first", whole.alias("spans"))
        .union(others)
        .withColumn("span", F.explode("spans"))
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct((F.col("first") + F.col("span.start")).alias("start"), (F.col("first") + F.col("span.end")).alias("end"))).alias("spans"))
    )
    return docs.join(spans, "doc_id", "left").mapInArrow(
        _remove, f"doc_id long, n_bytes long, n_removed long, removed {SPANS}, kept binary"
    )


def without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's size, what is removed of it, and a digest of the rest."""
    return remove_repeats(documents(spark, folder)).select(
        "doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )
