"""Removal of lines that repeat an earlier line, or nearly so.

A line's tokens are its runs of five words.  Similar lines share one of the first
tokens in any order that all lines keep (prefix filter).  In the order of hashes this
picks the few lines that can have a match; only their sets are built.  These are dealt
into blocks, and an exact set-similarity join runs in each: tokens in order of rarity,
again the prefix filter, then tests of length and position before the sets themselves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavescope.llm.near_duplicates import DENOMINATOR, NUMERATOR, SHINGLE_WORDS, in_blocks, prefix_length
from wavescope.llm.tables import BROADCAST_ROWS, documents, store, tasks_for
from wavescope.llm.words import release_memory, shingles, slices, words

PROFILED_BYTES = 8 << 20
TOKENS_PER_TASK = 2_000_000
# Bytes of text for each token of a prefix, roughly: five or six a word, a quarter of the words.
BYTES_PER_TOKEN = 24

PROFILE = "part int, first_id long, slot binary, token binary, doc_id binary, line binary, content binary, repeated binary"
PLACED = "line_id long, doc_id long, line int, content binary"


def later_matches(sets: list[np.ndarray], numerator: int = NUMERATOR, denominator: int = DENOMINATOR) -> list[int]:
    """Indexes of the sets that have a Jaccard similarity of numerator /
    denominator or more with a set before them, removed or not."""
    if len(sets) < 2:
        return []
    size = [len(x) for x in sets]
    _, token, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    edges = np.cumsum([0, *size]).tolist()
    # numbered by rarity, so that sorted sets begin with their rarest tokens
    rank = np.empty(len(count), np.int64)
    rank[np.argsort(count, kind="stable")] = np.arange(len(count))
    ordered = [np.sort(rank[token[a:b]]) for a, b in zip(edges[:-1], edges[1:], strict=True)]
    index: dict[int, list[tuple[int, int]]] = {}
    found = []
    for i, own in enumerate(ordered):
        n = size[i]
        prefix = own[: prefix_length(n, numerator, denominator)].tolist()
        tested: set[int] = set()
        for place, t in enumerate(prefix):
            for j, other in index.get(t, ()):
                if j in tested:
                    continue
                tested.add(j)
                m = size[j]
                if denominator * min(n, m) < numerator * max(n, m):
                    continue
                # this is their first common token: what follows it limits the overlap
                most = min(n - place, m - other)
                if (numerator + denominator) * most < numerator * (n + m):
                    continue
                common = len(np.intersect1d(own, ordered[j], assume_unique=True))
                if denominator * common >= numerator * (n + m - common):
                    found.append(i)
                    break
            else:
                continue
            break
        for place, t in enumerate(prefix):
            index.setdefault(t, []).append((i, place))
    return found


def _later(table: pa.Table) -> pa.Table:
    """Ids of the lines in a task's blocks that match an earlier one."""
    table = table.sort_by([(c, "ascending") for c in ("block", "one", "other", "first_doc", "first_line")])
    keys = list(zip(*(table.column(c).to_pylist() for c in ("block", "one", "other")), strict=True))
    edges = [0, *(i for i in range(1, len(keys)) if keys[i] != keys[i - 1]), len(keys)]
    sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table.column("shingles")]
    found = [a + i for a, b in zip(edges[:-1], edges[1:], strict=True) for i in later_matches(sets[a:b])]
    return pa.table({"line_id": table.column("doc_id").take(pa.array(found, pa.int64()))})


def _split(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """All lines of the texts: each one's text, its number there, and the line."""
    lines = pc.split_pattern(texts.fill_null(""), "\n")
    count = np.asarray(pc.list_value_length(lines), np.int64)
    owner = np.repeat(np.arange(len(texts)), count)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count), lines.flatten()


def token_sets(lines: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Every line's distinct runs of words, ascending: those of line i are
    tokens[edges[i]:edges[i + 1]]."""
    found, counts = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    for part in slices(pa.RecordBatch.from_arrays([lines], names=["text"])):
        own = words(part.column("text"))
        n = np.diff(own.first)
        # runs of all widths at once would cross lines, so each width takes its own lines
        tokens, owner = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for width in range(1, size + 1):
            line = np.flatnonzero(n == width if width < size else n >= width)
            if len(line):
                runs = n[line] - width + 1
                start = np.repeat(own.first[line] - np.cumsum(runs) + runs, runs) + np.arange(runs.sum())
                tokens.append(shingles(own.hashes, width)[start])
                owner.append(np.repeat(line, runs))
        token, line = np.concatenate(tokens), np.concatenate(owner)
        order = np.lexsort((token, line))
        token, line = token[order], line[order]
        new = np.ones(len(token), bool)
        new[1:] = (token[1:] != token[:-1]) | (line[1:] != line[:-1])
        found.append(token[new])
        counts.append(np.bincount(line[new], minlength=part.num_rows))
    return np.concatenate(found), np.cumsum(np.concatenate(counts))


def _profile(size: int, parts: int):
    """For every run of texts, a row (part -1) with its lines that have words, and for
    each part of the hash range a row with the tokens of their prefixes that fall into it.

    A token goes there once for each run of texts, with one of its lines, however many
    have it: those that share it within the run are marked as repeated here."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        first_id = TaskContext.get().partitionId() << 36
        for batch in (part for whole in batches for part in slices(whole, size=PROFILED_BYTES)):
            owner, line, lines = _split(batch.column("text"))
            tokens, edges = token_sets(lines, size)
            worded = np.flatnonzero(np.diff(edges))
            count, start = np.diff(edges)[worded], edges[:-1][worded]
            raw = memoryview(tokens.tobytes())
            digests = b"".join(
                hashlib.blake2b(raw[8 * a : 8 * b], digest_size=16).digest() for a, b in zip(start.tolist(), (start + count).tolist(), strict=True)
            )
            slot = np.repeat(np.arange(len(worded)), count)
            in_prefix = np.arange(len(tokens)) - start[slot] < prefix_length(count)[slot]
            slot = slot[in_prefix]
            token, at, same, often = np.unique(tokens[in_prefix], return_index=True, return_inverse=True, return_counts=True)
            repeated = np.zeros(len(worded), bool)
            repeated[slot[often[same] > 1]] = True
            part = ((token >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
            edges = np.searchsorted(part, np.arange(parts + 1))
            ids = np.asarray(batch.column("doc_id").cast(pa.int64()))[owner[worded]]
            rows = [(-1, first_id, None, None, ids.tobytes(), line[worded].astype(np.int32).tobytes(), digests, repeated.tobytes())]
            for p in np.flatnonzero(np.diff(edges)).tolist():
                own = slice(edges[p], edges[p + 1])
                rows.append((p, first_id, slot[at[own]].astype(np.int32).tobytes(), token[own].astype(np.uint32).tobytes(), *[None] * 4))
            first_id += len(worded)
            kinds = [pa.int32(), pa.int64(), *[pa.binary()] * 6]
            names = ["part", "first_id", "slot", "token", "doc_id", "line", "content", "repeated"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)

    return profile


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of every run of texts, the lines that share a token with another line."""
    for batch in batches:
        for first_id, ids, line, content, repeated, elsewhere in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            shared = np.frombuffer(repeated, bool).copy()
            for slots in elsewhere or ():
                shared[np.frombuffer(slots, np.int32)] = True
            at = np.flatnonzero(shared)
            yield pa.RecordBatch.from_arrays(
                [pa.array(first_id + at), pa.array(np.frombuffer(ids, np.int64)[at]), pa.array(np.frombuffer(line, np.int32)[at]),
                 pa.array([content[16 * i : 16 * i + 16] for i in at.tolist()], pa.binary())],
                names=["line_id", "doc_id", "line", "content"],
            )


def _in_several_runs(table: pa.Table) -> pa.Table:
    """Of one part of the hash range: for every run of texts, a row with its lines that
    have a token of another run.  Tokens of a part that share 32 bits count as one,
    which only adds lines."""
    tokens = [np.frombuffer(x.as_buffer(), np.uint32) for x in table.column("token")]
    token = np.concatenate(tokens)
    order = np.argsort(token, kind="stable")
    equal = token[order[1:]] == token[order[:-1]]
    shared = np.zeros(len(token), bool)
    shared[order[np.append(equal, False) | np.append(False, equal)]] = True
    edges = np.cumsum([len(x) for x in tokens])[:-1]
    slots = [
        np.unique(np.frombuffer(x.as_buffer(), np.int32)[own]).tobytes() for x, own in zip(table.column("slot"), np.split(shared, edges), strict=True)
    ]
    return pa.table({"first_id": table.column("first_id"), "slots": pa.array(slots, pa.binary())})


def _sets_of_lines(size: int):
    """The sets of the lines listed in the column wanted."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            owner, _, lines = _split(batch.column("text"))
            start = np.searchsorted(owner, np.arange(batch.num_rows))
            ids = np.asarray(batch.column("doc_id").cast(pa.int64())).tolist()
            wanted = [(w["line_id"], ids[i], w["line"], start[i] + w["line"]) for i, own in enumerate(batch.column("wanted").to_pylist()) for w in own]
            line_id, doc, line, at = zip(*wanted, strict=True)
            tokens, edges = token_sets(lines.take(pa.array(at, pa.int64())), size)
            sets = pa.Array.from_buffers(pa.large_binary(), len(at), [None, pa.py_buffer(8 * edges), pa.py_buffer(tokens)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(line_id, pa.int64()), pa.array(doc, pa.int64()), pa.array(line, pa.int32()), sets.cast(pa.binary())],
                names=["doc_id", "first_doc", "first_line", "shingles"],
            )

    return build


def _join_lines(docs: DataFrame, lines: DataFrame, column: str, value, how: str) -> DataFrame:
    """Documents with the list of their rows in `lines`, a stored table.  Texts are only
    shuffled if the lists are too long to broadcast."""
    lists = lines.groupBy("doc_id").agg(F.collect_list(value).alias(column))
    return docs.join(F.broadcast(lists) if lines.count() <= BROADCAST_ROWS else lists, "doc_id", how)


def _drop_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in slices(whole)):
        n_lines, n_removed, kept = [], [], []
        for text, removed in zip(batch.column("text"), batch.column("removed").to_pylist(), strict=True):
            lines = (text.as_py() or "").split("\n")
            gone = set(removed or ())
            n_lines.append(len(lines))
            n_removed.append(len(gone))
            kept.append("\n".join(line for i, line in enumerate(lines) if i not in gone))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(n_lines, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())],
            names=["doc_id", "n_lines", "n_removed", "text"],
        )


def remove_repeated_lines(docs: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """Remove every line whose set of word runs has a Jaccard similarity of 3/4
    or more with that of an earlier line, in the order of doc_id and line.

    Lines end at line feeds; words are separated by white space, A-Z
    lower-cased; a line of fewer than `size` words is one run.  A line counts as
    earlier even if it is removed itself.  Lines without words always stay.

    docs: doc_id (unique integers), text; other columns are ignored.  Null
    counts as empty text, which is one line.  Returns one row per document:
    doc_id, n_lines, n_removed, text (the lines that stay)."""
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    volume = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    profile = store(docs.mapInArrow(_profile(size, tasks_for(volume // BYTES_PER_TOKEN, TOKENS_PER_TASK)), PROFILE), "line-profile")
    lines = profile.filter("part = -1").select("first_id", "doc_id", "line", "content", "repeated")
    elsewhere = (
        profile.filter("part >= 0")
        .select("part", "first_id", "slot", "token")
        .groupBy("part")
        .applyInArrow(_in_several_runs, "first_id long, slots binary")
        .groupBy("first_id")
        .agg(F.collect_list("slots").alias("elsewhere"))
    )
    # all other lines stay: no line is equal or similar to them
    placed = store(lines.join(elsewhere, "first_id", "left").mapInArrow(_unpack, PLACED), "repeated-lines")
    first = store(
        placed.groupBy("content").agg(F.min(F.struct("doc_id", "line", "line_id")).alias("first"), F.count(F.lit(1)).alias("n")).select("content", "n", "first.*"),
        "first-lines",
    )
    wanted = _join_lines(docs, first, "wanted", F.struct("line_id", "line"), "inner")
    sets = store(wanted.mapInArrow(_sets_of_lines(size), "doc_id long, first_doc long, first_line int, shingles binary"), "line-sets")
    similar = in_blocks(sets).groupBy("task").applyInArrow(_later, "line_id long").distinct().withColumn("similar", F.lit(True))
    judged = (
        first.join(similar, "line_id", "left")
        .filter("n > 1 or similar")
        .select("content", "similar", F.col("line_id").alias("first_id"))
    )
    removed = store(placed.join(judged, "content").filter("similar or line_id <> first_id").select("doc_id", "line"), "removed-lines")
    return _join_lines(docs, removed, "removed", F.col("line"), "left").mapInArrow(
        _drop_lines, "doc_id long, n_lines long, n_removed long, text string"
    )


def distinct_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of lines and of repeated ones, and a digest of the
    lines that stay."""
    return remove_repeated_lines(documents(spark, folder)).select("doc_id", "n_lines", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
