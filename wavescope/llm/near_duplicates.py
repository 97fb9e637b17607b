"""Groups of near-duplicate documents by the Jaccard similarity of their word
shingles, complete for all pairs.

A document can only have a near duplicate if most of its shingles occur in
other documents too.  So shingles are counted first, packed into short hashes;
that leaves few documents.  Of these, two similar ones share at least one of
their first shingles in order of rarity (prefix filter), which puts them into one block, and a
signature tree finds the similar pairs of each block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavescope.llm.components import connected_components, smallest_reachable
from wavescope.llm.signature_trees import linking_pairs
from wavescope.llm.tables import documents, join_measured, store, tasks_for
from wavescope.llm.words import release_memory, shingles, slices, text_bytes, words

SHINGLE_WORDS = 5
# A set has to share three quarters of its tokens to be 3/4 similar to another.
NUMERATOR, DENOMINATOR = 3, 4
TOKENS_PER_TASK = 2_000_000
PROFILED_BYTES = 8 << 20
SETS_PER_BLOCK = 4_000

PROFILE = "part int, slice long, doc_id binary, size binary, content binary, slot binary, token binary"


def _sets(part: pa.RecordBatch, size: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles, ascending."""
    found = words(part.column("text"))
    for i in range(part.num_rows):
        tokens = np.sort(shingles(found.hashes[found.first[i] : found.first[i + 1]], size))
        yield tokens[np.concatenate([[True], tokens[1:] != tokens[:-1]])] if len(tokens) else tokens


def _pack_slots(slot: np.ndarray) -> bytes:
    """Ascending slots as the gaps between them, each as wide as the largest needs."""
    gaps = np.diff(slot, prepend=0)
    return gaps.astype(np.min_scalar_type(int(gaps.max()))).tobytes()


def _unpack_slots(packed: pa.Buffer, count: int) -> np.ndarray:
    return np.cumsum(np.frombuffer(packed, f"u{packed.size // count}"), dtype=np.int32)


def _profile(size: int, parts: int):
    """For every run of texts, a row (part -1) with each text's id, set size
    and digest, and for each part of the hash range a row with the shingles that
    fall into it: 24 bits of each and the text's place in the run."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        number = TaskContext.get().partitionId() << 32
        for batch in (part for whole in batches for part in slices(whole, size=PROFILED_BYTES)):
            sets = [x for part in slices(batch) for x in _sets(part, size)]
            counts = np.array([len(x) for x in sets], np.int64)
            digests = b"".join(hashlib.blake2b(x, digest_size=16).digest() for x in sets)
            tokens = np.concatenate([*sets, np.zeros(0, np.uint64)])
            slot = np.repeat(np.arange(len(sets), dtype=np.int32), counts)
            part = ((tokens >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int32)
            order = np.argsort(part, kind="stable")
            edges = np.searchsorted(part[order], np.arange(parts + 1))
            slot = slot[order]
            token = tokens[order].astype("<u4").view(np.uint8).reshape(-1, 4)[:, :3]
            ids = np.asarray(batch.column("doc_id").cast(pa.int64()))
            rows = [(-1, number, ids.tobytes(), counts.tobytes(), digests, None, None)]
            for p in np.flatnonzero(np.diff(edges)).tolist():
                own = slice(edges[p], edges[p + 1])
                rows.append((p, number, None, None, None, _pack_slots(slot[own]), token[own].tobytes()))
            number += 1
            kinds = [pa.int32(), pa.int64(), *[pa.binary()] * 5]
            names = ["part", "slice", "doc_id", "size", "content", "slot", "token"]
            columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return profile


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for number, ids, size, content in zip(*(batch.column(i).to_pylist() for i in range(4)), strict=True):
            n = len(ids) // 8
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(n, number)), pa.array(np.arange(n, dtype=np.int32)), pa.array(np.frombuffer(ids, np.int64)),
                 pa.array(np.frombuffer(size, np.int64)), pa.array([content[i : i + 16] for i in range(0, 16 * n, 16)], pa.binary())],
                names=["slice", "slot", "doc_id", "n_shingles", "content"],
            )


def _unpack_tokens(packed: pa.Buffer) -> np.ndarray:
    three = np.frombuffer(packed, np.uint8).reshape(-1, 3)
    return np.pad(three, ((0, 0), (0, 1))).view("<u4").ravel()


def _count_repeated(table: pa.Table) -> pa.Table:
    """Of one part of the hash range: how many tokens of each text occur in
    another text too, packed by slice.  Tokens that share 24 bits count as one,
    so the count can be too high, never too low."""
    tokens = [_unpack_tokens(x.as_buffer()) for x in table.column("token")]
    owner = np.repeat(np.arange(len(tokens), dtype=np.uint32), [len(x) for x in tokens])
    token = np.concatenate(tokens)
    ordered = np.sort(token)
    again = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    del ordered
    at = np.minimum(np.searchsorted(again, token), max(len(again) - 1, 0))
    repeated = again[at] == token if len(again) else np.zeros(len(token), bool)
    slot = np.concatenate([_unpack_slots(x.as_buffer(), len(t)) for x, t in zip(table.column("slot"), tokens, strict=True)])[repeated]
    both, count = np.unique(owner[repeated].astype(np.int64) << 32 | slot, return_counts=True)
    edges = np.searchsorted(both, np.arange(len(tokens) + 1, dtype=np.int64) << 32)
    rows = np.flatnonzero(np.diff(edges))
    pack = lambda x: pa.array([x[edges[i] : edges[i + 1]].tobytes() for i in rows], pa.binary())
    return pa.table(
        {"slice": table.column("slice").take(pa.array(rows)), "slot": pack((both & 0xFFFFFFFF).astype(np.int32)), "count": pack(count.astype(np.int32))}
    )


def _sum_repeated(table: pa.Table) -> pa.Table:
    slot = np.concatenate([np.frombuffer(x.as_buffer(), np.int32) for x in table.column("slot")])
    total = np.bincount(slot, np.concatenate([np.frombuffer(x.as_buffer(), np.int32) for x in table.column("count")]))
    used = np.flatnonzero(total)
    return pa.table(
        {"slice": np.full(len(used), table.column("slice")[0].as_py()), "slot": used.astype(np.int32), "repeated": total[used].astype(np.int64)}
    )


def _shingle_table(size: int):
    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                sets = pa.array([x.tobytes() for x in _sets(part, size)], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), sets], names=["doc_id", "shingles"])

    return shingle


def prefix_length(size, numerator: int = NUMERATOR, denominator: int = DENOMINATOR):
    """How many first tokens of a set of this size (or of each of an array of sizes) have one in common with those of
    any similar set."""
    return size + (-numerator * size // denominator) + 1


def _deal_tokens(parts: int):
    """For every run of sets, a row (negative part) with their ids and sizes, and
    for each part of the hash range a row with the tokens that fall into it: 32
    bits of each and the set's place in the run."""

    def packed(number: int, run: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        ids, counts, tokens = (np.concatenate(x) for x in zip(*run, strict=True))
        part = ((tokens >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int32)
        order = np.argsort(part, kind="stable")
        edges = np.searchsorted(part[order], np.arange(parts + 1))
        slot = np.repeat(np.arange(len(ids), dtype=np.int32), counts)[order]
        token = tokens[order].astype(np.uint32)
        rows = [(-1 - (number ^ number >> 32) % parts, number, ids.tobytes(), counts.tobytes(), None, None)]
        for p in np.flatnonzero(np.diff(edges)).tolist():
            own = slice(edges[p], edges[p + 1])
            rows.append((p, number, None, None, _pack_slots(slot[own]), token[own].tobytes()))
        columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), [pa.int32(), pa.int64(), *[pa.binary()] * 4], strict=True)]
        return pa.RecordBatch.from_arrays(columns, names=["part", "slice", "doc_id", "size", "slot", "token"])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, run, held = TaskContext.get().partitionId() << 32, [], 0
        for batch in (part for whole in batches for part in slices(whole, "shingles", PROFILED_BYTES)):
            tokens, edges = text_bytes(batch.column("shingles"))
            run.append((np.asarray(batch.column("doc_id")), np.diff(edges) // 8, tokens.view(np.uint64)))
            held += len(tokens)
            if held >= PROFILED_BYTES:
                yield packed(number, run)
                number, run, held = number + 1, [], 0
        if run:
            yield packed(number, run)

    return deal


def _shared_tokens(table: pa.Table) -> pa.Table:
    """Of one part of the hash range: the tokens that several sets have, each with
    a level that grows with their number.  Ids and sizes go on as they are."""
    if table.column("part")[0].as_py() < 0:
        return table.append_column("level", pa.nulls(table.num_rows, pa.binary()))
    tokens = [np.frombuffer(x.as_buffer(), np.uint32) for x in table.column("token")]
    _, which, count = np.unique(np.concatenate(tokens), return_inverse=True, return_counts=True)
    level = np.ceil(8 * np.log2(count)).astype(np.uint8)[which]
    rows, at = [], 0
    for number, slot, token in zip(table.column("slice").to_pylist(), table.column("slot"), tokens, strict=True):
        own = level[at : at + len(token)]
        at += len(token)
        if own.any():
            shared = own > 0
            rows.append((number, _pack_slots(_unpack_slots(slot.as_buffer(), len(token))[shared]), token[shared].tobytes(), own[shared].tobytes()))
    number, slot, token, level = zip(*rows, strict=True) if rows else [()] * 4
    none = pa.nulls(len(rows), pa.binary())
    part = pa.array([table.column("part")[0].as_py()] * len(rows), pa.int32())
    packed = [pa.array(x, pa.binary()) for x in (slot, token, level)]
    return pa.table([part, pa.array(number, pa.int64()), none, none, *packed], names=["part", "slice", "doc_id", "size", "slot", "token", "level"])


def _first_tokens(table: pa.Table) -> pa.Table:
    """The prefix of each set of a run: so many of its rarest tokens that a similar
    set's prefix has one of them.  Tokens that no other set has come first and
    are left out.  One row for each part of the hash range."""
    ids = size = None
    parts, slots, tokens, levels = [], [], [], []
    for part, own_ids, own_size, slot, token, level in zip(
        *(table.column(c).to_pylist() for c in ("part", "doc_id", "size", "slot", "token", "level")), strict=True
    ):
        if part < 0:
            ids, size = np.frombuffer(own_ids, np.int64), np.frombuffer(own_size, np.int64)
            continue
        levels.append(np.frombuffer(level, np.uint8))
        tokens.append(np.frombuffer(token, np.uint32))
        slots.append(_unpack_slots(pa.py_buffer(slot), len(levels[-1])))
        parts.append(np.full(len(levels[-1]), part, np.int32))
    if not parts:
        return pa.table({"part": pa.array([], pa.int32()), "doc_id": pa.array([], pa.binary()), "token": pa.array([], pa.binary())})
    part, slot, token, level = (np.concatenate(x) for x in (parts, slots, tokens, levels))
    order = np.lexsort((token, part, level, slot))
    part, slot, token = part[order], slot[order], token[order]
    shared = np.bincount(slot, minlength=len(ids))
    place = np.arange(len(slot)) + (size - np.cumsum(shared))[slot]
    first = np.flatnonzero(place < prefix_length(size)[slot])
    first = first[np.argsort(part[first], kind="stable")]
    part, doc_id, token = part[first], ids[slot[first]], token[first]
    found, edges = np.unique(part, return_index=True)
    edges = [*edges.tolist(), len(part)]
    pack = lambda x: pa.array([x[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:], strict=True)], pa.binary())
    return pa.table({"part": found, "doc_id": pack(doc_id), "token": pack(token)})


def _joined_by_tokens(table: pa.Table) -> pa.Table:
    """Links between the sets whose prefixes share a token of one part of the hash range."""
    ids = np.concatenate([np.frombuffer(x.as_buffer(), np.int64) for x in table.column("doc_id")])
    token = np.concatenate([np.frombuffer(x.as_buffer(), np.uint32) for x in table.column("token")])
    order = np.argsort(token, kind="stable")
    equal = token[order[1:]] == token[order[:-1]]
    a, b = smallest_reachable(ids[order[1:]][equal], ids[order[:-1]][equal])
    return pa.table({"a": a, "b": b})


def _links(table: pa.Table) -> pa.Table:
    """Similar pairs within each block of a task's rows."""
    blocks: dict[tuple, list[int]] = {}
    for row, key in enumerate(zip(*(table.column(c).to_pylist() for c in ("block", "one", "other")), strict=True)):
        blocks.setdefault(key, []).append(row)
    ids, sets = table.column("doc_id").to_pylist(), table.column("shingles")
    pairs = []
    for rows in blocks.values():
        found = linking_pairs([np.frombuffer(sets[i].as_buffer(), np.uint64) for i in rows], NUMERATOR, DENOMINATOR)
        pairs += [(ids[rows[i]], ids[rows[j]]) for i, j in found]
    return pa.table({"a": pa.array([x for x, _ in pairs], pa.int64()), "b": pa.array([x for _, x in pairs], pa.int64())})


def in_blocks(sets: DataFrame) -> DataFrame:
    """Deal the sets of a stored table doc_id, shingles into blocks so that any
    two similar ones meet in a task.  Adds block, one, other (the pieces of a
    large block that meet) and task to group by."""
    # Any order of tokens that all sets keep is exact.  By rarity, passages that many
    # texts share come last, so they do not tie unlike texts into one block.
    volume = sets.agg(F.sum(F.octet_length("shingles"))).first()[0] or 0
    packed = "part int, slice long, doc_id binary, size binary, slot binary, token binary"
    hubs = (
        sets.select(F.col("doc_id").cast("long"), "shingles")
        .mapInArrow(_deal_tokens(tasks_for(volume // 8, TOKENS_PER_TASK)), packed)
        .groupBy("part")
        .applyInArrow(_shared_tokens, f"{packed}, level binary")
        .groupBy("slice")
        .applyInArrow(_first_tokens, "part int, doc_id binary, token binary")
        .groupBy("part")
        .applyInArrow(_joined_by_tokens, "a long, b long")
    )
    blocks = store(connected_components(hubs), "blocks")
    # A block of too many sets is cut into pieces, and every two pieces meet in one task.
    dealt = (
        blocks.join(blocks.groupBy("component").agg(F.count(F.lit(1)).alias("n")), "component")
        .withColumn("pieces", F.ceil(F.col("n") / F.lit(SETS_PER_BLOCK)).cast("int"))
        .withColumn("own", F.pmod(F.xxhash64("node"), F.col("pieces")).cast("int"))
        .withColumn("each", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
        .select(
            F.col("node").alias("doc_id"),
            F.col("component").alias("block"),
            F.least("own", "each").alias("one"),
            F.greatest("own", "each").alias("other"),
        )
    )
    # Every set of a cut block is there once for each piece, so those rows count, not the sets.
    tasks = tasks_for(dealt.count(), SETS_PER_BLOCK)
    return sets.join(dealt, "doc_id").withColumn("task", F.pmod(F.xxhash64("block", "one", "other"), F.lit(tasks)))


def possible_duplicates(docs: DataFrame, size: int) -> tuple[DataFrame, DataFrame]:
    """Stored tables of all texts (doc_id, n_shingles, content: a digest of the
    set) and of the sets (doc_id, shingles) that share enough tokens with others
    to be similar to one.  Equal sets are one set, of the smallest doc_id."""
    docs = docs.select("doc_id", "text")
    volume = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    profile = store(docs.mapInArrow(_profile(size, tasks_for(volume // 6, TOKENS_PER_TASK)), PROFILE), "shingle-profile")
    texts = store(
        profile.filter("part = -1")
        .select("slice", "doc_id", "size", "content")
        .mapInArrow(_unpack, "slice long, slot int, doc_id long, n_shingles long, content binary"),
        "shingle-sets",
    )
    repeated = (
        profile.filter("part >= 0")
        .select("part", "slice", "slot", "token")
        .groupBy("part")
        .applyInArrow(_count_repeated, "slice long, slot binary, count binary")
        .groupBy("slice")
        .applyInArrow(_sum_repeated, "slice long, slot int, repeated long")
    )
    wanted = store(
        texts.join(repeated, ["slice", "slot"])
        .filter(F.col("repeated") * DENOMINATOR >= F.col("n_shingles") * NUMERATOR)
        .groupBy("content")
        .agg(F.min("doc_id").alias("doc_id"))
        .select("doc_id"),
        "possible-duplicates",
    )
    sets = join_measured(docs, wanted, "doc_id", "left_semi").mapInArrow(_shingle_table(size), "doc_id long, shingles binary")
    return texts.select("doc_id", "n_shingles", "content"), store(sets, "shingles")


def near_duplicate_groups(docs: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """Groups of documents connected by pairs whose shingle sets have a Jaccard
    similarity of 3/4 or more.

    Words are runs of anything but white space, A-Z lower-cased.  A document's
    set has its distinct runs of `size` words; with fewer words, the whole
    sequence is one shingle.  Null, empty and blank texts have no shingles and
    are linked with nothing.

    docs: doc_id (unique integers) and text; other columns are ignored.
    Returns one row per document: doc_id, n_shingles, component_id (smallest
    doc_id of its group, its own if it has no near duplicate)."""
    texts, sets = possible_duplicates(docs, size)
    links = in_blocks(sets).groupBy("task").applyInArrow(_links, "a long, b long")
    groups = connected_components(links).select(F.col("node").alias("first"), "component")
    same = texts.filter("n_shingles > 0").groupBy("content").agg(F.min("doc_id").alias("first"))
    return (
        texts.join(same, "content", "left")
        .join(groups, "first", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "first", "doc_id").alias("component_id"))
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near duplicates."""
    return near_duplicate_groups(documents(spark, folder))
