"""Merkle manifest of a dataset: a digest for every document, source and the
whole, with a proof for every document.

The leaves of a source, in order, are hashed three at a time until one digest
is left, and so are the sources' digests.  A parent keeps a copy of its hash
state before each child.  To see what a changed leaf makes of the root, the
state before it is resumed with the new digest and the siblings to its right
only, and so on upwards.

A tree is built in runs of 3**LEVELS nodes, each in one task, and the digests of
its runs are the nodes of the next pass.  So no task holds more than a run,
however large a source is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wavescope.llm.tables import documents, join_measured, store

CHILDREN = 3
LEVELS = 8
DOCUMENT_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

NODES = "tree string, at long, total long, digest string"


def leaf_digest(columns: list[Column]) -> Column:
    """SHA-256 of a row's values: each `-` if null, else its UTF-8 byte count,
    `:` and the value as text."""
    values = [c.cast("string") for c in columns]
    written = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*written), 256)


class HashTree:
    """The tree over a run of digests, with each parent's hash states.

    levels: how often digests are hashed by threes.  states[l][p][i] is the state
    of parent p, one level above l, before its child i."""

    def __init__(self, digests: list[str], levels: int):
        self.nodes, self.states = [digests], []
        for _ in range(levels):
            below, above, states = self.nodes[-1], [], []
            for first in range(0, len(below), CHILDREN):
                state, before = hashlib.sha256(), []
                for child in below[first : first + CHILDREN]:
                    before.append(state.copy())
                    state.update(child.encode())
                states.append(before)
                above.append(state.hexdigest())
            self.nodes.append(above)
            self.states.append(states)

    @property
    def top(self) -> str:
        return self.nodes[-1][0]

    def siblings(self) -> list[list[str]]:
        """Of each leaf, for each level: the digests before the node that stands
        above it, and those after it, among its parent's children."""
        paths: list[list[str]] = [[]]
        for below in reversed(self.nodes[:-1]):
            first = [i - i % CHILDREN for i in range(len(below))]
            paths = [
                ["".join(below[f:i]), "".join(below[i + 1 : f + CHILDREN]), *paths[i // CHILDREN]] for i, f in enumerate(first)
            ]
        return paths

    def fold(self, leaf: int, digest: str) -> str:
        """The top if the leaf had this digest instead."""
        at = leaf
        for below, states in zip(self.nodes, self.states, strict=False):
            first, slot = at - at % CHILDREN, at % CHILDREN
            state = states[at // CHILDREN][slot].copy()
            state.update("".join([digest, *below[at + 1 : first + CHILDREN]]).encode())
            digest, at = state.hexdigest(), at // CHILDREN
        return digest


def _levels(total: int, most: int) -> int:
    """Levels that a run of a tree with `total` nodes has."""
    levels = 0
    while levels < most and CHILDREN**levels < total:
        levels += 1
    return levels


def _run_tree(table: pa.Table, most: int) -> tuple[pa.Table, HashTree]:
    table = table.sort_by("at")
    return table, HashTree(table.column("digest").to_pylist(), _levels(table.column("total")[0].as_py(), most))


def _runs(nodes: DataFrame, levels: int):
    return nodes.groupBy("tree", F.expr(f"at div {CHILDREN**levels}").alias("run"))


def placed(leaves: DataFrame, order: str) -> DataFrame:
    """Add to a table with column `tree` each row's place (at, from 0) among its
    tree's rows by `order`, and their total.

    Rows are sorted across tasks, so a tree of any size is spread over many; only
    the rows counted for each tree and task are numbered together."""
    part = F.shiftright("row", 33)
    ordered = store(
        leaves.repartitionByRange("tree", order).sortWithinPartitions("tree", order).withColumn("row", F.monotonically_increasing_id()),
        "ordered-leaves",
    )
    whole = Window.partitionBy("tree")
    counted = ordered.groupBy("tree", part.alias("part")).agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    starts = store(
        counted.select(
            "tree", "part", (F.sum("n").over(whole.orderBy("part")) - F.col("n") - F.col("first")).alias("shift"),
            F.sum("n").over(whole).alias("total"),
        ),
        "leaf-counts",
    )
    numbered = join_measured(ordered.withColumn("part", part), starts, ["tree", "part"])
    return numbered.withColumn("at", F.col("row") + F.col("shift")).drop("row", "part", "shift")


def _passes(leaves: DataFrame, levels: int) -> list[DataFrame]:
    """The nodes of every pass, from the leaves to one digest for each tree."""

    def tops(table: pa.Table) -> pa.Table:
        table, tree = _run_tree(table, levels)
        first, size = table.slice(0, 1).to_pylist()[0], CHILDREN**levels
        return pa.table({"tree": [first["tree"]], "at": [first["at"] // size], "total": [-(-first["total"] // size)], "digest": [tree.top]})

    passes = [leaves.select("tree", "at", "total", "digest")]
    while not passes[-1].filter("total > 1").isEmpty():
        passes.append(store(_runs(passes[-1], levels).applyInArrow(tops, NODES), "tree-nodes"))
    return passes


def _with_paths(nodes: DataFrame, above: DataFrame, levels: int) -> DataFrame:
    """The path of each node of a pass: its siblings up to the root.  above: the
    paths of the nodes that stand for its runs."""

    def paths(nodes: pa.Table, above: pa.Table) -> pa.Table:
        table, tree = _run_tree(nodes, levels)
        upper = above.column("path")[0].as_py()
        own = pa.array([below + upper for below in tree.siblings()], pa.list_(pa.string()))
        return pa.table({"tree": table.column("tree"), "at": table.column("at"), "path": own})

    return _beside(nodes, above, levels).applyInArrow(paths, "tree string, at long, path array<string>")


def _with_proofs(leaves: DataFrame, above: DataFrame, levels: int) -> DataFrame:
    """The same for leaves, with the root that each one's replacement gives."""

    def proofs(leaves: pa.Table, above: pa.Table) -> pa.Table:
        table, tree = _run_tree(leaves, levels)
        upper = above.column("path")[0].as_py()
        # states of the parents above this run, before its own place in them
        states = [(hashlib.sha256(left.encode()), right) for left, right in zip(upper[::2], upper[1::2], strict=True)]
        roots = []
        for i, digest in enumerate(table.column("replacement").to_pylist()):
            digest = tree.fold(i, digest)
            for before, right in states:
                state = before.copy()
                state.update((digest + right).encode())
                digest = state.hexdigest()
            roots.append(digest)
        own = pa.array([below + upper for below in tree.siblings()], pa.list_(pa.string()))
        return pa.table({
            "id": table.column("id"), "tree": table.column("tree"), "leaf": table.column("digest"), "proof": own,
            "folded_root": pa.array(roots, pa.string()),
        })

    schema = "id long, tree string, leaf string, proof array<string>, folded_root string"
    return _beside(leaves, above, levels).applyInArrow(proofs, schema)


def _beside(nodes: DataFrame, above: DataFrame, levels: int):
    """Each run of nodes with the path of the node that stands for it."""
    return _runs(nodes, levels).cogroup(above.groupBy("tree", F.col("at").alias("run")))


def _first_paths(passes: list[DataFrame], paths: DataFrame, levels: int) -> DataFrame:
    """Paths of the nodes that stand for the leaves' runs, from those of each
    tree's top."""
    for nodes in reversed(passes[1:-1]):
        paths = store(_with_paths(nodes, paths, levels), "node-paths")
    return paths


def manifest(rows: DataFrame, levels: int = LEVELS) -> DataFrame:
    """Build the manifest, and fold it again with some leaves replaced.

    rows: id (unique integer; leaves of a source stand in its order), source
    (string, may be null), leaf, replacement (digests; the same where a row is
    unchanged).  Sources stand in byte order, null first.  levels: a task builds
    runs of 3**levels leaves.

    Returns one row per row: id, leaf, subroot (the source's digest; a lone leaf
    itself), root, proof and folded_root (the root with the replacement).  The
    proof has two strings for each level from the leaf to the root: the digests
    before the node and those after it, joined; hashing left + digest + right
    again and again gives the root.  An empty table gives an empty result."""
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    digests = store(rows.select(tree.alias("tree"), "id", F.col("leaf").alias("digest"), "replacement"), "leaf-digests")
    leaves = store(placed(digests, "id"), "leaves")
    passes = _passes(leaves, levels)
    subroots = passes[-1].select("tree", F.col("digest").alias("subroot"))
    as_leaves = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("source"), F.col("subroot").alias("digest"))
    sources = store(placed(as_leaves, "source"), "sources")
    upper = _passes(sources, levels)
    nothing_above = upper[-1].select("tree", "at", F.array().cast("array<string>").alias("path"))
    above = _with_paths(sources, _first_paths(upper, nothing_above, levels), levels)
    tops = store(
        above.join(sources.select("at", "source"), "at").select(F.col("source").alias("tree"), F.lit(0).cast("long").alias("at"), "path"),
        "source-paths",
    )
    proofs = _with_proofs(leaves, _first_paths(passes, tops, levels), levels)
    root = upper[-1].select("digest").scalar()
    return join_measured(proofs, subroots, "tree").select("id", "leaf", "subroot", root.alias("root"), "proof", "folded_root")


def tampered_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest of the documents, and whether it still verifies each of them
    after half of them lost their line breaks."""
    docs = documents(spark, folder)
    columns = [F.col(c) for c in DOCUMENT_COLUMNS]
    damaged = F.replace(F.col("text"), F.lit("\n"), F.lit(""))
    hit = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    leaf = leaf_digest(columns)
    rows = docs.select(
        F.col("doc_id").alias("id"), "source", leaf.alias("leaf"),
        F.when(hit & F.contains("text", F.lit("\n")), leaf_digest([*columns[:-1], damaged])).otherwise(leaf).alias("replacement"),
    )
    return manifest(rows).select(
        F.col("id").alias("doc_id"), "leaf", "subroot", "root", F.sha2(F.array_join("proof", ""), 256).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"),
    )
