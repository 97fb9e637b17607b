"""Connected components of large graphs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavescope.llm.tables import store, tasks_for

EDGES_PER_TASK = 1_000_000
EDGE = "high long, low long"


def smallest_reachable(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every node of these edges but the smallest of its component, and that
    smallest node."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    one, other = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(nodes))
    while len(one):
        np.minimum.at(root, np.maximum(one, other), np.minimum(one, other))
        while not np.array_equal(root, higher := root[root]):
            root = higher
        one, other = root[one], root[other]
        apart = one != other
        one, other = one[apart], other[apart]
    below = root != np.arange(len(nodes))
    return nodes[below], nodes[root[below]]


def _join_locally(per_run: int):
    """Replace each run of `per_run` edges by links from its nodes to the
    smallest node that they reach within the run."""

    def links(run: list[pa.RecordBatch]) -> pa.RecordBatch:
        edges = pa.Table.from_batches(run)
        high, low = smallest_reachable(*(column.to_numpy() for column in edges.columns))
        return pa.RecordBatch.from_arrays([pa.array(high), pa.array(low)], names=["high", "low"])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run, rows = [], 0
        for batch in batches:
            if run and rows + batch.num_rows > per_run:
                yield links(run)
                run, rows = [], 0
            run.append(batch)
            rows += batch.num_rows
        if run:
            yield links(run)

    return join


def _to_smallest(edges: DataFrame, larger_side: bool) -> DataFrame:
    """Link neighbours of every node to the smallest of node and neighbours:
    its larger neighbours, or its smaller ones and itself."""
    ends = edges.select(F.col("high").alias("node"), F.col("low").alias("other"))
    if larger_side:
        ends = ends.union(edges.select("low", "high"))
    smallest = ends.groupBy("node").agg(F.min("other").alias("smallest"))
    joined = ends.join(smallest, "node")
    if larger_side:
        linked = joined.filter("other > node").select(F.col("other").alias("high"), F.least("node", "smallest").alias("low"))
    else:
        linked = joined.select(F.col("other").alias("high"), F.col("smallest").alias("low")).union(
            smallest.select("node", "smallest")
        )
    return linked.filter("high > low").distinct()


def connected_components(edges: DataFrame, edges_per_task: int = EDGES_PER_TASK) -> DataFrame:
    """Columns node, component (the smallest node reachable) for every node of
    an edge list with long columns a and b.

    Every task first joins the nodes of its own edges, which ends the work if
    the edges that are left fit into one task.  Otherwise two steps pull each
    neighbourhood to its smallest node, and so on until every component is a
    star.  Rounds grow with the logarithm of the component size; each round's
    edges are written, and only a count and a checksum reach the driver.
    Edges from a node to itself are ignored.  No edges give an empty result."""
    join = _join_locally(edges_per_task)
    edges = store(edges.select("a", "b").filter("a <> b").mapInArrow(join, EDGE), "edges")
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == before or state[0] == 0:
            break
        before = state
        tasks = tasks_for(state[0], edges_per_task)
        edges = store(edges.coalesce(tasks).mapInArrow(join, EDGE), "edges")
        if tasks == 1:
            break
        edges = store(_to_smallest(_to_smallest(edges, larger_side=True), larger_side=False), "edges")
    members = edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return members.union(edges.select("low", "low").distinct())
