"""Connected groups of questions that move together across waves.

Questions are nodes and a correlation at or above a threshold is an edge.
Components are found by minimum-label propagation with pointer jumping over
DataFrames: each round every node takes the smallest label among itself and
its neighbours, then the label of that label, until no label changes.  A long
chain can take a round for each of its links.  The edge
list is checkpointed once so rounds do not recompute it, and labels are
checkpointed every few rounds so the plan does not grow without bound.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHECKPOINT_EVERY = 4


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each node with the smallest node id in its component.

    nodes: column `node`; edges: columns `src`, `dst` (either direction).
    The label table has one row per node and is broadcast each round, so it
    suits graphs whose node set is bounded, such as the questions of a
    survey instrument; the edge list may be large.  Needs the session's
    checkpoint folder (spark.checkpoint.dir)."""
    both = edges.select("src", "dst").union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = both.filter(F.col("src") != F.col("dst")).distinct().checkpoint(eager=True)
    labels = nodes.select("node", F.col("node").alias("label")).checkpoint(eager=True)
    previous = None
    for round_no in itertools.count(1):
        offers = (
            both.join(F.broadcast(labels.withColumnRenamed("node", "src")), "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.min("label").alias("offer"))
        )
        stepped = labels.join(offers, "node", "left").select(
            "node",
            F.least("label", F.coalesce("offer", "label")).alias("label"),
            F.col("label").alias("_old"),
        )
        # pointer jumping: a node's label is itself a node; take that node's label
        hop = stepped.select(F.col("node").alias("label"), F.col("label").alias("_hop"))
        updated = stepped.join(F.broadcast(hop), "label", "left").select(
            "node", F.least("label", F.coalesce("_hop", "label")).alias("label"), "_old"
        )
        if round_no % CHECKPOINT_EVERY == 0:
            updated = updated.checkpoint(eager=True)
        else:
            updated = updated.persist()
        changed = updated.filter(F.col("label") != F.col("_old")).count()
        if previous is not None:
            previous.unpersist()
        previous = updated
        labels = updated.select("node", "label")
        if changed == 0:
            break
    return labels


def question_clusters(vectors: DataFrame, correlations: DataFrame, threshold: float = 0.9) -> DataFrame:
    """One row per question of `vectors`: cluster = smallest code in its
    component of correlations with pearson_r >= threshold (itself when
    isolated), cluster_size = component size."""
    nodes = vectors.select(F.col("QUESTION").alias("node")).distinct()
    edges = correlations.filter(F.col("pearson_r").isNotNull() & (F.col("pearson_r") >= threshold)).select(
        F.col("question_a").alias("src"), F.col("question_b").alias("dst")
    )
    labels = connected_components(nodes, edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("QUESTION"), F.col("label").alias("cluster"), F.col("cluster_size").cast("long")
    )
