"""Connected components against a plain search, on one task and on many."""

import random

import pytest

from wavescope.llm.components import connected_components


def expected(edges):
    smallest = {node: node for edge in edges if edge[0] != edge[1] for node in edge}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            low = min(smallest.get(a, a), smallest.get(b, b))
            for node in (a, b):
                if smallest.get(node, low) != low:
                    smallest[node], changed = low, True
    return smallest


@pytest.mark.parametrize("edges_per_task", [40, 1_000_000])
def test_connected_components(spark, edges_per_task):
    r = random.Random(5)
    chain = list(range(1000, 1120))
    r.shuffle(chain)
    edges = [*zip(chain, chain[1:]), *((r.randrange(300), r.randrange(300)) for _ in range(130)), (7, 7), (-3, 2**40), (-3, 2**40)]
    edges += [(500, x) for x in range(501, 560)]
    r.shuffle(edges)
    found = connected_components(spark.createDataFrame(edges, "a long, b long"), edges_per_task).collect()
    assert len(found) == len({row.node for row in found})
    assert {row.node: row.component for row in found} == expected(edges)


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
    assert connected_components(spark.createDataFrame([(1, 1)], "a long, b long")).count() == 0
