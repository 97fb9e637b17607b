"""The manifest against a plain recursive computation, on made-up rows."""

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from wavescope.llm.manifest import HashTree, leaf_digest, manifest, tampered_manifest


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(digests):
    """The top, and each leaf's siblings from the bottom up."""
    proofs, place = [[] for _ in digests], list(range(len(digests)))
    while len(digests) > 1:
        for leaf, at in enumerate(place):
            first = at - at % 3
            proofs[leaf] += ["".join(digests[first:at]), "".join(digests[at + 1 : first + 3])]
        place = [at // 3 for at in place]
        digests = [h(*digests[i : i + 3]) for i in range(0, len(digests), 3)]
    return digests[0], proofs


def folded(leaf, proof):
    for left, right in zip(proof[::2], proof[1::2], strict=True):
        leaf = h(left, leaf, right)
    return leaf


@pytest.mark.parametrize("n", [1, 2, 3, 4, 9, 10, 28, 100])
def test_tree_of_a_run(n):
    leaves = [h(str(i)) for i in range(n)]
    top, proofs = plain_tree(leaves)
    tree = HashTree(leaves, len(proofs[0]) // 2)
    assert tree.top == top and tree.siblings() == proofs
    for i in range(n):
        assert tree.fold(i, leaves[i]) == top
        assert tree.fold(i, h("changed")) == folded(h("changed"), proofs[i]) != top


@pytest.mark.parametrize("levels", [1, 2, 8])
def test_manifest(spark, levels):
    sizes = {None: 1, "": 2, "a": 40, "é": 3, "b": 9, "Z": 5, "only": 1}
    rows, n = [], 0
    for source, size in sizes.items():
        for _ in range(size):
            rows.append((n * 7 % 1000, source, h(f"leaf{n}"), h("new") if n % 3 == 0 else h(f"leaf{n}")))
            n += 1
    order = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    own = {s: sorted(r for r in rows if r[1] == s) for s in order}
    tops = {s: plain_tree([r[2] for r in own[s]]) for s in order}
    root, upper = plain_tree([tops[s][0] for s in order])
    found = {r.id: r for r in manifest(spark.createDataFrame(rows, "id long, source string, leaf string, replacement string"), levels).collect()}
    assert len(found) == len(rows)
    for source, above in zip(order, upper, strict=True):
        for (i, _, leaf, replacement), below in zip(own[source], tops[source][1], strict=True):
            proof = below + above
            assert tuple(found[i]) == (i, leaf, tops[source][0], root, proof, folded(replacement, proof))
            assert (found[i].folded_root == root) == (leaf == replacement)


def test_lone_row_and_empty_table(spark):
    schema = "id long, source string, leaf string, replacement string"
    (row,) = manifest(spark.createDataFrame([(5, None, h("a"), h("b"))], schema)).collect()
    assert tuple(row) == (5, h("a"), h("a"), h("a"), [], h("b"))
    assert manifest(spark.createDataFrame([], schema)).collect() == []


def test_leaf_digest(spark):
    row = spark.createDataFrame([(12, None, "é\n")], "a long, b string, c string")
    assert row.select(leaf_digest([F.col("a"), F.col("b"), F.col("c")])).first()[0] == h("2:12", "-", "3:é\n")


def test_tampered_documents(spark):
    folder = f"{data_root()}/odd"

    def leaf(r, text):
        return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (r.doc_id, r.source, r.lang, r.n_chars, text)))

    docs = {}
    for r in spark.read.parquet(f"{folder}/documents.parquet").orderBy("doc_id").collect():
        docs.setdefault(r.source, []).append(r)
    order = sorted(docs, key=lambda s: (s is not None, (s or "").encode()))
    trees = [plain_tree([leaf(r, r.text) for r in docs[s]]) for s in order]
    root, upper = plain_tree([top for top, _ in trees])
    found = {r.doc_id: r for r in tampered_manifest(spark, folder).collect()}
    assert len(found) == sum(map(len, docs.values())) and {r.verified for r in found.values()} == {True, False}
    for source, (top, proofs), above in zip(order, trees, upper, strict=True):
        for r, below in zip(docs[source], proofs, strict=True):
            even = zlib.crc32(str(r.doc_id).encode()) % 2 == 0
            text = r.text.replace("\n", "") if even and r.text else r.text
            new = folded(leaf(r, text), below + above)
            assert tuple(found[r.doc_id]) == (r.doc_id, leaf(r, r.text), top, root, h(*below, *above), new, new == root)
