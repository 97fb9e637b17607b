"""Fill-in-the-middle texts against units cut by a regular expression, on
made-up texts."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa

from tests.conftest import data_root
from wavescope.llm.fill_middle import CutFinder, FenwickTree, fill_in_middle, fill_in_middle_digests, original_text

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def made_up_texts():
    r = random.Random(3)
    texts = [None, "", " ", "\n\n", "word", " word ", "é 漢字\tab", "has <M> inside", "almost <P", "S> <", "x" * 2000, " " * 700 + "y"]
    for n in (2, 3, 5, 40, 400, 3000):
        texts += ["".join(r.choice(["a", "é", "漢", " ", "\n", "<", "P>", "longer"]) for _ in range(n)) for _ in range(4)]
    return texts


def expected(doc_id, text):
    units = UNIT.findall(text)
    h = [int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[i : i + 8], 16) for i in (0, 8, 16, 24)]
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_outputs_and_round_trip(texts):
    rows = made_up_texts() * 3
    found = fill_in_middle(texts(rows)).withColumn("restored", original_text()).collect()
    assert len(found) == len(rows) and {r.form for r in found} == {"plain", "spm", "psm"}
    for r in found:
        text = rows[r.doc_id] or ""
        assert tuple(r)[1:6] == expected(r.doc_id, text)
        assert r.restored == text


def test_every_cut_of_small_blocks():
    rows = made_up_texts()
    finder = CutFinder(pa.array(rows), block=7)
    for i, text in enumerate(rows):
        units = UNIT.findall(text or "")
        assert finder.units[i] == len(units)
        for k in range(0, len(units) + 1, max(1, len(units) // 50)):
            size, characters = finder.cut(np.array([i]), np.array([k]))
            before = "".join(units[:k])
            assert (size[0], characters[0]) == (len(before.encode()), len(before))


def test_tree_sums():
    for n in (0, 1, 2, 7, 8, 9, 100):
        rows = np.random.default_rng(n).integers(0, 4, (n, 2))
        sums = np.concatenate([[[0, 0]], np.cumsum(rows, axis=0)])
        tree = FenwickTree(rows)
        assert (tree.before(np.arange(n + 1)) == sums).all()
        wanted = np.arange(1, sums[-1, 0] + 1)
        row, before = tree.find(wanted)
        assert (row == np.searchsorted(sums[:, 0], wanted) - 1).all() and (before == sums[row]).all()


def test_empty_table(texts):
    assert fill_in_middle(texts([])).collect() == []


def test_digests_of_documents(spark):
    folder = f"{data_root()}/odd"
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    found = fill_in_middle_digests(spark, folder).collect()
    assert sorted(r.doc_id for r in found) == sorted(texts)
    for r in found:
        *own, output = expected(r.doc_id, texts[r.doc_id])
        digests = [hashlib.sha256(x.encode()).hexdigest() for x in (output, texts[r.doc_id])]
        assert tuple(r) == (r.doc_id, *own, *digests)
