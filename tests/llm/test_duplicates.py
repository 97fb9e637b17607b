"""Duplicate operators against brute force on made-up texts, odd ones included."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from wavescope.llm import near_duplicates, repeated_passages
from wavescope.llm.exact_dedup import exact_duplicates
from wavescope.llm.line_dedup import _in_several_runs, later_matches, remove_repeated_lines
from wavescope.llm.near_duplicates import near_duplicate_groups
from wavescope.llm.repeated_passages import remove_repeats
from wavescope.llm.signature_trees import linking_pairs
from wavescope.llm.suffix_intervals import maximal_repeats


def prose(seed, n, words=400):
    r = random.Random(seed)
    return [f"w{r.randrange(words)}é" for _ in range(n)]


def corpus():
    """Copies, near copies, shared passages, and odd texts."""
    base = prose(1, 300)
    texts = [None, "", "  \n\t ", "one", "ONE", "two words", "x" * 3000, "ab" * 900, " ".join(base), " ".join(base).upper()]
    for i in range(12):
        edited = list(base)
        for k in random.Random(i).sample(range(300), i * 2):
            edited[k] = f"changed{i}"
        texts.append(" ".join(edited))
        texts.append(" ".join(prose(100 + i, 80) + base[50:170] + prose(200 + i, 60 * (i % 3))))
    return [*texts, texts[-1], texts[-2]]


def shingle_set(text, size=5):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return frozenset(tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))) if words else frozenset()


def similar(a, b):
    return bool(a and b) and 4 * len(a & b) >= 3 * len(a | b)


def test_exact_duplicates(texts):
    rows = corpus()
    for keep, choose in (("min", min), ("max", max)):
        got = {r.doc_id: r for r in exact_duplicates(texts(rows), keep).collect()}
        for i, text in enumerate(rows):
            group = [j for j, other in enumerate(rows) if (other or "") == (text or "")]
            digest = hashlib.sha256((text or "").encode()).hexdigest()
            assert tuple(got[i]) == (i, choose(group), len(group), choose(group) == i, digest)


def test_near_duplicate_groups(texts):
    rows = corpus()
    sets = [shingle_set(t) for t in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if similar(sets[i], sets[j]):
                a, b = sorted((group[i], group[j]))
                group = [a if g == b else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(texts(rows)).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in range(len(rows))}
    assert len(set(group)) < len(rows) - 5


def test_tasks_of_a_large_block_are_bounded(spark, monkeypatch):
    """400 sets in one block, cut into pieces of about 20: every two sets meet,
    and no task has more than a few pieces."""
    monkeypatch.setattr(near_duplicates, "SETS_PER_BLOCK", 20)
    shared = np.arange(1, 60, dtype=np.uint64)
    rows = [(i, np.append(shared, np.uint64(1000 + i)).tobytes()) for i in range(400)]
    dealt = near_duplicates.in_blocks(spark.createDataFrame(rows, "doc_id long, shingles binary")).select("doc_id", "task").collect()
    tasks = {}
    for r in dealt:
        tasks.setdefault(r.task, set()).add(r.doc_id)
    assert len({(a, b) for own in tasks.values() for a in own for b in own}) == 400 * 400
    assert max(map(len, tasks.values())) <= 200


def test_common_passages_do_not_tie_unlike_sets(spark):
    """Pairs of like sets that all share a third of their tokens, whatever its hashes:
    only the pairs are in one block."""
    r = np.random.default_rng(3)
    passage = r.integers(0, 2**20, 40, dtype=np.uint64)
    rows = []
    for i in range(150):
        own = r.integers(2**40, 2**63, 80, dtype=np.uint64)
        rows += [(2 * i + k, np.unique(np.concatenate([passage, own[k:]])).tobytes()) for k in (0, 1)]
    dealt = near_duplicates.in_blocks(spark.createDataFrame(rows, "doc_id long, shingles binary")).select("doc_id", "block").collect()
    assert sorted((r.doc_id, r.block) for r in dealt) == [(i, i - i % 2) for i in range(300)]


def test_repeated_lines(texts):
    base = prose(5, 60)
    near = [*base[:30], "other", *base[31:]]
    rows = [" ".join(base) + "\n\nshort line\n" + " ".join(near), "Short  LINE\n" + " ".join(near) + "\nnew", None, "", "\n"]
    seen, expected = [], {}
    for i, text in enumerate(rows):
        kept = []
        lines = (text or "").split("\n")
        for line in lines:
            own = shingle_set(line)
            if not any(similar(own, other) for other in seen):
                kept.append(line)
            seen.append(own)
        expected[i] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    assert {r.doc_id: tuple(r)[1:] for r in remove_repeated_lines(texts(rows)).collect()} == expected
    assert expected[0][1] == 1 and expected[1][1] == 2


def test_repeated_lines_of_many_texts(texts):
    """Made-up lines of 1 to 40 words, many of them copies with a few words changed,
    spread over texts; among them a line that most texts have."""
    r = random.Random(11)
    bases = [prose(900 + i, r.randrange(1, 40)) for i in range(40)]
    rows = []
    for i in range(60):
        lines = ["A very common line of seven words"] if i % 3 else []
        for _ in range(r.randrange(6)):
            line = list(r.choice(bases))
            for k in r.sample(range(len(line)), min(len(line), r.randrange(3))):
                line[k] = f"new{r.randrange(50)}"
            lines.append(" ".join(line))
        rows.append("\n".join(lines))
    seen, expected = [], {}
    for i, text in enumerate(rows):
        kept = []
        for line in text.split("\n"):
            own = shingle_set(line)
            if not any(similar(own, other) for other in seen):
                kept.append(line)
            seen.append(own)
        expected[i] = "\n".join(kept)
    assert {r.doc_id: r.text for r in remove_repeated_lines(texts(rows)).collect()} == expected
    exact = len({line.lower() for text in rows for line in text.split("\n")})
    assert sum(len(text.split("\n")) for text in expected.values() if text) < exact


def test_shared_lines_come_in_one_row_for_each_run():
    runs = {100: ([0, 1, 2, 2], [7, 8, 9, 10]), 200: ([0, 5, 5], [8, 9, 10]), 300: ([3], [11])}
    packed = [(k, np.array(slot, np.int32).tobytes(), np.array(token, np.uint32).tobytes()) for k, (slot, token) in runs.items()]
    found = _in_several_runs(pa.table(dict(zip(("first_id", "slot", "token"), map(list, zip(*packed)))))).to_pylist()
    assert {r["first_id"]: np.frombuffer(r["slots"], np.int32).tolist() for r in found} == {100: [1, 2], 200: [0, 5], 300: []}
    assert len(found) == len(runs)


def test_repeated_lines_of_a_long_text(texts):
    """Longer than the slices that texts are handled in: a repeat at its end is found."""
    lines = [" ".join(prose(2000 + i, 60, words=5000)) for i in range(1500)]
    long = "\n".join([*lines, lines[0]])
    assert len(long) > 512 * 1024
    got = {r.doc_id: tuple(r)[1:] for r in remove_repeated_lines(texts([long, lines[7]])).collect()}
    assert got == {0: (1501, 1, "\n".join(lines)), 1: (1, 1, "")}


def token_sets(seed, n):
    r = np.random.default_rng(seed)
    base = r.integers(0, 2**63, 60, dtype=np.uint64)
    sets = []
    for _ in range(n):
        own = np.concatenate([r.choice(base, r.integers(1, 60), replace=False), r.integers(0, 2**63, r.integers(0, 12), dtype=np.uint64)])
        sets.append(np.unique(own))
    return sets


@pytest.mark.parametrize("seed", range(4))
def test_set_joins(seed):
    """All links of the trees and of the prefix join, on random sets."""
    sets = token_sets(seed, 150)
    as_sets = [set(x.tolist()) for x in sets]
    assert later_matches(sets) == [i for i in range(150) if any(similar(as_sets[i], as_sets[j]) for j in range(i))]
    groups = []
    pairs = [(i, j) for i in range(150) for j in range(i) if similar(as_sets[i], as_sets[j])]
    for links in (pairs, linking_pairs(sets)):
        group = list(range(150))
        for i, j in links:
            a, b = sorted((group[i], group[j]))
            group = [a if g == b else g for g in group]
        groups.append(group)
    assert groups[0] == groups[1]


def bordering_passages():
    """Passages of just under and just over 400 bytes, each in two texts."""
    texts = []
    for i, size in enumerate((398, 399, 400, 401, 460)):
        passage = " ".join(prose(500 + i, 200)).replace("é", "e")[:size]
        texts += [f"{' '.join(prose(600 + 2 * i + k, 30))} <{k}{passage}{k}> {' '.join(prose(700 + 2 * i + k, 30))}" for k in (0, 1)]
    return texts


@pytest.mark.parametrize("per_key,common", [(20_000, 10_000), (1, 10_000), (20_000, 1)])
def test_repeated_passages(texts, monkeypatch, per_key, common):
    """Against a search for every string of the length, with either way of
    comparing contexts and of joining frequent ones."""
    monkeypatch.setattr(repeated_passages, "CONTEXTS_PER_KEY", per_key)
    monkeypatch.setattr(repeated_passages, "COMMON_PLACES", common)
    border = bordering_passages()
    rows = [*corpus(), *border]
    data = [(t or "").encode() for t in rows]
    places = {}
    for i, text in enumerate(data):
        for k in range(len(text) - 399):
            places.setdefault(text[k : k + 400], []).append((i, k))
    covered = [set() for _ in rows]
    for found in places.values():
        if len(found) > 1:
            for i, k in found:
                covered[i].update(range(k, k + 400))
    for r in remove_repeats(texts(rows)).collect():
        text, gone = data[r.doc_id], covered[r.doc_id]
        assert bytes(r.kept) == bytes(b for k, b in enumerate(text) if k not in gone)
        assert (r.n_bytes, r.n_removed) == (len(text), len(gone))
        assert sum(s.end - s.start for s in r.removed) == len(gone)
    assert [len(c) for c in covered[-len(border) :]] == [0, 0, 0, 0, 400, 400, 401, 401, 460, 460]


def test_maximal_repeats():
    strings = [b"xxabcdefghijyy", b"zzabcdefghijww", b"abcdefghik"]
    found = {(n, tuple(sorted(places.tolist()))) for n, places in maximal_repeats(strings, 8)}
    assert found == {(10, (2, 16)), (9, (2, 16, 28))}


def test_empty_tables(texts):
    for operator in (exact_duplicates, near_duplicate_groups, remove_repeated_lines, remove_repeats):
        assert operator(texts([])).collect() == []
