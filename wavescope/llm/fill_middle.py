"""Fill-in-the-middle training texts: documents cut twice, with the middle moved
to the end behind markers.

Cuts are drawn as numbers of units (a word with the white space before it), so
the n-th unit of a text has to be found.  Texts are cut into blocks of
BLOCK_BYTES, and a Fenwick tree over the blocks keeps their counts of units and
of code points.  A descent by halves finds the block of a cut and what stands
before it; only that block is then searched for the cut.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wavescope.llm.tables import documents
from wavescope.llm.words import WHITE_SPACE, slices, text_bytes

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
BLOCK_BYTES = 256
SEED = 42


class Draws(NamedTuple):
    """What chance decides for a document: both cuts, whether it is transformed,
    and in which order."""

    cuts: tuple[int, int]
    transformed: bool
    suffix_first: bool


class FenwickTree:
    """Sums over runs of rows; entry i (from 1) covers the rows up to i, as many
    as its lowest set bit says."""

    def __init__(self, rows: np.ndarray):
        self.sums = np.concatenate([np.zeros_like(rows[:1]), rows]) if len(rows) else np.zeros((1, 2), np.int64)
        self.size = len(rows)
        step = 1
        while step <= self.size:
            own = np.arange(step, self.size + 1 - step, 2 * step)
            self.sums[own + step] += self.sums[own]
            step *= 2

    def before(self, row: np.ndarray) -> np.ndarray:
        """Sums of all rows before each given one."""
        at, total = row.copy(), np.zeros((len(row), self.sums.shape[1]), np.int64)
        while at.any():
            total += self.sums[at]
            at &= at - 1
        return total

    def find(self, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The row in which the running sum of the first column reaches each
        `count` (from 1), and the sums of all rows before it."""
        at, total = np.zeros(len(count), np.int64), np.zeros((len(count), self.sums.shape[1]), np.int64)
        step = 1 << self.size.bit_length()
        while step := step >> 1:
            upto = np.minimum(at + step, self.size)
            ahead = total + self.sums[upto]
            passed = (at + step <= self.size) & (ahead[:, 0] < count)
            at, total = np.where(passed, upto, at), np.where(passed[:, None], ahead, total)
        return at, total


class CutFinder:
    """Finds where the n-th unit ends in each of the texts of an array."""

    def __init__(self, texts: pa.Array, block: int = BLOCK_BYTES):
        self.data, self.offsets = text_bytes(texts)
        length = np.diff(self.offsets)
        blocks = -(-length // block)
        self.first = np.concatenate([[0], np.cumsum(blocks)])
        inside = np.arange(self.first[-1]) - np.repeat(self.first[:-1], blocks)
        self.start = np.repeat(self.offsets[:-1], blocks) + inside * block
        self.end = np.minimum(self.start + block, np.repeat(self.offsets[1:], blocks))
        # a unit ends with a word, or with the white space after a text's last word
        word = ~WHITE_SPACE[self.data]
        self.unit_end = word.copy()
        self.unit_end[:-1] &= ~word[1:]
        self.unit_end[self.offsets[1:][length > 0] - 1] = True
        self.character = (self.data & 0xC0) != 0x80
        counts = [np.add.reduceat(x, self.start, dtype=np.int64) if len(self.start) else np.zeros(0, np.int64) for x in (self.unit_end, self.character)]
        self.tree = FenwickTree(np.column_stack(counts))
        self.before = self.tree.before(self.first)
        self.units = np.diff(self.before[:, 0])

    def cut(self, text: np.ndarray, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes and code points of the first `units` units of each text."""
        size, characters = np.zeros(len(text), np.int64), np.zeros(len(text), np.int64)
        some = np.flatnonzero(units)
        if len(some):
            own = text[some]
            wanted = units[some] + self.before[own, 0]
            block, passed = self.tree.find(wanted)
            place = self.start[block][:, None] + np.arange(int((self.end - self.start).max()))
            valid = place < self.end[block][:, None]
            place = np.minimum(place, len(self.data) - 1)
            ends = np.cumsum(self.unit_end[place] & valid, axis=1)
            last = np.argmax(ends == (wanted - passed[:, 0])[:, None], axis=1)
            upto = np.arange(place.shape[1]) <= last[:, None]
            size[some] = self.start[block] + last + 1 - self.offsets[own]
            characters[some] = passed[:, 1] + (self.character[place] & upto).sum(axis=1) - self.before[own, 1]
        return size, characters


def draws(doc_id: int, units: int, seed: int, transformed: int, suffix_first: int) -> Draws:
    """The document's own draws: the same wherever and whenever it is read."""
    digest = hashlib.sha256(b"%d:%d" % (seed, doc_id)).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    a, b = h[0] % (units + 1), h[1] % (units + 1)
    return Draws((min(a, b), max(a, b)), h[2] % 100 < transformed, h[3] % 100 < suffix_first)


def fill_in_middle(docs: DataFrame, seed: int = SEED, transformed: int = 50, suffix_first: int = 80) -> DataFrame:
    """Move the middle of some texts to their end.

    transformed: of 100 texts, how many are cut in three; suffix_first: of 100 of
    these, how many have the suffix before the prefix ("spm"), the others after
    it ("psm").  Cuts fall between units, at places drawn from the seed and the
    doc_id.  Texts that are empty, null or contain a marker stay as they are
    ("plain").

    docs: doc_id (integer), text; other columns are ignored.  Returns one row
    per document: doc_id, n_units, form, prefix_chars and middle_chars (code
    points; null if plain), output.  An empty table gives an empty result."""

    def arrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch)):
            finder = CutFinder(part.column("text"))
            ids, n = part.column("doc_id").to_pylist(), finder.units
            own = [draws(i, k, seed, transformed, suffix_first) for i, k in zip(ids, n.tolist(), strict=True)]
            rows = np.arange(len(own))
            cuts = np.array([x.cuts for x in own], np.int64).reshape(-1, 2)
            (first, prefix), (second, both) = (finder.cut(rows, cuts[:, i]) for i in (0, 1))
            forms, outputs = [], []
            for i, draw in enumerate(own):
                text = finder.data[finder.offsets[i] : finder.offsets[i + 1]].tobytes()
                a, b = int(first[i]), int(second[i])
                if not text or not draw.transformed or any(m.encode() in text for m in (PREFIX, SUFFIX, MIDDLE)):
                    forms.append("plain")
                    outputs.append(text)
                    continue
                before, after = PREFIX.encode() + text[:a], SUFFIX.encode() + text[b:]
                forms.append("spm" if draw.suffix_first else "psm")
                outputs.append((after + before if draw.suffix_first else before + after) + MIDDLE.encode() + text[a:b])
            plain = np.array([f == "plain" for f in forms], bool)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").cast(pa.int64()), pa.array(n, pa.int64()), pa.array(forms, pa.string()),
                 pa.array(prefix, mask=plain), pa.array(both - prefix, mask=plain), pa.array(outputs, pa.binary()).cast(pa.string())],
                names=["doc_id", "n_units", "form", "prefix_chars", "middle_chars", "output"],
            )

    schema = "doc_id long, n_units long, form string, prefix_chars long, middle_chars long, output string"
    return docs.select("doc_id", "text").mapInArrow(arrange, schema)


def original_text(form: str = "form", output: str = "output") -> Column:
    """The exact text that `fill_in_middle` was given, from its form and output."""
    part = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (
        F.when(F.col(form) == "plain", F.col(output))
        .when(F.col(form) == "spm", F.concat(part[2], part[3], part[1]))
        .otherwise(F.concat(part[1], part[3], part[2]))
    )


def fill_in_middle_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's form and cuts, with digests of the transformed text and of
    the text rebuilt from it."""
    return fill_in_middle(documents(spark, folder)).select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(original_text(), 256).alias("restored_sha256"),
    )
