"""Corpus-wide counts of terms, and sums of per-term values over documents.

A term is whatever a splitting function makes of a text: words, or the pieces
that a tokenizer works on.  Values are worked out once for each distinct term
and brought back to the documents.  The COMMON most frequent terms, nearly all
of a text, are looked up where the text is read; only the rest is shuffled, as
one row for each document and term.
"""

from __future__ import annotations

import itertools
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavescope.llm.tables import store
from wavescope.llm.words import slices

COMMON = 1 << 19
COUNTED_AT_ONCE = 500_000

Split = Callable[[str], list[str]]


def count_terms(docs: DataFrame, split: Split, kinds: tuple[str, ...] = ()) -> DataFrame:
    """Columns term and n, its occurrences in all documents, and for each of
    `kinds` an array element of `by_kind` with those in documents of that kind.

    docs: text, and a string column kind if kinds are given; a document whose
    kind is null or not listed counts in n only."""
    if not kinds:
        docs = docs.withColumn("kind", F.lit(None).cast("string"))

    def flush(counts: dict[str | None, Counter]) -> Iterator[pa.RecordBatch]:
        for kind, own in counts.items():
            columns = [pa.array(own, pa.string()), pa.array([kind] * len(own), pa.string()), pa.array(own.values(), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["term", "kind", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str | None, Counter] = {}
        for batch in batches:
            for text, kind in zip(batch.column("text"), batch.column("kind").to_pylist(), strict=True):
                counts.setdefault(kind, Counter()).update(split(text.as_py() or ""))
                if sum(map(len, counts.values())) > COUNTED_AT_ONCE:
                    yield from flush(counts)
                    counts = {}
        yield from flush(counts)

    parts = docs.select("text", "kind").mapInArrow(count, "term string, kind string, n long")
    by_kind = [F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("n"))), F.lit(0)) for k in kinds]
    by_kind = [F.array(*by_kind).alias("by_kind")] if kinds else []
    return parts.groupBy("term").agg(F.sum("n").alias("n"), *by_kind)


def sum_terms(docs: DataFrame, split: Split, values: DataFrame, columns: list[str]) -> DataFrame:
    """Sums of the values of each document's terms, repeats included.

    values: a stored table with term, n and the double columns named; it has
    every term of docs.  Returns one row per row of docs: doc_id, n_terms and a
    double for each column."""
    common = values.orderBy(F.desc("n"), "term").limit(COMMON).select("term", *columns).toArrow()
    terms = common.column("term").to_pylist()
    # one more row, of zeros, stands for all rare terms
    table = np.column_stack([np.append(common.column(c).to_numpy(), 0.0) for c in columns])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = dict(zip(terms, itertools.count()))
        for batch in batches:
            for part in slices(batch):
                count, sums, rare = [], [], []
                for text in part.column("text"):
                    own = split(text.as_py() or "")
                    at = np.fromiter(map(place.get, own, itertools.repeat(len(terms))), np.int64, len(own))
                    count.append(len(own))
                    sums.append(table[at].sum(axis=0))
                    rare.append([own[i] for i in np.flatnonzero(at == len(terms)).tolist()])
                sums = np.array(sums)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(count, pa.int64()), *(pa.array(sums[:, i]) for i in range(len(columns))),
                     pa.array(rare, pa.list_(pa.string()))],
                    names=["doc_id", "n_terms", *columns, "rare"],
                )

    doubles = "".join(f"{c} double, " for c in columns)
    found = store(
        docs.select("doc_id", "text").mapInArrow(look_up, f"doc_id long, n_terms long, {doubles} rare array<string>"),
        "common-terms",
    )
    rest = (
        found.select("doc_id", F.explode("rare").alias("term"))
        .join(values.select("term", *columns), "term")
        .groupBy("doc_id")
        .agg(*(F.sum(c).alias(f"rare_{c}") for c in columns))
    )
    return found.join(rest, "doc_id", "left").select(
        "doc_id", "n_terms", *((F.col(c) + F.coalesce(f"rare_{c}", F.lit(0.0))).alias(c) for c in columns)
    )
