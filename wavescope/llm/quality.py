"""Quality of documents by their perplexity under a model of trusted text.

The model is an interpolated modified Kneser-Ney n-gram model over the bytes of
running text.  Its counts are tables, joined order by order.  Documents whose text
is more surprising than nearly all trusted text of their language are set apart.
So are those that repeat themselves more: what comes again and again surprises no
model of short contexts.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavescope.llm.context_trees import count_strings, score_texts
from wavescope.llm.tables import documents, join_measured, store
from wavescope.llm.words import shingles, slices, words

CONTEXT_BYTES = 5
REPEATED_WORDS = 3
# Share of a language's trusted documents that pass the threshold.
QUANTILE = 0.99


def discounts(counts: DataFrame) -> list[float]:
    """Modified Kneser-Ney discounts of n-grams seen once, twice and more often."""
    n = counts.agg(*(F.count_if(F.col("c") == i).cast("double") for i in range(1, 5))).first()
    if not (n[0] and n[1]):
        return [0.5, 0.5, 0.5]
    share = n[0] / (n[0] + 2 * n[1])
    found = [i - (i + 1) * share * n[i] / n[i - 1] if n[i - 1] else 0.5 for i in range(1, 4)]
    return [min(max(d, 0.1), i - 0.1) for i, d in enumerate(found, 1)]


def kneser_ney(strings: DataFrame, depth: int = CONTEXT_BYTES) -> DataFrame:
    """Log10 probability of the last byte of each string after the `depth` bytes
    before it.  strings: a stored table string, n (0 for strings to be scored
    only).  Returns string, score."""
    # counts by context length: occurrences for the longest, and for each shorter
    # one the number of different bytes that stand before the n-gram
    by_length = {depth: strings.filter("n > 0").select(F.shiftright("string", 8).alias("context"), (F.col("string").bitwiseAND(255)).alias("byte"), F.col("n").alias("c"))}
    for length in range(depth - 1, -1, -1):
        by_length[length] = by_length[length + 1].groupBy(F.shiftright("context", 8).alias("context"), "byte").agg(F.count(F.lit(1)).alias("c"))
    scored = strings.select("string", F.col("string").bitwiseAND(255).alias("byte"), F.lit(1 / 256).alias("p"))
    for length in range(depth + 1):
        counts = store(by_length[length], "byte-counts")
        d = discounts(counts)
        discount = F.when(F.col("c") == 1, d[0]).when(F.col("c") == 2, d[1]).otherwise(d[2])
        contexts = counts.groupBy("context").agg(F.sum("c").alias("total"), F.sum(discount).alias("held_back"))
        scored = (
            scored.withColumn("context", F.shiftright("string", 8 * (depth + 1 - length)))
            .join(contexts, "context", "left")
            .join(counts, ["context", "byte"], "left")
            .select(
                "string",
                "byte",
                F.coalesce((F.coalesce(F.col("c") - discount, F.lit(0.0)) + F.col("held_back") * F.col("p")) / F.col("total"), "p").alias("p"),
            )
        )
    return scored.select("string", F.log10("p").alias("score"))


def perplexities(docs: DataFrame) -> DataFrame:
    """Perplexity for each byte of each whole text, under a model of those to
    learn from.  docs: doc_id (unique), text, learned (boolean).  Null and empty
    texts have that of a document's end.  Returns doc_id, perplexity."""
    scores = store(kneser_ney(count_strings(docs, CONTEXT_BYTES)), "byte-scores")
    return score_texts(docs, scores, CONTEXT_BYTES).select("doc_id", F.pow(F.lit(10.0), -F.col("score") / F.col("n_bytes")).alias("perplexity"))


def repetition(docs: DataFrame) -> DataFrame:
    """Share of each text's runs of REPEATED_WORDS words that it has had before.
    Returns doc_id, repeated."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            found = words(batch.column("text"))
            runs = [shingles(found.hashes[a:b], REPEATED_WORDS) for a, b in itertools.pairwise(found.first.tolist())]
            share = [1 - len(np.unique(x)) / len(x) if len(x) else 0.0 for x in runs]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(share, pa.float64())], names=["doc_id", "repeated"])

    return docs.select("doc_id", "text").mapInArrow(measure, "doc_id long, repeated double")


def classify_quality(docs: DataFrame, trusted: DataFrame, quantile: float = QUANTILE) -> DataFrame:
    """Tell documents that read like trusted text from others.

    docs: doc_id (unique), text, lang; trusted: doc_id of trusted documents;
    other columns are ignored.  A document is kept if neither its perplexity nor
    its repetition is above the given quantile of its language's trusted
    documents; a language without any takes the quantile of all.  The model
    learns from three quarters of the trusted documents, and the perplexities of
    the others, which it has not seen, give the threshold.  With no trusted
    document at all, everything is kept.  Returns one row per document: doc_id,
    lang, perplexity, threshold, repeated, most_repeated (its threshold), kept."""
    unseen = F.crc32(F.col("doc_id").cast("string")) % 4 == 0
    marks = trusted.select("doc_id").distinct().withColumn("learned", ~unseen)
    marked = join_measured(docs.select("doc_id", "text", "lang"), store(marks, "trusted"), "doc_id", "left")
    measured = marked.select("doc_id", "lang", "learned").join(perplexities(marked), "doc_id").join(repetition(docs), "doc_id")
    found = store(measured, "perplexities")
    limits = [
        F.percentile_approx(F.when(~F.col("learned"), F.col("perplexity")), quantile, 10_000).alias("own"),
        F.percentile_approx("repeated", quantile, 10_000).alias("own_repeated"),
    ]
    known = found.filter(F.col("learned").isNotNull())
    overall = known.agg(*limits).first()
    by_language = known.filter("lang is not null").groupBy("lang").agg(*limits)
    threshold = F.coalesce("own", F.lit(overall.own).cast("double"))
    most_repeated = F.coalesce("own_repeated", F.lit(overall.own_repeated).cast("double"))
    return found.join(F.broadcast(by_language) if by_language.count() < 10_000 else by_language, "lang", "left").select(
        "doc_id",
        "lang",
        "perplexity",
        threshold.alias("threshold"),
        "repeated",
        most_repeated.alias("most_repeated"),
        (F.coalesce(F.col("perplexity") <= threshold, F.lit(True)) & F.coalesce(F.col("repeated") <= most_repeated, F.lit(True))).alias("kept"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality, learned from those labelled good."""
    return classify_quality(documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet").filter("quality = 1"))
