"""Preparation of a document collection for language-model training.

STAGES in order: drop texts whose language is not recognised, keep one of each
group of equal texts, keep one of each group of near duplicates, drop documents
that contain passages of the benchmark, and encode what is left.  Each stage
takes (spark, docs, folder), where folder holds the other tables, and works on
everything that the stage before it kept.  All but the last return documents
with their columns unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wavescope.llm.bpe import encode_documents, word_model
from wavescope.llm.exact_dedup import exact_duplicates
from wavescope.llm.language_id import UNDETERMINED, has_letter, held_out_third, identify_languages, least_probability
from wavescope.llm.near_duplicates import near_duplicate_groups
from wavescope.llm.phrase_index import phrase_matches
from wavescope.llm.tables import documents, join_measured, store


def _without(docs: DataFrame, judged: DataFrame, rejected: Column) -> DataFrame:
    """The documents that are not rejected.  The ids of those that go, the
    smaller part, are joined, so texts are shuffled only if they are very many."""
    return join_measured(docs, store(judged.filter(rejected).select("doc_id"), "rejected"), "doc_id", "left_anti")


def recognised_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language the network recognises: its probability is not
    among those at which labelled documents, held out from training, are mostly
    mistaken.  If no document has a label to learn from, all with a letter."""
    judged = store(identify_languages(docs, docs.filter(~held_out_third())), "languages")
    if judged.filter(F.col("lang_pred") != UNDETERMINED).isEmpty():
        return docs.filter(has_letter("text"))
    least = least_probability(judged.join(docs.filter(held_out_third()).select("doc_id", "lang"), "doc_id"))
    return _without(docs, judged, (F.col("lang_pred") == UNDETERMINED) | (F.col("score") < least))


def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of equal texts, the document with the smallest id."""
    return _without(docs, exact_duplicates(docs), ~F.col("kept"))


def dissimilar_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near duplicates, the document with the smallest id."""
    return _without(docs, near_duplicate_groups(docs), F.col("component_id") != F.col("doc_id"))


def uncontaminated_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without any run of ten words from the benchmark's items."""
    return _without(docs, phrase_matches(docs, spark.read.parquet(f"{folder}/benchmark.parquet")), F.col("n_hit") > 0)


def encoded_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document's token ids, with the text that they decode to.  Workers still
    hold memory of the stages before, so they keep fewer words at a time."""
    return encode_documents(docs, word_model(), kept_words=60_000, slice_bytes=1 << 16)


STAGES = [
    ("language", recognised_languages),
    ("exact-duplicates", distinct_texts),
    ("near-duplicates", dissimilar_texts),
    ("decontamination", uncontaminated_texts),
    ("encoding", encoded_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in `folder`, storing what each keeps."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = store(stage(spark, docs, folder), name)
    return docs
