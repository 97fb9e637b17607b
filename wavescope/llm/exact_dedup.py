"""Exact duplicates of whole texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavescope.llm.tables import documents, join_measured, store


def exact_duplicates(docs: DataFrame, keep: str = "min") -> DataFrame:
    """Groups of documents with identical texts.

    Rows are counted by a 128-bit hash of the text first, so a text that occurs
    once is never shuffled.  Texts whose hash repeats are then grouped by the
    text itself, which tells apart different texts of one hash; Spark combines
    copies before the shuffle, however many a group has.

    docs: doc_id (unique) and text; other columns are ignored.  Null counts as
    empty text, and all empty texts form one group.  keep: which doc_id of a
    group stays, "min" or "max".  Returns one row per document: doc_id,
    keep_id, group_size, kept, text_sha256 (lowercase hex of the UTF-8 text).
    An empty table gives an empty result."""
    chosen = {"min": F.min, "max": F.max}[keep]("doc_id").alias("keep_id")
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    hashed = texts.withColumn("content", F.unhex(F.md5("text")))
    repeated = store(hashed.groupBy("content").count().filter("count > 1").select("content"), "repeated-content")
    groups = (
        join_measured(hashed, repeated, "content", "left_semi")
        .groupBy("content", "text")
        .agg(chosen, F.count(F.lit(1)).alias("group_size"))
        .select("content", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    return (
        hashed.select("doc_id", "content", F.sha2("text", 256).alias("text_sha256"))
        .join(groups, ["content", "text_sha256"], "left")
        .select(
            "doc_id",
            F.coalesce("keep_id", "doc_id").alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
            (F.coalesce("keep_id", "doc_id") == F.col("doc_id")).alias("kept"),
            "text_sha256",
        )
    )


def latest_of_equal_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy that stays: the one with the largest id."""
    return exact_duplicates(documents(spark, folder), keep="max")
