"""Checks on the inputs and the built tables: coverage, duplicates, gaps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wavescope.functions.keys import keyed_join
from wavescope.functions.volume import split_by_keys, spread_rows
from wavescope.spec import RESULT_KEY


def spine_coverage(spine: DataFrame) -> DataFrame:
    """One row: all spine rows (repeats counted), distinct questions scored in
    at least one wave, distinct stable questions."""
    return spine.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.when(F.col("is_scored"), F.col("QUESTION"))).alias("n_scored"),
        F.count_distinct(F.when(F.col("is_stable"), F.col("QUESTION"))).alias("n_stable"),
    )


def duplicate_key_report(raw: DataFrame, key: Sequence[str] = RESULT_KEY) -> DataFrame:
    """Result keys (NULLs equal to NULLs) held by more than one row: how many
    rows, and how many distinct full rows among them (1 = exact repeats only).

    Rows are counted by key first, so only those of repeated keys are compared
    in full.  That comparison collapses identical rows on the map side: a key
    repeated across a third of the table shrinks to its versions before they
    are grouped by key."""
    repeated = spread_rows(raw).groupBy(*key).agg(F.count(F.lit(1)).alias("_rows")).filter(F.col("_rows") > 1).select(*key)
    suspects, _ = split_by_keys(raw, repeated, key)
    versions = keyed_join(suspects, repeated, null_safe=key, how="left_semi").groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        versions.groupBy(*key)
        .agg(F.sum("_copies").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))
        .filter(F.col("n_rows") > 1)
        .select(*key, F.col("n_rows").cast("long"), F.col("n_versions").cast("long"))
    )


def unmapped_questions(spine: DataFrame, theme_map: DataFrame) -> DataFrame:
    """Spine questions with no taxonomy entry (exact, case-sensitive), which
    the analysis join drops: their spine rows and distinct waves."""
    mapped = F.broadcast(theme_map.select("QUESTION"))
    return (
        spine.join(mapped, "QUESTION", "left_anti")
        .groupBy("QUESTION")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("SURVEYR").alias("n_waves"))
    )


def question_wordings(raw: DataFrame, eligible: DataFrame) -> DataFrame:
    """Questions that carry two or more English titles, in any population: each
    title with the waves that use it, and whether the question is among the
    `eligible` rows of the trend.  Texts are compared exactly.

    Rows come down to one per question, title and wave on each map task; what is
    left is bounded by the survey's questions."""
    asked = raw.filter(F.col("QUESTION").isNotNull() & F.col("TITLE_E").isNotNull())
    titles = asked.groupBy("QUESTION", "TITLE_E").agg(F.array_sort(F.collect_set("SURVEYR")).alias("waves"))
    trend = F.broadcast(eligible.select("QUESTION").distinct().withColumn("in_trend", F.lit(True)))
    counted = titles.withColumn("_titles", F.count(F.lit(1)).over(Window.partitionBy("QUESTION")))
    return counted.filter(F.col("_titles") > 1).join(trend, "QUESTION", "left").select(
        "QUESTION", "TITLE_E", "waves", F.coalesce("in_trend", F.lit(False)).alias("in_trend")
    )


def describe_columns(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Column names and Spark type names of a table, in stored order."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string")


def sample_rows(df: DataFrame, n: int = 5) -> DataFrame:
    """Up to n unordered rows; an empty table gives none."""
    return df.limit(n)


def has_rows(df: DataFrame) -> bool:
    return not df.isEmpty()
