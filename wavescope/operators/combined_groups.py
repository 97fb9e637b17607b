"""Combined demographic groups against what their characteristics explain one by one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavescope.functions.keys import keyed_join

JOINER = " AND "
QUESTION_WAVE = ("SURVEYR", "QUESTION")


def combined_group_effects(slices: DataFrame, spine: DataFrame, theme_map: DataFrame) -> DataFrame:
    """How far each combined group's theme scores lie from the sum of its parts.

    A group is one BYCOND text; one of several distinct conditions joined by " AND "
    is combined.  Its expected score for a question is everyone's score plus, for each
    condition, the difference that the group of this condition alone has from it.
    Questions count if the combined group, everyone and all single groups have a score
    and the question has a theme.

    slices and spine: cleaned result rows of groups and of the whole workforce;
    theme_map: one row per question.  One row per BYCOND, SURVEYR and INDICATORID with
    n_questions, score, expected and gap.  Result rows are averaged by group, wave and
    question before any join."""
    everyone = spine.groupBy(*QUESTION_WAVE).agg(F.avg("SCORE100").alias("everyone")).filter("everyone IS NOT NULL")
    themes = theme_map.filter("INDICATORID IS NOT NULL").select("QUESTION", "INDICATORID")
    scores = slices.groupBy("BYCOND", *QUESTION_WAVE).agg(F.avg("SCORE100").alias("score")).filter("BYCOND IS NOT NULL AND score IS NOT NULL")
    known = keyed_join(scores.join(themes, "QUESTION"), everyone, QUESTION_WAVE)
    parts = F.array_distinct(F.split("BYCOND", JOINER, -1))
    combined = known.withColumn("parts", parts).filter(F.size("parts") > 1)
    single = known.select(F.col("BYCOND").alias("part"), *QUESTION_WAVE, (F.col("score") - F.col("everyone")).alias("effect"))
    by_question = (
        keyed_join(combined.withColumn("part", F.explode("parts")), single, QUESTION_WAVE, exact=["part"])
        .groupBy("BYCOND", *QUESTION_WAVE, "INDICATORID")
        .agg(
            F.first("score").alias("score"),
            (F.first("everyone") + F.sum("effect")).alias("expected"),
            (F.count(F.lit(1)) == F.first(F.size("parts"))).alias("complete"),
        )
        .filter("complete")
    )
    return (
        by_question.groupBy("BYCOND", "SURVEYR", "INDICATORID")
        .agg(F.count(F.lit(1)).alias("n_questions"), F.avg("score").alias("score"), F.avg("expected").alias("expected"))
        .withColumn("gap", F.col("score") - F.col("expected"))
    )
