"""The longitudinal rules within every scope at once: each demographic group or
organisation unit is judged on its own rows.

Stability and eligibility are facts about a question's waves in a scope.  So the
result rows are aggregated once, to one row for each scope, question and wave
that carries counts, score and answers together; everything else is read off
that table, which is partitioned by scope and question.  The result rows
themselves are never joined to sets of keys taken from them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wavescope.operators.longitudinal import exclude_prefixes
from wavescope.operators.prepare import clean_measures, wave_count
from wavescope.spec import DEFAULT_SPEC, LABELS, SurveySpec


def question_waves(rows: DataFrame, by: Sequence[str], measures: Sequence[str] = (), spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """One row per scope, question and wave: n_rows; n_scored and score_sum, the
    number and sum of its SCORE100; and each of `measures`, where the wave has
    one row.  Rows that were dealt to tasks by scope and question are not shuffled."""
    cleaned = clean_measures(rows.select(*by, "QUESTION", "SURVEYR", "SCORE100", *measures), spec)
    single = F.count(F.lit(1)) == 1
    return cleaned.groupBy(*by, "QUESTION", "SURVEYR").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("SCORE100").alias("n_scored"),
        F.sum("SCORE100").alias("score_sum"),
        *(F.when(single, F.max(m)).alias(m) for m in measures),
    )


def comparable_waves(
    rows: DataFrame, waves_present: Column, by: Sequence[str], measures: Sequence[str] = (), spec: SurveySpec = DEFAULT_SPEC
) -> DataFrame:
    """`question_waves` of the longitudinal questions of each scope: asked in
    every wave present anywhere (`waves_present`, their number), with one scored
    row per wave in total, and not of an excluded family."""
    question = Window.partitionBy(*by, "QUESTION")
    counted = question_waves(exclude_prefixes(rows, spec.excluded_prefixes), by, measures, spec).select(
        "*", F.count("SURVEYR").over(question).alias("_waves"), F.sum("n_scored").over(question).alias("_scored")
    )
    kept = (F.col("_waves") == waves_present) & (F.col("_scored") == spec.n_waves)
    return counted.filter(kept).drop("_waves", "_scored")


def mean_theme_scores(labelled: DataFrame, by: Sequence[str]) -> DataFrame:
    """Unweighted mean SCORE100 per scope, wave and label combination, from
    labelled comparable waves: every result row counts once."""
    mean = F.sum("score_sum") / F.nullif(F.sum("n_scored"), F.lit(0))
    return labelled.groupBy(*by, "SURVEYR", *LABELS).agg(mean.alias("mean_score"))


def single_scores(labelled: DataFrame) -> DataFrame:
    """Comparable waves with one score, as SCORE100."""
    return labelled.filter(F.col("n_scored") == 1).withColumn("SCORE100", F.col("score_sum").cast("int"))


def scope_coverage(rows: DataFrame, raw: DataFrame, by: Sequence[str], spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """Per scope: all rows (repeats counted), questions scored in any wave, and
    questions asked in every wave of `raw`."""
    asked = F.col("QUESTION").isNotNull()
    questions = question_waves(rows, by, (), spec).groupBy(*by, "QUESTION").agg(
        F.sum("n_rows").alias("n_rows"), F.sum("n_scored").alias("n_scored"), F.count("SURVEYR").alias("n_waves")
    )
    return questions.withColumn("stable", F.col("n_waves") == wave_count(raw)).groupBy(*by).agg(
        F.sum("n_rows").alias("n_rows"),
        F.count_if(asked & (F.col("n_scored") > 0)).alias("n_scored"),
        F.count_if(asked & F.col("stable")).alias("n_stable"),
    )
