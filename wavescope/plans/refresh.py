"""Rescoring of organisation units after a delivery."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavescope.functions.keys import keyed_join
from wavescope.functions.volume import spread_rows
from wavescope.operators.prepare import org_rows, wave_count
from wavescope.plans.scopes import unit_theme_scores
from wavescope.spec import DEFAULT_SPEC, LABELS, ORG_UNIT, SurveySpec

SCORE_KEY = (*ORG_UNIT, "SURVEYR", *LABELS)


def touched_units(delivered: DataFrame) -> DataFrame:
    """Organisation units with delivered rows."""
    return org_rows(delivered).select(*ORG_UNIT).distinct()


def refreshed_scores(
    published: DataFrame, merged: DataFrame, delivered: DataFrame, taxonomy: DataFrame, same_waves: bool,
    spec: SurveySpec = DEFAULT_SPEC,
) -> DataFrame:
    """The units' subtheme scores of the `merged` results.

    published: the scores before `delivered` was merged.  A unit's scores depend
    on its own rows and on the number of waves in all results.  So if the
    delivery brought no new wave (`same_waves`), only the units with delivered
    rows are scored again, and the others keep what was published."""
    rows = spread_rows(org_rows(merged), (*ORG_UNIT, "QUESTION"))
    if not same_waves:
        return unit_theme_scores(rows, wave_count(merged), taxonomy, spec)
    units = touched_units(delivered)
    touched = keyed_join(rows, units, null_safe=ORG_UNIT, how="left_semi")
    kept = keyed_join(published, units, null_safe=ORG_UNIT, how="left_anti")
    return kept.unionByName(unit_theme_scores(touched, wave_count(merged), taxonomy, spec))


def moved_scores(before: DataFrame, after: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Scores that differ by more than `tolerance`, or that only one side has
    (NULL on the other): their key, score_before, score_after and change.

    Both sides are grouped by the whole key, in which NULLs are equal."""

    def side(scores: DataFrame, before: Column, after: Column) -> DataFrame:
        return scores.select(*SCORE_KEY, before.alias("before"), after.alias("after"))

    none, score = F.lit(None).cast("double"), F.col("mean_score")
    both = side(before, score, none).unionByName(side(after, none, score)).groupBy(*SCORE_KEY).agg(
        F.max("before").alias("score_before"), F.max("after").alias("score_after")
    )
    change = F.col("score_after") - F.col("score_before")
    one_side = F.col("score_before").isNull() != F.col("score_after").isNull()
    return both.withColumn("change", change).filter(one_side | (F.abs("change") > tolerance))
