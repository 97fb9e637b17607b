"""Questions comparable across every wave, and the scores built on them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavescope.functions.keys import keyed_join
from wavescope.spec import DEFAULT_SPEC, LABELS, SurveySpec


def exclude_prefixes(df: DataFrame, prefixes: Sequence[str] = DEFAULT_SPEC.excluded_prefixes) -> DataFrame:
    """Drop questions whose code starts with any prefix (case-sensitive, exact:
    'q73a' and ' Q73a' stay).  Rows without a question are dropped too."""
    cond = F.col("QUESTION").isNotNull()
    for p in prefixes:
        cond = cond & ~F.col("QUESTION").startswith(p)
    return df.filter(cond)


def fully_scored_questions(analysis: DataFrame, by: Sequence[str] = (), spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """Stable questions with exactly one scored row per wave in total: the
    number of rows with a SCORE100 equals the number of waves.  A repeated
    scored row makes the count too high and the question drops out."""
    keys = [*by, "QUESTION"]
    return (
        analysis.filter(F.col("is_stable"))
        .groupBy(*keys)
        .agg(F.count("SCORE100").alias("_scored"))
        .filter(F.col("_scored") == spec.n_waves)
        .select(*keys)
    )


def eligible_rows(analysis: DataFrame, by: Sequence[str] = (), spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """Analysis rows of the longitudinal questions: fully scored within their
    scope and not in an excluded family.  A left-semi join, so rows never
    multiply; the population's key set is bounded by the instrument and is
    broadcast."""
    keep = fully_scored_questions(exclude_prefixes(analysis, spec.excluded_prefixes), by, spec)
    if not by:
        keep = F.broadcast(keep)
    return keyed_join(exclude_prefixes(analysis, spec.excluded_prefixes), keep, null_safe=by, exact=["QUESTION"], how="left_semi")


def theme_scores(eligible: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unweighted mean SCORE100 per scope, wave and label combination: every
    row counts once (a repeated row twice) and questions are not weighted by
    respondents.  NULL labels form their own group."""
    return eligible.groupBy(*by, "SURVEYR", *LABELS).agg(F.avg("SCORE100").alias("mean_score"))


def _next_wave(spec: SurveySpec):
    expr = None
    for earlier, later in spec.wave_pairs:
        expr = (F.when if expr is None else expr.when)(F.col("SURVEYR") == earlier, F.lit(later))
    return expr if expr is not None else F.lit(None).cast("int")


def yoy_changes(scores: DataFrame, by: Sequence[str] = (), spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """Change in subtheme mean score between consecutive waves of the spec.

    Each earlier row is matched to later rows with the same (non-NULL)
    SUBINDICATORID in the same scope and in the next listed wave; a missing
    wave is never bridged.  Labels come from the earlier row and delta is
    later minus earlier, not annualised.  An id with two label rows in a wave
    gives every combination.  The wave pair is a computed column, so this is
    a plain equi-join."""
    earlier = scores.select(
        *by,
        "SUBINDICATORID",
        "SUBINDICATORENG",
        "INDICATORENG",
        F.col("SURVEYR").alias("year_from"),
        _next_wave(spec).alias("year_to"),
        F.col("mean_score").alias("score_from"),
    ).filter(F.col("year_to").isNotNull() & F.col("SUBINDICATORID").isNotNull())
    later = scores.select(
        *by,
        "SUBINDICATORID",
        F.col("SURVEYR").alias("year_to"),
        F.col("mean_score").alias("score_to"),
    ).filter(F.col("SUBINDICATORID").isNotNull())
    joined = keyed_join(earlier, later, null_safe=by, exact=["SUBINDICATORID", "year_to"], how="inner")
    return joined.select(
        *by,
        "SUBINDICATORENG",
        "INDICATORENG",
        F.col("year_from").cast("int").alias("year_from"),
        F.col("year_to").cast("int").alias("year_to"),
        "score_from",
        "score_to",
        (F.col("score_to") - F.col("score_from")).alias("delta"),
    )
