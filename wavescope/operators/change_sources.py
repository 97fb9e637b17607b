"""What moved a department's score: its units' answers, or staff moving between units."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavescope.functions.cleaning import null_sentinel
from wavescope.spec import DEFAULT_SPEC, SurveySpec


def change_sources(raw: DataFrame, spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """Split the change of each department's score between consecutive waves.

    A unit's share is its respondents among those of all units of the department.
    own_change is what the units' scores moved at the mean of their shares in both
    waves; mix_change is the rest, which includes units that come or go.

    One row per LEVEL1ID, QUESTION and pair of waves in which the department has
    units.  Repeated rows of a unit are averaged; rows without a score or
    respondents don't count.  Sums are combined before each shuffle, and no
    rows are joined."""
    score, size = (null_sentinel(F.col(c), spec.sentinel) for c in ("SCORE100", "ANSCOUNT"))
    pairs = F.array(*(F.struct(F.lit(a).alias("year_from"), F.lit(b).alias("year_to")) for a, b in spec.wave_pairs))
    units = (
        raw.filter("LEVEL1ID <> 0 AND LEVEL2ID <> 0 AND LEVEL3ID = 0 AND BYCOND IS NULL")
        .select("LEVEL1ID", "LEVEL2ID", "QUESTION", "SURVEYR", score.alias("score"), size.alias("size"))
        .filter("score IS NOT NULL AND size > 0")
        .withColumn("pair", F.explode(pairs))
        .select("*", "pair.*")
        .filter("SURVEYR IN (year_from, year_to)")
    )
    sides = [F.avg(F.when(F.col("SURVEYR") == F.col(year), F.col(c))).alias(f"{c}_{year}") for year in ("year_from", "year_to") for c in ("score", "size")]
    change = F.col("score_year_to") - F.col("score_year_from")
    return (
        units.groupBy("LEVEL1ID", "LEVEL2ID", "QUESTION", "year_from", "year_to")
        .agg(*sides)
        .groupBy("LEVEL1ID", "QUESTION", "year_from", "year_to")
        .agg(
            (F.sum(F.col("size_year_from") * F.col("score_year_from")) / F.sum("size_year_from")).alias("score_from"),
            (F.sum(F.col("size_year_to") * F.col("score_year_to")) / F.sum("size_year_to")).alias("score_to"),
            # null where a unit is missing in one wave, so only units in both count
            F.coalesce(
                F.sum(F.col("size_year_from") * change) / F.sum("size_year_from") / 2 + F.sum(F.col("size_year_to") * change) / F.sum("size_year_to") / 2,
                F.lit(0.0),
            ).alias("own_change"),
        )
        .filter("score_from IS NOT NULL AND score_to IS NOT NULL")
        .withColumn("mix_change", F.col("score_to") - F.col("score_from") - F.col("own_change"))
    )
