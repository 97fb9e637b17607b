"""Hidden results that published totals give away."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavescope.functions.cleaning import null_sentinel
from wavescope.functions.keys import keyed_join
from wavescope.functions.volume import spread_rows
from wavescope.spec import DEFAULT_SPEC, ORG_UNIT, SurveySpec

RESULT = (*ORG_UNIT, "SURVEYR", "QUESTION")
FAMILY = ("whole1", "whole2", "whole3", "SURVEYR", "QUESTION")
# The whole workforce, a department, a unit and a sub-unit
LEVELS = (
    "LEVEL1ID = 0 AND LEVEL2ID = 0 AND LEVEL3ID = 0",
    "LEVEL1ID <> 0 AND LEVEL2ID = 0 AND LEVEL3ID = 0",
    "LEVEL1ID <> 0 AND LEVEL2ID <> 0 AND LEVEL3ID = 0",
    "LEVEL1ID <> 0 AND LEVEL2ID <> 0 AND LEVEL3ID <> 0",
)


def organisation_results(raw: DataFrame, spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """One row per population of the organisation, wave and question, with hidden:
    none of its rows has an answer."""
    answered = F.coalesce(*(null_sentinel(F.col(f"answer{i}"), spec.sentinel) for i in range(1, 6))).isNotNull()
    rows = raw.filter("BYCOND IS NULL").filter(" OR ".join(f"({level})" for level in LEVELS)).select(*RESULT, answered.alias("answered"))
    return spread_rows(rows).groupBy(*RESULT).agg((~F.max("answered")).alias("hidden"))


def hidden_members(results: DataFrame) -> DataFrame:
    """Hidden results with each family they belong to: a population and its parts one
    level below, named by the population's ids.  A total without parts, or parts
    without their total, are no family."""
    whole = F.struct(*(F.col(c).alias(w) for c, w in zip(ORG_UNIT, FAMILY)), F.lit(True).alias("is_whole"))
    zero = F.lit(0)
    above = F.struct(
        F.when(F.col("LEVEL2ID") != 0, F.col("LEVEL1ID")).otherwise(zero).alias("whole1"),
        F.when(F.col("LEVEL3ID") != 0, F.col("LEVEL2ID")).otherwise(zero).alias("whole2"),
        zero.alias("whole3"),
        F.lit(False).alias("is_whole"),
    )
    members = results.select("*", F.explode(F.when(F.col("LEVEL1ID") == 0, F.array(whole)).otherwise(F.array(whole, above))).alias("of")).select(
        *RESULT, "hidden", "of.*"
    )
    # only families with something hidden go on
    families = members.groupBy(*FAMILY).agg(F.max("is_whole").alias("total"), F.min("is_whole").alias("only_total"), F.max("hidden").alias("any"))
    families = families.filter("total AND NOT only_total AND any").select(*FAMILY)
    return keyed_join(members.filter("hidden"), families, FAMILY, how="left_semi").select(*RESULT, *FAMILY[:3])


def disclosure_risks(raw: DataFrame, spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """Hidden results that a reader can work out, with the round in which they can.

    Parts add up to their whole, so the only unknown member of a family becomes
    known, and counts as known from the next round on.  Knowledge moves up the
    organisation and down again, so rounds are bounded by twice its depth.  Only
    hidden results are kept between rounds, in the session's checkpoint folder."""
    unknown = hidden_members(organisation_results(raw, spec)).checkpoint()
    found = [unknown.select(*RESULT, F.lit(0).alias("round")).limit(0)]
    while True:
        alone = unknown.groupBy(*FAMILY).agg(F.count(F.lit(1)).alias("n"), F.min(F.struct(*ORG_UNIT)).alias("member")).filter("n = 1")
        known = alone.select("member.*", "SURVEYR", "QUESTION").distinct().checkpoint()
        if known.isEmpty():
            return reduce(DataFrame.union, found)
        found.append(known.withColumn("round", F.lit(len(found))))
        unknown = keyed_join(unknown, known, RESULT, how="left_anti").checkpoint()
