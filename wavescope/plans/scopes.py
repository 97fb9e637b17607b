"""The longitudinal analysis repeated within every demographic group or
organisation unit, in one distributed job per question.

The population rules apply within each scope: stability is decided on the
scope's own rows (against the waves of the whole raw table), eligibility
counts the scope's scored rows, and pairs and tests never cross scopes.
Scope keys lead every grouping and join key, so the work spreads over the
cluster by scope; a scope's vectors are at most one per question, so even a
group holding a third of all rows yields bounded pair work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavescope.functions.volume import spread_rows
from wavescope.operators.chisquare import ANSWERS, chi_square_results
from wavescope.operators.correlation import question_correlations
from wavescope.operators.explore import largest_declines
from wavescope.operators.longitudinal import yoy_changes
from wavescope.operators.prepare import attach_taxonomy, build_theme_map, org_rows, slice_rows, wave_count
from wavescope.operators.scoped import comparable_waves, mean_theme_scores, scope_coverage, single_scores
from wavescope.spec import DEFAULT_SPEC, DEMOGRAPHIC_GROUP, ORG_UNIT, SurveySpec

ANSWER_MEASURES = (*ANSWERS, "ANSCOUNT")


def _labelled_waves(rows, raw, taxonomy, by, spec, measures=()) -> DataFrame:
    waves = comparable_waves(spread_rows(rows, (*by, "QUESTION")), wave_count(raw), by, measures, spec)
    return attach_taxonomy(waves, build_theme_map(taxonomy))


def group_theme_scores(raw, taxonomy, spec=DEFAULT_SPEC) -> DataFrame:
    return mean_theme_scores(_labelled_waves(slice_rows(raw), raw, taxonomy, DEMOGRAPHIC_GROUP, spec), DEMOGRAPHIC_GROUP)


def group_yoy_changes(raw, taxonomy, spec=DEFAULT_SPEC) -> DataFrame:
    return yoy_changes(group_theme_scores(raw, taxonomy, spec), DEMOGRAPHIC_GROUP, spec)


def group_question_correlations(raw, taxonomy, spec=DEFAULT_SPEC) -> DataFrame:
    waves = _labelled_waves(slice_rows(raw), raw, taxonomy, DEMOGRAPHIC_GROUP, spec)
    return question_correlations(single_scores(waves), DEMOGRAPHIC_GROUP, spec)


def group_chi_square_results(raw, taxonomy, spec=DEFAULT_SPEC) -> DataFrame:
    waves = _labelled_waves(slice_rows(raw), raw, taxonomy, DEMOGRAPHIC_GROUP, spec, ANSWER_MEASURES)
    return chi_square_results(waves, DEMOGRAPHIC_GROUP, spec)


def group_gap_to_population(group_scores: DataFrame, population_scores: DataFrame) -> DataFrame:
    """Each group's subtheme score minus the population's, per wave, joined on
    wave and (non-NULL) subtheme id; labels from the group side.  The
    population scores are one row per wave and subtheme label, a bounded
    table, so they are broadcast."""
    pop = F.broadcast(population_scores.select(
        F.col("SURVEYR").alias("_p_wave"),
        F.col("SUBINDICATORID").alias("_p_sub"),
        F.col("mean_score").alias("population_score"),
    ))
    joined = group_scores.join(
        pop, (F.col("SURVEYR") == F.col("_p_wave")) & (F.col("SUBINDICATORID") == F.col("_p_sub")), "inner"
    )
    return joined.select(
        *DEMOGRAPHIC_GROUP,
        "SURVEYR",
        "SUBINDICATORID",
        "SUBINDICATORENG",
        F.col("mean_score").alias("group_score"),
        "population_score",
        (F.col("mean_score") - F.col("population_score")).alias("gap"),
    )


def org_theme_scores(raw, taxonomy, spec=DEFAULT_SPEC) -> DataFrame:
    return unit_theme_scores(spread_rows(org_rows(raw), (*ORG_UNIT, "QUESTION")), wave_count(raw), taxonomy, spec)


def unit_theme_scores(rows: DataFrame, waves_present: Column, taxonomy: DataFrame, spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """Subtheme mean scores of the organisation units that `rows` holds in whole,
    where the results as a whole have `waves_present` waves."""
    waves = attach_taxonomy(comparable_waves(rows, waves_present, ORG_UNIT, (), spec), build_theme_map(taxonomy))
    return mean_theme_scores(waves, ORG_UNIT)


def org_yoy_changes(raw, taxonomy, spec=DEFAULT_SPEC) -> DataFrame:
    return yoy_changes(org_theme_scores(raw, taxonomy, spec), ORG_UNIT, spec)


def org_question_correlations(raw, taxonomy, spec=DEFAULT_SPEC) -> DataFrame:
    """Pearson correlations of question score series within every organisation unit."""
    return question_correlations(single_scores(_labelled_waves(org_rows(raw), raw, taxonomy, ORG_UNIT, spec)), ORG_UNIT, spec)


def org_chi_square_results(raw, taxonomy, spec=DEFAULT_SPEC) -> DataFrame:
    waves = _labelled_waves(org_rows(raw), raw, taxonomy, ORG_UNIT, spec, ANSWER_MEASURES)
    return chi_square_results(waves, ORG_UNIT, spec)


def org_largest_declines(raw, taxonomy, spec=DEFAULT_SPEC, k: int = 3) -> DataFrame:
    year_from, year_to = spec.wave_pairs[-1]
    return largest_declines(org_yoy_changes(raw, taxonomy, spec), None, year_from, year_to, k, ORG_UNIT)


def group_largest_declines(raw, taxonomy, spec=DEFAULT_SPEC, k: int = 3) -> DataFrame:
    """Per demographic group and theme, the k subthemes with the lowest delta
    between the last two waves."""
    year_from, year_to = spec.wave_pairs[-1]
    return largest_declines(group_yoy_changes(raw, taxonomy, spec), None, year_from, year_to, k, DEMOGRAPHIC_GROUP)


def slice_coverage(raw: DataFrame, spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """Per demographic group: rows, questions scored in any wave, questions
    stable within the group."""
    return scope_coverage(spread_rows(slice_rows(raw), (*DEMOGRAPHIC_GROUP, "QUESTION")), raw, DEMOGRAPHIC_GROUP, spec)
