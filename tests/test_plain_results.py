"""Each job of the survey against a plain computation of the same rows, on the
tables with nulls, repeated rows and repeated keys."""

import pytest

from tests.conftest import data_root
from tests.plain_survey import PlainSurvey
from tests.support import _key, _norm, rows_of
from wavescope.plans import jobs

CASES = [
    (jobs.build_theme_map, lambda s: s.theme_map()),
    (jobs.build_indicator_map, lambda s: s.indicator_map()),
    (jobs.build_spine, lambda s: s.spine()),
    (jobs.build_analysis, lambda s: s.analysis()),
    (jobs.stable_questions, lambda s: [{"QUESTION": q} for q in {r["QUESTION"] for r in s.spine() if r["is_stable"]}]),
    (jobs.flag_stable, lambda s: s.spine()),
    (jobs.fully_scored_questions, lambda s: [{"QUESTION": q} for _, q in s.fully_scored()]),
    (jobs.exclude_prefixes, lambda s: s.without_family()),
    (jobs.eligible_rows, lambda s: s.eligible()),
    (jobs.theme_scores, lambda s: s.theme_scores()),
    (jobs.score_vectors, lambda s: s.score_vectors()),
    (jobs.question_pairs, lambda s: s.pairs()),
    (jobs.question_correlations, lambda s: s.pairs()),
    (jobs.attach_labels, lambda s: s.labels()),
    (jobs.reconstruct_counts, lambda s: s.reconstructed()),
    (jobs.chi_square_results, lambda s: s.shifts()),
    (jobs.list_themes, lambda s: [dict(zip(("INDICATORENG", "INDICATORID"), t, strict=True)) for t in {(m["INDICATORENG"], m["INDICATORID"]) for m in s.indicator_map()}]),
    (jobs.spine_coverage, lambda s: s.coverage("population")),
    (jobs.unmapped_questions, lambda s: s.unmapped()),
    (jobs.slice_coverage, lambda s: s.coverage("group")),
    (jobs.group_theme_scores, lambda s: s.theme_scores("group")),
    (jobs.group_question_correlations, lambda s: s.pairs("group")),
    (jobs.group_chi_square_results, lambda s: s.shifts("group")),
    (jobs.group_gap_to_population, lambda s: s.gaps()),
    (jobs.group_theme_overview, lambda s: s.overview("group")),
    (jobs.org_theme_scores, lambda s: s.theme_scores("unit")),
    (jobs.org_chi_square_results, lambda s: s.shifts("unit")),
]


@pytest.fixture(scope="module")
def survey(spark):
    tables = [spark.read.parquet(f"{data_root()}/odd/{t}.parquet").toArrow().to_pylist() for t in ("survey_results", "question_taxonomy")]
    return PlainSurvey(*tables)


@pytest.mark.parametrize("job,plain", CASES, ids=[c[0].__name__ for c in CASES])
def test_equals_plain_computation(spark, survey, job, plain):
    found = job(spark, f"{data_root()}/odd")
    expected = [tuple(_norm(row[c]) for c in found.columns) for row in plain(survey)]
    assert expected and rows_of(found) == sorted(expected, key=_key)
