"""Combined groups against their single characteristics, on rows made up for the test."""

import pytest

from tests.support import result_row, results_df, taxonomy_df
from wavescope.operators.combined_groups import combined_group_effects
from wavescope.operators.prepare import build_slices, build_spine, build_theme_map


def test_combined_group_effects(spark):
    both, triple = "AGE = 1 AND SEX = 2", "AGE = 1 AND SEX = 2 AND X = 3"
    rows = [result_row(QUESTION=q, SCORE100=60) for q in ("Q01", "Q02", "Q03", "Q04")]
    scores = {"AGE = 1": (55, 50, 9999, 50), "SEX = 2": (62, 70, 70, 70), both: (50, 66, 40, 10), triple: (1, 1, 1, 1), "AGE = 1 AND AGE = 1": (9, 9, 9, 9)}
    for group, own in scores.items():
        rows += [result_row(QUESTION=f"Q0{i}", BYCOND=group, DEMCODE=7, SCORE100=s) for i, s in enumerate(own, 1)]
    # another code of the same condition: their mean counts
    rows += [result_row(QUESTION="Q01", BYCOND=both, DEMCODE=8, SCORE100=54)]
    # Q03 lacks a single group's score, Q04 has no theme, and X = 3 has no rows
    taxonomy = taxonomy_df(spark, [(q, "t", i, "theme", 1, "sub") for q, i in (("Q01", 1), ("Q02", 1), ("Q03", 2), ("Q04", None))])
    raw = results_df(spark, rows)
    got = combined_group_effects(build_slices(raw), build_spine(raw), build_theme_map(taxonomy)).collect()
    # 52 for an expected 57, and 66 for an expected 60
    assert [tuple(r) for r in got] == [(both, 2019, 1, 2, pytest.approx(59), pytest.approx(58.5), pytest.approx(0.5))]
