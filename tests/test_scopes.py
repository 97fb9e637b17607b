"""Analyses of all groups or units at once, against the population's rules run on
one unit's rows; rows are made up."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import result_row, results_df, rows_of, taxonomy_df
from wavescope.operators import drivers, longitudinal, multiple_tests, prepare
from wavescope.plans import scopes
from wavescope.spec import SurveySpec

WAVES = SurveySpec().waves
TAXONOMY = [("Q01", "T1", 1, "Theme", 1, "Sub"), ("Q02", "T2", 1, "Theme", 1, "Sub"), ("Q03", "T3", 1, "Theme", 2, None), ("Q04", "T4", 2, "Other", 3, "c")]
UNITS = [(1, 0, 0), (1, 0, None), (1, 2, 0), (2, 0, 0)]


@pytest.fixture(scope="module")
def raw(spark):
    """Units with gaps, missing codes, repeated rows and a question of no theme."""
    r, rows = random.Random(5), []
    for one, two, three in UNITS:
        for q in ("Q01", "Q02", "Q03", "Q04", "Q05", "Q73a"):
            for wave in WAVES:
                row = result_row(
                    SURVEYR=wave, QUESTION=q, LEVEL1ID=one, LEVEL2ID=two, LEVEL3ID=three, SCORE100=r.randrange(40, 90),
                    answer1=r.randrange(10, 50), answer2=r.randrange(10, 50), ANSCOUNT=r.randrange(50, 500),
                )
                chance = r.random()
                rows += [] if chance < 0.03 else [row, row] if chance < 0.06 else [row]
    rows.append(result_row(LEVEL1ID=2, SURVEYR=2022, QUESTION="Q01", SCORE100=9999))
    return results_df(spark, rows).checkpoint()


@pytest.fixture(scope="module")
def taxonomy(spark):
    return taxonomy_df(spark, TAXONOMY)


def alone(raw, taxonomy, unit):
    """The longitudinal rows of one unit, as if it were the whole population."""
    own = raw.filter(F.col("LEVEL3ID").eqNullSafe(F.lit(unit[2])) & (F.col("LEVEL1ID") == unit[0]) & (F.col("LEVEL2ID") == unit[1]))
    whole = own.withColumn("LEVEL1ID", F.lit(0)).withColumn("LEVEL2ID", F.lit(0))
    return longitudinal.eligible_rows(prepare.build_analysis(prepare.build_spine(whole), prepare.build_theme_map(taxonomy)))


def test_result_rows_are_joined_to_the_taxonomy_only(raw, taxonomy):
    plan = scopes.org_theme_scores(raw, taxonomy)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 1


def test_false_discovery_rate(spark):
    def plain(values):
        known = [p for p in values if p is not None]
        ratio = {p: len(known) * p / sum(o <= p for o in known) for p in known}
        return {p: min(ratio[o] for o in known if o >= p) for p in known}

    r = random.Random(2)
    for values in ([0.01, 0.02, 0.02, 0.5], [0.0] * 30 + [r.random() ** 3 for _ in range(200)] + [0.04] * 20 + [None], [1.0], []):
        tests = spark.createDataFrame([(i, p) for i, p in enumerate(values)], "id int, p_value double")
        found = {x.id: x for x in multiple_tests.false_discovery_rate(tests).collect()}
        expected = plain(values)
        assert len(found) == len(values)
        for i, p in enumerate(values):
            if p is None:
                assert found[i].q_value is None and found[i].significant is None
            else:
                assert found[i].q_value == pytest.approx(expected[p], abs=1e-12) and p <= found[i].q_value <= 1
                assert found[i].significant == (found[i].q_value < 0.05)


def test_common_p_values_are_joined_apart(spark, monkeypatch):
    tests = spark.createDataFrame([(i, p) for i, p in enumerate([0.01] * 9 + [0.2, 0.3])], "id int, p_value double")
    before = rows_of(multiple_tests.false_discovery_rate(tests))
    monkeypatch.setattr(multiple_tests, "COMMON_TIES", 3)
    assert rows_of(multiple_tests.false_discovery_rate(tests)) == before


def _unit_scores(spark, values):
    """values: scores of themes 1 to 6 for each unit of a wave; None: no score."""
    rows = [(1, i, None, wave, t + 1, s) for wave, units in values.items() for i, u in enumerate(units) for t, s in enumerate(u) if s is not None]
    return spark.createDataFrame(rows, "LEVEL1ID int, LEVEL2ID int, LEVEL3ID int, SURVEYR int, INDICATORID int, mean_score double")


def test_theme_drivers(spark):
    r = np.random.default_rng(3)
    x = r.uniform(40, 90, (30, 5))
    y = 3 + x @ [0.5, -0.2, 0.0, 0.1, 0.3] + r.normal(0, 1, 30)
    good = np.column_stack([y, x])
    twice = good.copy()
    twice[:, 2] = twice[:, 1] + 5
    flat = good.copy()
    flat[:, 0] = 61.7
    found = {}
    waves = {2019: [*good.tolist(), [50.0, None, 50.0, 50.0, 50.0, 50.0]], 2020: good[:6].tolist(), 2022: twice.tolist(), 2024: flat.tolist()}
    for row in drivers.theme_drivers(_unit_scores(spark, waves)).collect():
        found.setdefault(row.SURVEYR, {})[row.INDICATORID] = row
    expected, residual, *_ = np.linalg.lstsq(np.column_stack([np.ones(30), x]), y)
    r_squared = 1 - residual[0] / ((y - y.mean()) ** 2).sum()
    assert set(found) == set(waves) and all(set(f) == {2, 3, 4, 5, 6} for f in found.values())
    for i in range(2, 7):
        assert found[2019][i].coefficient == pytest.approx(expected[i - 1], abs=1e-9)
        assert found[2019][i].r_squared == pytest.approx(r_squared, abs=1e-9) and found[2019][i].n_units == 30
        assert tuple(found[2020][i])[2:] == (None, 6, None)  # too few units
        assert tuple(found[2022][i])[2:] == (None, 30, None)  # two themes that differ by a constant
        assert found[2024][i].coefficient == pytest.approx(0, abs=1e-9) and found[2024][i].r_squared is None


