"""Operators on small hand-made inputs, including the odd cases: a missing
wave, a wave seen only in breakdowns, repeated rows, ties, empty scopes.
All rows here are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from tests.support import result_row, results_df, taxonomy_df
from wavescope.operators import chisquare, explore, longitudinal, prepare, quality
from wavescope.operators.clusters import connected_components
from wavescope.plans import scopes
from wavescope.spec import DEMOGRAPHIC_GROUP

WAVES = (2019, 2020, 2022, 2024)


def _analysis(spark, rows, taxonomy_rows):
    raw = results_df(spark, rows)
    return prepare.build_analysis(prepare.build_spine(raw), prepare.build_theme_map(taxonomy_df(spark, taxonomy_rows)))


def test_sentinel_and_types(spark):
    raw = results_df(spark, [result_row(SCORE100=9999, SCORE5=9999.0, ANSCOUNT=9999, answer1=0, answer2=100)])
    row = prepare.clean_measures(raw).first()
    assert row.SCORE100 is None and row.SCORE5 is None and row.ANSCOUNT is None
    assert row.answer1 == 0 and row.answer2 == 100


def test_fractional_values_are_rounded(spark):
    df = spark.createDataFrame([("2.5", 2.5), ("3.5", 3.5), ("9999", 9999.0)], "SCORE100 string, ANSCOUNT double")
    got = [(r.SCORE100, r.ANSCOUNT) for r in prepare.clean_measures(df).collect()]
    assert got == [(3, 2), (4, 4), (None, None)]


def test_blank_bycond_is_not_population(spark):
    raw = results_df(spark, [result_row(), result_row(BYCOND=""), result_row(BYCOND=" ", DEMCODE=3)])
    assert prepare.population_rows(raw).count() == 1
    assert prepare.build_slices(raw).count() == 2


def test_wave_only_in_slices_makes_nothing_stable(spark):
    rows = [result_row(SURVEYR=w) for w in WAVES] + [result_row(SURVEYR=2026, BYCOND="Q101 = 1", DEMCODE=1)]
    spine = prepare.build_spine(results_df(spark, rows))
    assert [r.is_stable for r in spine.collect()] == [False] * 4


def test_stable_and_scored_flags(spark):
    rows = [result_row(SURVEYR=w, QUESTION="Q01") for w in WAVES]
    rows += [result_row(SURVEYR=w, QUESTION="Q02", SCORE100=9999 if w == 2022 else 60) for w in WAVES]
    rows += [result_row(SURVEYR=w, QUESTION="Q03") for w in (2019, 2022, 2024)]
    spine = prepare.build_spine(results_df(spark, rows))
    flags = {(r.QUESTION, r.SURVEYR): (r.is_scored, r.is_stable) for r in spine.collect()}
    assert flags[("Q02", 2022)] == (False, True)
    assert flags[("Q03", 2019)] == (True, False)


def test_theme_map_picks_first_row_nulls_last(spark):
    tax = taxonomy_df(spark, [
        ("Q01", "Later title", 2, "Theme b", 5, "Sub e"),
        ("Q01", "Title", None, None, None, None),
        ("Q01", "Another", 2, "Theme b", 5, "Sub e"),
    ])
    row = prepare.build_theme_map(tax).first()
    assert (row.TITLE_E, row.INDICATORID) == ("Another", 2)


def test_taxonomy_level_text_must_be_00(spark):
    tax = taxonomy_df(spark, [("Q01", "T", 1, "A", 1, "a")]).withColumn("LEVEL1ID", F.lit("0"))
    assert prepare.taxonomy_rows(tax).count() == 0


def _scored(spark, scores_by_question, theme=(1, "Theme", 1, "Sub")):
    rows, tax = [], []
    for q, scores in scores_by_question.items():
        rows += [result_row(SURVEYR=w, QUESTION=q, SCORE100=s) for w, s in zip(WAVES, scores)]
        tax.append((q, f"Title {q}", *theme))
    return _analysis(spark, rows, tax)


def test_eligibility_repeated_row_and_prefix(spark):
    analysis = _scored(spark, {"Q01": [50, 52, 54, 56], "Q73a": [50, 52, 54, 56], "Q02": [50, 52, 54, 56]})
    repeated = analysis.unionByName(analysis.filter((F.col("QUESTION") == "Q02") & (F.col("SURVEYR") == 2020)))
    eligible = longitudinal.eligible_rows(repeated)
    assert sorted({r.QUESTION for r in eligible.collect()}) == ["Q01"]


def test_theme_scores_unweighted_and_deltas_skip_missing_wave(spark):
    analysis = _scored(spark, {"Q01": [60, 60, 60, 60], "Q02": [80, 70, 60, 50]})
    scores = longitudinal.theme_scores(longitudinal.eligible_rows(analysis))
    means = {r.SURVEYR: r.mean_score for r in scores.collect()}
    assert means == {2019: 70.0, 2020: 65.0, 2022: 60.0, 2024: 55.0}
    without_2020 = scores.filter(F.col("SURVEYR") != 2020)
    deltas = longitudinal.yoy_changes(without_2020).collect()
    assert [(r.year_from, r.year_to, r.delta) for r in deltas] == [(2022, 2024, -5.0)]


def test_deltas_add_up_to_last_minus_first(spark):
    analysis = _scored(spark, {"Q01": [61, 64, 59, 70], "Q02": [80, 71, 66, 52]})
    scores = longitudinal.theme_scores(longitudinal.eligible_rows(analysis))
    total = longitudinal.yoy_changes(scores).agg(F.sum("delta")).first()[0]
    means = {r.SURVEYR: r.mean_score for r in scores.collect()}
    assert total == pytest.approx(means[2024] - means[2019])


def test_mean_of_subtheme_means(spark):
    scores = spark.createDataFrame(
        [(2019, 1, "T", 1, "A", 70.0), (2019, 1, "T", 2, "B", 40.0)],
        "SURVEYR int, INDICATORID int, INDICATORENG string, SUBINDICATORID int, SUBINDICATORENG string, mean_score double",
    )
    im = scores.select("INDICATORID", "INDICATORENG", "SUBINDICATORID", "SUBINDICATORENG")
    assert explore.theme_overview(scores, im).first().avg_score == 55.0


def test_largest_declines_picks_steepest(spark):
    yoy = spark.createDataFrame(
        [("A", "T", 2022, 2024, 0.0, 0.0, -3.5), ("B", "T", 2022, 2024, 0.0, 0.0, -3.5), ("C", "T", 2022, 2024, 0.0, 0.0, -9.0)],
        "SUBINDICATORENG string, INDICATORENG string, year_from int, year_to int, score_from double, score_to double, delta double",
    )
    ranked = [(r.rank, r.SUBINDICATORENG) for r in explore.largest_declines(yoy).orderBy("rank").collect()]
    assert ranked == [(1, "C"), (2, "A"), (3, "B")]


def _chi_rows(spark, a, b, n_a=1000, n_b=2000, **extra):
    pct = lambda p: {f"answer{i + 1}": v for i, v in enumerate(p)}
    rows = []
    for w in WAVES:
        p, n = (a, n_a) if w == 2019 else (b, n_b) if w == 2024 else (a, n_a)
        rows.append(result_row(SURVEYR=w, ANSCOUNT=n, **pct(p), **extra))
    return rows


def _chi(spark, rows):
    analysis = _analysis(spark, rows, [("Q01", "T", 1, "Theme", 1, "Sub")])
    return chisquare.chi_square_results(longitudinal.eligible_rows(analysis)).collect()


def test_chi_square_known_value_and_swap(spark):
    got = _chi(spark, _chi_rows(spark, [40, 30, 15, 10, 5], [30, 30, 20, 12, 8]))
    assert len(got) == 1 and got[0].dof == 4 and got[0].significant
    assert got[0].chi2 == pytest.approx(40.015279, abs=1e-6)
    swapped = _chi(spark, _chi_rows(spark, [30, 30, 20, 12, 8], [40, 30, 15, 10, 5], n_a=2000, n_b=1000))
    assert swapped[0].chi2 == pytest.approx(got[0].chi2)


@pytest.mark.parametrize("a,b,n_a,n_b", [
    ([40, 30, 20, 10, 0], [30, 30, 20, 20, 0], 1000, 1000),      # empty answer column
    ([40, 30, 20, 10, None], [30, 30, 20, 20, 0], 1000, 1000),   # missing percentage
    ([40, 30, 20, 10, 0], [30, 30, 20, 20, 0], 1000, 0),         # zero total
])
def test_chi_square_skips(spark, a, b, n_a, n_b):
    assert _chi(spark, _chi_rows(spark, a, b, n_a, n_b)) == []


def test_chi_square_repeated_wave_is_skipped(spark):
    rows = _chi_rows(spark, [40, 30, 15, 10, 5], [30, 30, 20, 12, 8])
    rows.append(result_row(SURVEYR=2024, SCORE100=9999, ANSCOUNT=5))
    assert _chi(spark, rows) == []


def test_group_scope_equals_ungrouped_run_on_its_rows(spark):
    rows, tax = [], []
    for g, base in ((1, 50), (2, 70)):
        for q in ("Q01", "Q02"):
            for i, w in enumerate(WAVES):
                rows.append(result_row(SURVEYR=w, QUESTION=q, BYCOND=f"Q101 = {g}", DEMCODE=g, SCORE100=base + i * g))
    rows.append(result_row(SURVEYR=2019, QUESTION="Q01", BYCOND="Q101 = 3", DEMCODE=None, SCORE100=10))
    tax = [("Q01", "T1", 1, "Theme", 1, "Sub"), ("Q02", "T2", 1, "Theme", 2, "Sub two")]
    raw = results_df(spark, rows)
    taxonomy = taxonomy_df(spark, tax)
    grouped = scopes.group_theme_scores(raw, taxonomy)
    for g in (1, 2):
        alone = raw.filter(F.col("DEMCODE") == g).withColumn("BYCOND", F.lit(None).cast("string"))
        single = longitudinal.theme_scores(longitudinal.eligible_rows(prepare.build_analysis(
            prepare.build_spine(alone), prepare.build_theme_map(taxonomy))))
        mine = grouped.filter(F.col("DEMCODE") == g).drop(*DEMOGRAPHIC_GROUP)
        assert sorted(mine.collect()) == sorted(single.collect())


def test_components_match_brute_force(spark):
    edges = [("a", "b"), ("b", "c"), ("d", "e"), ("f", "f"), ("g", "c")]
    nodes = spark.createDataFrame([(n,) for n in "abcdefgh"], "node string")
    found = {r.node: r.label for r in connected_components(nodes, spark.createDataFrame(edges, "src string, dst string")).collect()}
    parent = {n: n for n in "abcdefgh"}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for s, d in edges:
        parent[max(root(s), root(d))] = min(root(s), root(d))
    expected = {n: min(m for m in "abcdefgh" if root(m) == root(n)) for n in "abcdefgh"}
    assert found == expected


def test_duplicate_key_report_counts_versions(spark):
    raw = results_df(spark, [result_row(), result_row(), result_row(SCORE100=51), result_row(QUESTION="Q02")])
    row = quality.duplicate_key_report(raw).collect()
    assert [(r.QUESTION, r.n_rows, r.n_versions) for r in row] == [("Q01", 3, 2)]


def test_empty_scope_keeps_schema(spark):
    analysis = _scored(spark, {"Q01": [50, 52, 54, 56]})
    empty = explore.select_scope(analysis, waves=[])
    assert empty.count() == 0 and empty.columns == analysis.columns
    scores = longitudinal.theme_scores(longitudinal.eligible_rows(analysis))
    yoy = longitudinal.yoy_changes(scores)
    im = scores.select("INDICATORID", "INDICATORENG", "SUBINDICATORID", "SUBINDICATORENG").distinct()
    assert explore.theme_narrative(yoy.filter(F.lit(False)), scores, im).count() == 0


def test_narrative_never_prints_null(spark):
    analysis = _scored(spark, {"Q01": [50, 52, 54, 51], "Q02": [70, 72, 74, 68]})
    scores = longitudinal.theme_scores(longitudinal.eligible_rows(analysis))
    im = scores.select("INDICATORID", "INDICATORENG", "SUBINDICATORID", "SUBINDICATORENG").distinct()
    row = explore.theme_narrative(longitudinal.yoy_changes(scores), scores, im).first()
    assert row.worst_delta == pytest.approx(-4.5) and row.all_declined
    assert "null" not in row.summary and "-4.5" in row.summary


def test_chi_square_keeps_missing_labels(spark):
    rows = [
        (w, "Q1", None, None, *shares, 100) for w, shares in ((2019, (20, 20, 20, 20, 20)), (2024, (40, 20, 20, 10, 10)))
    ]
    columns = "SURVEYR int, QUESTION string, INDICATORENG string, SUBINDICATORENG string, answer1 int, answer2 int, answer3 int, answer4 int, answer5 int, ANSCOUNT int"
    [row] = chisquare.chi_square_results(spark.createDataFrame(rows, columns)).collect()
    assert row.INDICATORENG is None and row.SUBINDICATORENG is None and row.chi2 > 0
