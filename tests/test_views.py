"""Reader's views against rows worked out by hand, with a tie, a null and a
repeated label.  The survey is made up."""

import pytest

from tests.support import result_row, results_df
from wavescope.functions.stats import P_FLOOR
from wavescope.operators import explore, quality
from wavescope.sources import tables
from wavescope.spec import RESULT_COLUMNS

SCORES = "SURVEYR int, INDICATORID int, INDICATORENG string, SUBINDICATORID int, SUBINDICATORENG string, mean_score double"


@pytest.fixture(scope="module")
def indicators(spark):
    # subtheme 11 is spelled in two ways; subtheme 21 has no label
    rows = [(1, "Work", 10, "Tools"), (1, "Work", 11, "Pay"), (1, "Work", 11, "PAY"), (2, "Team", 20, "Trust"), (2, "Team", 21, None)]
    return spark.createDataFrame(rows, "INDICATORID int, INDICATORENG string, SUBINDICATORID int, SUBINDICATORENG string")


@pytest.fixture(scope="module")
def scores(spark):
    return spark.createDataFrame([
        (2019, 1, "Work", 10, "Tools", 60.0), (2024, 1, "Work", 10, "Tools", 50.0),
        (2019, 1, "Work", 11, "Pay", 70.0), (2024, 1, "Work", 11, "Pay", 50.0),
        (2019, 2, "Team", 20, "Trust", 80.0), (2024, 2, "Team", 20, "Trust", None),
        (2019, 2, "Team", 21, None, 40.0), (2024, 2, "Team", 21, None, 45.0),
    ], SCORES)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_subtheme_trend(scores, indicators):
    # a subtheme with two spellings in the map is listed once for each
    assert rows(explore.subtheme_trend(scores, indicators, "Work", (2024,))) == [
        (2024, "Tools", 10, 50.0), (2024, "Pay", 11, 50.0), (2024, "Pay", 11, 50.0),
    ]
    assert rows(explore.subtheme_trend(scores, indicators, "Team")) == [
        (2019, "Trust", 20, 80.0), (2024, "Trust", 20, None), (2019, None, 21, 40.0), (2024, None, 21, 45.0),
    ]
    assert rows(explore.subtheme_trend(scores, indicators, "Work", ())) == []


def test_endpoint_scores_and_lowest_subtheme(scores, indicators):
    # equal final scores go by label; a subtheme without a final score comes last
    assert rows(explore.endpoint_scores(scores, indicators, "Work")) == [("Pay", 70.0, 50.0), ("Tools", 60.0, 50.0)]
    assert rows(explore.endpoint_scores(scores, indicators, "Team")) == [(None, 40.0, 45.0), ("Trust", 80.0, None)]
    assert sorted(rows(explore.lowest_subtheme(scores, indicators))) == [("Team", None, 45.0), ("Work", "Pay", 50.0)]


def test_delta_matrix(spark, indicators):
    yoy = spark.createDataFrame([
        ("Tools", "Work", 2022, 2024, 0.0, 0.0, -1.0), ("Tools", "Work", 2019, 2020, 0.0, 0.0, 2.0),
        ("PAY", "Work", 2019, 2020, 0.0, 0.0, None), (None, "Team", 2019, 2020, 0.0, 0.0, 5.0), ("Trust", "Team", 2019, 2020, 0.0, 0.0, 5.0),
    ], "SUBINDICATORENG string, INDICATORENG string, year_from int, year_to int, score_from double, score_to double, delta double")
    assert rows(explore.delta_matrix(yoy, indicators, "Work")) == [
        ("Tools", 2019, 2020, 2.0, "2019→2020", 10), ("Tools", 2022, 2024, -1.0, "2022→2024", 10), ("PAY", 2019, 2020, None, "2019→2020", 11),
    ]
    # rows without a label match none of the map
    assert rows(explore.delta_matrix(yoy, indicators, "Team")) == [("Trust", 2019, 2020, 5.0, "2019→2020", 20)]


@pytest.fixture(scope="module")
def chi(spark):
    rows = [
        ("Q01", "Work", "Tools", 12.25, 0.01, 4, True), ("Q02", "Work", "Pay", 1287.45, P_FLOOR, 4, True),
        ("Q03", "Work", None, 12.25, 0.01, 4, True), ("Q04", "Team", "Trust", 1.04, 0.9, 4, False), ("Q05", "Team", "Trust", 99.0, 0.0, 4, True),
    ]
    return spark.createDataFrame(rows, "QUESTION string, INDICATORENG string, SUBINDICATORENG string, chi2 double, p_value double, dof int, significant boolean")


@pytest.fixture(scope="module")
def analysis(spark):
    # Q03 is there twice, Q01 under two titles, and Q05 not in the last wave
    rows = [
        (2019, "Q01", "Old", "Work", 50, 20, 30), (2024, "Q01", "New", "Work", 40, None, 30), (2024, "Q01", "Newer", "Work", 40, None, 30),
        (2024, "Q02", None, "Work", 10, 20, 70), (2024, "Q03", "Same", "Work", 1, 2, 97), (2024, "Q03", "Same", "Work", 1, 2, 97),
        (2024, "Q04", "Team?", "Team", 1, 2, 97), (2019, "Q05", "Gone", "Team", 1, 2, 97), (2022, "Q01", "Mid", "Work", 0, 0, 0),
    ]
    return spark.createDataFrame(rows, "SURVEYR int, QUESTION string, TITLE_E string, INDICATORENG string, POSITIVE int, NEUTRAL int, NEGATIVE int")


def test_significance_views(chi, analysis):
    table = explore.significance_table(chi, analysis, "Work")
    assert rows(table) == [
        ("Q02", "Pay", None, 1287.45, P_FLOOR, 4, True), ("Q01", "Tools", "New", 12.25, 0.01, 4, True),
        ("Q01", "Tools", "Newer", 12.25, 0.01, 4, True), ("Q03", None, "Same", 12.25, 0.01, 4, True),
    ]
    display = explore.significance_display(table)
    assert display.columns == ["QUESTION", "question_text", "subtheme", "chi_squared", "p_value", "significant"]
    assert sorted(r.chi_squared for r in display.collect()) == [12.3, 12.3, 12.3, 1287.5]
    # Q05 has the larger shift but no title in the last wave
    assert sorted(rows(explore.top_shift_question(chi, analysis))) == [("Team", "Q04", "Team?"), ("Work", "Q02", None)]


def test_response_distribution(analysis):
    found = rows(explore.response_distribution(analysis, "Q01"))
    assert sorted(found, key=str) == sorted([
        (2019, "Positive", 50), (2019, "Neutral", 20), (2019, "Negative", 30),
        *[(2024, "Positive", 40), (2024, "Neutral", None), (2024, "Negative", 30)] * 2,
    ], key=str)


def test_select_scope(analysis):
    assert explore.select_scope(analysis).count() == 9
    assert rows(explore.select_scope(analysis, "Work", (2022, 2024), "Q01").select("TITLE_E").orderBy("TITLE_E")) == [("Mid",), ("New",), ("Newer",)]
    assert explore.select_scope(analysis, "work").count() == 0 and explore.select_scope(analysis, waves=()).count() == 0


def test_table_views(spark, scratch):
    results = results_df(spark, [result_row(QUESTION="Q01"), result_row(QUESTION="Q01"), result_row(QUESTION=None)])
    assert rows(quality.describe_columns(spark, results)) == [(i + 1, name, kind) for i, (name, kind) in enumerate(RESULT_COLUMNS)]
    assert quality.sample_rows(results, 2).count() == 2 and quality.sample_rows(results, 9).count() == 3
    assert quality.sample_rows(results.limit(0)).collect() == [] and not quality.has_rows(results.limit(0))
    tables.write_table(results, f"{scratch}/t")
    back = tables.read_table(spark, f"{scratch}/t")
    assert back.schema == results.schema and sorted(rows(back), key=str) == sorted(rows(results), key=str)


def test_question_wordings(spark):
    titles = [("Q01", 2019, "A"), ("Q01", 2019, "A"), ("Q01", 2022, "a"), ("Q01", 2020, "A"), ("Q02", 2019, "B"), ("Q02", 2020, None), ("Q03", 2019, "C"), ("Q03", 2019, "C ")]
    raw = results_df(spark, [result_row(QUESTION=q, SURVEYR=w, TITLE_E=t, LEVEL1ID=i) for i, (q, w, t) in enumerate(titles)])
    found = quality.question_wordings(raw, raw.filter("QUESTION = 'Q01'"))
    assert sorted(rows(found), key=str) == [
        ("Q01", "A", [2019, 2020], True), ("Q01", "a", [2022], True), ("Q03", "C ", [2019], False), ("Q03", "C", [2019], False),
    ]


def test_narrative_of_a_theme_without_label(spark):
    yoy = spark.createDataFrame(
        [("Sub", None, 2022, 2024, 60.0, 55.0, -5.0)],
        "SUBINDICATORENG string, INDICATORENG string, year_from int, year_to int, score_from double, score_to double, delta double",
    )
    scores = spark.createDataFrame([(2024, 3, None, 30, "Sub", 55.0)], SCORES)
    indicators = spark.createDataFrame([(3, None, 30, "Sub")], "INDICATORID int, INDICATORENG string, SUBINDICATORID int, SUBINDICATORENG string")
    (row,) = explore.theme_narrative(yoy, scores, indicators).collect()
    assert tuple(row)[:6] == (None, "Sub", -5.0, "Sub", 55.0, True) and "1. Sub: -5.0 points" in row.summary


def test_taxonomy_preview(spark):
    titles = [("Q10", "é" * 60, 1, 2), ("Q02", None, 1, 2), ("Q01", "First of theme two", 2, 1), ("Q03", "No theme", None, None), ("Q04", "Least subtheme", 1, 1)]
    theme_map = spark.createDataFrame(
        [(q, t, i, f"theme {i}", s, f"sub {s}") for q, t, i, s in titles],
        "QUESTION string, TITLE_E string, INDICATORID int, INDICATORENG string, SUBINDICATORID int, SUBINDICATORENG string",
    )
    found = rows(explore.taxonomy_preview(theme_map, 4))
    assert [r[2] for r in found] == ["Q04", "Q02", "Q10", "Q01"] and [r[3] for r in found][1:3] == [None, "é" * 50]
