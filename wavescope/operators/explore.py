"""Read-only views over the built tables, as offered to a reader.

Each view takes its selection (theme, waves, question) as arguments.  A theme
of None answers for every theme in one job and adds an INDICATORENG column;
rankings are then windows partitioned by theme, never one global sort.
Ascending orders put NULLs last and ties are broken on values rounded to nine
decimals and then on labels, so results do not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wavescope.functions.keys import keyed_join
from wavescope.functions.text import one_decimal
from wavescope.spec import DEFAULT_SPEC, SurveySpec

ThemeArg = str | Column | None


def _asc(name: str) -> Column:
    return F.col(name).asc_nulls_last()


def list_waves(raw: DataFrame) -> DataFrame:
    """Distinct waves over every raw row, ascending (a NULL wave last)."""
    return raw.select("SURVEYR").distinct().orderBy(_asc("SURVEYR"))


def list_themes(indicator_map: DataFrame) -> DataFrame:
    """Distinct (INDICATORENG, INDICATORID) pairs in id order."""
    return (
        indicator_map.select("INDICATORENG", "INDICATORID")
        .distinct()
        .orderBy(_asc("INDICATORID"), _asc("INDICATORENG"))
    )


def first_theme(indicator_map: DataFrame) -> Column:
    """The first theme offered to a reader, as a scalar subquery."""
    return list_themes(indicator_map).select("INDICATORENG").limit(1).scalar()


def select_scope(
    analysis: DataFrame,
    theme: ThemeArg = None,
    waves: Sequence[int] | None = None,
    question: str | Column | None = None,
) -> DataFrame:
    """Analysis rows matching each given parameter exactly; an absent one
    filters nothing and an empty wave list matches nothing."""
    out = analysis
    if theme is not None:
        out = out.filter(F.col("INDICATORENG") == theme)
    if waves is not None:
        out = out.filter(F.col("SURVEYR").isin(list(waves)) if waves else F.lit(False))
    if question is not None:
        out = out.filter(F.col("QUESTION") == question)
    return out


def _scores_with_theme(theme_scores: DataFrame, indicator_map: DataFrame) -> DataFrame:
    """theme_scores joined to indicator_map on SUBINDICATORID (a subtheme id
    listed twice in the map counts twice).  The map has one row per label
    combination of the instrument, so it is broadcast."""
    im = F.broadcast(indicator_map.select(
        F.col("SUBINDICATORID").alias("_im_sub"),
        F.col("INDICATORENG").alias("_im_theme"),
        F.col("INDICATORID").alias("_im_theme_id"),
    ))
    return theme_scores.join(im, F.col("SUBINDICATORID") == F.col("_im_sub"), "inner")


def theme_overview(theme_scores: DataFrame, indicator_map: DataFrame) -> DataFrame:
    """Theme score per wave as the plain mean of its subtheme means, so every
    subtheme weighs the same whatever its number of questions."""
    joined = _scores_with_theme(theme_scores, indicator_map)
    return (
        joined.groupBy("SURVEYR", "_im_theme", "_im_theme_id")
        .agg(F.avg("mean_score").alias("avg_score"))
        .orderBy(_asc("_im_theme_id"), _asc("SURVEYR"))
        .select("SURVEYR", F.col("_im_theme").alias("theme"), "avg_score")
    )


def scoped_theme_overview(theme_scores: DataFrame, indicator_map: DataFrame, by: Sequence[str]) -> DataFrame:
    """theme_overview within each scope, unordered, with the theme's id."""
    return (
        _scores_with_theme(theme_scores, indicator_map)
        .groupBy(*by, "SURVEYR", "_im_theme_id", "_im_theme")
        .agg(F.avg("mean_score").alias("avg_score"))
        .select(*by, "SURVEYR", F.col("_im_theme_id").alias("INDICATORID"), F.col("_im_theme").alias("theme"), "avg_score")
    )


def subtheme_trend(
    theme_scores: DataFrame,
    indicator_map: DataFrame,
    theme: ThemeArg = None,
    waves: Sequence[int] = DEFAULT_SPEC.waves,
) -> DataFrame:
    """One theme's subtheme score series over the chosen waves, ordered by
    subtheme id and wave."""
    joined = _scores_with_theme(theme_scores, indicator_map)
    joined = joined.filter(F.col("SURVEYR").isin(list(waves)) if waves else F.lit(False))
    lead = []
    if theme is not None:
        joined = joined.filter(F.col("_im_theme") == theme)
    else:
        lead = [F.col("_im_theme").alias("INDICATORENG")]
    order = ([_asc("_im_theme")] if theme is None else []) + [_asc("SUBINDICATORID"), _asc("SURVEYR")]
    return joined.orderBy(*order).select(*lead, "SURVEYR", "SUBINDICATORENG", "SUBINDICATORID", "mean_score")


def delta_matrix(yoy: DataFrame, indicator_map: DataFrame, theme: ThemeArg = None) -> DataFrame:
    """A theme's wave-to-wave deltas with a period label such as '2019→2020',
    joined to the map on the subtheme label (a label under two ids gives two
    rows) to carry the map's subtheme id; ordered by that id and first wave."""
    rows = yoy if theme is None else yoy.filter(F.col("INDICATORENG") == theme)
    im = F.broadcast(indicator_map.select(
        F.col("SUBINDICATORENG").alias("_im_label"), F.col("SUBINDICATORID").alias("_im_sub")
    ))
    joined = rows.join(im, F.col("SUBINDICATORENG") == F.col("_im_label"), "inner")
    lead = ["INDICATORENG"] if theme is None else []
    return joined.orderBy(
        *([_asc("INDICATORENG")] if theme is None else []), _asc("_im_sub"), _asc("year_from")
    ).select(
        *lead,
        "SUBINDICATORENG",
        "year_from",
        "year_to",
        "delta",
        F.format_string("%d→%d", F.col("year_from"), F.col("year_to")).alias("period"),
        F.col("_im_sub").alias("SUBINDICATORID"),
    )


def significance_table(
    chi_square: DataFrame, analysis: DataFrame, theme: ThemeArg = None, spec: SurveySpec = DEFAULT_SPEC
) -> DataFrame:
    """A theme's chi-square results with each question's title from its
    last-compared-wave analysis rows, de-duplicated over the output columns
    (a repeated row adds nothing, two titles give two rows), strongest shift
    first."""
    rows = chi_square if theme is None else chi_square.filter(F.col("INDICATORENG") == theme)
    titles = analysis.filter(F.col("SURVEYR") == spec.compared_waves[1]).select(
        F.col("QUESTION").alias("_t_q"), F.col("TITLE_E")
    )
    joined = rows.join(titles, F.col("QUESTION") == F.col("_t_q"), "inner")
    lead = ["INDICATORENG"] if theme is None else []
    return (
        joined.select(*lead, "QUESTION", "SUBINDICATORENG", "TITLE_E", "chi2", "p_value", "dof", "significant")
        .distinct()
        .orderBy(*([_asc("INDICATORENG")] if theme is None else []),
                 F.col("chi2").desc_nulls_last(), _asc("QUESTION"), _asc("TITLE_E"))
    )


def significance_display(table: DataFrame) -> DataFrame:
    """Display form: renamed columns and chi-square rounded half up at one
    decimal (1287.45 -> 1287.5); dof dropped."""
    lead = ["INDICATORENG"] if "INDICATORENG" in table.columns else []
    return table.select(
        *lead,
        "QUESTION",
        F.col("TITLE_E").alias("question_text"),
        F.col("SUBINDICATORENG").alias("subtheme"),
        F.round("chi2", 1).alias("chi_squared"),
        "p_value",
        "significant",
    )


def response_distribution(
    analysis: DataFrame, question: str | Column | None, waves: Sequence[int] = DEFAULT_SPEC.compared_waves
) -> DataFrame:
    """Positive, neutral and negative shares of one question in the chosen
    waves, three rows per analysis row; NULL shares stay as rows."""
    rows = analysis.filter(F.col("SURVEYR").isin(list(waves)) if waves else F.lit(False))
    if question is not None:
        rows = rows.filter(F.col("QUESTION") == question)
    shares = F.array(
        F.struct(F.lit("Positive").alias("response"), F.col("POSITIVE").alias("pct")),
        F.struct(F.lit("Neutral").alias("response"), F.col("NEUTRAL").alias("pct")),
        F.struct(F.lit("Negative").alias("response"), F.col("NEGATIVE").alias("pct")),
    )
    lead = ["QUESTION"] if question is None else []
    return rows.select(*lead, "SURVEYR", F.inline(shares))


def largest_declines(
    yoy: DataFrame,
    theme: ThemeArg = None,
    year_from: int = 2022,
    year_to: int = 2024,
    k: int = 3,
    by: Sequence[str] = (),
) -> DataFrame:
    """The k subthemes of each theme (within each scope) with the lowest delta
    between two waves, numbered from 1.  Deltas need not be negative.  Ties on
    the delta rounded to nine decimals go to the label."""
    rows = yoy.filter((F.col("year_from") == year_from) & (F.col("year_to") == year_to))
    if theme is not None:
        rows = rows.filter(F.col("INDICATORENG") == theme)
    w = Window.partitionBy(*by, "INDICATORENG").orderBy(
        F.round("delta", 9).asc_nulls_last(), _asc("SUBINDICATORENG"), _asc("delta")
    )
    return (
        rows.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select(*by, "INDICATORENG", "SUBINDICATORENG", "delta", F.col("rank").cast("int").alias("rank"))
    )


def endpoint_scores(
    theme_scores: DataFrame,
    indicator_map: DataFrame,
    theme: ThemeArg = None,
    spec: SurveySpec = DEFAULT_SPEC,
) -> DataFrame:
    """First and last wave score of each subtheme label in a theme (the
    greatest mean of that wave's rows, NULL when absent), lowest final score
    first."""
    first, last = spec.waves[0], spec.waves[-1]
    joined = _scores_with_theme(theme_scores, indicator_map)
    keys = ["SUBINDICATORENG"]
    if theme is not None:
        joined = joined.filter(F.col("_im_theme") == theme)
    else:
        joined = joined.withColumn("INDICATORENG", F.col("_im_theme"))
        keys = ["INDICATORENG", "SUBINDICATORENG"]
    grouped = joined.groupBy(*keys).agg(
        F.max(F.when(F.col("SURVEYR") == first, F.col("mean_score"))).alias(f"score_{first}"),
        F.max(F.when(F.col("SURVEYR") == last, F.col("mean_score"))).alias(f"score_{last}"),
    )
    return grouped.orderBy(*[_asc(k) for k in keys[:-1]], F.col(f"score_{last}").asc_nulls_last(), _asc("SUBINDICATORENG"))


def lowest_subtheme(theme_scores: DataFrame, indicator_map: DataFrame, spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """Per theme, the subtheme with the lowest last-wave score; a theme whose
    last-wave scores are all NULL gives its first subtheme by label."""
    last = f"score_{spec.waves[-1]}"
    ends = endpoint_scores(theme_scores, indicator_map, None, spec)
    w = Window.partitionBy("INDICATORENG").orderBy(F.round(last, 9).asc_nulls_last(), _asc("SUBINDICATORENG"))
    return (
        ends.withColumn("_r", F.row_number().over(w))
        .filter(F.col("_r") == 1)
        .select("INDICATORENG", "SUBINDICATORENG", F.col(last).alias(last))
    )


def top_shift_question(chi_square: DataFrame, analysis: DataFrame, spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """Per theme, the default drill-down target: the question with the largest
    chi-square (ties by code, then title) with its last-wave title."""
    table = significance_table(chi_square, analysis, None, spec)
    w = Window.partitionBy("INDICATORENG").orderBy(
        F.col("chi2").desc_nulls_last(), _asc("QUESTION"), _asc("TITLE_E")
    )
    return table.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).select(
        "INDICATORENG", "QUESTION", "TITLE_E"
    )


def taxonomy_preview(theme_map: DataFrame, n: int = 15) -> DataFrame:
    """The first n questions by theme id, subtheme id and code, with titles cut
    to 50 characters (code points, not bytes)."""
    return (
        theme_map.orderBy(_asc("INDICATORID"), _asc("SUBINDICATORID"), _asc("QUESTION"))
        .limit(n)
        .select("INDICATORENG", "SUBINDICATORENG", "QUESTION", F.substring("TITLE_E", 1, 50).alias("title"))
    )


def theme_narrative(
    yoy: DataFrame, theme_scores: DataFrame, indicator_map: DataFrame, spec: SurveySpec = DEFAULT_SPEC, k: int = 3
) -> DataFrame:
    """A plain-language summary per theme: the steepest decline of the last
    wave pair (rank 1 of largest_declines), the lowest final score, whether
    every subtheme declined, and one line per ranked decline.  Themes without
    declines give no row."""
    year_from, year_to = spec.wave_pairs[-1]
    declines = largest_declines(yoy, None, year_from, year_to, k)
    worst = declines.filter(F.col("rank") == 1).select(
        F.col("INDICATORENG").alias("theme"),
        F.col("SUBINDICATORENG").alias("worst_subtheme"),
        F.col("delta").alias("worst_delta"),
    )
    last = f"score_{spec.waves[-1]}"
    lowest = lowest_subtheme(theme_scores, indicator_map, spec).select(
        F.col("INDICATORENG").alias("theme"),
        F.col("SUBINDICATORENG").alias("lowest_subtheme"),
        F.col(last).alias("lowest_score"),
    )
    declined = (
        yoy.filter((F.col("year_from") == year_from) & (F.col("year_to") == year_to))
        .groupBy(F.col("INDICATORENG").alias("theme"))
        .agg(F.bool_and(F.col("delta") < 0).alias("all_declined"))
    )
    line = F.format_string(
        "%d. %s: %s points", F.col("rank"), F.coalesce("SUBINDICATORENG", F.lit("(unlabelled)")),
        one_decimal(F.col("delta"), signed=True),
    )
    listed = declines.groupBy(F.col("INDICATORENG").alias("theme")).agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("rank", line.alias("text")))), lambda x: x["text"]),
            "\n",
        ).alias("_lines")
    )
    joined = worst
    for part in (lowest, declined, listed):
        # a theme may lack a label
        joined = keyed_join(joined, part, null_safe=["theme"], how="left")
    summary = F.concat_ws(
        "\n",
        F.format_string("%s, %d to %d", F.coalesce("theme", F.lit("(no theme)")), F.lit(year_from), F.lit(year_to)),
        F.format_string(
            "Steepest decline: %s (%s points).",
            F.coalesce("worst_subtheme", F.lit("(unlabelled)")),
            one_decimal(F.col("worst_delta"), signed=True),
        ),
        F.when(
            F.col("lowest_subtheme").isNotNull() | F.col("lowest_score").isNotNull(),
            F.format_string(
                "Lowest %d score: %s (%s).",
                F.lit(spec.waves[-1]),
                F.coalesce("lowest_subtheme", F.lit("(unlabelled)")),
                one_decimal(F.col("lowest_score")),
            ),
        ),
        F.when(F.col("all_declined"), F.lit("Every subtheme of the theme declined.")),
        F.lit("Largest declines:"),
        F.col("_lines"),
    )
    return joined.select(
        "theme", "worst_subtheme", "worst_delta", "lowest_subtheme", "lowest_score",
        F.coalesce(F.col("all_declined"), F.lit(False)).alias("all_declined"),
        summary.alias("summary"),
    )
