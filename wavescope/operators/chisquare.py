"""Chi-square tests of shifting answer distributions between two waves.

The export holds percentages, not responses, so counts are reconstructed from
each answer's percentage and the respondent total.  The test for a question
is one 2 x 5 table: two waves by answers one to five.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavescope.functions.stats import chi_square_2xk, chi_square_p_value, count_from_percent
from wavescope.spec import DEFAULT_SPEC, SurveySpec

ANSWERS = ("answer1", "answer2", "answer3", "answer4", "answer5")

CHI_SQUARE_DDL = (
    "QUESTION string, INDICATORENG string, SUBINDICATORENG string, "
    "chi2 double, p_value double, dof int, significant boolean"
)


def reconstruct_counts(analysis: DataFrame) -> DataFrame:
    """Estimated respondents per answer one to five: (answer_k / 100) * ANSCOUNT
    rounded half to even; an element is NULL when its percentage or the total
    is.  n_total sums the five rounded counts (NULL if any is).  answer6 and
    answer7 (don't know, not applicable) are ignored."""
    counts = [count_from_percent(F.col(a), F.col("ANSCOUNT")) for a in ANSWERS]
    total = counts[0]
    for c in counts[1:]:
        total = total + c
    return analysis.select("SURVEYR", "QUESTION", F.array(*counts).alias("counts"), total.alias("n_total"))


def attach_labels(eligible: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Theme and subtheme label per question, the empty string when missing.
    Should a question carry two label pairs, the first by INDICATORENG then
    SUBINDICATORENG wins."""
    picked = eligible.groupBy(*by, "QUESTION").agg(
        F.min(F.struct(F.coalesce("INDICATORENG", F.lit("")).alias("i"),
                       F.coalesce("SUBINDICATORENG", F.lit("")).alias("s"))).alias("_l")
    )
    return picked.select(*by, "QUESTION", F.col("_l.i").alias("INDICATORENG"), F.col("_l.s").alias("SUBINDICATORENG"))


def chi_square_results(eligible: DataFrame, by: Sequence[str] = (), spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """One test per question (per scope) with exactly one row in each compared
    wave.  Counts are rebuilt per row, then a single aggregate per question
    lays both waves side by side; no self-join.

    A question gives no row when a wave is missing or repeated, a percentage
    or ANSCOUNT is NULL, either wave's counts sum to zero, a count is
    negative, or an answer has zero count in both waves (a zero expected
    count).  So dof is always 4 and no continuity correction applies."""
    wave_a, wave_b = spec.compared_waves
    counted = eligible.filter(F.col("SURVEYR").isin(wave_a, wave_b)).select(
        *by,
        "QUESTION",
        "SURVEYR",
        # labels are constant per question: carrying them as grouping keys
        # keeps the aggregate hash-based
        "INDICATORENG",
        "SUBINDICATORENG",
        *[count_from_percent(F.col(a), F.col("ANSCOUNT")).alias(f"_c{k}") for k, a in enumerate(ANSWERS)],
    )
    aggs = [
        F.count(F.when(F.col("SURVEYR") == wave_a, F.lit(1))).alias("_na"),
        F.count(F.when(F.col("SURVEYR") == wave_b, F.lit(1))).alias("_nb"),
    ]
    for k in range(len(ANSWERS)):
        aggs.append(F.max(F.when(F.col("SURVEYR") == wave_a, F.col(f"_c{k}"))).alias(f"_a{k}"))
        aggs.append(F.max(F.when(F.col("SURVEYR") == wave_b, F.col(f"_c{k}"))).alias(f"_b{k}"))
    tables = counted.groupBy(*by, "QUESTION", "INDICATORENG", "SUBINDICATORENG").agg(*aggs)

    row_a = [F.col(f"_a{k}") for k in range(len(ANSWERS))]
    row_b = [F.col(f"_b{k}") for k in range(len(ANSWERS))]
    usable = (F.col("_na") == 1) & (F.col("_nb") == 1)
    for o_a, o_b in zip(row_a, row_b):
        usable = usable & o_a.isNotNull() & o_b.isNotNull() & (o_a >= 0) & (o_b >= 0) & ((o_a + o_b) > 0)
    usable = usable & (sum(row_a[1:], row_a[0]) > 0) & (sum(row_b[1:], row_b[0]) > 0)

    dof = (2 - 1) * (len(ANSWERS) - 1)
    tests = tables.filter(usable).select(
        *by,
        "QUESTION",
        "INDICATORENG",
        "SUBINDICATORENG",
        chi_square_2xk(row_a, row_b).alias("chi2"),
    )
    return tests.select(
        *by,
        "QUESTION",
        "INDICATORENG",
        "SUBINDICATORENG",
        "chi2",
        chi_square_p_value(F.col("chi2"), dof).alias("p_value"),
        F.lit(dof).cast("int").alias("dof"),
    ).withColumn("significant", F.col("p_value") < F.lit(spec.alpha))


def with_chi_square_p_value(
    df: DataFrame, chi2: str = "chi2", dof: str = "dof", alpha: float = DEFAULT_SPEC.alpha
) -> DataFrame:
    """Add p_value (upper tail at `chi2` for the even degrees of freedom in
    column `dof`) and significant (p_value < alpha, strict)."""
    return df.withColumn("p_value", chi_square_p_value(F.col(chi2), F.col(dof))).withColumn(
        "significant", F.col("p_value") < F.lit(alpha)
    )
