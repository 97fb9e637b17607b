"""From raw results and taxonomy to the cleaned, labelled analysis rows.

Population kinds in the results export share one table, so every operator
here starts by selecting one kind:

* population rows: LEVEL1ID = 0, LEVEL2ID = 0, no BYCOND (the "spine");
* demographic slices: LEVEL1ID = 0 with a BYCOND (any LEVEL2ID);
* organisation units: LEVEL1ID <> 0 without a BYCOND.

The filters are on plain stored columns, so Spark pushes them into the
Parquet scan before any cleaning happens.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavescope.functions.cleaning import as_double, as_int, null_sentinel
from wavescope.functions.keys import keyed_join
from wavescope.spec import DEFAULT_SPEC, DOUBLE_MEASURES, LABELS, MEASURES, SurveySpec


# ---------------------------------------------------------------- selections

def population_rows(raw: DataFrame) -> DataFrame:
    """Rows for the whole population: both organisation levels 0, no breakdown.
    A blank BYCOND is not NULL and so is not a population row."""
    return raw.filter((F.col("LEVEL1ID") == 0) & (F.col("LEVEL2ID") == 0) & F.col("BYCOND").isNull())


def slice_rows(raw: DataFrame) -> DataFrame:
    """Demographic breakdowns of the whole population (any LEVEL2ID)."""
    return raw.filter((F.col("LEVEL1ID") == 0) & F.col("BYCOND").isNotNull())


def org_rows(raw: DataFrame) -> DataFrame:
    """Organisation-unit rows without a demographic breakdown."""
    return raw.filter((F.col("LEVEL1ID") != 0) & F.col("BYCOND").isNull())


def taxonomy_rows(taxonomy: DataFrame) -> DataFrame:
    """Taxonomy rows describing the whole population: LEVEL1ID is exactly the
    text '00' (a bare '0' does not match) and BYCOND is NULL; no wave test."""
    return taxonomy.filter((F.col("LEVEL1ID").cast("string") == F.lit("00")) & F.col("BYCOND").isNull())


# ------------------------------------------------------------------ cleaning

def clean_measures(df: DataFrame, spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """Type the wave and the fourteen measures and turn the missing-value code
    into NULL in each of them (ANSCOUNT included).  Other columns pass through
    in place; 0 and 100 are real values and are kept."""
    out = []
    for name in df.columns:
        if name == "SURVEYR":
            out.append(as_int(df, name).alias(name))
        elif name in DOUBLE_MEASURES:
            out.append(null_sentinel(as_double(df, name), float(spec.sentinel)).alias(name))
        elif name in MEASURES:
            out.append(null_sentinel(as_int(df, name), spec.sentinel).alias(name))
        else:
            out.append(F.col(name))
    return df.select(*out)


def flag_scored(df: DataFrame) -> DataFrame:
    """is_scored: the cleaned SCORE100 is present, decided per row."""
    return df.withColumn("is_scored", F.col("SCORE100").isNotNull())


# ----------------------------------------------------------------- stability

def wave_count(raw: DataFrame) -> Column:
    """Number of distinct waves over every raw row, as a scalar subquery."""
    return raw.select(F.count_distinct("SURVEYR")).scalar()


def stable_questions(rows: DataFrame, raw: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Questions whose rows in each scope cover as many distinct waves as the
    whole raw table.  A wave seen only in other population kinds therefore
    makes every question unstable.  Repeats do not matter."""
    keys = [*by, "QUESTION"]
    return (
        rows.filter(F.col("QUESTION").isNotNull())
        .groupBy(*keys)
        .agg(F.count_distinct("SURVEYR").alias("_waves"))
        .filter(F.col("_waves") == wave_count(raw))
        .select(*keys)
    )


def flag_stable(rows: DataFrame, stable: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """is_stable: the row's question is in `stable` for its scope; false, never
    NULL, for an unlisted or NULL question.

    The population's stable set has at most one row per question of the
    instrument, so it is broadcast; per-scope sets grow with the number of
    groups and are left to the planner, which broadcasts them at runtime
    only when their measured size is under the broadcast threshold."""
    marks = stable.withColumn("is_stable", F.lit(True))
    if not by:
        marks = F.broadcast(marks)
    joined = keyed_join(rows, marks, null_safe=by, exact=["QUESTION"], how="left")
    return joined.withColumn("is_stable", F.coalesce(F.col("is_stable"), F.lit(False)))


def flagged_rows(rows: DataFrame, raw: DataFrame, by: Sequence[str] = (), spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """Scope keys, wave, question, the cleaned measures and both flags for one
    population kind; the spine when `by` is empty."""
    cleaned = clean_measures(rows.select(*by, "SURVEYR", "QUESTION", *MEASURES), spec)
    flagged = flag_scored(cleaned)
    return flag_stable(flagged, stable_questions(rows, raw, by), by)


def build_spine(raw: DataFrame, spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """Whole-population spine: one row per population row (repeats kept) with
    SURVEYR, QUESTION, the cleaned measures, is_scored and is_stable."""
    return flagged_rows(population_rows(raw), raw, (), spec)


def build_slices(raw: DataFrame, spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """Demographic slices of the whole population with cleaned measures; no
    flags and no labels."""
    rows = slice_rows(raw).select("SURVEYR", "QUESTION", "BYCOND", "DEMCODE", *MEASURES)
    return clean_measures(rows, spec)


# ------------------------------------------------------------------ taxonomy

def build_theme_map(taxonomy: DataFrame) -> DataFrame:
    """One taxonomy row per question, picked from the whole-population rows.

    Where a question has several candidate rows the whole first row is taken
    in the order INDICATORID, SUBINDICATORID, TITLE_E, INDICATORENG,
    SUBINDICATORENG, ascending with NULLs last.  This is a min() over a struct
    whose fields put a NULL flag before each value, so it runs as an ordinary
    map-side-combined aggregate instead of a window over each question."""
    order = ("INDICATORID", "SUBINDICATORID", "TITLE_E", "INDICATORENG", "SUBINDICATORENG")
    fields = []
    for name in order:
        fields += [F.col(name).isNull().alias(f"_null_{name}"), F.col(name).alias(name)]
    picked = (
        taxonomy_rows(taxonomy)
        .groupBy("QUESTION")
        .agg(F.min(F.struct(*fields)).alias("_row"))
    )
    return picked.select(
        "QUESTION",
        F.col("_row.TITLE_E").alias("TITLE_E"),
        F.col("_row.INDICATORID").cast("int").alias("INDICATORID"),
        F.col("_row.INDICATORENG").alias("INDICATORENG"),
        F.col("_row.SUBINDICATORID").cast("int").alias("SUBINDICATORID"),
        F.col("_row.SUBINDICATORENG").alias("SUBINDICATORENG"),
    )


def build_indicator_map(taxonomy: DataFrame) -> DataFrame:
    """Distinct theme and subtheme label combinations of the whole-population
    taxonomy rows.  Spellings that differ in any character are separate rows,
    so one subtheme id can appear twice."""
    return taxonomy_rows(taxonomy).select(
        F.col("INDICATORID").cast("int").alias("INDICATORID"),
        "INDICATORENG",
        F.col("SUBINDICATORID").cast("int").alias("SUBINDICATORID"),
        "SUBINDICATORENG",
    ).distinct()


def attach_taxonomy(rows: DataFrame, theme_map: DataFrame) -> DataFrame:
    """Inner join on QUESTION (exact, case-sensitive): unmapped questions drop
    out.  theme_map has one row per question of the instrument, a bounded
    size, so it is broadcast and no row multiplies."""
    labels = theme_map.select("QUESTION", "TITLE_E", *LABELS)
    return rows.join(F.broadcast(labels), "QUESTION", "inner").select(*rows.columns, "TITLE_E", *LABELS)


def build_analysis(spine: DataFrame, theme_map: DataFrame) -> DataFrame:
    """The spine joined to the taxonomy: the primary analytical table."""
    return attach_taxonomy(spine, theme_map)
