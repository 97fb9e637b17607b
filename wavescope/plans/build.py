"""The batch build: raw results and taxonomy to the ten analytical tables.

Tables are written in dependency order and every downstream table is built
from the stored upstream tables, so each stage reads Parquet instead of
replaying the lineage back to the raw scan, and a restarted build can pick up
from whatever was committed.

Each table is stored with a fingerprint of what it was made from: the rows of
the inputs it depends on, and the survey's parameters.  A restart keeps a table
only if that is still the same, so one left by a build of other data is rebuilt
with everything that needs it.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavescope.operators.chisquare import CHI_SQUARE_DDL, chi_square_results
from wavescope.operators.correlation import question_correlations
from wavescope.operators.longitudinal import eligible_rows, theme_scores, yoy_changes
from wavescope.operators.prepare import (
    build_analysis,
    build_indicator_map,
    build_slices,
    build_spine,
    build_theme_map,
)
from wavescope.sources.tables import fingerprint_of, read_table, table_complete, table_fingerprint, write_table, write_typed
from wavescope.spec import DEFAULT_SPEC, SurveySpec

CORRELATIONS_DDL = "question_a string, question_b string, pearson_r double, p_value double"


@dataclass(frozen=True)
class TableStep:
    name: str
    needs: tuple[str, ...]
    make: Callable[[dict[str, DataFrame], SurveySpec], DataFrame]
    description: str
    schema: str | None = None


STEPS: tuple[TableStep, ...] = (
    TableStep("raw_results", ("survey_results",), lambda t, s: t["survey_results"], "Results export as loaded, every column unchanged"),
    TableStep("theme_map", ("question_taxonomy",), lambda t, s: build_theme_map(t["question_taxonomy"]),
              "One taxonomy row per question: title, theme, subtheme"),
    TableStep("indicator_map", ("question_taxonomy",), lambda t, s: build_indicator_map(t["question_taxonomy"]),
              "Distinct theme and subtheme label combinations"),
    TableStep("spine", ("raw_results",), lambda t, s: build_spine(t["raw_results"], s),
              "Whole-population rows, cleaned, with scored and stable flags"),
    TableStep("slices", ("raw_results",), lambda t, s: build_slices(t["raw_results"], s),
              "Whole-population demographic slices, cleaned"),
    TableStep("analysis", ("spine", "theme_map"), lambda t, s: build_analysis(t["spine"], t["theme_map"]),
              "Spine joined to the question taxonomy"),
    TableStep("theme_scores", ("analysis",), lambda t, s: theme_scores(eligible_rows(t["analysis"], (), s)),
              "Mean score per wave and subtheme over longitudinal questions"),
    TableStep("yoy_changes", ("theme_scores",), lambda t, s: yoy_changes(t["theme_scores"], (), s),
              "Subtheme score change between consecutive waves"),
    TableStep("question_correlations", ("analysis",),
              lambda t, s: question_correlations(eligible_rows(t["analysis"], (), s), (), s),
              "Pearson r of wave score series for every question pair", CORRELATIONS_DDL),
    TableStep("chi_square_results", ("analysis",),
              lambda t, s: chi_square_results(eligible_rows(t["analysis"], (), s), (), s),
              "Chi-square test of first against last compared wave per question", CHI_SQUARE_DDL),
)
TABLE_NAMES: tuple[str, ...] = tuple(step.name for step in STEPS)
DESCRIPTIONS: dict[str, str] = {step.name: step.description for step in STEPS}


def _fingerprints(inputs: Mapping[str, DataFrame], versions: Mapping[str, str], spec: SurveySpec) -> dict[str, str]:
    """What each table would be made from: a digest of its step, the survey's
    parameters and the fingerprints of the tables it needs."""
    known = {name: versions.get(name) or fingerprint_of(df) for name, df in inputs.items()}
    for step in STEPS:
        made_from = repr((step.name, step.schema, spec, [known[n] for n in step.needs]))
        known[step.name] = hashlib.sha256(made_from.encode()).hexdigest()
    return known


def build_tables(
    spark: SparkSession,
    results: DataFrame,
    taxonomy: DataFrame,
    out_dir: str,
    mode: str = "overwrite",
    spec: SurveySpec = DEFAULT_SPEC,
    only: Sequence[str] | None = None,
    versions: Mapping[str, str] | None = None,
) -> DataFrame:
    """Build the ten tables under `out_dir`.

    mode 'overwrite' rebuilds every table; 'ignore' keeps each finished table
    that was made from the same input and builds the rest.

    only: names of the tables to build, with the tables they need either among
    them or finished; None for all.  versions: a version name for
    "survey_results" or "question_taxonomy" that changes whenever the input does,
    such as the id of a snapshot.  Without one, the input's rows are fingerprinted,
    which reads it once more.

    Returns (table_name, n_rows, built_now) for the tables of `only`, with counts
    read from the stored tables."""
    if mode not in ("overwrite", "ignore"):
        raise ValueError(f"mode must be 'overwrite' or 'ignore', not {mode!r}")
    tables: dict[str, DataFrame] = {"survey_results": results, "question_taxonomy": taxonomy}
    made_from = _fingerprints(tables, versions or {}, spec)
    steps = [step for step in STEPS if only is None or step.name in only]
    built: dict[str, bool] = {}
    for step in steps:
        path = f"{out_dir.rstrip('/')}/{step.name}"
        built[step.name] = mode == "overwrite" or table_fingerprint(spark, path) != made_from[step.name]
        if built[step.name]:
            for name in set(step.needs) - set(tables):
                tables[name] = read_table(spark, f"{out_dir.rstrip('/')}/{name}")
            df = step.make(tables, spec)
            if step.schema:
                write_typed(df, path, step.schema, fingerprint=made_from[step.name])
            else:
                write_table(df, path, fingerprint=made_from[step.name])
        tables[step.name] = read_table(spark, path)
    counts = [
        tables[step.name].agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(step.name).alias("table_name"), "n_rows", F.lit(built[step.name]).alias("built_now")
        )
        for step in steps
    ]
    return functools.reduce(DataFrame.unionByName, counts)


def build_survey_tables(
    spark: SparkSession, results: DataFrame, taxonomy: DataFrame, out_dir: str, mode: str = "overwrite",
    spec: SurveySpec = DEFAULT_SPEC,
) -> DataFrame:
    """The whole batch build; returns (table_name, n_rows)."""
    return build_tables(spark, results, taxonomy, out_dir, mode, spec).select("table_name", "n_rows")


def resume_build(
    spark: SparkSession, results: DataFrame, taxonomy: DataFrame, out_dir: str, spec: SurveySpec = DEFAULT_SPEC
) -> DataFrame:
    """Restart a stopped build: build the tables that are missing, half-written or
    made from other input, in dependency order, from the inputs and the finished
    upstream tables; keep the others untouched.  Afterwards the tables equal those
    of one whole build.  Returns (table_name, n_rows, built_now)."""
    return build_tables(spark, results, taxonomy, out_dir, "ignore", spec)


def table_summary(spark: SparkSession, out_dir: str) -> DataFrame:
    """Row count of each of the ten tables (NULL when a table is missing or
    incomplete) with a one-line description of what a row is."""
    parts = []
    for name in TABLE_NAMES:
        path = f"{out_dir.rstrip('/')}/{name}"
        if table_complete(spark, path):
            part = read_table(spark, path).agg(F.count(F.lit(1)).alias("n_rows"))
        else:
            part = spark.range(1).select(F.lit(None).cast("long").alias("n_rows"))
        parts.append(part.select(F.lit(name).alias("table_name"), "n_rows", F.lit(DESCRIPTIONS[name]).alias("description")))
    return functools.reduce(DataFrame.unionByName, parts)
