"""Runnable jobs: each takes a SparkSession and the folder holding the input
tables (survey_results, question_taxonomy, result_files as Parquet) and
returns the result DataFrame.  Jobs that build a table of the survey store it
under its name, in place of an earlier one, and return what was stored.

Population results are computed straight from the inputs, so every job reads
the whole tables and its work grows with them.  Written tables lie under the session's shared checkpoint folder
(spark.checkpoint.dir).  Jobs with a theme or question parameter use the
reader's defaults: the first theme in id order and, for drill-downs, that
theme's question with the largest chi-square.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wavescope.operators import chisquare, correlation, explore, longitudinal, prepare, quality
from wavescope.operators.change_sources import change_sources as split_changes
from wavescope.operators.clusters import question_clusters as find_clusters
from wavescope.operators.combined_groups import combined_group_effects as compare_combined
from wavescope.operators.disclosure import disclosure_risks as find_disclosures
from wavescope.operators.drivers import theme_drivers
from wavescope.operators.multiple_tests import false_discovery_rate
from wavescope.plans import build, merge, refresh, scopes
from wavescope.sources import deliveries, tables
from wavescope.spec import DEFAULT_SPEC, DEMOGRAPHIC_GROUP, ORG_UNIT, RESULT_COLUMNS
from wavescope.streaming import ingest

SPEC = DEFAULT_SPEC


# ------------------------------------------------------------------ inputs

def survey_results(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/survey_results.parquet")


def question_taxonomy(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/question_taxonomy.parquet")


def result_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/result_files.parquet")


def _spine(spark, sf_dir):
    return prepare.build_spine(survey_results(spark, sf_dir), SPEC)


def _theme_map(spark, sf_dir):
    return prepare.build_theme_map(question_taxonomy(spark, sf_dir))


def _indicator_map(spark, sf_dir):
    return prepare.build_indicator_map(question_taxonomy(spark, sf_dir))


def _analysis(spark, sf_dir):
    return prepare.build_analysis(_spine(spark, sf_dir), _theme_map(spark, sf_dir))


def _eligible(spark, sf_dir):
    return longitudinal.eligible_rows(_analysis(spark, sf_dir), (), SPEC)


def _theme_scores(spark, sf_dir):
    return longitudinal.theme_scores(_eligible(spark, sf_dir))


def _yoy(spark, sf_dir):
    return longitudinal.yoy_changes(_theme_scores(spark, sf_dir), (), SPEC)


def _chi(spark, sf_dir):
    return chisquare.chi_square_results(_eligible(spark, sf_dir), (), SPEC)


def _stored_analysis_and_chi(spark, sf_dir):
    """The analysis rows of the whole population, few at any scale and read
    several times by the significance views, checkpointed once, and their
    chi-square results."""
    tables.ensure_checkpoint_dir(spark)
    analysis = _analysis(spark, sf_dir).checkpoint(eager=True)
    return analysis, chisquare.chi_square_results(longitudinal.eligible_rows(analysis, (), SPEC), (), SPEC)


def _correlations(spark, sf_dir):
    return correlation.question_correlations(_eligible(spark, sf_dir), (), SPEC)


def _first_theme(spark, sf_dir):
    return explore.first_theme(_indicator_map(spark, sf_dir))


# ------------------------------------------------------------ build tables

def _build(spark: SparkSession, sf_dir: str, mode: str) -> DataFrame:
    versions = {name: tables.files_version(spark, f"{sf_dir}/{name}.parquet") for name in ("survey_results", "question_taxonomy")}
    results, taxonomy = survey_results(spark, sf_dir), question_taxonomy(spark, sf_dir)
    return build.build_tables(spark, results, taxonomy, tables.tables_dir(spark, sf_dir), mode, SPEC, versions=versions)


def build_survey_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _build(spark, sf_dir, "overwrite").select("table_name", "n_rows")


def table_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    _build(spark, sf_dir, "ignore")
    return build.table_summary(spark, tables.tables_dir(spark, sf_dir))


def build_raw_results(spark: SparkSession, sf_dir: str) -> DataFrame:
    return tables.replace_named_table(survey_results(spark, sf_dir), "raw_results", sf_dir)


def build_theme_map(spark: SparkSession, sf_dir: str) -> DataFrame:
    return tables.replace_named_table(_theme_map(spark, sf_dir), "theme_map", sf_dir)


def build_indicator_map(spark: SparkSession, sf_dir: str) -> DataFrame:
    return tables.replace_named_table(_indicator_map(spark, sf_dir), "indicator_map", sf_dir)


def build_spine(spark: SparkSession, sf_dir: str) -> DataFrame:
    return tables.replace_named_table(_spine(spark, sf_dir), "spine", sf_dir)


def build_slices(spark: SparkSession, sf_dir: str) -> DataFrame:
    return tables.replace_named_table(prepare.build_slices(survey_results(spark, sf_dir), SPEC), "slices", sf_dir)


def build_analysis(spark: SparkSession, sf_dir: str) -> DataFrame:
    return tables.replace_named_table(_analysis(spark, sf_dir), "analysis", sf_dir)


def theme_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    return tables.replace_named_table(_theme_scores(spark, sf_dir), "theme_scores", sf_dir)


def yoy_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    return tables.replace_named_table(_yoy(spark, sf_dir), "yoy_changes", sf_dir)


def question_correlations(spark: SparkSession, sf_dir: str) -> DataFrame:
    return tables.replace_named_table(_correlations(spark, sf_dir), "question_correlations", sf_dir)


def chi_square_results(spark: SparkSession, sf_dir: str) -> DataFrame:
    typed = _chi(spark, sf_dir).to(T.StructType.fromDDL(chisquare.CHI_SQUARE_DDL))
    return tables.replace_named_table(typed, "chi_square_results", sf_dir)


# ------------------------------------------------------------ building blocks

def clean_measures(spark: SparkSession, sf_dir: str) -> DataFrame:
    cleaned = prepare.clean_measures(survey_results(spark, sf_dir), SPEC)
    return cleaned.select(
        "SURVEYR", "LEVEL1ID", "LEVEL2ID", "BYCOND", "DEMCODE", "QUESTION",
        "answer1", "answer2", "answer3", "answer4", "answer5", "answer6", "answer7",
        "POSITIVE", "NEUTRAL", "NEGATIVE", "AGREE", "SCORE5", "SCORE100", "ANSCOUNT",
    )


def population_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    return prepare.population_rows(survey_results(spark, sf_dir)).select("SURVEYR", "QUESTION", "SCORE100")


def taxonomy_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    return prepare.taxonomy_rows(question_taxonomy(spark, sf_dir)).select(
        "SURVEYR", "LEVEL1ID", "BYCOND", "QUESTION", "TITLE_E",
        "INDICATORID", "INDICATORENG", "SUBINDICATORID", "SUBINDICATORENG",
    )


def flag_scored(spark: SparkSession, sf_dir: str) -> DataFrame:
    rows = prepare.population_rows(survey_results(spark, sf_dir)).select("SURVEYR", "QUESTION", "SCORE100")
    return prepare.flag_scored(prepare.clean_measures(rows, SPEC)).select("SURVEYR", "QUESTION", "is_scored")


def stable_questions(spark: SparkSession, sf_dir: str) -> DataFrame:
    raw = survey_results(spark, sf_dir)
    return prepare.stable_questions(prepare.population_rows(raw), raw)


def flag_stable(spark: SparkSession, sf_dir: str) -> DataFrame:
    raw = survey_results(spark, sf_dir)
    rows = prepare.population_rows(raw)
    stable = prepare.stable_questions(rows, raw)
    return prepare.flag_stable(rows.select("SURVEYR", "QUESTION"), stable)


def fully_scored_questions(spark: SparkSession, sf_dir: str) -> DataFrame:
    return longitudinal.fully_scored_questions(_analysis(spark, sf_dir), (), SPEC)


def exclude_prefixes(spark: SparkSession, sf_dir: str) -> DataFrame:
    return longitudinal.exclude_prefixes(_analysis(spark, sf_dir), SPEC.excluded_prefixes)


def eligible_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _eligible(spark, sf_dir)


def select_scope(spark: SparkSession, sf_dir: str) -> DataFrame:
    return explore.select_scope(_analysis(spark, sf_dir), _first_theme(spark, sf_dir), SPEC.waves)


def score_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    return correlation.score_vectors(_eligible(spark, sf_dir), (), SPEC)


def question_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    return correlation.question_pairs(correlation.score_vectors(_eligible(spark, sf_dir), (), SPEC))


def attach_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    return chisquare.attach_labels(_eligible(spark, sf_dir))


def reconstruct_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return chisquare.reconstruct_counts(_analysis(spark, sf_dir))


# ---------------------------------------------------------------- exploring

def list_waves(spark: SparkSession, sf_dir: str) -> DataFrame:
    return explore.list_waves(survey_results(spark, sf_dir))


def list_themes(spark: SparkSession, sf_dir: str) -> DataFrame:
    return explore.list_themes(_indicator_map(spark, sf_dir))


def taxonomy_preview(spark: SparkSession, sf_dir: str) -> DataFrame:
    return explore.taxonomy_preview(_theme_map(spark, sf_dir), 15)


def theme_overview(spark: SparkSession, sf_dir: str) -> DataFrame:
    return explore.theme_overview(_theme_scores(spark, sf_dir), _indicator_map(spark, sf_dir))


def subtheme_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    return explore.subtheme_trend(
        _theme_scores(spark, sf_dir), _indicator_map(spark, sf_dir), _first_theme(spark, sf_dir), SPEC.waves
    )


def delta_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    return explore.delta_matrix(_yoy(spark, sf_dir), _indicator_map(spark, sf_dir), _first_theme(spark, sf_dir))


def significance_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    analysis, chi = _stored_analysis_and_chi(spark, sf_dir)
    return explore.significance_table(chi, analysis, _first_theme(spark, sf_dir), SPEC)


def significance_display(spark: SparkSession, sf_dir: str) -> DataFrame:
    return explore.significance_display(significance_table(spark, sf_dir))


def top_shift_question(spark: SparkSession, sf_dir: str) -> DataFrame:
    analysis, chi = _stored_analysis_and_chi(spark, sf_dir)
    return explore.top_shift_question(chi, analysis, SPEC)


def response_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drill-down into the first theme's question with the largest shift."""
    analysis, chi = _stored_analysis_and_chi(spark, sf_dir)
    top = explore.top_shift_question(chi, analysis, SPEC).filter(F.col("INDICATORENG") == _first_theme(spark, sf_dir))
    question = top.select("QUESTION").limit(1).scalar()
    return explore.response_distribution(analysis, question, SPEC.compared_waves)


def largest_declines(spark: SparkSession, sf_dir: str) -> DataFrame:
    year_from, year_to = SPEC.wave_pairs[-1]
    return explore.largest_declines(_yoy(spark, sf_dir), None, year_from, year_to, 3)


def endpoint_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    return explore.endpoint_scores(
        _theme_scores(spark, sf_dir), _indicator_map(spark, sf_dir), _first_theme(spark, sf_dir), SPEC
    )


def lowest_subtheme(spark: SparkSession, sf_dir: str) -> DataFrame:
    return explore.lowest_subtheme(_theme_scores(spark, sf_dir), _indicator_map(spark, sf_dir), SPEC)


def theme_narrative(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The narrative reads the subtheme scores four ways; they are one row per
    wave and subtheme, so they are checkpointed once instead of re-derived
    from the raw table in every branch."""
    tables.ensure_checkpoint_dir(spark)
    scores = _theme_scores(spark, sf_dir).checkpoint(eager=True)
    yoy = longitudinal.yoy_changes(scores, (), SPEC)
    return explore.theme_narrative(yoy, scores, _indicator_map(spark, sf_dir), SPEC)


# ------------------------------------------------------------------ checks

def spine_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.spine_coverage(_spine(spark, sf_dir))


def slice_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    return scopes.slice_coverage(survey_results(spark, sf_dir), SPEC)


def describe_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.describe_columns(spark, survey_results(spark, sf_dir))


def sample_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.sample_rows(survey_results(spark, sf_dir).select("SURVEYR", "LEVEL1ID", "QUESTION", "SCORE100"), 5)


def duplicate_key_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.duplicate_key_report(survey_results(spark, sf_dir))


def unmapped_questions(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.unmapped_questions(_spine(spark, sf_dir), _theme_map(spark, sf_dir))


def question_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    tables.ensure_checkpoint_dir(spark)
    eligible = _eligible(spark, sf_dir)
    vectors = correlation.score_vectors(eligible, (), SPEC)
    return find_clusters(vectors, correlation.question_correlations(eligible, (), SPEC), 0.9)


# --------------------------------------------------------------- storage

def write_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    stored = tables.replace_named_table(survey_results(spark, sf_dir), "survey_results", sf_dir)
    return stored.select("SURVEYR", "LEVEL1ID", "QUESTION", "SCORE100")


def write_typed(spark: SparkSession, sf_dir: str) -> DataFrame:
    path = f"{tables.new_work_dir(spark, 'typed')}/chi_square_results"
    tables.write_typed(_chi(spark, sf_dir), path, chisquare.CHI_SQUARE_DDL)
    return tables.read_table(spark, path)


def read_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    return build_raw_results(spark, sf_dir).select("SURVEYR", "LEVEL1ID", "QUESTION", "SCORE100")


def store_raw_by_wave(spark: SparkSession, sf_dir: str) -> DataFrame:
    stored = tables.replace_named_table(survey_results(spark, sf_dir), "raw_results_by_wave", sf_dir, partition_by=("SURVEYR",))
    return stored.select(*[name for name, _ in RESULT_COLUMNS])


# -------------------------------------------------------------- deliveries

def ingest_results(spark: SparkSession, sf_dir: str) -> DataFrame:
    out = tables.new_work_dir(spark, "ingest")
    lines = result_files(spark, sf_dir)
    # one parse feeds both outputs; a lost cached block is recomputed from the input
    classified = deliveries.classify_lines(deliveries.distinct_lines(lines)).persist()
    try:
        tables.write_table(deliveries.typed_rows(classified), f"{out}/ingested")
        tables.write_table(deliveries.rejected_rows(classified), f"{out}/quarantine")
    finally:
        classified.unpersist()
    return tables.read_table(spark, f"{out}/ingested")


def quarantine_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    return tables.replace_named_table(deliveries.quarantine_lines(result_files(spark, sf_dir)), "quarantine", sf_dir)


def _store_delivered(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine the rejected lines and store the latest delivered row of each
    result; every line is parsed once."""
    classified = deliveries.classify_lines(deliveries.distinct_lines(result_files(spark, sf_dir))).persist()
    try:
        tables.replace_named_table(deliveries.rejected_rows(classified), "quarantine", sf_dir)
        return tables.replace_named_table(merge.latest_per_key(deliveries.typed_rows(classified)), "delivered", sf_dir)
    finally:
        classified.unpersist()


def _merge_delivered(spark: SparkSession, sf_dir: str, delivered: DataFrame) -> DataFrame:
    """The results table, laid out by wave, with the delivered rows merged in.
    If it is there and made from these results and files, only the delivered waves
    are written again."""
    path = f"{tables.tables_dir(spark, sf_dir)}/merged_results"
    version = "/".join(tables.files_version(spark, f"{sf_dir}/{name}.parquet") for name in ("survey_results", "result_files"))
    if tables.table_fingerprint(spark, path) == version:
        merge.upsert_waves(spark, path, delivered, version)
    else:
        merged = merge.replace_keys(survey_results(spark, sf_dir), delivered)
        tables.write_table(merged, path, partition_by=("SURVEYR",), fingerprint=version)
    return tables.read_table(spark, path).select(*merge.RESULT_NAMES)


def upsert_results(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _merge_delivered(spark, sf_dir, _store_delivered(spark, sf_dir))


def refresh_unit_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the delivered files, score the units again that they touch, store
    all units' scores, and return the scores that moved."""
    results, taxonomy = survey_results(spark, sf_dir), question_taxonomy(spark, sf_dir)
    published = tables.replace_named_table(org_theme_scores(spark, sf_dir), "unit_scores_before", sf_dir)
    delivered = _store_delivered(spark, sf_dir)
    merged = _merge_delivered(spark, sf_dir, delivered)
    same_waves = explore.list_waves(results).collect() == explore.list_waves(merged).collect()
    scores = refresh.refreshed_scores(published, merged, delivered, taxonomy, same_waves, SPEC)
    refreshed = tables.replace_named_table(scores, "unit_scores", sf_dir)
    return refresh.moved_scores(published, refreshed)


def results_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    history = merge.results_history(deliveries.ingest_results(result_files(spark, sf_dir)))
    return tables.replace_named_table(history, "results_history", sf_dir)


def stream_ingest_results(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each run takes up the stream where the last one stopped.  The lines are one
    Parquet file or a folder of them: file streams take both from a pattern."""
    source = f"{sf_dir}/{{result_files.parquet}}"
    return ingest.run_ingest(spark, source, f"{tables.tables_dir(spark, sf_dir)}/stream", "*")


# ------------------------------------------------------------------ scopes

def group_theme_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    return scopes.group_theme_scores(survey_results(spark, sf_dir), question_taxonomy(spark, sf_dir), SPEC)


def group_yoy_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    return scopes.group_yoy_changes(survey_results(spark, sf_dir), question_taxonomy(spark, sf_dir), SPEC)


def group_question_correlations(spark: SparkSession, sf_dir: str) -> DataFrame:
    return scopes.group_question_correlations(survey_results(spark, sf_dir), question_taxonomy(spark, sf_dir), SPEC)


def group_chi_square_results(spark: SparkSession, sf_dir: str) -> DataFrame:
    return scopes.group_chi_square_results(survey_results(spark, sf_dir), question_taxonomy(spark, sf_dir), SPEC)


def group_gap_to_population(spark: SparkSession, sf_dir: str) -> DataFrame:
    return scopes.group_gap_to_population(group_theme_scores(spark, sf_dir), _theme_scores(spark, sf_dir))


def org_theme_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    return scopes.org_theme_scores(survey_results(spark, sf_dir), question_taxonomy(spark, sf_dir), SPEC)


def org_yoy_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    return scopes.org_yoy_changes(survey_results(spark, sf_dir), question_taxonomy(spark, sf_dir), SPEC)


def org_chi_square_results(spark: SparkSession, sf_dir: str) -> DataFrame:
    return scopes.org_chi_square_results(survey_results(spark, sf_dir), question_taxonomy(spark, sf_dir), SPEC)


def org_largest_declines(spark: SparkSession, sf_dir: str) -> DataFrame:
    return scopes.org_largest_declines(survey_results(spark, sf_dir), question_taxonomy(spark, sf_dir), SPEC)


def group_largest_declines(spark: SparkSession, sf_dir: str) -> DataFrame:
    return scopes.group_largest_declines(survey_results(spark, sf_dir), question_taxonomy(spark, sf_dir), SPEC)


def org_question_correlations(spark: SparkSession, sf_dir: str) -> DataFrame:
    return scopes.org_question_correlations(survey_results(spark, sf_dir), question_taxonomy(spark, sf_dir), SPEC)


def org_significant_shifts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The chi-square tests of all units and questions, judged together."""
    tables.ensure_checkpoint_dir(spark)
    tests = org_chi_square_results(spark, sf_dir).select(*ORG_UNIT, "QUESTION", "chi2", "p_value")
    return false_discovery_rate(tests, SPEC.alpha).select(*ORG_UNIT, "QUESTION", "chi2", "p_value", "q_value", "significant")


def engagement_drivers(spark: SparkSession, sf_dir: str) -> DataFrame:
    return theme_drivers(org_theme_scores(spark, sf_dir))


def group_theme_overview(spark: SparkSession, sf_dir: str) -> DataFrame:
    return explore.scoped_theme_overview(group_theme_scores(spark, sf_dir), _indicator_map(spark, sf_dir), DEMOGRAPHIC_GROUP)


def question_wordings(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.question_wordings(survey_results(spark, sf_dir), _eligible(spark, sf_dir))


def change_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each department's change comes from its units, how much from staff moving."""
    return split_changes(survey_results(spark, sf_dir), SPEC)


def disclosure_risks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hidden results of small populations that published totals give away."""
    tables.ensure_checkpoint_dir(spark)
    return find_disclosures(survey_results(spark, sf_dir), SPEC)


def combined_group_effects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which combined groups score lower or higher than their characteristics explain."""
    slices = prepare.build_slices(survey_results(spark, sf_dir), SPEC)
    return compare_combined(slices, _spine(spark, sf_dir), _theme_map(spark, sf_dir))
