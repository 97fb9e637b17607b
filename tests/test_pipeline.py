"""The batch build, its restart, storage round trips and the results merge."""

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tests.support import result_row, results_df, rows_of
from wavescope.plans import build, jobs, merge
from wavescope.sources import tables
from wavescope.spec import RESULT_COLUMNS, SurveySpec


def _inputs(spark):
    sf = f"{data_root()}/sf0.001"
    return jobs.survey_results(spark, sf), jobs.question_taxonomy(spark, sf)


def _drop(spark, path):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def test_build_twice_gives_same_tables_and_resume_rebuilds_missing(spark, scratch):
    results, taxonomy = _inputs(spark)
    first = {r.table_name: r.n_rows for r in build.build_survey_tables(spark, results, taxonomy, scratch).collect()}
    assert set(first) == set(build.TABLE_NAMES)
    assert first["raw_results"] == results.count()
    snapshot = {n: rows_of(tables.read_table(spark, f"{scratch}/{n}")) for n in build.TABLE_NAMES}
    again = {r.table_name: r.n_rows for r in build.build_survey_tables(spark, results, taxonomy, scratch).collect()}
    assert again == first
    # a stop while writing analysis: nothing points to its files, later tables are absent
    _drop(spark, f"{scratch}/analysis/_current")
    _drop(spark, f"{scratch}/theme_scores")
    resumed = {r.table_name: (r.n_rows, r.built_now) for r in build.resume_build(spark, results, taxonomy, scratch).collect()}
    assert {n for n, (_, now) in resumed.items() if now} == {"analysis", "theme_scores"}
    assert {n: c for n, (c, _) in resumed.items()} == first
    for n in build.TABLE_NAMES:
        assert rows_of(tables.read_table(spark, f"{scratch}/{n}")) == snapshot[n]
    summary = {r.table_name: r.n_rows for r in build.table_summary(spark, scratch).collect()}
    assert summary == first


def test_summary_tolerates_missing_tables(spark, scratch):
    summary = build.table_summary(spark, scratch).collect()
    assert len(summary) == 10 and all(r.n_rows is None for r in summary)


def test_typed_write_of_empty_result(spark, scratch):
    from wavescope.operators.chisquare import CHI_SQUARE_DDL

    empty = spark.createDataFrame([], "QUESTION string, chi2 double, INDICATORENG string, SUBINDICATORENG string, "
                                      "p_value double, dof int, significant boolean")
    tables.write_typed(empty, f"{scratch}/chi", CHI_SQUARE_DDL)
    back = tables.read_table(spark, f"{scratch}/chi")
    assert back.count() == 0
    assert ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in back.schema) == CHI_SQUARE_DDL


def test_write_replaces_and_by_wave_prunes(spark, scratch):
    results, _ = _inputs(spark)
    tables.write_table(results, f"{scratch}/t")
    tables.write_table(results, f"{scratch}/t")
    assert tables.read_table(spark, f"{scratch}/t").count() == results.count()
    tables.write_table(results, f"{scratch}/w", partition_by=("SURVEYR",))
    back = tables.read_table(spark, f"{scratch}/w").select(*[n for n, _ in RESULT_COLUMNS])
    assert rows_of(back) == rows_of(results)
    one = tables.read_table(spark, f"{scratch}/w").filter(F.col("SURVEYR") == 2022)
    assert "PartitionFilters: [isnotnull(SURVEYR" in one._jdf.queryExecution().executedPlan().toString()
    assert one.count() == results.filter(F.col("SURVEYR") == 2022).count()


def test_upsert_latest_delivery_wins(spark):
    from datetime import datetime

    results = results_df(spark, [result_row(SCORE100=10), result_row(SCORE100=10), result_row(QUESTION="Q02", SCORE100=20)])
    # three deliveries of Q01, made up for the test; the latest arrival must win
    feed_rows = [
        ("a.csv", 5, datetime(2024, 1, 1), result_row(SCORE100=30)),
        ("b.csv", 2, datetime(2024, 3, 1), result_row(SCORE100=40)),
        ("c.csv", 9, datetime(2024, 2, 1), result_row(SCORE100=50)),
        ("d.csv", 1, datetime(2024, 2, 1), result_row(QUESTION="Q03", SCORE100=60)),
    ]
    ddl = "file_name string, line_no bigint, received_at timestamp, " + ", ".join(f"{n} {t}" for n, t in RESULT_COLUMNS)
    feed = spark.createDataFrame([(f, ln, ts, *row) for f, ln, ts, row in feed_rows], ddl)
    merged = merge.upsert_results(results, feed)
    got = sorted((r.QUESTION, r.SCORE100) for r in merged.collect())
    assert got == [("Q01", 40), ("Q02", 20), ("Q03", 60)]
    again = merge.upsert_results(merged, feed)
    assert rows_of(again) == rows_of(merged)


def test_resume_rebuilds_what_was_made_from_other_input(spark, scratch):
    results, taxonomy = _inputs(spark)
    older = results.filter("SURVEYR < 2024")
    build.build_survey_tables(spark, older, taxonomy, f"{scratch}/resumed")
    build.build_survey_tables(spark, results, taxonomy, f"{scratch}/whole")
    again = build.resume_build(spark, results, taxonomy, f"{scratch}/resumed").collect()
    # the taxonomy is the same, so the tables made from it alone are kept
    assert {r.table_name for r in again if not r.built_now} == {"theme_map", "indicator_map"}
    for n in build.TABLE_NAMES:
        assert rows_of(tables.read_table(spark, f"{scratch}/resumed/{n}")) == rows_of(tables.read_table(spark, f"{scratch}/whole/{n}"))
    assert not any(r.built_now for r in build.resume_build(spark, results, taxonomy, f"{scratch}/resumed").collect())
    # other parameters make other tables of the same input
    spec = SurveySpec(alpha=0.5)
    assert all(r.built_now for r in build.resume_build(spark, results, taxonomy, f"{scratch}/resumed", spec).collect())


def test_fingerprint_tells_rows_apart(spark):
    rows = [(1, None, "x"), (2, "y", None), (2, "y", None)]
    schema = "a int, b string, c string"
    own = tables.fingerprint_of(spark.createDataFrame(rows, schema))
    assert own == tables.fingerprint_of(spark.createDataFrame(rows[::-1], schema).repartition(3))
    others = [rows[:2], [*rows, rows[0]], [(1, "x", None), *rows[1:]], [(1, "", "x"), *rows[1:]], []]
    assert own not in [tables.fingerprint_of(spark.createDataFrame(o, schema)) for o in others]
    assert own != tables.fingerprint_of(spark.createDataFrame(rows, "a long, b string, c string"))


def test_failed_rewrite_leaves_the_old_table(spark, scratch):
    path = f"{scratch}/t"
    tables.write_table(spark.range(10), path)
    # one task fails after others have written their rows
    broken = spark.range(0, 100, 1, 8).select(F.when(F.col("id") < 99, F.col("id")).otherwise(F.raise_error(F.lit("made up"))).alias("id"))
    with pytest.raises(Exception, match="made up"):
        tables.write_table(broken, path)
    assert rows_of(tables.read_table(spark, path)) == [(i,) for i in range(10)]
    with pytest.raises(tables.NoTableError):
        tables.read_table(spark, f"{scratch}/none")


def test_rewrite_from_its_own_rows_keeps_two_copies_at_most(spark, scratch):
    path = f"{scratch}/t"
    tables.write_table(spark.range(8), path)
    for n in (4, 2, 1):
        tables.write_table(tables.read_table(spark, path).filter(F.col("id") < n), path)
        assert rows_of(tables.read_table(spark, path)) == [(i,) for i in range(n)]
    assert sorted(os.listdir(path)) in (["_current", "a", "b"], ["._current.crc", "_current", "a", "b"])
    tables.write_table(spark.range(5), path, mode="ignore")
    assert tables.read_table(spark, path).count() == 1
