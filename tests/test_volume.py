"""Large tables: rows dealt to more tasks, and joins that leave most rows in place.
Rows are made up."""

import re

from tests.support import result_row, results_df, rows_of, taxonomy_df
from wavescope.functions import volume
from wavescope.operators.disclosure import disclosure_risks
from wavescope.operators.prepare import org_rows
from wavescope.operators.quality import duplicate_key_report
from wavescope.operators.scoped import comparable_waves
from wavescope.plans import merge, scopes
from wavescope.spec import ORG_UNIT, RESULT_KEY

WAVES = (2019, 2020, 2022, 2024)


def survey(spark):
    groups = [(None, None), ("Q101 = 1", 1), ("Q101 = 1", None), ("Q101 = 2", 2)]
    rows = [
        result_row(SURVEYR=w, BYCOND=b, DEMCODE=d, QUESTION=q, LEVEL1ID=unit, SCORE100=50 + i, answer1=20 + i, answer5=20 - i)
        for i, w in enumerate(WAVES) for b, d in groups for q in ("Q01", "Q02") for unit in (0, 1, 2)
    ]
    return results_df(spark, [*rows, *rows[:3]])


def largest_partition(df) -> int:
    return max(df.rdd.glom().map(len).collect())


def test_many_rows_go_to_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(volume, "ROWS_PER_TASK", 50)
    rows = spark.range(1000, numPartitions=1).withColumn("same", (volume.F.col("id") * 0))
    spread = volume.spread_rows(rows)
    assert largest_partition(spread) < 100
    assert rows_of(spread) == rows_of(rows)
    few = rows.limit(50)
    assert volume.spread_rows(few) is few


def test_no_task_groups_more_than_some_hundred_thousand_rows(spark):
    rows = spark.range(600_000, numPartitions=1)
    for spread in (volume.spread_rows(rows), volume.spread_rows(rows, ["id"])):
        sizes = [r["count"] for r in spread.groupBy(volume.F.spark_partition_id()).count().collect()]
        assert sum(sizes) == 600_000 and max(sizes) < 300_000


def test_tasks_grow_before_scans_have_to_sort(spark, monkeypatch):
    monkeypatch.setattr(volume, "ROWS_PER_TASK", 5)
    monkeypatch.setattr(volume, "MOST_ROWS_PER_TASK", 50)
    for n, tasks in ((900, 180), (3000, 200), (20_000, 400)):
        spread = volume.spread_rows(spark.range(n), ["id"])
        plan = re.sub(r"#\d+L?", "", spread._jdf.queryExecution().executedPlan().toString())
        assert f"hashpartitioning(id, {tasks})" in plan, plan
        assert spread.count() == n


def test_aggregates_of_spread_rows_are_the_same(spark, monkeypatch):
    raw, taxonomy = survey(spark).coalesce(1), taxonomy_df(spark, [("Q01", "A", 1, "T", 1, "S"), ("Q02", "B", 1, "T", 2, "U")])
    results = {
        "theme scores": lambda: scopes.group_theme_scores(raw, taxonomy),
        "unit scores": lambda: scopes.org_theme_scores(raw, taxonomy),
        "tests": lambda: scopes.group_chi_square_results(raw, taxonomy),
        "coverage": lambda: scopes.slice_coverage(raw),
        "repeated keys": lambda: duplicate_key_report(raw),
        "disclosure": lambda: disclosure_risks(raw),
    }
    dealt_by = {
        "unit scores": "RepartitionByExpression [LEVEL1ID, LEVEL2ID, LEVEL3ID, QUESTION]",
        "repeated keys": "monotonically_increasing_id",
    }
    whole = {name: rows_of(make()) for name, make in results.items()}
    monkeypatch.setattr(volume, "ROWS_PER_TASK", 5)
    for name, make in results.items():
        assert rows_of(make()) == whole[name], name
        if name != "disclosure":  # its plan ends at a checkpoint
            plan = re.sub(r"#\d+L?", "", make()._jdf.queryExecution().optimizedPlan().toString())
            assert dealt_by.get(name, "RepartitionByExpression [BYCOND, DEMCODE, QUESTION]") in plan, name


def test_results_are_shuffled_once_for_unit_scores(spark, monkeypatch):
    monkeypatch.setattr(volume, "ROWS_PER_TASK", 5)
    rows = volume.spread_rows(org_rows(survey(spark)), (*ORG_UNIT, "QUESTION"))
    assert rows_of(rows) == rows_of(org_rows(survey(spark)))
    waves = comparable_waves(rows, volume.F.lit(len(WAVES)), ORG_UNIT)
    assert waves.count() > 0
    plan = waves._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1, plan


def test_only_rows_that_may_match_are_joined(spark):
    rows = results_df(spark, [result_row(LEVEL1ID=i, LEVEL3ID=i % 3 or None) for i in range(2000)])
    keys = rows.filter("LEVEL1ID % 40 = 0").select(*RESULT_KEY)
    suspects, others = volume.split_by_keys(rows, keys.withColumn("LEVEL1ID", keys.LEVEL1ID.cast("bigint")), RESULT_KEY)
    assert rows_of(suspects.unionByName(others)) == rows_of(rows)
    assert not rows_of(others.filter("LEVEL1ID % 40 = 0"))
    assert suspects.count() < 400
    none, all_rows = volume.split_by_keys(rows, keys.limit(0), RESULT_KEY)
    assert none.count() == 0 and all_rows.count() == 2000


def test_merge_does_not_shuffle_whole_results(spark):
    results = results_df(spark, [result_row(LEVEL1ID=i) for i in range(2000)])
    winners = results_df(spark, [result_row(LEVEL1ID=i, SCORE100=1) for i in range(1990, 2010)])
    merged = merge.replace_keys(results, winners)
    assert merged.count() == 2010 and merged.filter("SCORE100 = 1").count() == 20
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        merged = merge.replace_keys(results, winners)
        assert merged.count() == 2010
        assert "_bitmap" in merged._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
