"""Deliveries merged into the results: history, upserts by wave and the refresh of
unit scores.  Rows are made up."""

import os
import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from tests.support import result_row, results_df, rows_of, taxonomy_df
from wavescope.operators.prepare import org_rows, wave_count
from wavescope.plans import merge, refresh, scopes
from wavescope.sources import tables
from wavescope.spec import RESULT_COLUMNS, RESULT_KEY

FEED_DDL = "file_name string, line_no bigint, received_at timestamp, " + ", ".join(f"{n} {t}" for n, t in RESULT_COLUMNS)
NAMES = [n for n, _ in RESULT_COLUMNS]
START = datetime(2024, 1, 1)
WAVES = (2019, 2020, 2022, 2024)


def test_history_rebuilds_every_moment(spark):
    r = random.Random(4)
    feed = [
        (r.choice("ab"), r.randrange(5), START + timedelta(days=r.randrange(8)),
         result_row(QUESTION=r.choice(["Q01", "Q02"]), LEVEL3ID=r.choice([0, None]), SCORE100=r.choice([50, 60, None])))
        for _ in range(80)
    ]
    # one line of a file holds one row
    feed = list({(f, n, t, row[NAMES.index("QUESTION")], row[3]): (f, n, t, *row) for f, n, t, row in feed}.values())
    lines = spark.createDataFrame(feed, FEED_DDL)
    history = merge.results_history(lines).collect()
    assert rows_of(merge.results_history(lines.repartition(5))) == rows_of(merge.results_history(lines))
    key = lambda row: tuple(row[3 + NAMES.index(k)] for k in RESULT_KEY)
    for day in range(-1, 9):
        moment = START + timedelta(days=day, hours=1)
        known = {}
        for row in sorted((x for x in feed if x[2] <= moment), key=lambda x: (x[2], x[1], x[0])):
            known[key(row)] = row[3:]
        then = [tuple(h)[:25] for h in history if h.valid_from <= moment and (h.valid_to is None or h.valid_to > moment)]
        assert sorted(then, key=str) == sorted(known.values(), key=str)
    # neighbouring versions differ
    following = {(tuple(h[k] for k in RESULT_KEY), h.valid_from): tuple(h)[:25] for h in history}
    for h in history:
        if h.valid_to is not None:
            assert following[tuple(h[k] for k in RESULT_KEY), h.valid_to] != tuple(h)[:25]


def test_upsert_rewrites_only_the_delivered_waves(spark, scratch):
    path = f"{scratch}/results"
    results = results_df(spark, [result_row(SURVEYR=w, QUESTION=q) for w in WAVES for q in ("Q01", "Q02", "Q02")])
    tables.write_table(results, path, partition_by=("SURVEYR",))
    winners = results_df(spark, [result_row(SURVEYR=2020, QUESTION="Q02", SCORE100=1), result_row(SURVEYR=2024, QUESTION="Q03")])
    expected = rows_of(merge.replace_keys(results, winners))

    def files(wave):
        folder = f"{path}/a/SURVEYR={wave}"
        return {name: os.stat(f"{folder}/{name}").st_mtime_ns for name in os.listdir(folder)}

    before = {w: files(w) for w in WAVES}
    for _ in range(2):
        assert merge.upsert_waves(spark, path, winners) == [2020, 2024]
        assert rows_of(tables.read_table(spark, path).select(*NAMES)) == expected
    assert {w for w in WAVES if files(w) == before[w]} == {2019, 2022}
    assert merge.upsert_waves(spark, path, winners.limit(0)) == []


def _units(unit, waves, questions=("Q01", "Q02"), shift=0):
    return [result_row(LEVEL1ID=unit, SURVEYR=w, QUESTION=q, SCORE100=50 + unit + i + shift) for i, w in enumerate(waves) for q in questions]


def test_refreshed_scores_equal_a_full_run(spark):
    taxonomy = taxonomy_df(spark, [("Q01", "T1", 1, "Theme", 1, "Sub"), ("Q02", "T2", 1, "Theme", None, None)])
    results = results_df(spark, [row for unit in (1, 2, 3) for row in _units(unit, WAVES)])
    published = scopes.org_theme_scores(results, taxonomy).checkpoint()
    deliveries = {
        # unit 2 moves, unit 3 is sent unchanged, unit 4 is new and unit 1 untouched
        "known waves": [*_units(2, (2024,), ("Q01",), 9), *_units(3, WAVES), *_units(4, WAVES)],
        # nobody else has a row in the new wave, so all other scores go
        "new wave": [*_units(2, (2025,))],
        # the repeated question drops out of the unit
        "code for missing": [result_row(LEVEL1ID=1, SURVEYR=2020, QUESTION="Q02", SCORE100=9999)],
    }
    for name, rows in deliveries.items():
        delivered = results_df(spark, rows)
        merged = merge.replace_keys(results, delivered).checkpoint()
        whole = scopes.unit_theme_scores(org_rows(merged), wave_count(merged), taxonomy)
        refreshed = refresh.refreshed_scores(published, merged, delivered, taxonomy, name != "new wave")
        assert rows_of(refreshed.select(*whole.columns)) == rows_of(whole)
        moved = refresh.moved_scores(published, refreshed)
        before, after = ({tuple(r)[:-1]: r.mean_score for r in df.collect()} for df in (published, refreshed))
        expected = {k: (before.get(k), after.get(k)) for k in {*before, *after} if before.get(k) != after.get(k)}
        assert {tuple(r)[:8]: (r.score_before, r.score_after) for r in moved.collect()} == expected and expected
        assert moved.filter(F.col("change").isNotNull() != (F.col("score_before") + F.col("score_after")).isNotNull()).isEmpty()


def test_stream_continues_from_a_compacted_table(spark, scratch):
    from tests.test_ingest import GOOD, _lines
    from wavescope.streaming import ingest

    out = f"{scratch}/out"
    for i, score in enumerate((55, 66, 77)):
        line = GOOD.replace(",55,", f",{score},") if i else GOOD
        lines = _lines(spark, [line, line.replace("Q01", f"Q1{i}")]).withColumn("received_at", F.lit(START + timedelta(days=i % 2)))
        lines.coalesce(1).write.parquet(f"{scratch}/landing/{i}")
        found = ingest.run_ingest(spark, f"{scratch}/landing/*", out)
        assert tables.table_fingerprint(spark, f"{out}/current") == str(i)
        # the third delivery is older than the second, so it loses
        assert {r.QUESTION: r.SCORE100 for r in found.collect()}["Q01"] == (55, 66, 66)[i]
        assert found.count() == 2 + i
    again = ingest.run_ingest(spark, f"{scratch}/landing/*", out)
    assert rows_of(again) == rows_of(found) and len(os.listdir(f"{out}/feed")) == 3


def test_storing_results_does_not_sort_them(spark, scratch):
    """Neither the build's copy of the results nor a table laid out by wave sorts its rows."""
    from wavescope.plans.build import STEPS
    from wavescope.spec import DEFAULT_SPEC

    rows = results_df(spark, [result_row(SURVEYR=year, QUESTION=f"Q{i}") for i in range(4) for year in (2019, 2022, 2024)])
    raw = STEPS[0].make({"survey_results": rows}, DEFAULT_SPEC)
    assert "Sort" not in raw._jdf.queryExecution().toString()
    tables.write_table(rows, f"{scratch}/by_wave", partition_by=("SURVEYR",))
    runs = spark._jsparkSession.sharedState().statusStore().executionsList()
    plans = [runs.apply(i).physicalPlanDescription() for i in range(runs.size())]
    written = [plan for plan in plans if f"{scratch}/by_wave" in plan]
    assert written and not any("Sort" in plan for plan in written)
    assert rows_of(tables.read_table(spark, f"{scratch}/by_wave").select(*rows.columns)) == rows_of(rows)
