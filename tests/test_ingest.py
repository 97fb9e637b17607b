"""Parsing delivered result lines, in batch and as a restartable stream."""

import os
from datetime import datetime

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from wavescope.plans import jobs, merge
from wavescope.streaming import ingest

GOOD = '2019,1,0,0,,,,Q01,"Title, with comma","Titre ""cité""",10,20,30,20,20,,,30,30,40,30,3.10,55,120,Dept'


def _lines(spark, texts):
    # delivered lines made up for the test
    rows = [("f.csv", i + 1, t, datetime(2020, 1, 1)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, ingest.LINES_DDL)


def test_rejected_line_landed_twice_is_quarantined_once(spark, scratch):
    for part in ("one", "two"):
        _lines(spark, [GOOD + ",extra"]).coalesce(1).write.parquet(f"{scratch}/landing/{part}")
    ingest.run_ingest(spark, f"{scratch}/landing/*", f"{scratch}/out", max_files_per_trigger=1)
    assert ingest.quarantined(spark, f"{scratch}/out").count() == 1


def test_stream_reads_a_file_or_a_folder_of_files(spark, scratch):
    """Lines made up for the test, landed as a folder of Parquet files and as one file."""
    lines = _lines(spark, [GOOD, GOOD.replace("Q01", "Q02")])
    lines.repartition(2, "line_no").write.parquet(f"{scratch}/folder/result_files.parquet")
    os.makedirs(f"{scratch}/file")
    pq.write_table(lines.toArrow(), f"{scratch}/file/result_files.parquet")
    for source in ("folder", "file"):
        assert {r.QUESTION for r in jobs.stream_ingest_results(spark, f"{scratch}/{source}").collect()} == {"Q01", "Q02"}
