"""Intermediate tables in the shared checkpoint folder, and joins whose small
side is measured before it is broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavescope.sources.tables import new_work_dir

BROADCAST_ROWS = 1_000_000
ARROW_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
TEXTS_PER_BATCH = 2_000


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def store(df: DataFrame, name: str) -> DataFrame:
    """Write the table once, so later steps neither recompute it nor depend on
    the executors that made it, and read it back."""
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    before = spark.conf.get(ARROW_ROWS)
    # whole texts are long: fewer at a time go to and from Python
    spark.conf.set(ARROW_ROWS, min(int(before), TEXTS_PER_BATCH) if int(before) > 0 else TEXTS_PER_BATCH)
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(ARROW_ROWS, before)
    return spark.read.schema(df.schema).parquet(path)


def join_measured(left: DataFrame, right: DataFrame, on, how: str = "inner") -> DataFrame:
    """Join with a stored table of short rows: broadcast up to BROADCAST_ROWS
    rows, shuffled beyond them.  The result is the same."""
    return left.join(F.broadcast(right) if right.count() <= BROADCAST_ROWS else right, on, how)


def tasks_for(rows: int, per_task: int) -> int:
    """Groups to deal rows into so that each holds about `per_task` of them."""
    return max(1, -(-rows // per_task))
