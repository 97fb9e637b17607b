"""Ways to keep the work on large tables within what a task and the network hold."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_TASK = 250_000
MOST_ROWS_PER_TASK = 2_500_000
UNSORTED_TASKS = "spark.shuffle.sort.bypassMergeThreshold"
BITS_PER_KEY = 16
MOST_BITS = 1 << 30


def spread_rows(rows: DataFrame, key: Sequence[str] = ()) -> DataFrame:
    """The same rows, dealt to tasks of about ROWS_PER_TASK if there are more.

    Results compress to a few bytes a row, so one task may scan ten million.  An
    aggregate that finds few repeats would hold them all in memory at once.

    Up to UNSORTED_TASKS (200 unless set), scanning tasks write each row straight to
    the file of its target.  With more targets they hold and sort all they scan, so
    tasks first grow, up to MOST_ROWS_PER_TASK, before there are more of them.

    key: rows with equal values go to one task, so that later groups and windows by
    it, or by it and more columns, shuffle nothing again.  For keys with few rows each."""
    n = rows.count()
    if n <= ROWS_PER_TASK:
        return rows
    context = rows.sparkSession.sparkContext
    unsorted = int(context.getConf().get(UNSORTED_TASKS, "200"))
    tasks = max(min(-(-n // ROWS_PER_TASK), unsorted), -(-n // MOST_ROWS_PER_TASK), context.defaultParallelism)
    return rows.repartition(tasks, *(key or [F.monotonically_increasing_id()]))


def _slot(df: DataFrame, key: Sequence[str], slots: Column) -> Column:
    """A number from 1 to `slots` for a key, the same for integers of any type."""
    kinds = dict(df.dtypes)
    values = [F.col(c) if kinds[c] == "string" else F.col(c).cast("bigint") for c in key]
    return F.pmod(F.xxhash64(*values), slots) + 1


def split_by_keys(df: DataFrame, keys: DataFrame, key: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """The rows of `df` that may have one of `keys` (NULLs equal to NULLs), and those
    that surely have none.

    The keys' hashes go to every task as bitmaps, two bytes a key and 128 MB at
    most, so wide rows without a match need not be shuffled to a join.  Other rows
    may pass as well, one in sixteen: the join must follow.  key: text or integers."""
    slots = F.least(F.lit(MOST_BITS), F.lit(BITS_PER_KEY) * (keys.select(F.count(F.lit(1))).scalar() + 1))
    taken = keys.select(_slot(keys, key, slots).alias("_slot")).select(
        F.bitmap_bucket_number("_slot").alias("_bucket"), F.bitmap_bit_position("_slot").alias("_bit")
    )
    bitmaps = taken.repartition("_bucket").groupBy("_bucket").agg(F.bitmap_construct_agg("_bit").alias("_bitmap"))
    placed = df.withColumn("_slot", _slot(df, key, slots)).withColumn("_bucket", F.bitmap_bucket_number("_slot"))
    byte = F.expr("conv(hex(substring(_bitmap, cast(bitmap_bit_position(_slot) div 8 as int) + 1, 1)), 16, 10)").cast("int")
    bit = F.getbit(byte, (F.bitmap_bit_position("_slot") % 8).cast("int"))
    marked = placed.join(F.broadcast(bitmaps), "_bucket", "left").withColumn("_taken", F.coalesce(bit == 1, F.lit(False)))
    return marked.filter("_taken").select(*df.columns), marked.filter("NOT _taken").select(*df.columns)
