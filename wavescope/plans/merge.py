"""Merging delivered results into the results table: latest delivery wins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wavescope.functions.keys import keyed_join
from wavescope.functions.volume import split_by_keys
from wavescope.sources import tables
from wavescope.spec import RESULT_COLUMNS, RESULT_KEY

RESULT_NAMES = tuple(name for name, _ in RESULT_COLUMNS)


def latest_per_key(feed: DataFrame, key: Sequence[str] = RESULT_KEY, keep: Sequence[str] = RESULT_NAMES) -> DataFrame:
    """One row per key (NULLs equal to NULLs): the row of the latest
    received_at, then the highest line_no, then the greatest file name.

    A max_by aggregate, partially combined on each map task, so a key
    delivered many times shrinks to one candidate per task before the
    shuffle instead of landing whole in one window partition."""
    order = F.struct("received_at", "line_no", "file_name")
    values = F.struct(*[c for c in keep if c not in key])
    picked = feed.groupBy(*key).agg(F.max_by(values, order).alias("_w"))
    return picked.select(*[F.col(c) if c in key else F.col(f"_w.{c}").alias(c) for c in keep])


def upsert_results(results: DataFrame, feed: DataFrame, key: Sequence[str] = RESULT_KEY) -> DataFrame:
    """The results table with every key present in the feed replaced by its
    single latest delivered row; other keys keep their rows (repeats
    included) and new keys are added.  Applying the same feed again gives
    the same table."""
    return replace_keys(results, latest_per_key(feed, key, RESULT_NAMES), key)


def replace_keys(results: DataFrame, winners: DataFrame, key: Sequence[str] = RESULT_KEY) -> DataFrame:
    """The results table with the rows of `winners`, one per key, in place of all
    its rows with those keys.  The winners are read several times, so pass a stored
    table where they are costly to find.  Only rows that may have been delivered
    again are shuffled."""
    keys = winners.select(*key)
    suspects, others = split_by_keys(results.select(*RESULT_NAMES), keys, key)
    return others.unionByName(keyed_join(suspects, keys, null_safe=key, how="left_anti")).unionByName(winners)


def upsert_waves(spark: SparkSession, path: str, winners: DataFrame, fingerprint: str | None = None) -> list[int]:
    """Merge `winners` into the stored results table at `path`, which is laid out
    by wave: only the waves that winners has rows of are read and rewritten.
    Returns these waves."""
    waves = sorted(r.SURVEYR for r in winners.select("SURVEYR").distinct().collect())
    if waves:
        stored = tables.read_table(spark, path).filter(F.col("SURVEYR").isin(waves))
        tables.replace_partitions(replace_keys(stored, winners), path, ("SURVEYR",), fingerprint)
    return waves


def results_history(feed: DataFrame, key: Sequence[str] = RESULT_KEY) -> DataFrame:
    """Every version of each result with the time in which it held.

    Of a result's rows with one received_at, the highest line_no and then the
    greatest file name counts.  A row that equals the one before it in all
    columns adds no version; a return to older values does.  Returns the columns
    of a result, valid_from, and valid_to (NULL for the last version).  So the
    rows with valid_from <= t < valid_to, or without valid_to, are the results as
    known at time t.

    Rows are reduced to one per result and delivery before they are put in order,
    partially on each map task, so a result landed over and over is short there."""
    delivered = latest_per_key(feed, (*key, "received_at"), (*RESULT_NAMES, "received_at"))
    result = Window.partitionBy(*key)
    values = F.struct(*(F.col(c) for c in RESULT_NAMES if c not in key))
    changed = delivered.withColumn("_before", F.lag(values).over(result.orderBy("received_at"))).filter(
        F.col("_before").isNull() | ~F.col("_before").eqNullSafe(values)
    )
    return changed.select(
        *RESULT_NAMES,
        F.col("received_at").alias("valid_from"),
        F.lead("received_at").over(result.orderBy("received_at")).alias("valid_to"),
    )
