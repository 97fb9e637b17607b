"""Significance of many tests judged together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wavescope.spec import DEFAULT_SPEC

# Of this many tests with one p-value, the q-value is brought to them by broadcast.
COMMON_TIES = 100_000


def _q_values(tests: DataFrame) -> DataFrame:
    """Each distinct p_value with its number of tests (n) and its q_value.

    Ranks and minima run over all tests in order, but no task sees more than a
    range of p-values: each range is worked out on its own and then shifted by
    one row for each range before or after it."""
    counted = tests.filter(F.col("p_value").isNotNull()).groupBy("p_value").agg(F.count(F.lit(1)).alias("n"))
    # stored, because the ranges are drawn anew each time they are computed
    ranges = counted.repartitionByRange("p_value").withColumn("part", F.spark_partition_id()).checkpoint(eager=True)
    own = Window.partitionBy("part")
    # one row for each range: as many as Spark has partitions
    every = Window.partitionBy(F.lit(0))
    totals = ranges.groupBy("part").agg(F.sum("n").alias("tests")).select(
        "part",
        (F.sum("tests").over(every.orderBy("part")) - F.col("tests")).alias("before"),
        F.sum("tests").over(every).alias("all"),
    )
    ranked = ranges.join(F.broadcast(totals), "part").withColumn(
        "ratio", F.col("all") * F.col("p_value") / (F.col("before") + F.sum("n").over(own.orderBy("p_value")))
    )
    later = ranked.groupBy("part").agg(F.min("ratio").alias("least")).select(
        "part", F.min("least").over(every.orderBy(F.desc("part")).rowsBetween(Window.unboundedPreceding, -1)).alias("least_later")
    )
    smallest = F.least(F.min("ratio").over(own.orderBy(F.desc("p_value"))), "least_later")
    # rounding must not take it below the p-value
    return ranked.join(F.broadcast(later), "part").select("p_value", "n", F.greatest(smallest, "p_value").alias("q_value"))


def false_discovery_rate(tests: DataFrame, alpha: float = DEFAULT_SPEC.alpha) -> DataFrame:
    """Add q_value and significant (q_value < alpha) to a table of tests with
    column p_value, after Benjamini and Hochberg: the false discovery rate at
    which a test is significant when all rows are judged together.

    A test's ratio is m * p_value / (tests with an equal or smaller p_value), of m
    tests; its q_value is the smallest ratio among those with an equal or larger
    p_value.  Tests without a p_value don't count and have no q_value.  An
    existing column `significant` is replaced."""
    tests = tests.checkpoint(eager=True)
    values = _q_values(tests).checkpoint(eager=True)
    # many tests may share a p-value, zero above all; they stay where they are
    common = F.broadcast(values.filter(F.col("n") > COMMON_TIES).drop("n"))
    others = values.filter(F.col("n") <= COMMON_TIES).drop("n")
    rest = tests.join(common, "p_value", "left_anti").join(others, "p_value", "left")
    judged = tests.join(common, "p_value").unionByName(rest)
    return judged.withColumn("significant", F.col("q_value") < F.lit(alpha))
