"""Joins on scope keys where NULL is a value of its own.

A demographic group may have a NULL DEMCODE and an organisation unit a NULL
LEVEL3ID; both are real groups.  Scope keys are therefore joined with
null-safe equality, which Spark still plans as an equi-join (hash or
sort-merge on the key), not as a nested loop.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_condition(left: str, right: str, null_safe: Sequence[str], exact: Sequence[str] = ()) -> Column | None:
    """Join condition between aliases `left` and `right`: null-safe equality on
    `null_safe`, plain equality (NULL never matches) on `exact`."""
    parts = [F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}")) for k in null_safe]
    parts += [F.col(f"{left}.{k}") == F.col(f"{right}.{k}") for k in exact]
    if not parts:
        return None
    cond = parts[0]
    for p in parts[1:]:
        cond = cond & p
    return cond


def keyed_join(
    left: DataFrame,
    right: DataFrame,
    null_safe: Sequence[str],
    exact: Sequence[str] = (),
    how: str = "inner",
) -> DataFrame:
    """Join two frames on shared key names and keep each key column once.

    semi and anti joins return the left columns only; other joins return the
    left columns followed by the right's non-key columns.
    """
    keys = list(null_safe) + list(exact)
    cond = key_condition("_kl", "_kr", null_safe, exact)
    joined = left.alias("_kl").join(right.alias("_kr"), cond, how)
    if how in ("left_semi", "semi", "leftsemi", "left_anti", "anti", "leftanti"):
        return joined
    cols = [F.col(f"_kl.{c}").alias(c) for c in left.columns]
    cols += [F.col(f"_kr.{c}").alias(c) for c in right.columns if c not in keys]
    return joined.select(*cols)
