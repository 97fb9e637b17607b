"""Which themes go with another theme across organisation units."""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavescope.spec import ORG_UNIT

ENGAGEMENT = 1
DRIVERS = (2, 3, 4, 5, 6)
# Drivers whose correlation matrix has a smaller eigenvalue are linearly dependent.
DEPENDENT = 1e-10
# A theme whose scores deviate less from their mean, by rounding only, is constant.
CONSTANT = 1e-9


def least_squares(covariance: np.ndarray) -> tuple[np.ndarray | None, float | None]:
    """Coefficients of the first variable on the others, and r squared, from all
    variables' covariances.  Without coefficients if several sets fit equally
    well; without r squared if the first variable is constant."""
    spread = np.sqrt(np.diag(covariance)[1:])
    if not (spread > CONSTANT).all():
        return None, None
    correlation = covariance[1:, 1:] / np.outer(spread, spread)
    if np.linalg.eigvalsh(correlation)[0] < DEPENDENT:
        return None, None
    own = covariance[0, 1:]
    coefficients = np.linalg.solve(correlation, own / spread) / spread
    if covariance[0, 0] <= CONSTANT**2:
        return coefficients, None
    return coefficients, float(np.clip(coefficients @ own / covariance[0, 0], 0, 1))


def theme_drivers(unit_scores: DataFrame, target: int = ENGAGEMENT, drivers: Sequence[int] = DRIVERS) -> DataFrame:
    """Per wave, how far a unit's score in the theme `target` differs per point of
    each driver theme, the others equal (least squares with an intercept).

    unit_scores: subtheme scores of organisation units.  A unit's theme score is
    the mean of its scores with that INDICATORID, and units that have all themes
    count once each.  Returns one row per wave and driver: SURVEYR, INDICATORID,
    coefficient, n_units, r_squared.  coefficient and r_squared are NULL with no
    more units than unknowns, or if several sets of coefficients fit equally well;
    r_squared also if the target is constant.

    Spark sums the themes' covariances, so a wave comes down to one row, however
    many units it has; only these rows are solved in Python."""
    themes = [target, *drivers]
    means = unit_scores.groupBy(*ORG_UNIT, "SURVEYR").agg(
        *(F.avg(F.when(F.col("INDICATORID") == t, F.col("mean_score"))).alias(f"t{t}") for t in themes)
    )
    complete = F.lit(True)
    for t in themes:
        complete = complete & F.col(f"t{t}").isNotNull()
    kept = [F.when(complete, F.col(f"t{t}")).alias(f"t{t}") for t in themes]
    pairs = list(itertools.combinations_with_replacement(range(len(themes)), 2))
    waves = means.select("SURVEYR", *kept).groupBy("SURVEYR").agg(
        F.count(f"t{target}").alias("n_units"),
        F.array(*(F.covar_pop(f"t{themes[i]}", f"t{themes[j]}") for i, j in pairs)).alias("covariance"),
    )

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for wave, n, values in zip(batch["SURVEYR"], batch["n_units"], batch["covariance"], strict=True):
                coefficients, r_squared = None, None
                if n > len(themes):
                    matrix = np.zeros((len(themes), len(themes)))
                    for (i, j), value in zip(pairs, values, strict=True):
                        matrix[i, j] = matrix[j, i] = value
                    coefficients, r_squared = least_squares(matrix)
                for i, driver in enumerate(drivers):
                    rows.append((wave, driver, None if coefficients is None else float(coefficients[i]), n, r_squared))
            yield pd.DataFrame(rows, columns=["SURVEYR", "INDICATORID", "coefficient", "n_units", "r_squared"], dtype=object)

    return waves.mapInPandas(solve, "SURVEYR int, INDICATORID int, coefficient double, n_units long, r_squared double")
