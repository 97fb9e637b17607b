"""The closed-form statistics against hand-computed values and against
numerical integration of the distributions (no statistics library needed)."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from wavescope.functions.stats import (
    centred,
    chi_square_2xk,
    chi_square_p_value,
    count_from_percent,
    pearson_from_centred,
    pearson_p_value,
)


def _t_two_sided(r: float, n: int) -> float:
    nu = n - 2
    t = abs(r) * math.sqrt(nu / (1 - r * r))
    xs = np.linspace(t, t + 2000.0, 2_000_001)
    dens = math.gamma((nu + 1) / 2) / (math.sqrt(nu * math.pi) * math.gamma(nu / 2)) * (1 + xs**2 / nu) ** (-(nu + 1) / 2)
    tail = np.trapezoid(dens, xs)
    # the far tail beyond the grid, from the density's power law
    far = xs[-1]
    tail += dens[-1] * far / nu
    return float(2 * tail)


def _chi2_upper(x: float, dof: int) -> float:
    xs = np.linspace(x, x + 400.0, 400_001)
    k = dof / 2
    dens = xs ** (k - 1) * np.exp(-xs / 2) / (2**k * math.gamma(k))
    return float(np.trapezoid(dens, xs))


def _pearson(spark, a, b):
    df = spark.createDataFrame([(a, b)], "a array<double>, b array<double>")
    da, sa = centred(F.col("a"), len(a))
    db, sb = centred(F.col("b"), len(b))
    r = pearson_from_centred(da, sa, db, sb, len(a))
    return df.select(r.alias("r"), pearson_p_value(r, len(a)).alias("p")).first()


def test_pearson_known_pair(spark):
    row = _pearson(spark, [70.0, 72.0, 74.0, 68.0], [60.0, 64.0, 62.0, 58.0])
    assert row.r == pytest.approx(0.8, abs=1e-12)
    assert row.p == pytest.approx(0.2, abs=1e-12)


def test_pearson_constant_series_is_null(spark):
    row = _pearson(spark, [50.0, 50.0, 50.0, 50.0], [1.0, 2.0, 3.0, 5.0])
    assert row.r is None and row.p is None


def test_pearson_perfect_line(spark):
    row = _pearson(spark, [1.0, 2.0, 3.0, 4.0], [-2.0, -4.0, -6.0, -8.0])
    assert row.r == -1.0 and row.p == 0.0


@pytest.mark.parametrize("n", [3, 4, 5, 6, 7, 8, 11])
@pytest.mark.parametrize("r", [0.1, -0.45, 0.8, 0.97])
def test_pearson_p_matches_integration(spark, n, r):
    df = spark.createDataFrame([(r, n)], "r double, n int")
    by_column = df.select(pearson_p_value(F.col("r"), F.col("n")).alias("p")).first().p
    by_int = df.select(pearson_p_value(F.col("r"), n).alias("p")).first().p
    expected = _t_two_sided(r, n)
    assert by_column == pytest.approx(expected, rel=1e-6, abs=1e-9)
    assert by_int == pytest.approx(by_column, rel=1e-12, abs=1e-15)


def test_pearson_p_edges(spark):
    df = spark.createDataFrame([(0.0, 4), (1.0, 5), (None, 4), (0.5, 2)], "r double, n int")
    got = [row.p for row in df.select(pearson_p_value(F.col("r"), F.col("n")).alias("p")).collect()]
    assert got[0] == pytest.approx(1.0) and got[1] == 0.0 and got[2] is None and got[3] is None


def test_counts_round_half_even(spark):
    df = spark.createDataFrame([(5, 50), (25, 10), (75, 10), (None, 10), (5, None)], "p int, n int")
    got = [r.c for r in df.select(count_from_percent(F.col("p"), F.col("n")).alias("c")).collect()]
    assert got == [2, 2, 8, None, None]


def test_chi_square_known_table(spark):
    a = [round(p / 100 * 1000) for p in (40, 30, 15, 10, 5)]
    b = [round(p / 100 * 2000) for p in (30, 30, 20, 12, 8)]
    df = spark.createDataFrame([tuple(a + b)], ", ".join(f"a{i} long" for i in range(5)) + ", " + ", ".join(f"b{i} long" for i in range(5)))
    stat = chi_square_2xk([F.col(f"a{i}") for i in range(5)], [F.col(f"b{i}") for i in range(5)])
    row = df.select(stat.alias("x")).select("x", chi_square_p_value(F.col("x"), 4).alias("p")).first()
    assert row.x == pytest.approx(40.015279, abs=1e-6)
    assert row.p == pytest.approx(4.297045e-08, rel=1e-6)


def test_chi_square_equal_rows_is_zero(spark):
    df = spark.createDataFrame([(10, 20, 30, 20, 20, 10, 20, 30, 20, 20)], ", ".join(f"c{i} long" for i in range(10)))
    stat = chi_square_2xk([F.col(f"c{i}") for i in range(5)], [F.col(f"c{i}") for i in range(5, 10)])
    row = df.select(stat.alias("x")).select("x", chi_square_p_value(F.col("x"), 4).alias("p")).first()
    assert row.x == 0.0 and row.p == 1.0


def test_chi_square_p_extremes(spark):
    df = spark.createDataFrame([(1287.45,), (1287.55,), (1470.6,)], "x double")
    got = [r.p for r in df.select(chi_square_p_value(F.col("x"), 4).alias("p")).collect()]
    assert got[1] <= 1.7384797398059779e-277 <= got[0]
    assert got[2] == 0.0


@pytest.mark.parametrize("dof", [2, 4, 6, 8])
@pytest.mark.parametrize("x", [0.5, 3.0, 9.5, 25.0])
def test_chi_square_p_matches_integration(spark, dof, x):
    df = spark.createDataFrame([(x, dof)], "x double, dof int")
    got = df.select(chi_square_p_value(F.col("x"), F.col("dof")).alias("p")).first().p
    assert got == pytest.approx(_chi2_upper(x, dof), rel=1e-6)


def test_chi_square_p_odd_dof_is_null(spark):
    df = spark.createDataFrame([(3.0, 3)], "x double, dof int")
    assert df.select(chi_square_p_value(F.col("x"), F.col("dof")).alias("p")).first().p is None
