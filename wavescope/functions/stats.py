"""Closed-form statistics as Spark column expressions.

Spark has no Student-t or chi-square distribution function, so the two
p-values are written as the finite series that exist for integer degrees of
freedom.  When the degrees of freedom are a Python int the series is unrolled
into plain arithmetic (whole-stage codegen keeps it in one compiled loop);
when they are a column the series runs as a higher-order `aggregate`.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# p-values below this are reported as exactly zero (the smallest normal double).
P_FLOOR = 1e-308


def centred(v: Column, n: int) -> tuple[Column, Column]:
    """Deviations of a length-n array from its mean, and their sum of squares.
    Computed once per series, so a pair only needs one dot product."""
    xs = [v[i] for i in range(n)]
    mean = sum(xs[1:], xs[0]) / n
    dev = F.transform(v, lambda x: x - mean)
    return dev, F.aggregate(dev, F.lit(0.0), lambda acc, d: acc + d * d)


def pearson_from_centred(dev_a: Column, ss_a: Column, dev_b: Column, ss_b: Column, n: int) -> Column:
    """Pearson r = sum(dx*dy) / sqrt(sum(dx^2) * sum(dy^2)) from centred
    series.  NULL when either series is constant; clamped to [-1, 1]."""
    terms = [dev_a[i] * dev_b[i] for i in range(n)]
    sxy = sum(terms[1:], terms[0])
    den = ss_a * ss_b
    r = F.when(den > 0, sxy / F.sqrt(den))
    # least/greatest skip NULLs, so clamp only a present r
    return F.when(r.isNotNull(), F.greatest(F.least(r, F.lit(1.0)), F.lit(-1.0)))


def _series_sum(n_terms, ratio) -> Column:
    """1 + t1 + ... + t_{n_terms-1} where t_j = t_{j-1} * ratio(j).  n_terms may be
    an int (unrolled) or a column (higher-order aggregate); fewer than one term
    gives 0."""
    if isinstance(n_terms, int):
        if n_terms <= 0:
            return F.lit(0.0)
        total, term = F.lit(1.0), F.lit(1.0)
        for j in range(1, n_terms):
            term = term * ratio(F.lit(j))
            total = total + term
        return total
    steps = F.filter(F.sequence(F.lit(1), F.greatest(n_terms - 1, F.lit(1))), lambda j: j < n_terms)
    start = F.struct(F.lit(1.0).alias("t"), F.lit(1.0).alias("s"))
    summed = F.aggregate(
        steps,
        start,
        lambda acc, j: F.struct(
            (acc["t"] * ratio(j)).alias("t"), (acc["s"] + acc["t"] * ratio(j)).alias("s")
        ),
        lambda acc: acc["s"],
    )
    return F.when(n_terms >= 1, summed).otherwise(F.lit(0.0))


def pearson_p_value(r: Column, n) -> Column:
    """Two-sided p-value of Pearson r from n paired values: P(|T| >= |t|) for
    Student's t with nu = n - 2 and t = r * sqrt(nu / (1 - r^2)).

    Abramowitz & Stegun 26.7.3-4 with sin(theta) = |r| and cos^2(theta) = 1 - r^2:
      nu even: p = 1 - a (1 + c/2 + (1*3)/(2*4) c^2 + ...), nu/2 terms
      nu odd:  p = 1 - (2/pi)(asin a + a sqrt(c) (1 + (2/3) c + ...)), (nu-1)/2 terms
    so n = 4 gives p = 1 - |r|.  NULL for a NULL r or n < 3; 0 at |r| = 1.
    """
    a = F.abs(r)
    c = F.lit(1.0) - r * r
    if isinstance(n, int):
        if n < 3:
            return F.lit(None).cast("double")
        nu = n - 2
        if nu % 2 == 0:
            p = F.lit(1.0) - a * _series_sum(nu // 2, lambda j: (2 * j - 1) / (2 * j) * c)
        else:
            s = _series_sum((nu - 1) // 2, lambda j: (2 * j) / (2 * j + 1) * c)
            p = F.lit(1.0) - F.lit(2.0 / math.pi) * (F.asin(a) + a * F.sqrt(c) * s)
    else:
        nu = n - 2
        even = F.lit(1.0) - a * _series_sum(F.floor(nu / 2).cast("int"), lambda j: (2 * j - 1) / (2 * j) * c)
        s = _series_sum(F.floor((nu - 1) / 2).cast("int"), lambda j: (2 * j) / (2 * j + 1) * c)
        odd = F.lit(1.0) - F.lit(2.0 / math.pi) * (F.asin(a) + a * F.sqrt(c) * s)
        p = F.when(nu < 1, F.lit(None).cast("double")).when(nu % 2 == 0, even).otherwise(odd)
    # least/greatest skip NULLs, so bound only a present p
    bounded = F.when(p.isNotNull(), F.least(F.greatest(p, F.lit(0.0)), F.lit(1.0)))
    return F.when(r.isNotNull() & p.isNotNull(), F.when(a >= 1.0, F.lit(0.0)).otherwise(bounded))


def chi_square_p_value(x: Column, dof) -> Column:
    """Upper-tail probability of the chi-square distribution at x for even
    degrees of freedom: exp(-x/2) * sum_{k < dof/2} (x/2)^k / k!, taken in log
    space so large statistics underflow cleanly; dof 4 gives
    exp(-x/2) (1 + x/2).  Values below 1e-308 become 0.  Odd dof gives NULL:
    its series needs erfc, which Spark lacks."""
    half = x / 2
    if isinstance(dof, int):
        if dof <= 0 or dof % 2:
            return F.lit(None).cast("double")
        s = _series_sum(dof // 2, lambda k: half / k)
        p = F.exp(-half + F.log(s))
    else:
        s = _series_sum(F.floor(dof / 2).cast("int"), lambda k: half / k)
        p = F.when((dof > 0) & (dof % 2 == 0), F.exp(-half + F.log(s)))
    p = F.when(p < P_FLOOR, F.lit(0.0)).when(p.isNotNull(), F.least(p, F.lit(1.0)))
    return F.when(x.isNotNull(), p)


def chi_square_2xk(row_a: Sequence[Column], row_b: Sequence[Column]) -> Column:
    """Pearson chi-square statistic of a 2 x k contingency table of counts:
    E = row total * column total / grand total, chi2 = sum (O - E)^2 / E.
    The caller must rule out zero rows and zero columns."""
    total_a = sum(row_a[1:], row_a[0]).cast("double")
    total_b = sum(row_b[1:], row_b[0]).cast("double")
    grand = total_a + total_b
    terms = []
    for o_a, o_b in zip(row_a, row_b):
        col_total = (o_a + o_b).cast("double")
        e_a = total_a * col_total / grand
        e_b = total_b * col_total / grand
        terms.append((o_a - e_a) * (o_a - e_a) / e_a + (o_b - e_b) * (o_b - e_b) / e_b)
    return sum(terms[1:], terms[0])


def count_from_percent(pct: Column, n: Column) -> Column:
    """Respondents behind a percentage: (pct / 100) * n in double precision,
    divided first, rounded half to even, as a long."""
    return F.rint((pct / F.lit(100.0)) * n).cast("long")
