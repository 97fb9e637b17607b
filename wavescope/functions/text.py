"""Number formatting for report text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def one_decimal(x: Column, signed: bool = False, missing: str = "n/a") -> Column:
    """x rounded half to even at one decimal and printed with one decimal
    (with a sign when `signed`).  Rounding first keeps Java's half-up
    formatter from moving exact ties; a NULL prints as `missing`, never as
    the text 'null'."""
    pattern = "%+.1f" if signed else "%.1f"
    return F.coalesce(F.format_string(pattern, F.bround(x, 1)), F.lit(missing))
