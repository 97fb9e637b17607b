"""wavescope: longitudinal analytics for aggregated survey results on Apache Spark.

A survey repeated in waves is published as aggregated rows: one row summarises
one question for one population in one wave.  This package cleans those rows,
attaches a question -> subtheme -> theme taxonomy, finds the questions that can
be compared across every wave and measures change: subtheme scores, wave-to-wave
deltas, Pearson correlations of score series and chi-square tests of shifting
answer distributions.  Every step is a DataFrame -> DataFrame function built
from Spark's own expressions, and every longitudinal step takes a ``by=`` scope
so the same code answers for the whole population, each demographic group or
each organisation unit in one distributed job.
"""

from wavescope.spec import SurveySpec, DEFAULT_SPEC

__all__ = ["SurveySpec", "DEFAULT_SPEC"]
