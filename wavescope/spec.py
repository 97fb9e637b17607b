"""Survey constants shared by every operator."""

from __future__ import annotations

from dataclasses import dataclass


# Measures of a results row, in export order.  Thirteen are integer
# percentages or counts, SCORE5 is a mean on a 1-5 scale.
INT_MEASURES: tuple[str, ...] = (
    "answer1", "answer2", "answer3", "answer4", "answer5", "answer6", "answer7",
    "POSITIVE", "NEUTRAL", "NEGATIVE", "AGREE",
)
MEASURES: tuple[str, ...] = INT_MEASURES + ("SCORE5", "SCORE100", "ANSCOUNT")
DOUBLE_MEASURES: tuple[str, ...] = ("SCORE5",)

# Columns of the results export, in order, with their types.
RESULT_COLUMNS: tuple[tuple[str, str], ...] = (
    ("SURVEYR", "int"), ("LEVEL1ID", "int"), ("LEVEL2ID", "int"), ("LEVEL3ID", "int"),
    ("BYCOND", "string"), ("DEMCODE", "bigint"), ("DESCRIP_E", "string"),
    ("QUESTION", "string"), ("TITLE_E", "string"), ("TITLE_F", "string"),
    ("answer1", "int"), ("answer2", "int"), ("answer3", "int"), ("answer4", "int"),
    ("answer5", "int"), ("answer6", "int"), ("answer7", "int"),
    ("POSITIVE", "int"), ("NEUTRAL", "int"), ("NEGATIVE", "int"), ("AGREE", "int"),
    ("SCORE5", "double"), ("SCORE100", "int"), ("ANSCOUNT", "int"), ("DEPT_E", "string"),
)
RESULT_DDL = ", ".join(f"{name} {kind}" for name, kind in RESULT_COLUMNS)

# A result key names one wave, population and question.
RESULT_KEY: tuple[str, ...] = (
    "SURVEYR", "LEVEL1ID", "LEVEL2ID", "LEVEL3ID", "BYCOND", "DEMCODE", "QUESTION",
)

# Theme and subtheme labels carried from the taxonomy.
LABELS: tuple[str, ...] = ("INDICATORID", "INDICATORENG", "SUBINDICATORID", "SUBINDICATORENG")

# Scopes for the `by=` argument of the longitudinal operators.
POPULATION: tuple[str, ...] = ()
DEMOGRAPHIC_GROUP: tuple[str, ...] = ("BYCOND", "DEMCODE")
ORG_UNIT: tuple[str, ...] = ("LEVEL1ID", "LEVEL2ID", "LEVEL3ID")


@dataclass(frozen=True)
class SurveySpec:
    """Parameters of the longitudinal analysis.

    waves: the survey waves in order; consecutive entries form the delta pairs
        and every eligible question needs one score per wave.
    sentinel: the export's missing-value code in every measure.
    excluded_prefixes: question families left out of longitudinal work (the
        2024-only stress sub-questions).
    compared_waves: the two waves of the chi-square test.
    alpha: significance level of the chi-square test.
    """

    waves: tuple[int, ...] = (2019, 2020, 2022, 2024)
    sentinel: int = 9999
    excluded_prefixes: tuple[str, ...] = ("Q73",)
    compared_waves: tuple[int, int] = (2019, 2024)
    alpha: float = 0.05

    @property
    def wave_pairs(self) -> tuple[tuple[int, int], ...]:
        return tuple(zip(self.waves[:-1], self.waves[1:]))

    @property
    def n_waves(self) -> int:
        return len(self.waves)


DEFAULT_SPEC = SurveySpec()
