"""Helpers shared by the tests: DuckDB views over the input tables, result
comparison, and builders for small hand-made result rows."""

from __future__ import annotations

import math

import duckdb

from wavescope.spec import RESULT_COLUMNS, RESULT_DDL


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("survey_results", "question_taxonomy", "result_files"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def rows_of(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)


def sql_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [c[0] for c in cur.description]
    return cols, sorted((tuple(_norm(x) for x in r) for r in cur.fetchall()), key=_key)


def assert_same(df, con, sql: str) -> None:
    cols, expected = sql_rows(con, sql)
    assert list(df.columns) == cols
    got = rows_of(df)
    assert len(got) == len(expected)
    assert got == expected


def result_row(**values) -> tuple:
    """A results-export row (25 columns); unnamed columns take plain values.
    Made up for the tests."""
    base = {
        "SURVEYR": 2019, "LEVEL1ID": 0, "LEVEL2ID": 0, "LEVEL3ID": 0, "BYCOND": None, "DEMCODE": None,
        "DESCRIP_E": None, "QUESTION": "Q01", "TITLE_E": "A question", "TITLE_F": "Une question",
        "answer1": 20, "answer2": 20, "answer3": 20, "answer4": 20, "answer5": 20, "answer6": None,
        "answer7": None, "POSITIVE": 40, "NEUTRAL": 20, "NEGATIVE": 40, "AGREE": 40, "SCORE5": 3.0,
        "SCORE100": 50, "ANSCOUNT": 100, "DEPT_E": "All respondents",
    }
    base.update(values)
    return tuple(base[name] for name, _ in RESULT_COLUMNS)


def results_df(spark, rows):
    return spark.createDataFrame(rows, RESULT_DDL)


TAXONOMY_DDL = (
    "SURVEYR int, LEVEL1ID string, BYCOND string, QUESTION string, TITLE_E string, TITLE_F string, "
    "INDICATORID int, INDICATORENG string, INDICATORFRA string, SUBINDICATORID int, SUBINDICATORENG string, "
    "SUBINDICATORFRA string, SCORE100 int"
)


def taxonomy_df(spark, rows):
    """rows: (QUESTION, TITLE_E, INDICATORID, INDICATORENG, SUBINDICATORID, SUBINDICATORENG)."""
    full = [(2024, "00", None, q, t, None, i, ie, None, s, se, None, 50) for q, t, i, ie, s, se in rows]
    return spark.createDataFrame(full, TAXONOMY_DDL)
