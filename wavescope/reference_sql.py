"""DuckDB reference queries kept beside the operators they describe.

Each `sql/NAME.sql` file states in plain SQL, over views named
survey_results, question_taxonomy and result_files, what one operator
returns.  The tests run both and compare the results.
"""

from __future__ import annotations

from importlib import resources


def load_sql(package: str, name: str) -> str:
    """The reference query `name` of subpackage `package` (operators, plans, sources)."""
    return resources.files(f"wavescope.{package}").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
