"""Finished reports and jobs: functions of (SparkSession, input folder) returning a DataFrame.

Next to the report modules lie ``.sql`` files: the same reports written as
plain SQL over the input tables (registered as views under their names).
They state what a report returns and serve as independent checks of it.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def report_sql(name: str) -> str:
    """Text of the plain-SQL statement of report ``name``."""
    return (_HERE / f"{name}.sql").read_text(encoding="utf-8")


def report_sql_names() -> list[str]:
    """Names of all reports that have a plain-SQL statement."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
