"""DataFrame operators: each takes DataFrames and returns a lazy DataFrame.

Beside the modules lie ``<query>.sql`` files: DuckDB statements over the stored
tables (as views under their own names) that state what a query returns. Tests
compare the Spark jobs with them.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The DuckDB statement that states what query ``name`` returns."""
    return (SQL_DIR / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
