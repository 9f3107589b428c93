"""Expected results of the jobs as DuckDB SQL, kept beside the job code as ``<name>.sql``.

Each statement states what a job returns over the tables registered as views
under their own names; the test suite runs it with DuckDB and compares the
rows with the Spark job's.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def sql_job_names() -> list[str]:
    """Names of the jobs whose result is stated in SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def expected_sql(name: str) -> str:
    """The SQL stating what job ``name`` returns."""
    return (_HERE / f"{name}.sql").read_text()
