"""Reference SQL of the jobs, kept in ``.sql`` files beside the job modules.

Each file states, in DuckDB SQL over the input tables registered as views
under their own names, what one job returns. Tests compare the jobs with it.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def load_reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}


REFERENCE_SQL = load_reference_sql()
