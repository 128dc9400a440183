"""Reference SQL for the queries whose result plain SQL can state.

Each ``sql/<query>.sql`` file computes the same rows as the job of that name, over the
tables registered as views under their own names. The tests run them in DuckDB and
compare.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
