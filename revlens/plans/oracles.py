"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each file in ``sql/`` is named after the job it describes and reads the
input tables as views named after them. The SQL is an independent
statement of the result, used to test the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def load_oracles() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}


ORACLES = load_oracles()
