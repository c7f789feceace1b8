"""Reference SQL for the reports, one ``<query>.sql`` file beside each operator module.

Each file states a report's result in plain SQL over the stored tables
(registered as views under their names), independently of the DataFrame
code, so the tests can compare the two on DuckDB.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "operators"


def oracle_queries() -> dict[str, str]:
    """``{query name: SQL}`` for every report that has reference SQL."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
