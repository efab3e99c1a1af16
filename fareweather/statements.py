"""Reference SQL queries for the jobs, in DuckDB's dialect.

Each query is named after its job and lives in the ``sql`` folder next to it. The queries favor
simplicity over scalability, and the tests compare every job's output with its reference query.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE = Path(__file__).parent


def load_all() -> dict[str, str]:
    """Map each job name to its full SQL query over views named after the input tables."""
    shared_sql = (_PACKAGE / "sql" / "cleaned_inputs.sql").read_text(encoding="utf-8")
    return {
        path.stem: f"{shared_sql}\nSELECT * FROM (\n{path.read_text(encoding='utf-8')})"
        for path in sorted(_PACKAGE.glob("*/sql/*.sql"))
    }
