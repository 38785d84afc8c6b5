"""Reference implementations of the jobs in plain DuckDB SQL over the source tables.

The tests compare job output against these statements, which are written for clarity rather than scale. In any
statement, ``$name`` expands to the contents of ``shared/name.sql``.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def load_job_statements() -> dict[str, str]:
    """Return the expanded SQL for each job that has a reference query, keyed by job name."""
    return {
        path.stem: _expand_sql_file(path) for path in sorted(_SQL_DIR.glob("*.sql"))
    }


def load_shared_statement(name: str) -> str:
    """Return the expanded SQL for the ``$name`` placeholder."""
    return _expand_sql_file(_SQL_DIR / "shared" / f"{name}.sql")


def _expand_sql_file(path: Path) -> str:
    template = path.read_text(encoding="utf-8")
    return re.sub(
        r"\$([a-z_0-9]+)", lambda match: load_shared_statement(match[1]), template
    )
