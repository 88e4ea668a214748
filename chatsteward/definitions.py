"""Reference DuckDB SQL defining each job's exact output for the example site, over the raw export tables.

The files are in the `sql` directory next to the jobs, and the tests compare each job against its definition.
Within a file, `$name` expands to the contents of `name.sql`.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/**/*.sql")}


def list_defined_jobs() -> list[str]:
    """Return the names of jobs that have a SQL definition, excluding the fragments in `parts`."""
    return sorted(
        name for name, path in _SQL_FILES.items() if path.parent.name == "sql"
    )


def load_sql_definition(name: str) -> str:
    return expand_sql_includes(_SQL_FILES[name].read_text(encoding="utf-8"))


def expand_sql_includes(sql: str) -> str:
    return re.sub(r"\$([a-z_]+)", lambda match: load_sql_definition(match[1]), sql)
