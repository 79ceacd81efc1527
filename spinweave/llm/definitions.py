"""Reference queries in DuckDB SQL, used to validate job output."""

from __future__ import annotations

from pathlib import Path


def load_sql_definition(name: str) -> str:
    """Load the query in `sql/<name>.sql`, which reads only the `documents` table."""
    return (Path(__file__).parent / "sql" / f"{name}.sql").read_text(encoding="utf-8")
