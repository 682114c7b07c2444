"""Independent DuckDB SQL for the queries whose result plain SQL can state.

Each ``operators/sql/<query>.sql`` file holds the final SELECT of one query; the shared
CTEs of ``star_schema.sql`` (typed staging, clean layer, dimensions, fact, RFM, order
summary) are put in front of it. The SQL runs over the source tables registered as
views under their own names and serves as a test oracle for the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent.parent / "operators" / "sql"
SHARED = "star_schema"


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--")).strip()


def with_shared(body: str) -> str:
    """A final SELECT over the shared star-schema CTEs, as one statement."""
    body = _strip_comments(body)
    if body.upper().startswith("WITH "):
        return body
    shared = _strip_comments((SQL_DIR / f"{SHARED}.sql").read_text())
    # A body that starts with a comma adds steps of its own.
    return f"WITH {shared}\n{body}"


def oracle_sql_for(name: str) -> str:
    return with_shared((SQL_DIR / f"{name}.sql").read_text())


def _load() -> dict[str, str]:
    return {p.stem: oracle_sql_for(p.stem) for p in sorted(SQL_DIR.glob("*.sql")) if p.stem != SHARED}


ORACLE_SQL: dict[str, str] = _load()
