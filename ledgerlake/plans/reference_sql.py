"""Reference SQL of the jobs, for cross-checking results in another engine.

Each ``sql/NAME.sql`` file states, as one standalone SELECT over the feed's
tables (registered as views under their table names), what job ``NAME``
returns.  The statements are written for DuckDB and share no code with the
Spark jobs, so agreement between the two is a meaningful test.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def load(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def all_statements() -> dict[str, str]:
    return {n: load(n) for n in names()}
