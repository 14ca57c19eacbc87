"""Reference SQL (DuckDB dialect) stating what the jobs return.

Each ``plans/sql/<name>.sql`` reads the tables as views named after them.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
