"""SQL statements of what the reports return, for checking them on another engine.

Each ``sql/<report>.sql`` states what the report of the same name returns,
over views named after the tables (``complaints``, ``incident_history``,
``areas``, ``taxonomy``, ``shapes``). The SQL is plain enough to run on an
embedded engine such as DuckDB; the areas view must list rows in file order.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def report_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def all_report_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
