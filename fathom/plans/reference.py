"""Reference SQL that states what some jobs return, for testing them in another engine.

Each ``sql/<name>.sql`` file is plain SQL over the tables registered as
views under their names; it restates a job's result independently of the
Spark code (written for DuckDB's dialect).
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    """The text of ``sql/<name>.sql``."""
    return (SQL_DIR / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
