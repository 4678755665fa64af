"""Reference SQL statements of the queries, for checking the Spark plans.

Each statement is the shared star-schema prelude (``sql/star.sql``) plus a
query-specific final part (``sql/<query>.sql``), written in DuckDB's
dialect over views named like the source tables.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    star = (SQL_DIR / "star.sql").read_text()
    return star + "\n" + (SQL_DIR / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != "star")
