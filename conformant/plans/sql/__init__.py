"""SQL statements stating, independently of the DataFrame code, what several queries return.

``silver_layer.sql`` defines the Silver tables over the raw feeds as a WITH
list for DuckDB; each ``<query>.sql`` file is the final SELECT of one query.
The test suite runs them with DuckDB over the same feeds and compares.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).resolve().parent


def names() -> list[str]:
    """Queries that have a statement."""
    return sorted(p.stem for p in HERE.glob("*.sql") if p.stem != "silver_layer")


def statement(name: str) -> str:
    """Full DuckDB statement of a query over views named after the raw feeds."""
    prefix = (HERE / "silver_layer.sql").read_text()
    body = (HERE / f"{name}.sql").read_text()
    return prefix.rstrip() + "\n" + body
