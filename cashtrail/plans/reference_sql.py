"""Plain-SQL reference definitions of the queries, for cross-checking.

Each ``sql/<query>.sql`` file holds the final SELECT of one query; it runs
after the shared layer definitions of ``sql/layers.sql`` (a WITH chain over
the raw tables registered under their own names).  The dialect is DuckDB's.
A file may start with ``, name AS (...)`` to add its own steps to the chain.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"
_LAYERS = "layers"


def with_layers(final_sql: str) -> str:
    """``final_sql`` (a SELECT, optionally preceded by ``, name AS (...)``) after the layer chain."""
    layers = (SQL_DIR / f"{_LAYERS}.sql").read_text().strip()
    return f"WITH {layers}\n{final_sql.strip()}\n"


def reference_sql(name: str) -> str | None:
    """The full reference SQL of query ``name``, or None if it has none."""
    path = SQL_DIR / f"{name}.sql"
    if name == _LAYERS or not path.exists():
        return None
    return with_layers(path.read_text())


def reference_queries() -> list[str]:
    """Names of the queries that have a reference SQL definition."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != _LAYERS)
