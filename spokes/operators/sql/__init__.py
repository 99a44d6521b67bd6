"""Reference SQL (DuckDB dialect) stating what each query returns.

Each ``<query>.sql`` file is one SELECT over views named after the input
tables (``trips``, ``trip_files``, ``route_cache``, ``route_fetches``).  The
tests run it in DuckDB and compare with the Spark result.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def sql_text(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def sql_texts() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
