"""Reference SQL of the queries whose result SQL can state, one file per query.

The statements run on DuckDB over the input tables registered as views
under their own names; tests compare each query's rows with them.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def load(name: str) -> str:
    """The reference SQL for query ``name``."""
    return (_HERE / f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
