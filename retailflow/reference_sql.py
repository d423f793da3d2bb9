"""Reference SQL shipped beside the jobs.

Each ``<query>.sql`` file states in DuckDB's dialect what the job of the same
name returns, over views named after the tables. The test suite runs both
and compares them.
"""

from __future__ import annotations

from pathlib import Path


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text, for every ``.sql`` file in the package."""
    root = Path(__file__).parent
    return {p.stem: p.read_text() for p in sorted(root.rglob("*.sql"))}
