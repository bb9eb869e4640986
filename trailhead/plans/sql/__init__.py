"""Reference SQL for queries whose result plain SQL can state, one ``<query>.sql`` file each.

The files run on DuckDB over the archive's tables registered as views under their
own names; the tests compare each Spark job with its reference result.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Query name -> reference SQL text."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
