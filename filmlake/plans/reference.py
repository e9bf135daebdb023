"""Reference SQL (DuckDB dialect) that states what the star-based tables hold.

It is used to test the Spark jobs: the same raw tables are registered as views
and the reference result is compared with the job's output.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def star_sql(final_select: str) -> str:
    """The common star definitions followed by a query's final SELECT."""
    return (_HERE / "star.sql").read_text() + "\n" + final_select
