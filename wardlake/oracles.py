"""Access to the reference SQL texts that sit beside the operators (``operators/sql``).

Each file states in DuckDB SQL, over the raw tables registered as views under
their names, what one job returns; the tests compare the job with it.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def sql_text(relative: str) -> str:
    """Text of the .sql file at ``relative`` inside the package."""
    return (_ROOT / relative).read_text()
