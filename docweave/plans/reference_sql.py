"""Reference SQL: an independent DuckDB statement of what a job returns.

Each ``sql/<job>.sql`` file states, over the input tables registered as views
under their own names, the exact result of the job of the same name.  The
test suite runs both and compares them; jobs whose result is approximate or
depends on parsing Word files have no SQL here and are tested by other means.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")


def reference_sql() -> dict[str, str]:
    """``{job name: SQL text}`` for every job with a reference statement."""
    out = {}
    for name in sorted(os.listdir(SQL_DIR)):
        if name.endswith(".sql"):
            with open(os.path.join(SQL_DIR, name), encoding="utf-8") as fh:
                out[name[:-4]] = fh.read()
    return out
