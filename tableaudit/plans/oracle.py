"""Reference SQL for the queries whose result plain SQL can state exactly.

Each ``sql/<query>.sql`` file is DuckDB SQL over views named like the
tables; the tests run it beside the Spark job and compare the rows.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def reference_sql() -> dict[str, str]:
    """Query name to its reference SQL."""
    out = {}
    for name in sorted(os.listdir(SQL_DIR)):
        if name.endswith(".sql"):
            with open(os.path.join(SQL_DIR, name), encoding="utf-8") as fh:
                out[name[:-4]] = fh.read()
    return out
