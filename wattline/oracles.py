"""Reference SQL (DuckDB dialect) stating what some jobs return, over the
input tables registered as views under their names.  The statements live in
``plans/sql/<job>.sql``; tests compare the Spark jobs with them."""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "plans", "sql")


def load_oracles() -> dict[str, str]:
    out = {}
    for f in sorted(os.listdir(SQL_DIR)):
        if f.endswith(".sql"):
            with open(os.path.join(SQL_DIR, f)) as fh:
                out[f[:-4]] = fh.read()
    return out


ORACLE_SQL: dict[str, str] = load_oracles()
