"""Reference SQL that states, over the same tables, what some jobs return.

Each ``operators/sql/<name>.sql`` file is a plain DuckDB query over views
named after the tables. The test suite runs it beside the Spark job and
compares the results; it documents the job's contract in another engine.
"""

from __future__ import annotations

import os

_SQL_DIR = os.path.join(os.path.dirname(__file__), "operators", "sql")


def names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_SQL_DIR) if f.endswith(".sql"))


def load(name: str) -> str:
    with open(os.path.join(_SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()
