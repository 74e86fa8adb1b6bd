"""DuckDB statements that state, independently of Spark, what some jobs return.

Each file is named for the job it checks and reads the raw tables as views
named after them.  Statements over the churn feature table write
``{feature_table}`` where that table belongs, or ``WITH {feature_parts}``
to use its intermediate per-group tables; they are replaced by the shared
statements in ``_feature_table.sql`` and ``_feature_parts.sql``.  The tests run both and
compare the rows.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(os.path.abspath(__file__))


def available() -> list[str]:
    """Names of the jobs that have a statement."""
    return sorted(f[:-4] for f in os.listdir(_HERE)
                  if f.endswith(".sql") and not f.startswith("_"))


def _read(name: str) -> str:
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def load(name: str) -> str:
    """The statement checking job ``name``."""
    text = _read(name)
    if "{feature_table}" in text:
        text = text.replace("{feature_table}", _read("_feature_table"))
    if "{feature_parts}" in text:
        text = text.replace("{feature_parts}", _read("_feature_parts"))
    return text
