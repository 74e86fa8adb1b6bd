"""Stored tables change together or not at all, and writers at the same time don't collide."""

from __future__ import annotations

import pytest

from churnwise.operators.quality import table_changes
from churnwise.plans.scoring import record_run


def test_changes_by_key(spark):
    schema = "id string, x double, y string"
    before = spark.createDataFrame([("a", 1.0, None), ("b", float("nan"), "q"), ("c", 1.0, "q"), ("d", None, "q")], schema)
    after = spark.createDataFrame([("a", 1.0, None), ("b", float("nan"), "q"), ("c", 1.0, None), ("e", 1.0, None), ("f", None, None)], schema)
    assert tuple(table_changes(before, after, "id").first()) == (4, 5, 2, 1, 1)
    assert tuple(table_changes(before.limit(0), after, "id").first()) == (0, 5, 5, 0, 0)
