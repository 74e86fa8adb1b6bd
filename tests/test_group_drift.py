"""Drift of each group against one baseline equals the plain test of that group alone."""

from __future__ import annotations

import random

from churnwise.functions import stats
from churnwise.operators import drift


def test_each_group_as_if_tested_alone(spark):
    rng = random.Random(5)
    base = [(round(rng.gauss(0, 1), 1), rng.randint(0, 1), 1.0) for _ in range(200)]
    groups = {name: [(round(rng.gauss(shift, 1), 1), rng.randint(0, kinds), None) for _ in range(size)]
              for name, shift, kinds, size in (("a", 0, 1, 40), ("b", 1, 2, 90), ("c", 0, 0, 1))}
    columns, features = "x double, kind double, gone double", ["x", "kind", "gone"]

    def table(rows):
        return spark.createDataFrame([tuple(None if v is None else float(v) for v in r) for r in rows], columns)

    values = spark.createDataFrame(
        [(g, f, None if v is None else float(v)) for g, rows in groups.items() for r in rows
         for f, v in zip(features, r)], "team string, feature string, value double")
    got = {(r["team"], r["feature"]): r for r in drift.drift_by_group(
        table(base), values, "team", features, categorical=["kind"]).collect()}
    assert len(got) == 9
    for name, rows in groups.items():
        for row in drift.drift_details(table(base), table(rows), categorical=["kind"]).collect():
            same = got[name, row["feature"]]
            for column in ("test", "statistic", "p_value", "drift_detected"):
                assert same[column] == row[column], (name, row, same)
            assert same["value_count"] == (0 if row["feature"] == "gone" else len(rows))


def test_closed_form_for_equal_sizes():
    # 3 against 3 values wholly apart: 2 of the 20 orders are as extreme
    assert abs(stats.ks_equal_sizes_pvalue(1.0, 3) - 0.1) < 1e-12
    # against the walk over all orders, which takes unequal sizes too
    near = stats.ks_exact_pvalue(0.2, 400, 405)
    assert abs(stats.ks_equal_sizes_pvalue(0.2, 400) - near) < 1e-4
    assert stats.ks_equal_sizes_pvalue(0.0, 5) == 1.0
