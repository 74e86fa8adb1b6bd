"""Drift tests: worked examples, laws, and the binned estimate against the exact one."""

from __future__ import annotations

import random

import pytest

from churnwise.functions import stats
from churnwise.operators import drift


def table(spark, values, name="x"):
    return spark.createDataFrame([(float(v) if v is not None else None,) for v in values],
                                 f"{name} double")


@pytest.mark.parametrize("a, b, d, p", [
    (range(1, 6), range(6, 11), 1.0, 0.0079),
    (range(1, 6), range(3, 8), 0.4, 0.8730),
    ([1, 1, 2, 2], [1, 2, 2, 2], 0.25, 1.0),
])
def test_ks_examples(spark, a, b, d, p):
    row = drift.ks_drift(table(spark, a), table(spark, b), ["x"]).first()
    assert (row["statistic"], row["p_value"]) == (d, p)


def test_ks_laws(spark):
    rng = random.Random(3)
    a = [round(rng.gauss(0, 1), 1) for _ in range(300)] + [None, None]
    b = [round(rng.gauss(0.3, 1), 1) for _ in range(250)]
    ab = drift.ks_drift(table(spark, a), table(spark, b), ["x"]).first()
    ba = drift.ks_drift(table(spark, b), table(spark, a), ["x"]).first()
    assert ab == ba
    same = drift.ks_drift(table(spark, a), table(spark, a), ["x"]).first()
    assert (same["statistic"], same["p_value"], same["drift_detected"]) == (0.0, 1.0, False)
    empty = drift.ks_drift(table(spark, a), table(spark, [None]), ["x"]).first()
    assert (empty["statistic"], empty["p_value"], empty["drift_detected"]) == (0.0, 1.0, False)
    approx = drift.approx_ks_drift(table(spark, a), table(spark, b), ["x"]).first()
    assert abs(approx["statistic"] - ab["statistic"]) <= 0.01


def test_chi2_examples(spark):
    a = table(spark, [0] * 30 + [1] * 10)
    b = table(spark, [0] * 20 + [1] * 20)
    row = drift.chi2_drift(a, b, ["x"]).first()
    assert (row["statistic"], row["p_value"], row["drift_detected"]) == (4.32, 0.0377, True)
    a3 = table(spark, [0] * 10 + [1] * 20 + [2] * 30)
    b3 = table(spark, [0] * 30 + [1] * 20 + [2] * 10)
    row = drift.chi2_drift(a3, b3, ["x"]).first()
    assert (row["statistic"], row["p_value"]) == (20.0, 0.0)
    one = drift.chi2_drift(table(spark, [1, 1]), table(spark, [1]), ["x"]).first()
    assert (one["statistic"], one["p_value"], one["drift_detected"]) == (0.0, 1.0, False)


def test_pvalue_helpers():
    assert round(stats.chi2_sf(5.3333, 1), 4) == 0.0209
    assert stats.ks_pvalue(0.0, 10, 10) == 1.0
    assert abs(stats.ks_exact_pvalue(0.05, 300, 200) - stats.ks_asymptotic_pvalue(0.05, 300, 200)) < 0.02


def test_verdict_rules(spark):
    rows = [(f"f{i}", i + 1, "kolmogorov_smirnov", 0.0, 0.5, i < 7) for i in range(68)]
    details = spark.createDataFrame(rows, "feature string, ordinal int, test string, "
                                          "statistic double, p_value double, "
                                          "drift_detected boolean")
    s = drift.drift_summary(details).first()
    assert (s["features_with_drift"], s["drift_ratio"], s["verdict"]) == (7, 0.1029, "moderate_drift")
    assert s["drifted_features"] == [f"f{i}" for i in range(7)]
