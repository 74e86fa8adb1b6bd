"""Drift on real feature tables: binned KS tracks exact KS; self-comparison is clean."""

from __future__ import annotations

from churnwise.operators import drift
from churnwise.plans.drift import baseline_and_current
from churnwise.plans.features import feature_table
from churnwise.sources.schemas import CATEGORICAL_FEATURES, FEATURES

NUMERIC = [f for f in FEATURES if f not in CATEGORICAL_FEATURES]


def test_binned_ks_within_one_hundredth(spark, sf001):
    base, new = baseline_and_current(spark, sf001)
    exact = {r["feature"]: r["statistic"] for r in drift.ks_drift(base, new, NUMERIC).collect()}
    approx = {r["feature"]: r["statistic"]
              for r in drift.approx_ks_drift(base, new, NUMERIC).collect()}
    assert set(exact) == set(approx) == set(NUMERIC)
    assert max(abs(exact[f] - approx[f]) for f in NUMERIC) <= 0.01


def test_table_against_itself_has_no_drift(spark, sf001):
    table = feature_table(spark, sf001)
    details = drift.drift_details(table, table)
    summary = drift.drift_summary(details).first()
    assert summary["total_features_tested"] == 68
    assert (summary["features_with_drift"], summary["verdict"]) == (0, "no_drift")
    assert all(r["statistic"] == 0.0 and r["p_value"] == 1.0 for r in details.collect())
