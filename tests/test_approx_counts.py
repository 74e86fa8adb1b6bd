"""Approximate distinct counts stay within 5% of the exact counts for every account."""

from __future__ import annotations

from pyspark.sql import functions as F

from churnwise.operators.features import attributed_usage_rollup
from churnwise.plans.features import approx_usage_distinct_counts
from churnwise.sources.raw import ChurnTables


def test_within_five_percent(spark, sf001):
    t = ChurnTables(spark, sf001)
    exact = attributed_usage_rollup(t.usage, t.subscriptions).groupBy("account_id").agg(
        F.count_distinct("feature_name").alias("f"), F.count_distinct("usage_date").alias("d"))
    approx = approx_usage_distinct_counts(spark, sf001)
    joined = exact.join(approx, "account_id", "full_outer").collect()
    assert joined
    for r in joined:
        assert r["approx_features"] is not None and r["f"] is not None
        assert abs(r["approx_features"] - r["f"]) <= 0.05 * max(r["f"], 1)
        assert abs(r["approx_active_days"] - r["d"]) <= 0.05 * max(r["d"], 1)
