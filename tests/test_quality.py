"""Key, orphan and column checks on small tables with planted problems."""

from __future__ import annotations

from churnwise.operators import quality
from churnwise.sources.schemas import RAW_SCHEMAS


def empty(spark, name):
    return spark.createDataFrame([], RAW_SCHEMAS[name])


def test_keys_and_orphans(spark):
    acc = spark.createDataFrame(
        [("A1", "n", "FinTech", "US", None, "ads", "Pro", 1, False, False),
         ("A1", "n", "FinTech", "US", None, "ads", "Pro", 1, False, False),
         ("A1", "m", "FinTech", "US", None, "ads", "pro", -2, False, True),
         (None, "x", "Retail", None, None, None, None, None, None, None)],
        RAW_SCHEMAS["accounts"])
    subs = spark.createDataFrame(
        [("S1", "A1", None, None, None, None, None, None, None, None, None, None, None, None),
         ("S2", "A9", None, None, None, None, None, None, None, None, None, None, None, None),
         ("S3", "A9", None, None, None, None, None, None, None, None, None, None, None, None),
         ("S4", None, None, None, None, None, None, None, None, None, None, None, None, None)],
        RAW_SCHEMAS["subscriptions"])
    tables = {"accounts": acc, "subscriptions": subs,
              "feature_usage": empty(spark, "feature_usage"),
              "support_tickets": empty(spark, "support_tickets"),
              "churn_events": empty(spark, "churn_events")}
    kv = {(r[0], r[1]): (r[2], r[3]) for r in quality.key_violations(tables).collect()}
    assert kv == {("accounts", "A1"): (3, 2), ("accounts", None): (1, 1)}
    orphans = {(r[0], r[1]): r[2] for r in quality.orphan_rows(tables).collect()}
    assert orphans == {("subscriptions", "A9"): 2}
    checks = {(r[0], r[1]): (r[2], r[3], r[4])
              for r in quality.column_quality_checks(tables).collect()}
    assert checks[("accounts", "plan_tier")] == (4, 1, 1)
    assert checks[("accounts", "industry")] == (4, 0, 1)
    assert checks[("accounts", "seats")] == (4, 1, 1)
    assert checks[("accounts", "account_id")] == (4, 1, 0)
