"""Survival of subscriptions and early adoption on hand-worked rows."""

from __future__ import annotations

from churnwise.operators import lifetimes
from churnwise.sources.raw import clean_subscriptions
from tests.helpers import csv_table


def test_survival_counts_running_subscriptions_as_seen(spark):
    subs = clean_subscriptions(csv_table(spark, "subscriptions", """
subscription_id,start_date,end_date,plan_tier
S1,2024-12-01,2024-12-11,Pro
S2,2024-12-01,2024-12-11,Pro
S3,2024-12-16,,Pro
S4,2024-12-11,2024-12-31,Pro
S5,2024-12-26,tbd,Pro
S6,2024-12-10,2024-12-10,
S7,2024-12-10,2024-12-09,
S8,,2024-12-09,
S9,2025-01-01,2025-01-02,Pro
S10,2024-12-21,2025-01-02,Basic
"""))
    rows = sorted(map(tuple, lifetimes.subscription_survival(subs).collect()), key=str)
    # plan tier, days, at risk, ended, survival; S10 still runs, so Basic has no end
    assert rows == [("Pro", 10, 4, 2, 0.5), ("Pro", 20, 1, 1, 0.0), (None, 0, 1, 1, 0.0)]
    assert lifetimes.subscription_survival(subs.limit(0)).count() == 0


def test_only_early_use_adopts_a_feature(spark):
    accounts = csv_table(spark, "accounts", """
account_id,signup_date,churn_flag
A1,2024-01-01,true
A2,2024-01-01,false
A3,2024-10-02,true
A4,2024-10-03,true
A5,,true
A6,2024-01-01,
""")
    subs = csv_table(spark, "subscriptions", "subscription_id,account_id\nS1,A1\nS2,A2\nS3,A3\nS4,A4\nS6,A6\nS7,")
    usage = csv_table(spark, "feature_usage", """
usage_id,subscription_id,usage_date,feature_name
U1,S1,2024-01-01,export
U2,S1,2024-02-01,export
U3,S2,2024-03-31,export
U4,S2,2024-03-30,search
U5,S3,2024-10-01,search
U6,S4,2024-10-03,search
U7,S7,2024-10-03,search
U8,S1,2024-01-05,search
U9,S3,2024-10-05,search
U10,S3,2024-10-05,
""")
    rows = {r[0]: tuple(r)[1:] for r in lifetimes.feature_adoption_churn(accounts, subs, usage).collect()}
    assert rows == {"export": (1, 2, 1.0, 0.5), "search": (3, 0, 2 / 3, None)}
    assert lifetimes.feature_adoption_churn(accounts.limit(0), subs, usage).count() == 0
