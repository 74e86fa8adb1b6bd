"""Monthly movement of revenue, churn reasons and retention on hand-worked rows."""

from __future__ import annotations

import datetime as dt

from churnwise.operators import movement
from churnwise.sources.raw import clean_subscriptions
from tests.helpers import csv_table

SUBSCRIPTIONS = """
subscription_id,account_id,start_date,end_date,mrr_amount
S1,A1,2024-09-10,2024-11-05,100
S2,A1,2024-10-01,,50
S3,A2,2024-09-30,2024-10-31,30
S4,A2,2024-12-31,,40.5
S5,A3,2024-10-05,2024-10-20,999
S6,,2024-09-01,,7
S7,A4,2025-01-01,,7
S8,A5,2024-12-01,,
"""


def test_revenue_movement(spark):
    subs = clean_subscriptions(csv_table(spark, "subscriptions", SUBSCRIPTIONS))
    rows = sorted(tuple(r) for r in movement.monthly_revenue_movement(subs).collect())
    # month, opening, new, expansion, contraction, lost, closing, lost accounts
    assert rows == [
        (dt.date(2024, 9, 1), 0.0, 130.0, 0.0, 0.0, 0.0, 130.0, 0),
        (dt.date(2024, 10, 1), 130.0, 0.0, 50.0, 0.0, 30.0, 150.0, 1),
        (dt.date(2024, 11, 1), 150.0, 0.0, 0.0, 100.0, 0.0, 50.0, 0),
        (dt.date(2024, 12, 1), 50.0, 40.5, 0.0, 0.0, 0.0, 90.5, 0)]
    assert movement.monthly_revenue_movement(subs.limit(0)).count() == 0


def test_churn_reasons(spark):
    events = csv_table(spark, "churn_events", """
churn_event_id,account_id,churn_date,reason_code,refund_amount_usd,is_reactivation
E1,A1,2024-09-10,price,10.5,false
E2,A1,2024-09-30,price,,true
E3,A9,2024-09-30,price,-2,
E4,A2,,unknown,0,false
E5,A2,,,5,true
""")
    rows = {(r["month"], r["reason_code"]): tuple(r)[2:] for r in movement.churn_event_reasons(events).collect()}
    assert rows == {(dt.date(2024, 9, 1), "price"): (2, 1, 1, 8.5), (None, "unknown"): (1, 0, 0, 0.0),
                    (None, None): (0, 1, 1, 5.0)}


def test_retention(spark):
    accounts = csv_table(spark, "accounts", """
account_id,signup_date
A1,2024-11-02
A2,2024-11-30
A3,2025-01-01
A4,
""")
    subs = csv_table(spark, "subscriptions", "subscription_id,account_id\nS1,A1\nS2,A1\nS3,A2\nS4,A3")
    usage = csv_table(spark, "feature_usage", """
usage_id,subscription_id,usage_date
U1,S1,2024-12-01
U2,S2,2024-12-31
U3,S3,2024-10-31
U4,S3,2025-01-01
U5,S9,2024-12-01
""")
    rows = sorted(tuple(r) for r in movement.signup_cohort_retention(accounts, subs, usage).collect())
    month = dt.date(2024, 11, 1)
    assert rows == [(month, 0, 2, 0, 0.0), (month, 1, 2, 1, 0.5)]
