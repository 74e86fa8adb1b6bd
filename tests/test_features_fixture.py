"""Feature values on a four-account table worked out by hand."""

from __future__ import annotations

import pytest

from churnwise.operators.features import assemble_feature_table
from churnwise.sources.raw import clean_feature_usage, clean_subscriptions, clean_support_tickets
from tests.helpers import csv_table

ACCOUNTS = """
account_id,account_name,industry,country,signup_date,referral_source,plan_tier,seats,is_trial,churn_flag
A1,Alpha,FinTech,US,2023-12-31,organic,Pro,10,false,false
A2,Beta,EdTech,DE,2024-10-02,ads,Basic,0,true,true
A3,Gamma,DevTools,US,2024-12-31,partner,Enterprise,5,false,false
A4,Delta,FinTech,FR,2024-01-01,ads,Basic,2,false,true
"""
SUBSCRIPTIONS = """
subscription_id,account_id,start_date,end_date,plan_tier,seats,mrr_amount,arr_amount,is_trial,upgrade_flag,downgrade_flag,churn_flag,billing_frequency,auto_renew_flag
S1,A1,2024-01-01,2024-10-01,Basic,5,100,1200,true,false,false,false,annual,true
S2,A1,2024-10-02,,Pro,10,600,7200,false,true,false,false,monthly,false
S3,A2,2024-10-02,,Basic,1,0,0,true,false,true,true,monthly,true
S4,A4,2024-01-01,,Basic,2,50,600,false,false,false,true,annual,true
"""
USAGE = """
usage_id,subscription_id,usage_date,feature_name,usage_count,usage_duration_secs,error_count,is_beta_feature,source_file,source_line
U1,S1,2024-07-03,f1,2,600,1,false,usage_20240703_01.csv,2
U2,S1,2024-07-04,f1,4,1200,0,false,usage_20240704_01.csv,2
U3,S1,2024-10-01,f2,6,1200,0,true,usage_20241001_01.csv,2
U4,S2,2024-10-02,f1,8,600,2,false,usage_20241002_01.csv,2
U4,S2,2024-12-01,f3,9,9999,9,true,usage_20241201_01.csv,2
U5,S3,2024-12-31,f1,1,100,0,false,usage_20241231_01.csv,2
U6,S4,2024-08-01,f1,1,600,0,false,usage_20240801_01.csv,2
"""
TICKETS = """
ticket_id,account_id,submitted_at,closed_at,resolution_time_hours,priority,first_response_time_minutes,satisfaction_score,escalation_flag
T1,A1,2024-08-01 00:00:00,2024-08-02 00:00:00,24,high,30,4,false
T2,A1,2024-12-30 10:00:00,,,low,60,,true
T3,A1,2024-10-02 00:00:00,2024-10-02 12:00:00,12,urgent,10,3,false
T4,A2,2024-12-31 10:00:00,2024-12-31 12:00:00,2,medium,5,,false
"""

EXPECTED = {
    "tenure_days": (366, 90, 0, 365),
    "is_new_customer": (0, 1, 1, 0),
    "is_established": (1, 0, 0, 1),
    "avg_mrr": (350, 0, 0, 50),
    "mrr_change_ratio": (5, 1, 0, 1),
    "sub_velocity": (0.5, 1, 0, 0),
    "latest_plan_tier": (1, 0, 0, 0),
    "total_usage_minutes": (60, 1.67, 0, 10),
    "recent_error_rate": (2, 0, 0, 0),
    "usage_trend_ratio": (0.25, 1, 0, 1),
    "feature_diversity_trend": (0.5, 1, 0, 1),
    "avg_satisfaction": (3.5, 0, 0, 0),
    "high_priority_ratio": (0.6667, 0, 0, 0),
    "days_since_last_ticket": (0, -1, 0, 0),
    "ticket_trend_ratio": (2, 1, 0, 0),
    "frustration_score": (0.0123, 0.2432, 0, 0),
    "revenue_risk_score": (0.7479, 0, 0, 0),
    "tickets_per_tenure_day": (0.008197, 0.011111, 0, 0),
    "usage_per_seat": (6, 1.67, 0, 5),
}


@pytest.fixture(scope="module")
def table(spark):
    ft = assemble_feature_table(
        csv_table(spark, "accounts", ACCOUNTS),
        clean_subscriptions(csv_table(spark, "subscriptions", SUBSCRIPTIONS)),
        clean_feature_usage(csv_table(spark, "feature_usage", USAGE)),
        clean_support_tickets(csv_table(spark, "support_tickets", TICKETS)),
        as_of="2024-12-31", window=90)
    return {r["account_id"]: r for r in ft.collect()}


@pytest.mark.parametrize("feature", sorted(EXPECTED))
def test_feature_values(table, feature):
    got = tuple(table[a][feature] for a in ("A1", "A2", "A3", "A4"))
    assert got == pytest.approx(EXPECTED[feature], abs=1e-9), feature


def test_every_account_has_a_row_with_68_features(table):
    assert sorted(table) == ["A1", "A2", "A3", "A4"]
    assert len(table["A3"]) == 70
    assert all(v is not None for r in table.values() for v in r.asDict().values())
