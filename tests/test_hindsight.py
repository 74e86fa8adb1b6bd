"""Backtest tables know nothing that came after their date."""

from __future__ import annotations

import datetime as dt

from churnwise.operators.features import assemble_feature_table, feature_table_as_known
from churnwise.plans import backtest
from churnwise.sources.raw import clean_feature_usage, clean_subscriptions, clean_support_tickets
from tests.helpers import csv_table
from tests.test_features_fixture import ACCOUNTS, SUBSCRIPTIONS, TICKETS, USAGE

DATE = dt.date(2024, 9, 30)
# the same tables as they stood on that date
SUBSCRIPTIONS_THEN = """
subscription_id,account_id,start_date,end_date,plan_tier,seats,mrr_amount,arr_amount,is_trial,upgrade_flag,downgrade_flag,churn_flag,billing_frequency,auto_renew_flag
S1,A1,2024-01-01,,Basic,5,100,1200,true,false,false,false,annual,true
S4,A4,2024-01-01,,Basic,2,50,600,false,false,false,true,annual,true
"""
OPEN_TICKET = "T5,A4,2024-09-30 23:00:00,{closed},{hours},low,5,{score},true\n"


def tables(spark, subscriptions, usage, tickets):
    return (csv_table(spark, "accounts", ACCOUNTS),
            clean_subscriptions(csv_table(spark, "subscriptions", subscriptions)),
            clean_feature_usage(csv_table(spark, "feature_usage", usage)),
            clean_support_tickets(csv_table(spark, "support_tickets", tickets)))


def test_features_equal_those_of_the_tables_as_they_stood(spark):
    later = tables(spark, SUBSCRIPTIONS, USAGE, TICKETS + OPEN_TICKET.format(
        closed="2024-10-01 01:00:00", hours=2, score=5))
    usage = [line for line in USAGE.splitlines() if not line[6:16] > "2024-09-30" or line.startswith("usage")]
    tickets = "\n".join(TICKETS.strip().splitlines()[:2]) + "\n" + OPEN_TICKET.format(closed="", hours="", score="")
    then = tables(spark, SUBSCRIPTIONS_THEN, "\n".join(usage), tickets)
    got = {r["account_id"]: r for r in feature_table_as_known(*later, [DATE, dt.date(2024, 12, 31)])
           .where(f"as_of_date = '{DATE}'").drop("as_of_date").collect()}
    assert got == {r["account_id"]: r for r in assemble_feature_table(*then, as_of=DATE).collect()}
    assert got["A1"]["active_subscriptions"] == 1 and got["A4"]["unresolved_tickets"] == 1


def test_customers_and_who_leaves(spark):
    subs = clean_subscriptions(csv_table(spark, "subscriptions", """
subscription_id,account_id,start_date,end_date
S1,A1,2024-09-30,
S2,A2,2024-01-01,2024-10-01
S3,A3,2024-01-01,2024-09-30
S4,A4,2024-10-01,
S5,A5,2024-01-01,
S6,A6,,
"""))
    events = csv_table(spark, "churn_events", """
churn_event_id,account_id,churn_date,is_reactivation
E1,A1,2024-10-30,
E2,A2,2024-10-31,false
E3,A5,2024-10-05,true
E4,A5,2024-09-30,false
""")
    rows = backtest.customers_with_outcome(subs, events, [DATE]).collect()
    assert {r["account_id"]: r["churn_flag"] for r in rows} == {"A1": 1, "A2": 0, "A5": 0}
