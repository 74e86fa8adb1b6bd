"""Monthly movement jobs: recurring revenue, churn reasons and cohort retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnwise.operators import movement
from churnwise.sources.raw import ChurnTables


def churn_event_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn events, reactivations and refunds per month and reason code."""
    return movement.churn_event_reasons(ChurnTables(spark, data_dir).churn_events)


def monthly_revenue_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's recurring revenue, and what new, expanding, contracting and
    lost accounts changed in it."""
    return movement.monthly_revenue_movement(ChurnTables(spark, data_dir).subscriptions)


def signup_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts of each signup month that still use the product, month by month."""
    t = ChurnTables(spark, data_dir)
    return movement.signup_cohort_retention(t.accounts, t.subscriptions, t.usage)
