"""Jobs on how long customers stay: subscription survival and early feature adoption."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnwise.operators import lifetimes
from churnwise.sources.raw import ChurnTables


def subscription_survival(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Share of each plan tier's subscriptions that last longer than so many days."""
    return lifetimes.subscription_survival(ChurnTables(spark, data_dir).subscriptions, as_of)


def feature_adoption_churn(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Churn rates of accounts that took up a product feature early, and of the others."""
    t = ChurnTables(spark, data_dir)
    return lifetimes.feature_adoption_churn(t.accounts, t.subscriptions, t.usage, as_of)
