"""How long subscriptions last, and whether early use of a product feature goes
with staying.

Both are counted on rows that are first reduced to what a calendar or a product
bounds: days of a plan tier, or features of an account.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.operators.features import as_of_date, subscription_owners

#: Days after signup in which use counts as early.
EARLY_DAYS = 90


def subscription_survival(subscriptions: DataFrame, as_of: _dt.date | None = None) -> DataFrame:
    """Kaplan-Meier estimate of the share of subscriptions that last longer than so many days.

    One row for each plan tier, as stored, and number of days after which one ended.
    Subscriptions that still run count as long as they have been seen.  Those without
    a start, or with an end before it, say nothing about a duration and are left out.
    """
    today = F.lit(as_of_date(as_of))
    ended = F.coalesce(F.col("end_date") <= today, F.lit(False))
    known = subscriptions.where((F.col("start_date") <= today) & F.coalesce(F.col("end_date") >= F.col("start_date"), F.lit(True)))
    lasted = known.select("plan_tier", ended.alias("ended"),
                          F.date_diff(F.when(ended, F.col("end_date")).otherwise(today), "start_date").alias("days"))
    # From here on a tier has one row for each day of the calendar at most.
    counted = lasted.groupBy("plan_tier", "days").agg(F.count_if("ended").alias("ended"), F.count(F.lit(1)).alias("seen"))
    tier = Window.partitionBy("plan_tier")
    at_risk = counted.withColumn("at_risk", F.sum("seen").over(tier.orderBy(F.desc("days")))).where("ended > 0")
    return at_risk.select("plan_tier", "days", "at_risk", "ended",
                          F.product(1 - F.col("ended") / F.col("at_risk")).over(tier.orderBy("days")).alias("survival"))


def feature_adoption_churn(accounts: DataFrame, subscriptions: DataFrame, usage: DataFrame,
                           as_of: _dt.date | None = None, early_days: int = EARLY_DAYS) -> DataFrame:
    """Churn of the accounts that used a product feature soon after signup, and of the others.

    Only accounts that had all of the early days by ``as_of`` are compared, and later
    use doesn't count, so that staying longer gives no better chance to adopt.
    """
    members = accounts.where(F.col("churn_flag").isNotNull() & (F.date_diff(F.lit(as_of_date(as_of)), "signup_date") >= early_days)).select(
        "account_id", "signup_date", F.col("churn_flag").cast("int").alias("churned"))
    # A subscription's lines of one day and feature are one row before they meet its owner.
    used = usage.where(F.col("feature_name").isNotNull()).select("subscription_id", "usage_date", "feature_name").distinct()
    since = F.date_diff("usage_date", "signup_date")
    adopted = (used.join(subscription_owners(subscriptions), "subscription_id").join(members, "account_id")
               .where((since >= 0) & (since < early_days)).select("account_id", "feature_name", "churned").distinct()
               .groupBy("feature_name").agg(F.count(F.lit(1)).alias("adopters"), F.sum("churned").alias("churned")))
    whole = members.agg(F.count(F.lit(1)).alias("members"), F.sum("churned").alias("all_churned"))
    others = F.col("members") - F.col("adopters")
    return adopted.join(F.broadcast(whole)).select(  # one row
        "feature_name", "adopters", others.alias("others"), (F.col("churned") / F.col("adopters")).alias("adopter_churn_rate"),
        F.try_divide(F.col("all_churned") - F.col("churned"), others).alias("other_churn_rate"))
