"""How the customer base moves from month to month: revenue, churn reasons and
retention by signup month.

Rows are reduced to one per account (or subscription) and month before anything
is joined or ordered, so an account with a large share of all rows costs no more
than one row for each month.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions.expressions import round_half_even
from churnwise.operators.features import subscription_owners

#: First day of the last month reported.
LAST_MONTH = _dt.date(2024, 12, 1)


def _month(column: str) -> Column:
    return F.trunc(column, "month")


def _months(first: Column, last: _dt.date) -> Column:
    return F.explode(F.sequence(first, F.lit(last), F.expr("INTERVAL 1 MONTH")))


def churn_event_reasons(events: DataFrame) -> DataFrame:
    """Churn events, reactivations and refunds per month and reason as stored."""
    returned = F.coalesce("is_reactivation", F.lit(False))
    return events.groupBy(_month("churn_date").alias("month"), "reason_code").agg(
        F.count_if(~returned).alias("churn_events"),
        F.count_if(returned).alias("reactivations"),
        F.count_if(F.col("refund_amount_usd") > 0).alias("refunds"),
        F.coalesce(F.sum("refund_amount_usd"), F.lit(0.0)).alias("refund_total_usd"))


def monthly_revenue_movement(subscriptions: DataFrame, last: _dt.date = LAST_MONTH) -> DataFrame:
    """New, expanding, contracting and lost revenue per month, by the accounts'
    revenue at month ends.

    A subscription counts from the month it starts in to the month before it ends
    in.  Only these two changes are kept, so a long one costs no more than a short
    one; months in which nothing changes for an account add nothing to a movement.
    """
    starts, ends = _month("start_date"), _month("end_date")
    amount = F.coalesce("mrr_amount", F.lit(0.0))
    subs = subscriptions.where(F.col("account_id").isNotNull() & (starts <= F.lit(last)))
    counted = ends.isNull() | (ends > starts)
    change = F.explode(F.array(
        F.struct(starts.alias("month"), F.lit(1).alias("active"), amount.alias("mrr")),
        F.struct(ends.alias("month"), F.lit(-1).alias("active"), (-amount).alias("mrr"))))
    changes = (subs.where(counted).select("account_id", change.alias("c")).select("account_id", "c.*")
               .where(F.col("month") <= F.lit(last))
               .groupBy("account_id", "month").agg(F.sum("active").alias("active"), F.sum("mrr").alias("mrr")))
    so_far = Window.partitionBy("account_id").orderBy("month")
    accounts = changes.select(
        "month", "mrr", F.sum("active").over(so_far).alias("n"), F.sum("mrr").over(so_far).alias("closing"),
        (F.sum("active").over(so_far) - F.col("active")).alias("n_before"),
        (F.sum("mrr").over(so_far) - F.col("mrr")).alias("opening"))
    here, before, more = F.col("n") > 0, F.col("n_before") > 0, F.col("mrr")
    moved = accounts.groupBy("month").agg(
        F.sum("mrr").alias("net"),
        F.sum(F.when(here & ~before, F.col("closing"))).alias("new_mrr"),
        F.sum(F.when(here & before & (more > 0), more)).alias("expansion_mrr"),
        F.sum(F.when(here & before & (more < 0), -more)).alias("contraction_mrr"),
        F.sum(F.when(before & ~here, F.col("opening"))).alias("lost_mrr"),
        F.count_if(before & ~here).alias("lost_accounts"))
    months = subs.agg(F.min(starts).alias("first")).select(_months(F.col("first"), last).alias("month"))
    # One row per month from here on.
    total = F.sum(F.coalesce("net", F.lit(0.0))).over(Window.orderBy("month"))
    table = months.join(moved, "month", "left").withColumn("closing_mrr", total).withColumn(
        "opening_mrr", F.lag("closing_mrr", 1, 0.0).over(Window.orderBy("month")))

    def money(name: str) -> Column:
        # adding 0 turns a negative zero into a plain one
        return (round_half_even(F.coalesce(name, F.lit(0.0)), 2) + F.lit(0.0)).alias(name)

    return table.select("month", *[money(c) for c in (
        "opening_mrr", "new_mrr", "expansion_mrr", "contraction_mrr", "lost_mrr", "closing_mrr")],
        F.coalesce("lost_accounts", F.lit(0)).cast("long").alias("lost_accounts"))


def signup_cohort_retention(accounts: DataFrame, subscriptions: DataFrame, usage: DataFrame,
                            last: _dt.date = LAST_MONTH) -> DataFrame:
    """Share of each signup month's accounts that use the product in every later month."""
    members = accounts.select("account_id", _month("signup_date").alias("cohort_month")) \
        .where(F.col("cohort_month") <= F.lit(last))
    used = usage.select("subscription_id", _month("usage_date").alias("month")) \
        .where(F.col("month") <= F.lit(last)).distinct()
    active = (used.join(subscription_owners(subscriptions), "subscription_id").join(members, "account_id")
              .where(F.col("month") >= F.col("cohort_month"))
              .select("account_id", "cohort_month", "month").distinct()
              .groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("active")))
    sizes = members.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_accounts"))
    grid = sizes.select("*", _months(F.col("cohort_month"), last).alias("month"))
    count = F.coalesce("active", F.lit(0)).cast("long")
    return grid.join(active, ["cohort_month", "month"], "left").select(
        "cohort_month",
        F.round(F.months_between("month", "cohort_month")).cast("int").alias("months_since_signup"),
        "cohort_accounts", count.alias("active_accounts"),
        (count / F.col("cohort_accounts")).alias("retention_rate"))
