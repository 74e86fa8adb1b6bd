"""Per-account churn features as of a date.

Each source table is reduced to one row per account by a single conditional
``groupBy().agg()`` (all-time, recent and prior slices are ``when`` filters
inside the same aggregate), so every table is scanned once and aggregated
before any join.  Usage, the largest table, is joined to the accounts owning its
subscriptions and summed by account right there, so it is shuffled once for the
join and only partial sums after it.  Spark splits a subscription that holds a
large share of all rows in the join.

Windows: ``recent`` is ``t >= T - W`` with no upper bound; ``prior`` is
``T - 2W <= t < T - W``.  For subscriptions the comparison slice is all
history before ``T - W``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.functions.expressions import (
    as_date, clip, divisor_or_one, flag, floor_days_since, plan_code,
    round_half_even, safe_divide, trend_ratio,
)
from churnwise.session import materialize
from churnwise.sources.schemas import (
    FEATURE_TYPES, FEATURES, INDUSTRIES, REFERRAL_SOURCES,
)

DEFAULT_AS_OF = _dt.date(2024, 12, 31)
DEFAULT_WINDOW = 90

ACCOUNT_COLUMNS = FEATURES[:16]
SUBSCRIPTION_COLUMNS = [
    "total_subscriptions", "active_subscriptions", "avg_mrr", "max_mrr", "total_arr",
    "avg_seats_per_sub", "has_upgrade", "has_downgrade", "trial_ratio", "auto_renew_ratio",
    "days_since_last_sub", "latest_plan_tier", "is_monthly_billing"]
SUBSCRIPTION_RECENT_COLUMNS = [
    "recent_has_upgrade", "recent_has_downgrade", "mrr_change_ratio", "sub_velocity"]
USAGE_COLUMNS = [
    "total_usage_events", "avg_usage_count", "unique_features_used", "total_errors",
    "beta_feature_ratio", "total_usage_minutes", "error_rate", "avg_daily_usage_mins",
    "days_since_last_usage"]
USAGE_RECENT_COLUMNS = [
    "recent_usage_events", "recent_features_used", "recent_usage_minutes",
    "recent_error_rate", "recent_avg_daily_mins", "usage_trend_ratio",
    "feature_diversity_trend"]
SUPPORT_COLUMNS = [
    "ticket_count", "avg_resolution_hours", "avg_first_response_mins", "avg_satisfaction",
    "escalation_count", "escalation_rate", "high_priority_ratio", "unresolved_tickets",
    "unresolved_ratio", "days_since_last_ticket"]
SUPPORT_RECENT_COLUMNS = [
    "recent_ticket_count", "recent_avg_resolution_hours", "recent_avg_satisfaction",
    "recent_escalation_rate", "ticket_trend_ratio"]
INTERACTION_COLUMNS = [
    "frustration_score", "revenue_risk_score", "tickets_per_tenure_day", "usage_per_seat"]


AS_OF_COLUMN = "as_of_date"


def _cutoffs(as_of, window: int) -> tuple[Column, Column, Column]:
    """The as-of date and the starts of the recent and prior windows, as columns.

    ``as_of`` is a date (one build) or the name of a date column (one build
    per distinct value, grouped by that column).
    """
    t = F.col(as_of) if isinstance(as_of, str) and as_of == AS_OF_COLUMN \
        else F.lit(as_of_date(as_of))
    return t, F.date_sub(t, window), F.date_sub(t, 2 * window)


def _keys(as_of) -> list[str]:
    return [AS_OF_COLUMN] if as_of == AS_OF_COLUMN else []


def with_as_of_dates(df: DataFrame, dates) -> DataFrame:
    """Repeat every row once per as-of date, tagged with ``as_of_date``.

    The date list is a parameter of the job, so the fan-out is bounded by it.
    A date given twice counts once.
    """
    return df.withColumn(AS_OF_COLUMN, F.explode(F.array(*[F.lit(d) for d in _distinct_dates(dates)])))


def _distinct_dates(dates) -> list[_dt.date]:
    return list(dict.fromkeys(as_date(d) for d in dates))


def _aggregate_at_dates(rows: DataFrame, static: list[Column], windows, dates, window: int) -> DataFrame:
    """``static`` aggregates per account, with those that ``windows`` gives for each date; one row per account and date.

    Rows aren't repeated for the dates: each date adds columns to the one aggregate,
    and these become rows after it.
    """
    at = [F.struct(F.lit(d).alias(AS_OF_COLUMN), *windows(*_cutoffs(d, window)[1:])) for d in _distinct_dates(dates)]
    return rows.groupBy("account_id").agg(*static, F.array(*at).alias("_at")).select("*", F.inline("_at")).drop("_at")


def as_of_date(as_of) -> _dt.date:
    return as_date(DEFAULT_AS_OF if as_of is None else as_of)


def _typed(df: DataFrame, columns: list[str]) -> DataFrame:
    """Cast feature columns to their declared types, keeping other columns first."""
    keep = [c for c in df.columns if c not in columns]
    return df.select(*keep, *[F.col(c).cast(FEATURE_TYPES[c]).alias(c) for c in columns])


# ---------------------------------------------------------------------------
# accounts
# ---------------------------------------------------------------------------

def account_features(accounts: DataFrame, as_of=None) -> DataFrame:
    """Tenure, plan and category features plus the 0/1 label; one row per account.

    Category matching is exact, so off-domain spellings encode as 0 and give
    zeros in every one-hot column.  A narrow projection, no shuffle.
    """
    t, _, _ = _cutoffs(as_of, DEFAULT_WINDOW)
    signup = F.col("signup_date")
    tenure = F.datediff(t, signup)
    cols = {
        "seats": F.coalesce(F.col("seats"), F.lit(0)),
        "is_trial": flag(F.col("is_trial")),
        "tenure_days": F.coalesce(tenure, F.lit(0)),
        "is_new_customer": flag(signup.isNotNull() & (tenure <= 90)),
        "is_established": flag(signup.isNotNull() & (tenure >= 365)),
        "plan_tier_encoded": F.coalesce(plan_code("plan_tier"), F.lit(0)),
    }
    for name in INDUSTRIES:
        cols[f"industry_{name}"] = flag(F.col("industry") == name)
    for name in REFERRAL_SOURCES:
        cols[f"referral_{name}"] = flag(F.col("referral_source") == name)
    out = accounts.select(
        *_keys(as_of), "account_id", flag(F.col("churn_flag")).alias("churn_flag"),
        *[c.alias(n) for n, c in cols.items()])
    return _typed(out, ACCOUNT_COLUMNS)


# ---------------------------------------------------------------------------
# subscriptions
# ---------------------------------------------------------------------------

def _latest_key() -> Column:
    """Order of subscriptions within an account: by start date, then id, with
    undated rows after all dated ones."""
    return F.struct(F.col("start_date").isNull().alias("undated"),
                    F.col("start_date").alias("start_date"),
                    F.col("subscription_id").alias("subscription_id"))


def _latest_non_null(column: str) -> Column:
    """Value of ``column`` on the latest row where it is not null."""
    return F.max_by(F.col(column), F.when(F.col(column).isNotNull(), _latest_key()))


def _subscription_static(start: Column) -> list[Column]:
    """Billing aggregates that do not depend on the as-of date."""
    return [
        F.count(F.lit(1)).alias("total_subscriptions"),
        F.count_if(F.col("end_date").isNull()).alias("active_subscriptions"),
        F.avg("mrr_amount").alias("avg_mrr"),
        F.max("mrr_amount").alias("max_mrr"),
        F.coalesce(F.sum("arr_amount"), F.lit(0.0)).alias("total_arr"),
        F.avg("seats").alias("avg_seats_per_sub"),
        F.max(flag(F.col("upgrade_flag"))).alias("has_upgrade"),
        F.max(flag(F.col("downgrade_flag"))).alias("has_downgrade"),
        F.avg(F.col("is_trial").cast("int")).alias("trial_ratio"),
        F.avg(F.col("auto_renew_flag").cast("int")).alias("auto_renew_ratio"),
        F.max(start).alias("_last_start"),
        _latest_non_null("plan_tier").alias("_latest_plan"),
        _latest_non_null("billing_frequency").alias("_latest_billing")]


def _subscription_windows(start: Column, recent_start: Column) -> list[Column]:
    """Billing aggregates over the recent window of an as-of date and all history before it."""
    recent = start >= recent_start
    earlier = start < recent_start
    return [
        F.max(flag(recent & F.col("upgrade_flag"))).alias("recent_has_upgrade"),
        F.max(flag(recent & F.col("downgrade_flag"))).alias("recent_has_downgrade"),
        F.avg(F.when(recent, F.col("mrr_amount"))).alias("_recent_mrr"),
        F.avg(F.when(earlier, F.col("mrr_amount"))).alias("_earlier_mrr"),
        F.count_if(recent).alias("_recent_subs")]


def subscription_aggregates(subscriptions: DataFrame, as_of=None,
                            window: int = DEFAULT_WINDOW, dates=None) -> DataFrame:
    """All-time and recent billing features in one aggregate per account.

    With ``dates`` (and ``as_of="as_of_date"``) there is one row per account and date.
    """
    t, recent_start, _ = _cutoffs(as_of, window)
    subs = subscriptions.where(F.col("account_id").isNotNull())
    start = F.col("start_date")
    if dates is None:
        agg = subs.groupBy(*_keys(as_of), "account_id").agg(
            *_subscription_static(start), *_subscription_windows(start, recent_start))
    else:
        agg = _aggregate_at_dates(subs, _subscription_static(start),
                                  lambda recent, prior: _subscription_windows(start, recent), dates, window)
    out = agg.select(
        *_keys(as_of), "account_id", *SUBSCRIPTION_COLUMNS[:10],
        F.datediff(t, F.col("_last_start")).alias("days_since_last_sub"),
        F.when(F.col("_latest_plan").isNotNull(),
               F.coalesce(plan_code("_latest_plan"), F.lit(0))).alias("latest_plan_tier"),
        flag(F.col("_latest_billing") == "monthly").alias("is_monthly_billing"),
        "recent_has_upgrade", "recent_has_downgrade",
        trend_ratio(F.col("_recent_mrr"), F.col("_earlier_mrr"), 0, 5).alias("mrr_change_ratio"),
        (F.col("_recent_subs") / F.col("total_subscriptions")).alias("sub_velocity"),
    )
    return _typed(out, SUBSCRIPTION_COLUMNS + SUBSCRIPTION_RECENT_COLUMNS)


def subscription_features(subscriptions: DataFrame, as_of=None) -> DataFrame:
    """All-time billing features; one row per non-null ``account_id``."""
    return subscription_aggregates(subscriptions, as_of).select(
        *_keys(as_of), "account_id", *SUBSCRIPTION_COLUMNS)


def subscription_recent_features(subscriptions: DataFrame, as_of=None,
                                 window: int = DEFAULT_WINDOW) -> DataFrame:
    """Recent upgrades and downgrades, MRR trend and subscription velocity."""
    return subscription_aggregates(subscriptions, as_of, window).select(
        *_keys(as_of), "account_id", *SUBSCRIPTION_RECENT_COLUMNS)


def latest_subscription_state(subscriptions: DataFrame) -> DataFrame:
    """Most recent known plan, billing, seats and MRR per account, each column
    taken from the latest row where it is known."""
    subs = subscriptions.where(F.col("account_id").isNotNull())
    last = F.max(_latest_key())
    return subs.groupBy("account_id").agg(
        last.getField("subscription_id").alias("last_subscription_id"),
        last.getField("start_date").alias("last_start_date"),
        _latest_non_null("plan_tier").alias("plan_tier"),
        _latest_non_null("billing_frequency").alias("billing_frequency"),
        _latest_non_null("seats").alias("seats"),
        _latest_non_null("mrr_amount").alias("mrr_amount"),
    )


# ---------------------------------------------------------------------------
# usage
# ---------------------------------------------------------------------------

def subscription_owners(subscriptions: DataFrame) -> DataFrame:
    """One (subscription_id, account_id) pair per subscription id.

    Subscription ids are keys, so this is the table itself projected.  An
    aggregate here would keep Spark from splitting a hot subscription in the join.
    """
    return subscriptions.where(F.col("subscription_id").isNotNull()).select(
        "subscription_id", "account_id")


def usage_account_attribution(usage: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Each deduplicated usage row with the account owning its subscription
    (null when the subscription is unknown or has no account)."""
    return usage.select("usage_id", "subscription_id", "usage_date").join(
        subscription_owners(subscriptions), "subscription_id", "left").select(
        "usage_id", "subscription_id", "account_id", "usage_date")


def daily_usage_rollup(usage: DataFrame) -> DataFrame:
    """Usage summed per (subscription, day, feature).

    Every usage feature is a sum, count or distinct count over these keys, so
    the rollup is exact, and its partial aggregation runs before the shuffle.
    """
    return (usage.where(F.col("subscription_id").isNotNull())
            .groupBy("subscription_id", "usage_date", "feature_name").agg(
                F.count(F.lit(1)).alias("rows"),
                F.sum("usage_count").alias("count_sum"),
                F.count("usage_count").alias("count_n"),
                F.sum("error_count").alias("errors"),
                F.count_if(F.col("is_beta_feature")).alias("beta_true"),
                F.count("is_beta_feature").alias("beta_n"),
                F.sum("usage_duration_secs").alias("secs")))


def attributed_usage_rollup(usage: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """The daily rollup with the owning account; rows without an account dropped."""
    return (daily_usage_rollup(usage)
            .join(subscription_owners(subscriptions), "subscription_id", "inner")
            .where(F.col("account_id").isNotNull()))


def attributed_usage_lines(usage: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Each usage row in the columns of the daily rollup, with the owning account; rows
    without an account dropped.

    Few rows share subscription, day and feature, so for sums by account a rollup
    before the join would shuffle nearly all rows once more.
    """
    lines = usage.where(F.col("subscription_id").isNotNull()).select(
        "subscription_id", "usage_date", "feature_name", F.lit(1).cast("long").alias("rows"),
        F.col("usage_count").alias("count_sum"), F.col("usage_count").isNotNull().cast("long").alias("count_n"),
        F.col("error_count").alias("errors"),
        F.coalesce(F.col("is_beta_feature"), F.lit(False)).cast("long").alias("beta_true"),
        F.col("is_beta_feature").isNotNull().cast("long").alias("beta_n"),
        F.col("usage_duration_secs").alias("secs"))
    return lines.join(subscription_owners(subscriptions), "subscription_id", "inner").where(
        F.col("account_id").isNotNull())


def _distinct(column: Column | str) -> Column:
    """Distinct values of a small domain (days, product features), counted without
    repeating the rows for each such count."""
    return F.size(F.collect_set(column)).cast("long")


def _usage_static(day: Column) -> list[Column]:
    """Usage aggregates that do not depend on the as-of date."""
    return [
        F.sum("rows").alias("total_usage_events"),
        F.sum("count_sum").alias("_count_sum"),
        F.sum("count_n").alias("_count_n"),
        _distinct("feature_name").alias("unique_features_used"),
        F.coalesce(F.sum("errors"), F.lit(0)).alias("total_errors"),
        F.sum("beta_true").alias("_beta_true"),
        F.sum("beta_n").alias("_beta_n"),
        F.coalesce(F.sum("secs"), F.lit(0)).alias("_secs"),
        _distinct(day).alias("_days"),
        F.max(day).alias("_last_day")]


def _usage_windows(day: Column, recent_start: Column, prior_start: Column) -> list[Column]:
    """Usage aggregates over the recent and prior windows of an as-of date."""
    recent = day >= recent_start
    prior = (day >= prior_start) & (day < recent_start)
    return [
        F.sum(F.when(recent, F.col("rows"))).alias("recent_usage_events"),
        _distinct(F.when(recent, F.col("feature_name"))).alias("_recent_features"),
        F.coalesce(F.sum(F.when(recent, F.col("secs"))), F.lit(0)).alias("_recent_secs"),
        F.coalesce(F.sum(F.when(recent, F.col("errors"))), F.lit(0)).alias("_recent_errors"),
        _distinct(F.when(recent, day)).alias("_recent_days"),
        F.sum(F.when(prior, F.col("rows"))).alias("_prior_rows"),
        F.coalesce(F.sum(F.when(prior, F.col("secs"))), F.lit(0)).alias("_prior_secs"),
        _distinct(F.when(prior, F.col("feature_name"))).alias("_prior_features")]


def _usage_at_dates(rolled: DataFrame, dates, window: int) -> DataFrame:
    """``_usage_static`` and ``_usage_windows`` of each account and date, from one pass over ``rolled``.

    Usage is first summed between neighbouring window starts of ``dates``.  A window of
    any of the dates is made of whole slices, so at most two slices a date, and one for
    earlier and undated usage, stand for all the usage of an account.
    """
    day = F.col("usage_date")
    starts = sorted({d - _dt.timedelta(days=n * window) for d in _distinct_dates(dates) for n in (1, 2)})
    slices = rolled.groupBy("account_id", F.greatest(*[F.when(day >= F.lit(s), F.lit(s)) for s in starts]).alias("slice")).agg(
        *[F.sum(c).alias(c) for c in ("rows", "count_sum", "count_n", "errors", "beta_true", "beta_n", "secs")],
        _distinct(day).alias("days"), F.max(day).alias("last_day"), F.collect_set("feature_name").alias("features"))
    windowed = F.when(F.col("slice").isNotNull(), F.struct("slice", "rows", "secs", "errors", "days", "features"))
    accounts = slices.groupBy("account_id").agg(
        F.sum("rows").alias("total_usage_events"), F.sum("count_sum").alias("_count_sum"), F.sum("count_n").alias("_count_n"),
        F.coalesce(F.sum("errors"), F.lit(0)).alias("total_errors"), F.sum("beta_true").alias("_beta_true"),
        F.sum("beta_n").alias("_beta_n"), F.coalesce(F.sum("secs"), F.lit(0)).alias("_secs"), F.sum("days").alias("_days"),
        F.max("last_day").alias("_last_day"), F.collect_list("features").alias("_features"), F.collect_list(windowed).alias("_slices"))
    _, recent_start, prior_start = _cutoffs(AS_OF_COLUMN, window)
    recent = F.filter("_slices", lambda s: s["slice"] >= recent_start)
    prior = F.filter("_slices", lambda s: (s["slice"] >= prior_start) & (s["slice"] < recent_start))
    counted = accounts.withColumn("unique_features_used", _union_size(F.col("_features"))).drop("_features")
    at = with_as_of_dates(counted, dates).withColumns({"_recent": recent, "_prior": prior}).drop("_slices")
    return at.select("*", *_slice_windows(F.col("_recent"), F.col("_prior"))).drop("_recent", "_prior")


def _union_size(sets: Column) -> Column:
    return F.size(F.array_distinct(F.flatten(sets))).cast("long")


def _slice_windows(recent: Column, prior: Column) -> list[Column]:
    """``_usage_windows`` from the slices within the recent and the prior window."""
    def total(slices: Column, field: str) -> Column:
        return F.aggregate(slices, F.lit(0).cast("long"), lambda so_far, s: so_far + F.coalesce(s[field], F.lit(0)))

    return [
        F.when(F.size(recent) > 0, total(recent, "rows")).alias("recent_usage_events"),
        _union_size(recent["features"]).alias("_recent_features"),
        total(recent, "secs").alias("_recent_secs"),
        total(recent, "errors").alias("_recent_errors"),
        total(recent, "days").alias("_recent_days"),
        F.when(F.size(prior) > 0, total(prior, "rows")).alias("_prior_rows"),
        total(prior, "secs").alias("_prior_secs"),
        _union_size(prior["features"]).alias("_prior_features")]


def usage_aggregates(usage: DataFrame, subscriptions: DataFrame, as_of=None,
                     window: int = DEFAULT_WINDOW, dates=None) -> DataFrame:
    """All-time and recent engagement features per account.

    With ``dates`` (and ``as_of="as_of_date"``) usage is read and summed once, and each
    date's windows are added up from slices that all dates share.
    """
    return rollup_aggregates(attributed_usage_lines(usage, subscriptions), as_of, window, dates)


def rollup_aggregates(rolled: DataFrame, as_of=None, window: int = DEFAULT_WINDOW,
                      dates=None) -> DataFrame:
    """``usage_aggregates`` from attributed usage, rolled up by day or not."""
    t, recent_start, prior_start = _cutoffs(as_of, window)
    keys = _keys(as_of)
    day = F.col("usage_date")
    if dates is None:
        agg = rolled.groupBy(*keys, "account_id").agg(
            *_usage_static(day), *_usage_windows(day, recent_start, prior_start))
    else:
        agg = _usage_at_dates(rolled, dates, window)
    has_recent = F.col("recent_usage_events").isNotNull()
    has_prior = F.col("_prior_rows").isNotNull()
    minutes = round_half_even(F.col("_secs") / 60.0, 2)
    recent_minutes = F.when(has_recent, round_half_even(F.col("_recent_secs") / 60.0, 2))
    recent_features = F.when(has_recent, F.col("_recent_features"))
    out = agg.select(
        *keys, "account_id", "total_usage_events",
        safe_divide(F.col("_count_sum"), F.col("_count_n"), None).alias("avg_usage_count"),
        "unique_features_used", "total_errors",
        safe_divide(F.col("_beta_true"), F.col("_beta_n"), None).alias("beta_feature_ratio"),
        minutes.alias("total_usage_minutes"),
        round_half_even(safe_divide(F.col("total_errors"), F.col("total_usage_events")), 4)
        .alias("error_rate"),
        round_half_even(safe_divide(minutes, F.col("_days")), 2).alias("avg_daily_usage_mins"),
        F.datediff(t, F.col("_last_day")).alias("days_since_last_usage"),
        "recent_usage_events",
        recent_features.alias("recent_features_used"),
        recent_minutes.alias("recent_usage_minutes"),
        F.when(has_recent, round_half_even(
            safe_divide(F.col("_recent_errors"), F.col("recent_usage_events")), 4))
        .alias("recent_error_rate"),
        F.when(has_recent, round_half_even(
            safe_divide(recent_minutes, F.col("_recent_days")), 2)).alias("recent_avg_daily_mins"),
        trend_ratio(recent_minutes, F.when(has_prior, F.col("_prior_secs") / 60.0), 0, 5)
        .alias("usage_trend_ratio"),
        trend_ratio(recent_features, F.when(has_prior, F.col("_prior_features")), 0, 5)
        .alias("feature_diversity_trend"),
    )
    return _typed(out, USAGE_COLUMNS + USAGE_RECENT_COLUMNS)


def usage_features(usage: DataFrame, subscriptions: DataFrame, as_of=None) -> DataFrame:
    """All-time engagement features; one row per account with usage."""
    return usage_aggregates(usage, subscriptions, as_of).select(
        *_keys(as_of), "account_id", *USAGE_COLUMNS)


def usage_recent_features(usage: DataFrame, subscriptions: DataFrame, as_of=None,
                          window: int = DEFAULT_WINDOW) -> DataFrame:
    """Recent engagement and its trend against the prior window."""
    return usage_aggregates(usage, subscriptions, as_of, window).select(
        *_keys(as_of), "account_id", *USAGE_RECENT_COLUMNS)


# ---------------------------------------------------------------------------
# support tickets
# ---------------------------------------------------------------------------

def _support_static(ts: Column) -> list[Column]:
    """Support aggregates that do not depend on the as-of date."""
    return [
        F.count(F.lit(1)).alias("ticket_count"),
        F.avg("resolution_time_hours").alias("_resolution"),
        F.avg("first_response_time_minutes").alias("_response"),
        F.avg("satisfaction_score").alias("_satisfaction"),
        F.count_if(F.col("escalation_flag")).alias("escalation_count"),
        F.count_if(F.col("priority").isin("high", "urgent")).alias("_high"),
        F.count_if(F.col("closed_at").isNull()).alias("unresolved_tickets"),
        F.max(ts).alias("_last_ticket")]


def _support_windows(ts: Column, recent_start: Column, prior_start: Column) -> list[Column]:
    """Support aggregates over the recent and prior windows of an as-of date."""
    recent_ts = recent_start.cast("timestamp_ntz")
    recent = ts >= recent_ts
    prior = (ts >= prior_start.cast("timestamp_ntz")) & (ts < recent_ts)
    return [
        F.count_if(recent).alias("_recent_n"),
        F.avg(F.when(recent, F.col("resolution_time_hours"))).alias("_recent_resolution"),
        F.avg(F.when(recent, F.col("satisfaction_score"))).alias("_recent_satisfaction"),
        F.count_if(recent & F.col("escalation_flag")).alias("_recent_escalated"),
        F.count_if(prior).alias("_prior_n")]


def support_aggregates(tickets: DataFrame, as_of=None,
                       window: int = DEFAULT_WINDOW, dates=None) -> DataFrame:
    """All-time and recent support features in one aggregate per account.

    With ``dates`` (and ``as_of="as_of_date"``) there is one row per account and date.
    """
    t, recent_start, prior_start = _cutoffs(as_of, window)
    ts = F.col("submitted_at")
    owned = tickets.where(F.col("account_id").isNotNull())
    if dates is None:
        agg = owned.groupBy(*_keys(as_of), "account_id").agg(
            *_support_static(ts), *_support_windows(ts, recent_start, prior_start))
    else:
        agg = _aggregate_at_dates(owned, _support_static(ts),
                                  lambda recent, prior: _support_windows(ts, recent, prior), dates, window)
    n = F.col("ticket_count")
    has_recent = F.col("_recent_n") > 0
    recent_n = F.when(has_recent, F.col("_recent_n"))
    prior_n = F.when(F.col("_prior_n") > 0, F.col("_prior_n"))
    out = agg.select(
        *_keys(as_of), "account_id", "ticket_count",
        round_half_even(F.col("_resolution"), 2).alias("avg_resolution_hours"),
        round_half_even(F.col("_response"), 2).alias("avg_first_response_mins"),
        round_half_even(F.col("_satisfaction"), 2).alias("avg_satisfaction"),
        "escalation_count",
        round_half_even(safe_divide(F.col("escalation_count"), n), 4).alias("escalation_rate"),
        round_half_even(safe_divide(F.col("_high"), n), 4).alias("high_priority_ratio"),
        "unresolved_tickets",
        round_half_even(safe_divide(F.col("unresolved_tickets"), n), 4).alias("unresolved_ratio"),
        floor_days_since(t, F.col("_last_ticket")).alias("days_since_last_ticket"),
        recent_n.alias("recent_ticket_count"),
        F.when(has_recent, round_half_even(F.col("_recent_resolution"), 2))
        .alias("recent_avg_resolution_hours"),
        F.when(has_recent, round_half_even(F.col("_recent_satisfaction"), 2))
        .alias("recent_avg_satisfaction"),
        F.when(has_recent, round_half_even(
            safe_divide(F.col("_recent_escalated"), F.col("_recent_n")), 4))
        .alias("recent_escalation_rate"),
        trend_ratio(recent_n, prior_n, 0, 10).alias("ticket_trend_ratio"),
    )
    return _typed(out, SUPPORT_COLUMNS + SUPPORT_RECENT_COLUMNS)


def support_features(tickets: DataFrame, as_of=None) -> DataFrame:
    """All-time support features; one row per non-null ``account_id``."""
    return support_aggregates(tickets, as_of).select(
        *_keys(as_of), "account_id", *SUPPORT_COLUMNS)


def support_recent_features(tickets: DataFrame, as_of=None,
                            window: int = DEFAULT_WINDOW) -> DataFrame:
    """Recent support features and the ticket trend against the prior window."""
    return support_aggregates(tickets, as_of, window).select(
        *_keys(as_of), "account_id", *SUPPORT_RECENT_COLUMNS)


# ---------------------------------------------------------------------------
# assembly
# ---------------------------------------------------------------------------

def add_interaction_features(filled: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Cross-domain risk scores, scaled by table-wide maxima.

    The maxima are one aggregate row (one per as-of date when ``keys`` holds
    ``as_of_date``) joined back as a broadcast; their count is bounded by the
    number of dates, not by the data.
    """
    keys = keys or []
    maxima = filled.groupBy(*keys).agg(
        F.max("total_usage_minutes").alias("_m_minutes"),
        F.max("ticket_count").alias("_m_tickets"),
        F.max("avg_mrr").alias("_m_mrr"))
    minutes, tickets = F.col("total_usage_minutes"), F.col("ticket_count")
    joined = (filled.join(F.broadcast(maxima), keys, "inner") if keys
              else filled.crossJoin(F.broadcast(maxima)))
    def scaled(x, m):
        # x / (M + 1); M + 1 is 0 only if every value is -1, which gives null
        return F.try_divide(x.cast("double"), (F.col(m) + 1).cast("double"))

    out = joined.withColumns({
        "frustration_score": round_half_even(
            (1 - scaled(minutes, "_m_minutes")) * scaled(tickets, "_m_tickets"), 4),
        "revenue_risk_score": round_half_even(
            scaled(F.col("avg_mrr"), "_m_mrr") * (1 - clip(F.col("usage_trend_ratio"), 0, 1)), 4),
        "tickets_per_tenure_day": round_half_even(
            tickets / divisor_or_one(F.col("tenure_days")), 6),
        "usage_per_seat": round_half_even(minutes / divisor_or_one(F.col("seats")), 2),
    })
    return out.drop("_m_minutes", "_m_tickets", "_m_mrr")


def filled_feature_table(accounts: DataFrame, subscriptions: DataFrame, usage: DataFrame,
                         tickets: DataFrame, as_of=None,
                         window: int = DEFAULT_WINDOW) -> DataFrame:
    """Accounts joined to the three per-account aggregates, nulls filled with 0:
    features 1-64, before the table-wide interaction scores.

    ``as_of`` may be a list of dates: the result then holds one table per
    date, keyed by a leading ``as_of_date`` column, built in one pass.
    """
    if isinstance(as_of, (list, tuple)):
        dates = [as_date(d) for d in as_of]
        how = AS_OF_COLUMN
        accounts = with_as_of_dates(accounts, dates)
    else:
        dates, how = None, as_of
    keys = _keys(how)
    base = account_features(accounts, how)
    subs = subscription_aggregates(subscriptions, how, window, dates)
    use = usage_aggregates(usage, subscriptions, how, window, dates)
    sup = support_aggregates(tickets, how, window, dates)
    return _joined_and_filled(base, subs, use, sup, keys + ["account_id"])


def _joined_and_filled(base: DataFrame, subs: DataFrame, use: DataFrame, sup: DataFrame,
                       on: list[str]) -> DataFrame:
    joined = base.join(subs, on, "left").join(use, on, "left").join(sup, on, "left")
    return joined.select(
        *on, "churn_flag",
        *[F.coalesce(F.col(c), F.lit(0).cast(FEATURE_TYPES[c])).alias(c) for c in FEATURES[:64]])


def feature_table_as_known(accounts: DataFrame, subscriptions: DataFrame, usage: DataFrame,
                           tickets: DataFrame, dates, window: int = DEFAULT_WINDOW) -> DataFrame:
    """Feature tables as they could have been built on each date, without hindsight.

    Rows dated later are left out.  Ends of subscriptions, and closing time,
    resolution time and satisfaction of tickets, are null where they came later.
    """
    date = F.col(AS_OF_COLUMN)

    def known(df: DataFrame, day: Column) -> DataFrame:
        return with_as_of_dates(df, dates).where(day.isNull() | (day <= date))

    subs = known(subscriptions, F.col("start_date")).withColumn(
        "end_date", F.when(F.col("end_date") <= date, F.col("end_date")))
    open_then = F.coalesce(F.col("closed_at").cast("date") > date, F.lit(False))
    seen = known(tickets, F.col("submitted_at").cast("date")).withColumns({
        c: F.when(~open_then, F.col(c))
        for c in ("closed_at", "resolution_time_hours", "satisfaction_score")})
    rolled = known(attributed_usage_rollup(usage, subscriptions), F.col("usage_date"))
    filled = _joined_and_filled(
        account_features(with_as_of_dates(accounts, dates), AS_OF_COLUMN),
        subscription_aggregates(subs, AS_OF_COLUMN, window),
        rollup_aggregates(rolled, AS_OF_COLUMN, window),
        support_aggregates(seen, AS_OF_COLUMN, window), [AS_OF_COLUMN, "account_id"])
    return with_interactions(materialize(filled))


def with_interactions(filled: DataFrame) -> DataFrame:
    """The filled table completed with the interaction scores, in column order.

    ``filled`` is read twice (maxima, then rows), so pass a stored or
    materialised table.
    """
    keys = [c for c in (AS_OF_COLUMN,) if c in filled.columns]
    out = add_interaction_features(filled, keys)
    return _typed(out.select(*keys, "account_id", "churn_flag", *FEATURES), INTERACTION_COLUMNS)


def assemble_feature_table(accounts: DataFrame, subscriptions: DataFrame, usage: DataFrame,
                           tickets: DataFrame, as_of=None,
                           window: int = DEFAULT_WINDOW) -> DataFrame:
    """The wide feature table: ``account_id``, ``churn_flag`` and 68 features.

    One row per account; accounts without subscriptions, usage or tickets
    keep their row with zeros.  Nulls are filled before interactions are
    computed, so the interactions see the filled values; the filled table is
    materialised once because the interactions read it twice.

    ``as_of`` may be a list of dates: the result then holds one table per
    date, keyed by a leading ``as_of_date`` column, built in one pass.
    """
    filled = materialize(filled_feature_table(accounts, subscriptions, usage, tickets,
                                              as_of, window))
    return with_interactions(filled)


def interaction_features(feature_table: DataFrame) -> DataFrame:
    """The four interaction scores of a feature table."""
    keys = [c for c in (AS_OF_COLUMN,) if c in feature_table.columns]
    return feature_table.select(*keys, "account_id", *INTERACTION_COLUMNS)


def feature_rows(feature_table: DataFrame, features: list[str] | None = None,
                 keep: tuple[str, ...] = ("account_id", "churn_flag")) -> DataFrame:
    """The wide table as one row per (account, feature) with its column ordinal."""
    names = features or [c for c in FEATURES if c in feature_table.columns]
    ordinals = {n: i + 1 for i, n in enumerate(FEATURES)}
    stack = ", ".join(f"'{n}', {ordinals[n]}, CAST(`{n}` AS DOUBLE)" for n in names)
    return feature_table.selectExpr(
        *keep, f"stack({len(names)}, {stack}) AS (feature, ordinal, value)").select(
        *keep, F.col("ordinal").cast("int").alias("ordinal"), "feature", "value")
