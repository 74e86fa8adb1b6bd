"""Declared schemas of the raw churn tables and the feature-table layout.

Raw tables are read with these schemas instead of inferred ones, so a file
whose columns drift fails loudly at read time rather than producing silently
retyped data downstream.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType, BooleanType, DateType, DoubleType, IntegerType, LongType,
    StringType, StructField, StructType, TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, I, L, D, B = StringType(), IntegerType(), LongType(), DoubleType(), BooleanType()
DT, TS = DateType(), TimestampNTZType()

#: Raw tables as landed (text dates and scores are parsed by the cleaners).
RAW_SCHEMAS: dict[str, StructType] = {
    "accounts": _schema(
        ("account_id", S), ("account_name", S), ("industry", S), ("country", S),
        ("signup_date", DT), ("referral_source", S), ("plan_tier", S), ("seats", I),
        ("is_trial", B), ("churn_flag", B)),
    "subscriptions": _schema(
        ("subscription_id", S), ("account_id", S), ("start_date", DT), ("end_date", S),
        ("plan_tier", S), ("seats", I), ("mrr_amount", D), ("arr_amount", D),
        ("is_trial", B), ("upgrade_flag", B), ("downgrade_flag", B), ("churn_flag", B),
        ("billing_frequency", S), ("auto_renew_flag", B)),
    "feature_usage": _schema(
        ("usage_id", S), ("subscription_id", S), ("usage_date", DT), ("feature_name", S),
        ("usage_count", I), ("usage_duration_secs", I), ("error_count", I),
        ("is_beta_feature", B), ("source_file", S), ("source_line", L)),
    "support_tickets": _schema(
        ("ticket_id", S), ("account_id", S), ("submitted_at", TS), ("closed_at", S),
        ("resolution_time_hours", D), ("priority", S), ("first_response_time_minutes", I),
        ("satisfaction_score", S), ("escalation_flag", B)),
    "churn_events": _schema(
        ("churn_event_id", S), ("account_id", S), ("churn_date", DT), ("reason_code", S),
        ("refund_amount_usd", D), ("preceding_upgrade_flag", B),
        ("preceding_downgrade_flag", B), ("is_reactivation", B), ("feedback_text", S)),
    "scoring_requests": _schema(
        ("request_id", L), ("received_at", TS), ("channel", S), ("payload", S)),
    "model_runs": _schema(
        ("run_id", S), ("experiment", S), ("run_name", S), ("start_time", TS),
        ("model_name", S), ("version", I), ("auc", D), ("precision", D), ("recall", D),
        ("f1", D), ("accuracy", D), ("threshold", D), ("feature_names", ArrayType(S)),
        ("params", S)),
}

#: The five tables the ingest job loads, parents first.
LOAD_ORDER = ["accounts", "subscriptions", "feature_usage", "support_tickets", "churn_events"]

#: Primary key of each raw table.
PRIMARY_KEYS = {
    "accounts": "account_id",
    "subscriptions": "subscription_id",
    "feature_usage": "usage_id",
    "support_tickets": "ticket_id",
    "churn_events": "churn_event_id",
}

#: Foreign-key links: (child table, child column, parent table, parent column).
FOREIGN_KEYS = [
    ("subscriptions", "account_id", "accounts", "account_id"),
    ("feature_usage", "subscription_id", "subscriptions", "subscription_id"),
    ("support_tickets", "account_id", "accounts", "account_id"),
    ("churn_events", "account_id", "accounts", "account_id"),
]

# Category vocabularies of the account table, in the order their one-hot
# columns appear in the feature table.
INDUSTRIES = ["Cybersecurity", "DevTools", "EdTech", "FinTech", "HealthTech"]
REFERRAL_SOURCES = ["ads", "event", "organic", "other", "partner"]
# Plan tiers and their ordinal codes.
PLAN_CODES = {"Basic": 0, "Pro": 1, "Enterprise": 2}

# The 68 model features in feature-table column order.
FEATURES = [
    # account attributes
    "seats", "is_trial", "tenure_days", "is_new_customer", "is_established",
    "plan_tier_encoded",
    "industry_Cybersecurity", "industry_DevTools", "industry_EdTech", "industry_FinTech",
    "industry_HealthTech",
    "referral_ads", "referral_event", "referral_organic", "referral_other", "referral_partner",
    # subscriptions
    "total_subscriptions", "active_subscriptions", "avg_mrr", "max_mrr", "total_arr",
    "avg_seats_per_sub", "has_upgrade", "has_downgrade", "trial_ratio", "auto_renew_ratio",
    "recent_has_upgrade", "recent_has_downgrade", "days_since_last_sub", "latest_plan_tier",
    "is_monthly_billing", "mrr_change_ratio", "sub_velocity",
    # product usage
    "total_usage_events", "avg_usage_count", "unique_features_used", "total_errors",
    "beta_feature_ratio", "total_usage_minutes", "error_rate", "avg_daily_usage_mins",
    "recent_usage_events", "recent_features_used", "recent_usage_minutes",
    "recent_error_rate", "recent_avg_daily_mins", "days_since_last_usage",
    "usage_trend_ratio", "feature_diversity_trend",
    # support
    "ticket_count", "avg_resolution_hours", "avg_first_response_mins", "avg_satisfaction",
    "escalation_count", "escalation_rate", "high_priority_ratio", "unresolved_tickets",
    "unresolved_ratio", "recent_ticket_count", "recent_avg_resolution_hours",
    "recent_avg_satisfaction", "recent_escalation_rate", "days_since_last_ticket",
    "ticket_trend_ratio",
    # cross-domain interactions
    "frustration_score", "revenue_risk_score", "tickets_per_tenure_day", "usage_per_seat",
]

#: Features tested for drift with chi-squared; every other feature uses KS.
CATEGORICAL_FEATURES = [
    "is_trial", "has_upgrade", "has_downgrade", "plan_tier_encoded",
    "industry_Cybersecurity", "industry_DevTools", "industry_EdTech", "industry_FinTech",
    "industry_HealthTech",
    "referral_ads", "referral_event", "referral_organic", "referral_other", "referral_partner",
]

#: Trend ratios default to 1.0 (no change) when a scoring record omits them.
TREND_FEATURES = ["mrr_change_ratio", "usage_trend_ratio", "feature_diversity_trend",
                  "ticket_trend_ratio"]

#: Spark type of each feature column in the wide feature table.
FEATURE_TYPES: dict[str, object] = {name: D for name in FEATURES}
FEATURE_TYPES.update({name: I for name in FEATURES[:16]})
FEATURE_TYPES.update({name: L for name in (
    "total_subscriptions", "active_subscriptions", "total_usage_events",
    "unique_features_used", "total_errors", "recent_usage_events", "recent_features_used",
    "ticket_count", "escalation_count", "unresolved_tickets", "recent_ticket_count")})
FEATURE_TYPES.update({name: I for name in (
    "has_upgrade", "has_downgrade", "recent_has_upgrade", "recent_has_downgrade",
    "days_since_last_sub", "latest_plan_tier", "is_monthly_billing",
    "days_since_last_usage", "days_since_last_ticket")})

FEATURE_ORDINAL = {name: i + 1 for i, name in enumerate(FEATURES)}
