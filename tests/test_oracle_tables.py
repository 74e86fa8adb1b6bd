"""Jobs against DuckDB statements of the same results."""

from __future__ import annotations

import pytest

from churnwise.plans import features, lifetimes, modeling, movement, reports, scoring, tables
from churnwise.plans import sql as oracle
from tests.oracle import assert_same_rows, duckdb_rows

TABLE_JOBS = {
    "clean_accounts": tables.clean_accounts,
    "clean_subscriptions": tables.clean_subscriptions,
    "clean_feature_usage": tables.clean_feature_usage,
    "clean_support_tickets": tables.clean_support_tickets,
    "clean_churn_events": tables.clean_churn_events,
    "key_violations": tables.key_violations,
    "orphan_rows": tables.orphan_rows,
    "row_count_check": tables.row_count_check,
    "column_quality_checks": tables.column_quality_checks,
    "account_segment_churn": tables.account_segment_churn,
    "usage_account_attribution": features.usage_account_attribution,
    "usage_daily_rollup": features.usage_daily_rollup,
    "latest_subscription_state": features.latest_subscription_state,
    "account_features": features.account_features,
    "subscription_features": features.subscription_features,
    "subscription_recent_features": features.subscription_recent_features,
    "usage_features": features.usage_features,
    "usage_recent_features": features.usage_recent_features,
    "support_features": features.support_features,
    "support_recent_features": features.support_recent_features,
    "interaction_features": features.interaction_features,
    "build_churn_features": features.build_churn_features,
    "top_revenue_at_risk": features.top_revenue_at_risk,
    "churn_event_reasons": movement.churn_event_reasons,
    "monthly_revenue_movement": movement.monthly_revenue_movement,
    "signup_cohort_retention": movement.signup_cohort_retention,
    "subscription_survival": lifetimes.subscription_survival,
    "feature_adoption_churn": lifetimes.feature_adoption_churn,
}
OTHER_JOBS = {
    "champion_lookup": scoring.champion_lookup,
    "latest_model": scoring.latest_model,
    "model_history": scoring.model_history,
    "score_pr_curve": modeling.score_pr_curve,
    "score_best_threshold": modeling.score_best_threshold,
    "score_roc_auc": modeling.score_roc_auc,
    "score_classification_metrics": modeling.score_classification_metrics,
    "class_weights": modeling.class_weights,
    "facet_values": reports.facet_values,
    "segment_match_count": reports.segment_match_count,
}


@pytest.mark.parametrize("name", sorted(OTHER_JOBS))
def test_job_matches_statement(spark, sf001, name):
    expected = duckdb_rows(sf001, oracle.load(name))
    assert_same_rows(OTHER_JOBS[name](spark, sf001), expected)
