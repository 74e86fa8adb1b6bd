-- The churn feature table as one row per (account, feature).
WITH wide AS ({feature_table}), long AS (
  UNPIVOT (SELECT account_id, churn_flag, COLUMNS(* EXCLUDE (account_id, churn_flag))::DOUBLE FROM wide)
  ON COLUMNS(* EXCLUDE (account_id, churn_flag)) INTO NAME feature VALUE value
)
SELECT account_id, churn_flag,
  list_position(['seats','is_trial','tenure_days','is_new_customer','is_established','plan_tier_encoded',
    'industry_Cybersecurity','industry_DevTools','industry_EdTech','industry_FinTech','industry_HealthTech',
    'referral_ads','referral_event','referral_organic','referral_other','referral_partner',
    'total_subscriptions','active_subscriptions','avg_mrr','max_mrr','total_arr','avg_seats_per_sub',
    'has_upgrade','has_downgrade','trial_ratio','auto_renew_ratio','recent_has_upgrade','recent_has_downgrade',
    'days_since_last_sub','latest_plan_tier','is_monthly_billing','mrr_change_ratio','sub_velocity',
    'total_usage_events','avg_usage_count','unique_features_used','total_errors','beta_feature_ratio',
    'total_usage_minutes','error_rate','avg_daily_usage_mins','recent_usage_events','recent_features_used',
    'recent_usage_minutes','recent_error_rate','recent_avg_daily_mins','days_since_last_usage',
    'usage_trend_ratio','feature_diversity_trend','ticket_count','avg_resolution_hours',
    'avg_first_response_mins','avg_satisfaction','escalation_count','escalation_rate','high_priority_ratio',
    'unresolved_tickets','unresolved_ratio','recent_ticket_count','recent_avg_resolution_hours',
    'recent_avg_satisfaction','recent_escalation_rate','days_since_last_ticket','ticket_trend_ratio',
    'frustration_score','revenue_risk_score','tickets_per_tenure_day','usage_per_seat'], feature)::INT AS ordinal,
  feature, value
FROM long
