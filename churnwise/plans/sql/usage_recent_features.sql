WITH {feature_parts}
SELECT account_id, recent_usage_events, recent_features_used, recent_usage_minutes,
  recent_error_rate, recent_avg_daily_mins, usage_trend_ratio, feature_diversity_trend
FROM use1
