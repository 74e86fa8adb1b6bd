SELECT usage_id, subscription_id, usage_date, feature_name, usage_count, usage_duration_secs,
       error_count, is_beta_feature, source_file, source_line
FROM feature_usage
QUALIFY row_number() OVER (PARTITION BY usage_id ORDER BY source_file, source_line) = 1
