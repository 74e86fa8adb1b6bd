WITH u AS (
  SELECT * FROM feature_usage
  QUALIFY row_number() OVER (PARTITION BY usage_id ORDER BY source_file, source_line) = 1
)
SELECT subscription_id, usage_date, feature_name, count(*) AS rows, sum(usage_count) AS count_sum,
  count(usage_count) AS count_n, sum(error_count) AS errors,
  count(*) FILTER (WHERE is_beta_feature) AS beta_true, count(is_beta_feature) AS beta_n,
  sum(usage_duration_secs) AS secs
FROM u WHERE subscription_id IS NOT NULL
GROUP BY subscription_id, usage_date, feature_name
