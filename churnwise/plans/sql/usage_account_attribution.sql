WITH u AS (
  SELECT * FROM feature_usage
  QUALIFY row_number() OVER (PARTITION BY usage_id ORDER BY source_file, source_line) = 1
), owners AS (
  SELECT subscription_id, min(account_id) AS account_id
  FROM subscriptions WHERE subscription_id IS NOT NULL GROUP BY subscription_id
)
SELECT u.usage_id, u.subscription_id, o.account_id, u.usage_date
FROM u LEFT JOIN owners o ON u.subscription_id = o.subscription_id
