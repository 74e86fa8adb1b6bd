SELECT 'subscriptions' AS child_table, account_id AS fk_value, count(*) AS row_count
FROM subscriptions c WHERE account_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM accounts p WHERE p.account_id = c.account_id)
GROUP BY account_id
UNION ALL
SELECT 'feature_usage', subscription_id, count(*)
FROM feature_usage c WHERE subscription_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM subscriptions p WHERE p.subscription_id = c.subscription_id)
GROUP BY subscription_id
UNION ALL
SELECT 'support_tickets', account_id, count(*)
FROM support_tickets c WHERE account_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM accounts p WHERE p.account_id = c.account_id)
GROUP BY account_id
UNION ALL
SELECT 'churn_events', account_id, count(*)
FROM churn_events c WHERE account_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM accounts p WHERE p.account_id = c.account_id)
GROUP BY account_id
