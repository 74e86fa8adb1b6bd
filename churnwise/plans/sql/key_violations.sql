WITH a AS (SELECT account_id AS k, count(*) AS n, count(DISTINCT a) AS d FROM accounts a GROUP BY 1),
s AS (SELECT subscription_id AS k, count(*) AS n, count(DISTINCT s) AS d FROM subscriptions s GROUP BY 1),
u AS (SELECT usage_id AS k, count(*) AS n, count(DISTINCT u) AS d FROM feature_usage u GROUP BY 1),
t AS (SELECT ticket_id AS k, count(*) AS n, count(DISTINCT t) AS d FROM support_tickets t GROUP BY 1),
c AS (SELECT churn_event_id AS k, count(*) AS n, count(DISTINCT c) AS d FROM churn_events c GROUP BY 1)
SELECT 'accounts' AS table_name, k AS key_value, n AS row_count, d AS distinct_rows FROM a WHERE k IS NULL OR n > 1
UNION ALL SELECT 'subscriptions', k, n, d FROM s WHERE k IS NULL OR n > 1
UNION ALL SELECT 'feature_usage', k, n, d FROM u WHERE k IS NULL OR n > 1
UNION ALL SELECT 'support_tickets', k, n, d FROM t WHERE k IS NULL OR n > 1
UNION ALL SELECT 'churn_events', k, n, d FROM c WHERE k IS NULL OR n > 1
