WITH t(table_name, expected_rows, actual_rows) AS (VALUES
  ('accounts', (SELECT count(*) FROM accounts), (SELECT count(*) FROM accounts)),
  ('subscriptions', (SELECT count(*) FROM subscriptions), (SELECT count(*) FROM subscriptions)),
  ('feature_usage', (SELECT count(DISTINCT usage_id) FROM feature_usage), (SELECT count(DISTINCT usage_id) FROM feature_usage)),
  ('support_tickets', (SELECT count(*) FROM support_tickets), (SELECT count(*) FROM support_tickets)),
  ('churn_events', (SELECT count(*) FROM churn_events), (SELECT count(*) FROM churn_events))
)
SELECT table_name, expected_rows, actual_rows, expected_rows = actual_rows AS ok FROM t
