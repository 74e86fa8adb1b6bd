WITH lines AS (
  SELECT * FROM feature_usage
  QUALIFY row_number() OVER (PARTITION BY usage_id ORDER BY source_file, source_line) = 1),
members AS (
  SELECT account_id, CAST(date_trunc('month', signup_date) AS DATE) AS cohort_month
  FROM accounts WHERE signup_date < DATE '2025-01-01'),
active AS (
  SELECT DISTINCT account_id, CAST(date_trunc('month', usage_date) AS DATE) AS month
  FROM lines JOIN subscriptions USING (subscription_id)),
grid AS (
  SELECT account_id, cohort_month, CAST(unnest(generate_series(
    CAST(cohort_month AS TIMESTAMP), TIMESTAMP '2024-12-01', INTERVAL 1 MONTH)) AS DATE) AS month
  FROM members)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INT) AS months_since_signup,
       count(*) AS cohort_accounts, count(active.account_id) AS active_accounts,
       count(active.account_id) / count(*) AS retention_rate
FROM grid LEFT JOIN active USING (account_id, month) GROUP BY cohort_month, month
