WITH lines AS (
  SELECT * FROM feature_usage
  QUALIFY row_number() OVER (PARTITION BY usage_id ORDER BY source_file, source_line) = 1),
members AS (
  SELECT account_id, signup_date, churn_flag FROM accounts
  WHERE churn_flag IS NOT NULL AND signup_date + 90 <= DATE '2024-12-31'),
adopted AS (
  SELECT DISTINCT feature_name, account_id
  FROM lines JOIN subscriptions USING (subscription_id) JOIN members USING (account_id)
  WHERE feature_name IS NOT NULL AND usage_date BETWEEN signup_date AND signup_date + 89)
SELECT f.feature_name, count(a.account_id) AS adopters, count(*) - count(a.account_id) AS others,
       avg(CAST(churn_flag AS INT)) FILTER (a.account_id IS NOT NULL) AS adopter_churn_rate,
       avg(CAST(churn_flag AS INT)) FILTER (a.account_id IS NULL) AS other_churn_rate
FROM (SELECT DISTINCT feature_name FROM adopted) f CROSS JOIN members m
LEFT JOIN adopted a ON a.feature_name = f.feature_name AND a.account_id = m.account_id
GROUP BY f.feature_name
