-- Every account's revenue at every month end, compared with the month end before.
WITH subs AS (
  SELECT account_id, start_date, coalesce(mrr_amount, 0) AS mrr,
         CASE WHEN regexp_full_match(trim(end_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_cast(trim(end_date) AS DATE) END AS end_date
  FROM subscriptions WHERE account_id IS NOT NULL AND start_date IS NOT NULL),
months AS (
  SELECT CAST(m AS DATE) AS month, last_day(CAST(m AS DATE)) AS day
  FROM (SELECT unnest(generate_series(
    (SELECT date_trunc('month', min(start_date)) FROM subs), TIMESTAMP '2024-12-01', INTERVAL 1 MONTH)) AS m)),
revenue AS (
  SELECT month, account_id, sum(mrr) AS mrr FROM months
  JOIN subs ON start_date <= day AND (end_date IS NULL OR end_date > day) GROUP BY 1, 2),
pairs AS (
  SELECT coalesce(n.month, CAST(p.month + INTERVAL 1 MONTH AS DATE)) AS month, n.mrr AS now, p.mrr AS before
  FROM revenue n FULL JOIN revenue p
    ON n.account_id = p.account_id AND n.month = CAST(p.month + INTERVAL 1 MONTH AS DATE))
SELECT month, round(coalesce(sum(before), 0), 2) AS opening_mrr,
       round(coalesce(sum(now) FILTER (WHERE before IS NULL), 0), 2) AS new_mrr,
       round(coalesce(sum(now - before) FILTER (WHERE now > before), 0), 2) AS expansion_mrr,
       round(coalesce(sum(before - now) FILTER (WHERE now < before), 0), 2) AS contraction_mrr,
       round(coalesce(sum(before) FILTER (WHERE now IS NULL), 0), 2) AS lost_mrr,
       round(coalesce(sum(now), 0), 2) AS closing_mrr,
       count(before) FILTER (WHERE now IS NULL) AS lost_accounts
FROM months LEFT JOIN pairs USING (month) GROUP BY month
