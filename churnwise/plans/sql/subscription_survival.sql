WITH lasted AS (
  SELECT plan_tier, start_date, CASE WHEN regexp_full_match(trim(end_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                     THEN TRY_CAST(trim(end_date) AS DATE) END AS end_date
  FROM subscriptions WHERE start_date <= DATE '2024-12-31'),
spans AS (
  SELECT plan_tier, coalesce(end_date <= DATE '2024-12-31', false) AS over,
         CAST(date_diff('day', start_date, least(coalesce(end_date, DATE '2024-12-31'), DATE '2024-12-31')) AS INT) AS days
  FROM lasted WHERE end_date IS NULL OR end_date >= start_date),
steps AS (
  SELECT a.plan_tier, a.days, count(*) AS at_risk, count(*) FILTER (b.over AND b.days = a.days) AS ended
  FROM (SELECT DISTINCT plan_tier, days FROM spans WHERE over) a
  JOIN spans b ON a.plan_tier IS NOT DISTINCT FROM b.plan_tier AND b.days >= a.days
  GROUP BY a.plan_tier, a.days)
SELECT plan_tier, days, at_risk, ended,
       product(1 - ended / at_risk) OVER (PARTITION BY plan_tier ORDER BY days) AS survival
FROM steps
