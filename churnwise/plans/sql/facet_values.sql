WITH plan AS (SELECT * FROM accounts WHERE plan_tier = 'Pro'),
ind AS (SELECT list_sort(list(DISTINCT industry)) AS industries_in_plan FROM plan WHERE industry IS NOT NULL)
SELECT account_id,
  CASE WHEN account_name IS NOT NULL THEN account_name || ' (' || account_id || ')' END AS label,
  industries_in_plan
FROM plan, ind WHERE industry = 'FinTech'
