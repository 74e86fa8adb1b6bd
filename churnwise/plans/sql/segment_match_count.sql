SELECT 'Pro' AS plan_tier, 'FinTech' AS industry, count(*) AS matches
FROM ({feature_table}) ft JOIN accounts a USING (account_id)
WHERE a.plan_tier = 'Pro' AND a.industry = 'FinTech'
