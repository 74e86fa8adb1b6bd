-- The wide churn feature table as of 2024-12-31 with a 90-day window: one row
-- per account, account_id, churn_flag and the 68 features.  Recent starts
-- 2024-10-02, prior starts 2024-07-04.
WITH {feature_parts}
SELECT * FROM wide
