SELECT plan_tier, industry, count(*) AS account_count,
       count(*) FILTER (WHERE churn_flag) AS churned_count,
       round_even(count(*) FILTER (WHERE churn_flag) / count(*) * 10000, 0) / 10000 AS churn_rate
FROM accounts GROUP BY plan_tier, industry
