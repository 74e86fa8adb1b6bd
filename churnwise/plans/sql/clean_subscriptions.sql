SELECT subscription_id, account_id, start_date,
       CASE WHEN regexp_full_match(trim(end_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN TRY_CAST(trim(end_date) AS DATE) END AS end_date,
       plan_tier, seats, mrr_amount, arr_amount, is_trial, upgrade_flag, downgrade_flag,
       churn_flag, billing_frequency, auto_renew_flag
FROM subscriptions
