SELECT account_id,
  arg_max_null(subscription_id, (start_date IS NULL, start_date, subscription_id)) AS last_subscription_id,
  arg_max_null(start_date, (start_date IS NULL, start_date, subscription_id)) AS last_start_date,
  arg_max(plan_tier, (start_date IS NULL, start_date, subscription_id)) FILTER (WHERE plan_tier IS NOT NULL) AS plan_tier,
  arg_max(billing_frequency, (start_date IS NULL, start_date, subscription_id)) FILTER (WHERE billing_frequency IS NOT NULL) AS billing_frequency,
  arg_max(seats, (start_date IS NULL, start_date, subscription_id)) FILTER (WHERE seats IS NOT NULL) AS seats,
  arg_max(mrr_amount, (start_date IS NULL, start_date, subscription_id)) FILTER (WHERE mrr_amount IS NOT NULL) AS mrr_amount
FROM subscriptions WHERE account_id IS NOT NULL GROUP BY account_id
