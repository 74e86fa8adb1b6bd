-- Rows, nulls and rule violations of every column of the five raw tables.
SELECT 'accounts' AS table_name, 'account_id' AS column_name, count(*) AS rows_checked, count(*) FILTER (WHERE account_id IS NULL) AS nulls, 0 AS violations FROM accounts
UNION ALL
SELECT 'accounts' AS table_name, 'account_name' AS column_name, count(*) AS rows_checked, count(*) FILTER (WHERE account_name IS NULL) AS nulls, count(*) FILTER (WHERE length(account_name) > 100) AS violations FROM accounts
UNION ALL
SELECT 'accounts' AS table_name, 'industry' AS column_name, count(*) AS rows_checked, count(*) FILTER (WHERE industry IS NULL) AS nulls, count(*) FILTER (WHERE industry IS NOT NULL AND industry NOT IN ('Cybersecurity', 'DevTools', 'EdTech', 'FinTech', 'HealthTech')) AS violations FROM accounts
UNION ALL
SELECT 'accounts' AS table_name, 'country' AS column_name, count(*) AS rows_checked, count(*) FILTER (WHERE country IS NULL) AS nulls, 0 AS violations FROM accounts
UNION ALL
SELECT 'accounts' AS table_name, 'signup_date' AS column_name, count(*) AS rows_checked, count(*) FILTER (WHERE signup_date IS NULL) AS nulls, 0 AS violations FROM accounts
UNION ALL
SELECT 'accounts' AS table_name, 'referral_source' AS column_name, count(*) AS rows_checked, count(*) FILTER (WHERE referral_source IS NULL) AS nulls, count(*) FILTER (WHERE referral_source IS NOT NULL AND referral_source NOT IN ('ads', 'event', 'organic', 'other', 'partner')) AS violations FROM accounts
UNION ALL
SELECT 'accounts' AS table_name, 'plan_tier' AS column_name, count(*) AS rows_checked, count(*) FILTER (WHERE plan_tier IS NULL) AS nulls, count(*) FILTER (WHERE plan_tier IS NOT NULL AND plan_tier NOT IN ('Basic', 'Pro', 'Enterprise')) AS violations FROM accounts
UNION ALL
SELECT 'accounts' AS table_name, 'seats' AS column_name, count(*) AS rows_checked, count(*) FILTER (WHERE seats IS NULL) AS nulls, count(*) FILTER (WHERE seats < 0) AS violations FROM accounts
UNION ALL
SELECT 'accounts' AS table_name, 'is_trial' AS column_name, count(*) AS rows_checked, count(*) FILTER (WHERE is_trial IS NULL) AS nulls, 0 AS violations FROM accounts
UNION ALL
SELECT 'accounts' AS table_name, 'churn_flag' AS column_name, count(*) AS rows_checked, count(*) FILTER (WHERE churn_flag IS NULL) AS nulls, 0 AS violations FROM accounts
UNION ALL
SELECT 'subscriptions' AS table_name, 'subscription_id' AS column_name, count(*) AS rows_checked, count(*) FILTER (WHERE subscription_id IS NULL) AS nulls, 0 AS violations FROM subscriptions
UNION ALL
SELECT 'subscriptions' AS table_name, 'account_id' AS column_name, count(*) AS rows_checked, count(*) FILTER (WHERE account_id IS NULL) AS nulls, 0 AS violations FROM subscriptions
UNION ALL
SELECT 'subscriptions' AS table_name, 'start_date' AS column_name, count(*) AS rows_checked, count(*) FILTER (WHERE start_date IS NULL) AS nulls, 0 AS violations FROM subscriptions
UNION ALL
SELECT 'subscriptions' AS table_name, 'end_date' AS column_name, count(*) AS rows_checked, count(*) FILTER (WHERE end_date IS NULL) AS nulls, 0 AS violations FROM subscriptions
UNION ALL
SELECT 'subscriptions' AS table_name, 'plan_tier' AS column_name, count(*) AS rows_checked, count(*) FILTER (WHERE plan_tier IS NULL) AS nulls, count(*) FILTER (WHERE plan_tier IS NOT NULL AND plan_tier NOT IN ('Basic', 'Pro', 'Enterprise')) AS violations FROM subscriptions
UNION ALL
SELECT 'subscriptions' AS table_name, 'seats' AS column_name, count(*) AS rows_checked, count(*) FILTER (WHERE seats IS NULL) AS nulls, count(*) FILTER (WHERE seats < 0) AS violations FROM subscriptions
UNION ALL
SELECT 'subscriptions' AS table_name, 'mrr_amount' AS column_name, count(*) AS rows_checked, count(*) FILTER (WHERE mrr_amount IS NULL) AS nulls, count(*) FILTER (WHERE mrr_amount < 0) AS violations FROM subscriptions
UNION ALL
SELECT 'subscriptions' AS table_name, 'arr_amount' AS column_name, count(*) AS rows_checked, count(*) FILTER (WHERE arr_amount IS NULL) AS nulls, count(*) FILTER (WHERE arr_amount < 0) AS violations FROM subscriptions
UNION ALL
SELECT 'subscriptions' AS table_name, 'is_trial' AS column_name, count(*) AS rows_checked, count(*) FILTER (WHERE is_trial IS NULL) AS nulls, 0 AS violations FROM subscriptions
UNION ALL
SELECT 'subscriptions' AS table_name, 'upgrade_flag' AS column_name, count(*) AS rows_checked, count(*) FILTER (WHERE upgrade_flag IS NULL) AS nulls, 0 AS violations FROM subscriptions
UNION ALL
SELECT 'subscriptions' AS table_name, 'downgrade_flag' AS column_name, count(*) AS rows_checked, count(*) FILTER (WHERE downgrade_flag IS NULL) AS nulls, 0 AS violations FROM subscriptions
UNION ALL
SELECT 'subscriptions' AS table_name, 'churn_flag' AS column_name, count(*) AS rows_checked, count(*) FILTER (WHERE churn_flag IS NULL) AS nulls, 0 AS violations FROM subscriptions
UNION ALL
SELECT 'subscriptions' AS table_name, 'billing_frequency' AS column_name, count(*) AS rows_checked, count(*) FILTER (WHERE billing_frequency IS NULL) AS nulls, count(*) FILTER (WHERE billing_frequency IS NOT NULL AND billing_frequency NOT IN ('monthly', 'annual')) AS violations FROM subscriptions
UNION ALL
SELECT 'subscriptions' AS table_name, 'auto_renew_flag' AS column_name, count(*) AS rows_checked, count(*) FILTER (WHERE auto_renew_flag IS NULL) AS nulls, 0 AS violations FROM subscriptions
UNION ALL
SELECT 'feature_usage' AS table_name, 'usage_id' AS column_name, count(*) AS rows_checked, count(*) FILTER (WHERE usage_id IS NULL) AS nulls, 0 AS violations FROM feature_usage
UNION ALL
SELECT 'feature_usage' AS table_name, 'subscription_id' AS column_name, count(*) AS rows_checked, count(*) FILTER (WHERE subscription_id IS NULL) AS nulls, 0 AS violations FROM feature_usage
UNION ALL
SELECT 'feature_usage' AS table_name, 'usage_date' AS column_name, count(*) AS rows_checked, count(*) FILTER (WHERE usage_date IS NULL) AS nulls, 0 AS violations FROM feature_usage
UNION ALL
SELECT 'feature_usage' AS table_name, 'feature_name' AS column_name, count(*) AS rows_checked, count(*) FILTER (WHERE feature_name IS NULL) AS nulls, 0 AS violations FROM feature_usage
UNION ALL
SELECT 'feature_usage' AS table_name, 'usage_count' AS column_name, count(*) AS rows_checked, count(*) FILTER (WHERE usage_count IS NULL) AS nulls, count(*) FILTER (WHERE usage_count < 0) AS violations FROM feature_usage
UNION ALL
SELECT 'feature_usage' AS table_name, 'usage_duration_secs' AS column_name, count(*) AS rows_checked, count(*) FILTER (WHERE usage_duration_secs IS NULL) AS nulls, count(*) FILTER (WHERE usage_duration_secs < 0) AS violations FROM feature_usage
UNION ALL
SELECT 'feature_usage' AS table_name, 'error_count' AS column_name, count(*) AS rows_checked, count(*) FILTER (WHERE error_count IS NULL) AS nulls, count(*) FILTER (WHERE error_count < 0) AS violations FROM feature_usage
UNION ALL
SELECT 'feature_usage' AS table_name, 'is_beta_feature' AS column_name, count(*) AS rows_checked, count(*) FILTER (WHERE is_beta_feature IS NULL) AS nulls, 0 AS violations FROM feature_usage
UNION ALL
SELECT 'feature_usage' AS table_name, 'source_file' AS column_name, count(*) AS rows_checked, count(*) FILTER (WHERE source_file IS NULL) AS nulls, 0 AS violations FROM feature_usage
UNION ALL
SELECT 'feature_usage' AS table_name, 'source_line' AS column_name, count(*) AS rows_checked, count(*) FILTER (WHERE source_line IS NULL) AS nulls, 0 AS violations FROM feature_usage
UNION ALL
SELECT 'support_tickets' AS table_name, 'ticket_id' AS column_name, count(*) AS rows_checked, count(*) FILTER (WHERE ticket_id IS NULL) AS nulls, 0 AS violations FROM support_tickets
UNION ALL
SELECT 'support_tickets' AS table_name, 'account_id' AS column_name, count(*) AS rows_checked, count(*) FILTER (WHERE account_id IS NULL) AS nulls, 0 AS violations FROM support_tickets
UNION ALL
SELECT 'support_tickets' AS table_name, 'submitted_at' AS column_name, count(*) AS rows_checked, count(*) FILTER (WHERE submitted_at IS NULL) AS nulls, 0 AS violations FROM support_tickets
UNION ALL
SELECT 'support_tickets' AS table_name, 'closed_at' AS column_name, count(*) AS rows_checked, count(*) FILTER (WHERE closed_at IS NULL) AS nulls, 0 AS violations FROM support_tickets
UNION ALL
SELECT 'support_tickets' AS table_name, 'resolution_time_hours' AS column_name, count(*) AS rows_checked, count(*) FILTER (WHERE resolution_time_hours IS NULL) AS nulls, count(*) FILTER (WHERE resolution_time_hours < 0) AS violations FROM support_tickets
UNION ALL
SELECT 'support_tickets' AS table_name, 'priority' AS column_name, count(*) AS rows_checked, count(*) FILTER (WHERE priority IS NULL) AS nulls, count(*) FILTER (WHERE priority IS NOT NULL AND priority NOT IN ('low', 'medium', 'high', 'urgent')) AS violations FROM support_tickets
UNION ALL
SELECT 'support_tickets' AS table_name, 'first_response_time_minutes' AS column_name, count(*) AS rows_checked, count(*) FILTER (WHERE first_response_time_minutes IS NULL) AS nulls, count(*) FILTER (WHERE first_response_time_minutes < 0) AS violations FROM support_tickets
UNION ALL
SELECT 'support_tickets' AS table_name, 'satisfaction_score' AS column_name, count(*) AS rows_checked, count(*) FILTER (WHERE satisfaction_score IS NULL) AS nulls, 0 AS violations FROM support_tickets
UNION ALL
SELECT 'support_tickets' AS table_name, 'escalation_flag' AS column_name, count(*) AS rows_checked, count(*) FILTER (WHERE escalation_flag IS NULL) AS nulls, 0 AS violations FROM support_tickets
UNION ALL
SELECT 'churn_events' AS table_name, 'churn_event_id' AS column_name, count(*) AS rows_checked, count(*) FILTER (WHERE churn_event_id IS NULL) AS nulls, 0 AS violations FROM churn_events
UNION ALL
SELECT 'churn_events' AS table_name, 'account_id' AS column_name, count(*) AS rows_checked, count(*) FILTER (WHERE account_id IS NULL) AS nulls, 0 AS violations FROM churn_events
UNION ALL
SELECT 'churn_events' AS table_name, 'churn_date' AS column_name, count(*) AS rows_checked, count(*) FILTER (WHERE churn_date IS NULL) AS nulls, 0 AS violations FROM churn_events
UNION ALL
SELECT 'churn_events' AS table_name, 'reason_code' AS column_name, count(*) AS rows_checked, count(*) FILTER (WHERE reason_code IS NULL) AS nulls, count(*) FILTER (WHERE reason_code IS NOT NULL AND reason_code NOT IN ('pricing', 'budget', 'features', 'support', 'competitor', 'unknown')) AS violations FROM churn_events
UNION ALL
SELECT 'churn_events' AS table_name, 'refund_amount_usd' AS column_name, count(*) AS rows_checked, count(*) FILTER (WHERE refund_amount_usd IS NULL) AS nulls, count(*) FILTER (WHERE refund_amount_usd < 0) AS violations FROM churn_events
UNION ALL
SELECT 'churn_events' AS table_name, 'preceding_upgrade_flag' AS column_name, count(*) AS rows_checked, count(*) FILTER (WHERE preceding_upgrade_flag IS NULL) AS nulls, 0 AS violations FROM churn_events
UNION ALL
SELECT 'churn_events' AS table_name, 'preceding_downgrade_flag' AS column_name, count(*) AS rows_checked, count(*) FILTER (WHERE preceding_downgrade_flag IS NULL) AS nulls, 0 AS violations FROM churn_events
UNION ALL
SELECT 'churn_events' AS table_name, 'is_reactivation' AS column_name, count(*) AS rows_checked, count(*) FILTER (WHERE is_reactivation IS NULL) AS nulls, 0 AS violations FROM churn_events
UNION ALL
SELECT 'churn_events' AS table_name, 'feedback_text' AS column_name, count(*) AS rows_checked, count(*) FILTER (WHERE feedback_text IS NULL) AS nulls, 0 AS violations FROM churn_events
