-- Common table expressions of the churn feature build (as of 2024-12-31,
-- 90-day window): per-group aggregates sub2, use1, sup1, the account
-- features acc, the filled table and the wide table with interactions.
subs AS (
  SELECT *, CASE WHEN regexp_full_match(trim(end_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN TRY_CAST(trim(end_date) AS DATE) END AS end_day
  FROM subscriptions
), tickets AS (
  SELECT *, CASE WHEN regexp_full_match(trim(closed_at),
                 '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
                 THEN TRY_CAST(trim(closed_at) AS TIMESTAMP) END AS closed_ts,
            CASE WHEN regexp_full_match(trim(satisfaction_score), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                 THEN TRY_CAST(trim(satisfaction_score) AS DOUBLE) END AS satisfaction
  FROM support_tickets
), usage AS (
  SELECT * FROM feature_usage
  QUALIFY row_number() OVER (PARTITION BY usage_id ORDER BY source_file, source_line) = 1
), owners AS (
  SELECT subscription_id, min(account_id) AS account_id
  FROM subscriptions WHERE subscription_id IS NOT NULL GROUP BY subscription_id
), acc AS (
  SELECT account_id,
    CASE WHEN churn_flag THEN 1 ELSE 0 END AS churn_flag,
    coalesce(seats, 0) AS seats,
    CASE WHEN is_trial THEN 1 ELSE 0 END AS is_trial,
    coalesce(date_diff('day', signup_date, DATE '2024-12-31'), 0) AS tenure_days,
    CASE WHEN signup_date IS NOT NULL AND date_diff('day', signup_date, DATE '2024-12-31') <= 90 THEN 1 ELSE 0 END AS is_new_customer,
    CASE WHEN signup_date IS NOT NULL AND date_diff('day', signup_date, DATE '2024-12-31') >= 365 THEN 1 ELSE 0 END AS is_established,
    CASE plan_tier WHEN 'Basic' THEN 0 WHEN 'Pro' THEN 1 WHEN 'Enterprise' THEN 2 ELSE 0 END AS plan_tier_encoded,
    (industry IS NOT DISTINCT FROM 'Cybersecurity')::INT AS industry_Cybersecurity,
    (industry IS NOT DISTINCT FROM 'DevTools')::INT AS industry_DevTools,
    (industry IS NOT DISTINCT FROM 'EdTech')::INT AS industry_EdTech,
    (industry IS NOT DISTINCT FROM 'FinTech')::INT AS industry_FinTech,
    (industry IS NOT DISTINCT FROM 'HealthTech')::INT AS industry_HealthTech,
    (referral_source IS NOT DISTINCT FROM 'ads')::INT AS referral_ads,
    (referral_source IS NOT DISTINCT FROM 'event')::INT AS referral_event,
    (referral_source IS NOT DISTINCT FROM 'organic')::INT AS referral_organic,
    (referral_source IS NOT DISTINCT FROM 'other')::INT AS referral_other,
    (referral_source IS NOT DISTINCT FROM 'partner')::INT AS referral_partner
  FROM accounts
), sub_latest AS (
  SELECT account_id,
    arg_max(plan_tier, (start_date IS NULL, start_date, subscription_id)) FILTER (WHERE plan_tier IS NOT NULL) AS latest_plan,
    arg_max(billing_frequency, (start_date IS NULL, start_date, subscription_id)) FILTER (WHERE billing_frequency IS NOT NULL) AS latest_billing
  FROM subs WHERE account_id IS NOT NULL GROUP BY account_id
), sub AS (
  SELECT s.account_id,
    count(*) AS total_subscriptions,
    count(*) FILTER (WHERE end_day IS NULL) AS active_subscriptions,
    avg(mrr_amount) AS avg_mrr, max(mrr_amount) AS max_mrr,
    coalesce(sum(arr_amount), 0) AS total_arr,
    avg(seats) AS avg_seats_per_sub,
    max(CASE WHEN upgrade_flag THEN 1 ELSE 0 END) AS has_upgrade,
    max(CASE WHEN downgrade_flag THEN 1 ELSE 0 END) AS has_downgrade,
    avg(is_trial::INT) AS trial_ratio,
    avg(auto_renew_flag::INT) AS auto_renew_ratio,
    max(CASE WHEN start_date >= DATE '2024-10-02' AND upgrade_flag THEN 1 ELSE 0 END) AS recent_has_upgrade,
    max(CASE WHEN start_date >= DATE '2024-10-02' AND downgrade_flag THEN 1 ELSE 0 END) AS recent_has_downgrade,
    date_diff('day', max(start_date), DATE '2024-12-31') AS days_since_last_sub,
    avg(mrr_amount) FILTER (WHERE start_date >= DATE '2024-10-02') AS recent_mrr,
    avg(mrr_amount) FILTER (WHERE start_date < DATE '2024-10-02') AS earlier_mrr,
    count(*) FILTER (WHERE start_date >= DATE '2024-10-02') / count(*) AS sub_velocity
  FROM subs s WHERE s.account_id IS NOT NULL GROUP BY s.account_id
), sub2 AS (
  SELECT sub.*,
    CASE WHEN l.latest_plan IS NULL THEN NULL
         ELSE CASE l.latest_plan WHEN 'Basic' THEN 0 WHEN 'Pro' THEN 1 WHEN 'Enterprise' THEN 2 ELSE 0 END END AS latest_plan_tier,
    CASE WHEN l.latest_billing = 'monthly' THEN 1 ELSE 0 END AS is_monthly_billing,
    least(greatest(CASE WHEN recent_mrr IS NULL OR earlier_mrr IS NULL OR earlier_mrr = 0 THEN 1.0
                        ELSE recent_mrr / earlier_mrr END, 0), 5) AS mrr_change_ratio
  FROM sub JOIN sub_latest l USING (account_id)
), ua AS (
  SELECT u.*, o.account_id FROM usage u JOIN owners o USING (subscription_id)
  WHERE o.account_id IS NOT NULL
), use0 AS (
  SELECT account_id,
    count(*) AS total_usage_events,
    avg(usage_count) AS avg_usage_count,
    count(DISTINCT feature_name) AS unique_features_used,
    coalesce(sum(error_count), 0) AS total_errors,
    avg(is_beta_feature::INT) AS beta_feature_ratio,
    round_even(coalesce(sum(usage_duration_secs), 0) / 60 * 100, 0) / 100 AS total_usage_minutes,
    count(DISTINCT usage_date) AS active_days,
    date_diff('day', max(usage_date), DATE '2024-12-31') AS days_since_last_usage,
    count(*) FILTER (WHERE usage_date >= DATE '2024-10-02') AS recent_n,
    count(DISTINCT feature_name) FILTER (WHERE usage_date >= DATE '2024-10-02') AS recent_features,
    round_even(coalesce(sum(usage_duration_secs) FILTER (WHERE usage_date >= DATE '2024-10-02'), 0) / 60 * 100, 0) / 100 AS recent_minutes,
    coalesce(sum(error_count) FILTER (WHERE usage_date >= DATE '2024-10-02'), 0) AS recent_errors,
    count(DISTINCT usage_date) FILTER (WHERE usage_date >= DATE '2024-10-02') AS recent_days,
    count(*) FILTER (WHERE usage_date >= DATE '2024-07-04' AND usage_date < DATE '2024-10-02') AS prior_n,
    coalesce(sum(usage_duration_secs) FILTER (WHERE usage_date >= DATE '2024-07-04' AND usage_date < DATE '2024-10-02'), 0) / 60 AS prior_minutes,
    count(DISTINCT feature_name) FILTER (WHERE usage_date >= DATE '2024-07-04' AND usage_date < DATE '2024-10-02') AS prior_features
  FROM ua GROUP BY account_id
), use1 AS (
  SELECT account_id, total_usage_events, avg_usage_count, unique_features_used, total_errors,
    beta_feature_ratio, total_usage_minutes,
    round_even(total_errors / total_usage_events * 10000, 0) / 10000 AS error_rate,
    coalesce(round_even(total_usage_minutes / nullif(active_days, 0) * 100, 0) / 100, 0) AS avg_daily_usage_mins,
    days_since_last_usage,
    CASE WHEN recent_n > 0 THEN recent_n END AS recent_usage_events,
    CASE WHEN recent_n > 0 THEN recent_features END AS recent_features_used,
    CASE WHEN recent_n > 0 THEN recent_minutes END AS recent_usage_minutes,
    CASE WHEN recent_n > 0 THEN round_even(recent_errors / recent_n * 10000, 0) / 10000 END AS recent_error_rate,
    CASE WHEN recent_n > 0 THEN coalesce(round_even(recent_minutes / nullif(recent_days, 0) * 100, 0) / 100, 0) END AS recent_avg_daily_mins,
    least(greatest(CASE WHEN recent_n = 0 OR prior_n = 0 OR prior_minutes = 0 THEN 1.0
                        ELSE recent_minutes / prior_minutes END, 0), 5) AS usage_trend_ratio,
    least(greatest(CASE WHEN recent_n = 0 OR prior_n = 0 OR prior_features = 0 THEN 1.0
                        ELSE recent_features / prior_features END, 0), 5) AS feature_diversity_trend
  FROM use0
), sup0 AS (
  SELECT account_id,
    count(*) AS ticket_count,
    round_even(avg(resolution_time_hours) * 100, 0) / 100 AS avg_resolution_hours,
    round_even(avg(first_response_time_minutes) * 100, 0) / 100 AS avg_first_response_mins,
    round_even(avg(satisfaction) * 100, 0) / 100 AS avg_satisfaction,
    count(*) FILTER (WHERE escalation_flag) AS escalation_count,
    count(*) FILTER (WHERE priority IN ('high', 'urgent')) AS high_n,
    count(*) FILTER (WHERE closed_ts IS NULL) AS unresolved_tickets,
    floor(date_diff('microsecond', max(submitted_at), TIMESTAMP '2024-12-31 00:00:00') / 86400000000.0)::INT AS days_since_last_ticket,
    count(*) FILTER (WHERE submitted_at >= TIMESTAMP '2024-10-02') AS recent_n,
    avg(resolution_time_hours) FILTER (WHERE submitted_at >= TIMESTAMP '2024-10-02') AS recent_res,
    avg(satisfaction) FILTER (WHERE submitted_at >= TIMESTAMP '2024-10-02') AS recent_sat,
    count(*) FILTER (WHERE submitted_at >= TIMESTAMP '2024-10-02' AND escalation_flag) AS recent_esc,
    count(*) FILTER (WHERE submitted_at >= TIMESTAMP '2024-07-04' AND submitted_at < TIMESTAMP '2024-10-02') AS prior_n
  FROM tickets WHERE account_id IS NOT NULL GROUP BY account_id
), sup1 AS (
  SELECT account_id, ticket_count, avg_resolution_hours, avg_first_response_mins, avg_satisfaction,
    escalation_count,
    round_even(escalation_count / ticket_count * 10000, 0) / 10000 AS escalation_rate,
    round_even(high_n / ticket_count * 10000, 0) / 10000 AS high_priority_ratio,
    unresolved_tickets,
    round_even(unresolved_tickets / ticket_count * 10000, 0) / 10000 AS unresolved_ratio,
    days_since_last_ticket,
    CASE WHEN recent_n > 0 THEN recent_n END AS recent_ticket_count,
    CASE WHEN recent_n > 0 THEN round_even(recent_res * 100, 0) / 100 END AS recent_avg_resolution_hours,
    CASE WHEN recent_n > 0 THEN round_even(recent_sat * 100, 0) / 100 END AS recent_avg_satisfaction,
    CASE WHEN recent_n > 0 THEN round_even(recent_esc / recent_n * 10000, 0) / 10000 END AS recent_escalation_rate,
    least(greatest(CASE WHEN recent_n = 0 OR prior_n = 0 THEN 1.0 ELSE recent_n / prior_n END, 0), 10) AS ticket_trend_ratio
  FROM sup0
), filled AS (
  SELECT acc.*,
    coalesce(total_subscriptions, 0) AS total_subscriptions, coalesce(active_subscriptions, 0) AS active_subscriptions,
    coalesce(avg_mrr, 0) AS avg_mrr, coalesce(max_mrr, 0) AS max_mrr, coalesce(total_arr, 0) AS total_arr,
    coalesce(avg_seats_per_sub, 0) AS avg_seats_per_sub, coalesce(has_upgrade, 0) AS has_upgrade,
    coalesce(has_downgrade, 0) AS has_downgrade, coalesce(trial_ratio, 0) AS trial_ratio,
    coalesce(auto_renew_ratio, 0) AS auto_renew_ratio, coalesce(recent_has_upgrade, 0) AS recent_has_upgrade,
    coalesce(recent_has_downgrade, 0) AS recent_has_downgrade, coalesce(days_since_last_sub, 0) AS days_since_last_sub,
    coalesce(latest_plan_tier, 0) AS latest_plan_tier, coalesce(is_monthly_billing, 0) AS is_monthly_billing,
    coalesce(mrr_change_ratio, 0) AS mrr_change_ratio, coalesce(sub_velocity, 0) AS sub_velocity,
    coalesce(total_usage_events, 0) AS total_usage_events, coalesce(avg_usage_count, 0) AS avg_usage_count,
    coalesce(unique_features_used, 0) AS unique_features_used, coalesce(total_errors, 0) AS total_errors,
    coalesce(beta_feature_ratio, 0) AS beta_feature_ratio, coalesce(total_usage_minutes, 0) AS total_usage_minutes,
    coalesce(error_rate, 0) AS error_rate, coalesce(avg_daily_usage_mins, 0) AS avg_daily_usage_mins,
    coalesce(recent_usage_events, 0) AS recent_usage_events, coalesce(recent_features_used, 0) AS recent_features_used,
    coalesce(recent_usage_minutes, 0) AS recent_usage_minutes, coalesce(recent_error_rate, 0) AS recent_error_rate,
    coalesce(recent_avg_daily_mins, 0) AS recent_avg_daily_mins, coalesce(days_since_last_usage, 0) AS days_since_last_usage,
    coalesce(usage_trend_ratio, 0) AS usage_trend_ratio, coalesce(feature_diversity_trend, 0) AS feature_diversity_trend,
    coalesce(ticket_count, 0) AS ticket_count, coalesce(avg_resolution_hours, 0) AS avg_resolution_hours,
    coalesce(avg_first_response_mins, 0) AS avg_first_response_mins, coalesce(avg_satisfaction, 0) AS avg_satisfaction,
    coalesce(escalation_count, 0) AS escalation_count, coalesce(escalation_rate, 0) AS escalation_rate,
    coalesce(high_priority_ratio, 0) AS high_priority_ratio, coalesce(unresolved_tickets, 0) AS unresolved_tickets,
    coalesce(unresolved_ratio, 0) AS unresolved_ratio, coalesce(recent_ticket_count, 0) AS recent_ticket_count,
    coalesce(recent_avg_resolution_hours, 0) AS recent_avg_resolution_hours,
    coalesce(recent_avg_satisfaction, 0) AS recent_avg_satisfaction,
    coalesce(recent_escalation_rate, 0) AS recent_escalation_rate,
    coalesce(days_since_last_ticket, 0) AS days_since_last_ticket, coalesce(ticket_trend_ratio, 0) AS ticket_trend_ratio
  FROM acc LEFT JOIN sub2 USING (account_id) LEFT JOIN use1 USING (account_id) LEFT JOIN sup1 USING (account_id)
), maxima AS (
  SELECT max(total_usage_minutes) AS m_min, max(ticket_count) AS m_tix, max(avg_mrr) AS m_mrr FROM filled
), wide AS (
  SELECT filled.*,
    round_even((1 - total_usage_minutes / (m_min + 1)) * ticket_count / (m_tix + 1) * 10000, 0) / 10000 AS frustration_score,
    round_even(avg_mrr / (m_mrr + 1) * (1 - least(greatest(usage_trend_ratio, 0), 1)) * 10000, 0) / 10000 AS revenue_risk_score,
    round_even(ticket_count / CASE WHEN tenure_days = 0 THEN 1 ELSE tenure_days END * 1000000, 0) / 1000000 AS tickets_per_tenure_day,
    round_even(total_usage_minutes / CASE WHEN seats = 0 THEN 1 ELSE seats END * 100, 0) / 100 AS usage_per_seat
  FROM filled, maxima
)
