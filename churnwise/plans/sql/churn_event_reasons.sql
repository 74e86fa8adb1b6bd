SELECT CAST(date_trunc('month', churn_date) AS DATE) AS month, reason_code,
       count(*) FILTER (WHERE is_reactivation IS NOT TRUE) AS churn_events,
       count(*) FILTER (WHERE is_reactivation) AS reactivations,
       count(*) FILTER (WHERE refund_amount_usd > 0) AS refunds,
       coalesce(sum(refund_amount_usd), 0.0) AS refund_total_usd
FROM churn_events GROUP BY 1, 2
