SELECT account_id, frustration_score, revenue_risk_score, tickets_per_tenure_day, usage_per_seat
FROM ({feature_table})
