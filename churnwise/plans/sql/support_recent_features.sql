WITH {feature_parts}
SELECT account_id, recent_ticket_count, recent_avg_resolution_hours, recent_avg_satisfaction,
  recent_escalation_rate, ticket_trend_ratio
FROM sup1
