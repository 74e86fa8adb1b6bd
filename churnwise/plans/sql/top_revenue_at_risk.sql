WITH ft AS ({feature_table}), top AS (
  SELECT account_id, avg_mrr, usage_trend_ratio, revenue_risk_score,
    row_number() OVER (ORDER BY revenue_risk_score DESC, account_id)::INT AS rank
  FROM ft
)
SELECT top.rank, top.account_id, a.account_name, top.avg_mrr, top.usage_trend_ratio,
  top.revenue_risk_score
FROM top LEFT JOIN accounts a USING (account_id)
WHERE top.rank <= 20
