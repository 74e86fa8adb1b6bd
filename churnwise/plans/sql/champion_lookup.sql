WITH latest AS (
  SELECT * FROM model_runs WHERE experiment = 'churn_prediction'
  ORDER BY start_time DESC, run_id DESC LIMIT 20
), valid AS (
  SELECT * FROM latest
  WHERE NOT starts_with(run_name, 'retrain') AND NOT starts_with(run_name, 'no_drift')
    AND auc IS NOT NULL AND auc > 0
  ORDER BY start_time DESC, run_id DESC LIMIT 1
)
SELECT v.run_id, coalesce(v.run_name, 'none') AS run_name,
  coalesce(v.auc, 0) AS auc, coalesce(v.f1, 0) AS f1,
  coalesce(v.precision, 0) AS precision, coalesce(v.recall, 0) AS recall
FROM (SELECT 1) one LEFT JOIN valid v ON TRUE
