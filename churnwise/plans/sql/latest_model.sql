SELECT model_name, version, run_id, start_time, feature_names
FROM model_runs
WHERE model_name IN ('churn_predictor', 'churn_xgboost') AND version IS NOT NULL
ORDER BY CASE model_name WHEN 'churn_predictor' THEN 0 ELSE 1 END, version DESC,
         start_time DESC, run_id DESC
LIMIT 1
